"""Parquet access to the input tables.

Every reader selects only the columns a job needs, so the Parquet scan prunes
the rest and filters placed after it are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    if columns:
        df = df.select(*columns)
    return df
