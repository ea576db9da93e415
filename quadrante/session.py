"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the rest of the job.

    With a shared checkpoint folder configured, the rows are written there and
    the lineage is cut, so a lost executor does not force a recompute from the
    raw files. Without one, the rows are kept in memory and on local disk."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run's tables, in the shared folder that the cluster names.

    A session on one machine may do without that folder; elsewhere the machines would not see each other's files."""
    shared = checkpoint_dir(spark)
    if not shared and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return os.path.join(shared or tempfile.mkdtemp(), f"{name}-{uuid4().hex}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing what a former run left there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parallel(spark: SparkSession, jobs: list[Callable[[], object]], at_once: int = 4) -> list:
    """Results of independent ``jobs`` in their order; Spark runs the stages of up to ``at_once`` of them side by side."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(lambda job: job(), [inherit(job) for job in jobs]))
