"""Helpers the corpus operators share: text scans in Arrow batches and free column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
ROWS_AT_ONCE = 256


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, lengthened until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def to_batch(columns: dict[str, list], types: dict[str, str]) -> pa.RecordBatch:
    """Arrow batch of ``columns`` in the order and the Spark types that ``types`` states."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], ARROW_TYPES[kind]) for name, kind in types.items()], names=list(types)
    )


def ddl(types: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in types.items())


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of each batch as Python lists, a few hundred rows at a time to bound memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield [column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns]


def map_texts(
    docs: DataFrame, work: Callable[[Iterator[list[list]]], Iterator[dict[str, list]]], types: dict[str, str], *columns: str
) -> DataFrame:
    """Run ``work`` once per partition over the named columns; it yields columns of the result.

    Only the named columns leave the JVM, so extra columns of ``docs`` cost nothing and cannot clash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in work(rows_of(batches)):
            yield to_batch(out, types)

    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(run, ddl(types))


def crc_bucket(doc_id: str, buckets: int) -> Column:
    """A stable share of documents: the CRC-32 of the id as text, modulo ``buckets``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer, picked by a hash of ``key``: the same rows on every run."""
    whole = df.count()
    return df if whole <= rows else df.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * rows / whole))
