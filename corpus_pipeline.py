"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns the same columns; the last returns token pieces with
their places in the sequences. Between stages the documents are written as Parquet to the folder that the cluster
shares, so a lost executor never sends the pipeline back to its start."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrante.llm.common import free_name
from quadrante.llm.decontamination import benchmark_hits
from quadrante.llm.lengths import encoded_lengths
from quadrante.llm.lines import drop_repeated_lines
from quadrante.llm.packing import cut_documents, pack
from quadrante.llm.quality import keep_good_documents
from quadrante.llm.simhash import drop_near_duplicates
from quadrante.session import materialize, new_folder, written
from quadrante.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the fixed and the certified quality rules keep."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document holds."""
    names = docs.columns
    # Under other names, no column of the table can be taken for one of the operator's own.
    numbered = docs.toDF(*[c if c in ("doc_id", "text") else f"column_{k}" for k, c in enumerate(names)])
    cleaned = drop_repeated_lines(numbered).select(*numbered.columns).toDF(*names)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in names else cleaned


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; repeated rows and rows without an id are copies like any other."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage; rows that share an id, or have none, are judged one by one."""
    row_key, name = F.concat_ws(":", F.col("doc_id"), F.hex(F.xxhash64("text"))), free_name(docs, "row_key")
    hits = benchmark_hits(docs.select(row_key.alias(name), "text"), read_table(spark, sf_dir, "benchmark"), name)
    return docs.join(hits.where(F.size("starts") > 0).select(name), row_key == F.col(name), "left_anti")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 1024 tokens."""
    return pack(cut_documents(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("simhash near-dedup", simhash_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def cleaned(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """The ``documents`` table and what is left of it after each stage but the last."""
    folder = new_folder(spark, "corpus")
    kept = [read_table(spark, sf_dir, "documents")]
    for k, (_, stage) in enumerate(STAGES[:-1]):
        kept.append(written(stage(spark, kept[-1], sf_dir), f"{folder}/{k}"))
    return kept


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    return STAGES[-1][1](spark, cleaned(spark, sf_dir)[-1], sf_dir)


def source_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each stage leaves of each source, to find sources that are not worth crawling.

    One row per source and stage, ``documents`` first: documents and tokens that are left, what the stage removed, and the share of the source's
    tokens that is left. A source keeps its rows when nothing of it is left; null is a source of its own."""
    names = ["documents", *(name for name, _ in STAGES[:-1])]
    counts = []
    for k, docs in enumerate(cleaned(spark, sf_dir)):
        tokens = encoded_lengths(docs, keep="source").groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        counts.append(tokens.withColumn("step", F.lit(k)))
    left = materialize(reduce(DataFrame.unionByName, counts))
    steps = F.posexplode(F.array(*map(F.lit, names))).alias("at", "stage")
    grid = left.where("step = 0").select(F.col("source").alias("of_source"), steps)
    rows = grid.join(left, F.col("of_source").eqNullSafe(F.col("source")) & (F.col("at") == F.col("step")), "left")
    rows = rows.select("of_source", "at", "stage", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_docs", "n_tokens")])
    order = Window.partitionBy("of_source").orderBy("at")
    removed = lambda c: F.coalesce(F.lag(c).over(order) - F.col(c), F.lit(0)).alias(f"{c}_removed")
    whole = F.first("n_tokens").over(order)
    return rows.select(F.col("of_source").alias("source"), "stage", "n_docs", "n_tokens", removed("n_docs"), removed("n_tokens"),
                       F.when(whole > 0, F.col("n_tokens") / whole).alias("share_left"))
