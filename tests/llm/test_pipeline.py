"""Every stage of the corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, benchmark_decontamination, line_dedup, quality_rules, simhash_dedup

BOILERPLATE = "This made-up notice stands at the end of many pages"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))


PASSAGE = prose("passage", 30)


@pytest.fixture()
def folder(spark, table, scratch_dir):
    """Input tables: clean texts 1 to 20, a copy (30), a leaked passage (31 and one without an id), junk (32), and no text (33, 34)."""
    rows = [(k, f"{prose(k)}\n{BOILERPLATE}") for k in range(1, 21)]
    rows += [(30, f"{prose(3)}\n{BOILERPLATE}"), (31, f"{prose(31)} {PASSAGE}"), (None, f"{prose(99)} {PASSAGE}"), (32, "buy now " * 40), (33, None), (34, ""), (7, f"{prose(7)}\n{BOILERPLATE}")]
    table(*rows).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    spark.createDataFrame([(1, 1, 0), (32, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    return scratch_dir


def ids(docs):
    return sorted((r["doc_id"] for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    clean = sorted([*range(1, 21), 7])
    good = quality_rules(spark, docs, folder)
    assert ids(good) == [*clean, 30, 31, None]
    cleaned = line_dedup(spark, good, folder)
    assert {r["doc_id"] for r in cleaned.collect() if BOILERPLATE in r["text"]} == {1} and ids(cleaned) == ids(good)
    single = simhash_dedup(spark, good, folder)
    assert ids(single) == [*range(1, 21), 31, None]
    assert ids(benchmark_decontamination(spark, single, folder)) == [*range(1, 21)]
    assert all(set(x.columns) == set(docs.columns) for x in (good, cleaned, single))


def test_packed_documents_are_those_that_every_stage_kept(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    # The copy, 30, has given all its lines to 3 and is then the only empty document.
    assert set(ids(packed)) == {*range(1, 21), 30} and packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("false")
    assert [stage(spark, docs, folder).count() for _, stage in STAGES] == [0] * 5


def test_columns_named_like_results_keep_their_values(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumns({c: F.lit("mine") for c in ("row_key", "n_dropped", "n_lines", "digest", "doc")})
    for stage in (quality_rules, line_dedup, simhash_dedup, benchmark_decontamination):
        docs = stage(spark, docs, folder)
        assert docs.count() > 0 and docs.where("row_key <> 'mine' or n_dropped <> 'mine' or n_lines <> 'mine' or digest <> 'mine' or doc <> 'mine'").isEmpty()


def test_report_counts_what_is_left_of_each_source(spark, folder, scratch_dir):
    other = os.path.join(scratch_dir, "other")
    source = F.when(F.col("doc_id") == 32, "junk").when(F.col("doc_id") > 10, "site")
    spark.read.parquet(os.path.join(folder, "documents.parquet")).withColumn("source", source).write.parquet(os.path.join(other, "documents.parquet"))
    for name in ("benchmark", "labels"):
        spark.read.parquet(os.path.join(folder, f"{name}.parquet")).write.parquet(os.path.join(other, f"{name}.parquet"))
    found = {(r["source"], r["stage"]): r for r in corpus_pipeline.source_report(spark, other).collect()}
    assert len(found) == 3 * 5 and found["junk", "documents"]["n_docs"] == 1
    assert found["junk", "quality rules"]["n_docs_removed"] == 1 and found["junk", "benchmark decontamination"]["share_left"] == 0
    assert found["site", "benchmark decontamination"]["n_docs_removed"] == 1
    for source in (None, "site", "junk"):
        steps = [found[source, s] for s in ("documents", *(name for name, _ in STAGES[:-1]))]
        assert steps[0]["n_tokens"] == steps[-1]["n_tokens"] + sum(s["n_tokens_removed"] for s in steps)
