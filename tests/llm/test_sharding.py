"""Shards are full, numbered without gaps, and stay put when one is added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadrante.llm.sharding import assign_shards, bounds, deal, ring_points


def sizes(found):
    return {r["shard"]: (r["n"], r["low"], r["high"], r["places"]) for r in found.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.count_distinct("slot").alias("places")).collect()}


@pytest.mark.parametrize("rows", [0, 1, 6, 7, 1000])
def test_shards_are_one_row_apart_at_most(spark, rows):
    found = sizes(assign_shards(spark.range(rows).withColumnRenamed("id", "doc_id"), 7))
    counts = [found.get(s, (0,))[0] for s in range(7)]
    assert sum(counts) == rows and max(counts) - min(counts) <= 1
    assert all(low == 0 and high == n - 1 and places == n for n, low, high, places in found.values())


def test_common_and_missing_keys_are_spread(table):
    docs = table(*[(None, "x")] * 50, *[(3, "y")] * 50, *[(k, "z") for k in range(20)]).withColumns({"Shard": F.lit("mine"), "ring_point": F.lit("kept"), "n": F.lit(1), "before": F.lit(2)})
    found = assign_shards(docs, 4)
    assert {n for n, *_ in sizes(found).values()} == {30}
    assert set(found.columns) == {*docs.columns, "shard", "slot"} - {"Shard"}
    assert found.where("ring_point = 'kept' and n = 1 and before = 2").count() == 120


def test_a_new_shard_moves_few_rows(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = (assign_shards(rows, n).select("doc_id", F.col("shard").alias(f"of_{n}")) for n in (20, 21))
    moved = before.join(after, "doc_id").where("of_20 <> of_21").count() / 20_000
    assert 1 / 21 <= moved + 0.001 and moved < 2 / 21


def test_overflow_goes_to_the_next_shard_with_room():
    ring = [(10, 0), (20, 1), (30, 2), (40, 0)]
    plan = deal([5, 1, 0, 2], ring, [4, 3, 1])
    assert sorted(plan) == [(0, 0, 4, 0, 0), (0, 4, 5, 1, 1), (1, 0, 1, 1, 0), (3, 0, 1, 1, 2), (3, 1, 2, 2, 0)]
    assert sum(bounds(10, ring, 3)) == 10 and bounds(100, ring, 3, slack=0.2) == [41] * 3
    assert set(ring_points(3, 8)) <= set(ring_points(4, 8))
