"""Shards of equal size from a consistent-hash ring.

Every shard has many points on a ring of hashes, and a row belongs to the first point after its own hash. A shard takes rows up
to its bound; those that find it full go on clockwise to the next point of a shard with room. So balance
is guaranteed, while a new shard moves little more than the rows that it takes.

Rows between two points are interchangeable, so only their numbers matter for who goes on where: one count per point, which
is a few thousand numbers for any corpus. Each row then finds its shard by its rank at its point."""

from __future__ import annotations

import math

import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadrante.session import materialize
from quadrante.sources.tables import read_table

#: Places on the ring are numbers of so many bits, which a double holds exactly.
PLACE_BITS = 53
#: Points of each shard on the ring.
POINTS = 256
#: The rows at one point are ranked in so many parts, by where they were stored, so that a common or missing key is not one task's work.
PARTS = 64


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """``(place, shard)`` in ring order. A shard's points do not depend on the number of shards."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}:{k}") >> 64 - PLACE_BITS, shard) for shard in range(shards) for k in range(points))


def bounds(rows: int, ring: list[tuple[int, int]], shards: int, slack: float = 0.0) -> list[int]:
    """Most rows of each shard: ``1 + slack`` times the mean. Without slack the shards are exactly full, at most one row apart."""
    if slack:
        return [int(rows * (1 + slack) / shards) + 1] * shards
    first = list(dict.fromkeys(shard for _, shard in ring))
    extra = set(first[: rows % shards])
    return [rows // shards + (shard in extra) for shard in range(shards)]


def deal(counts: list[int], ring: list[tuple[int, int]], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(point, from_rank, to_rank, shard, from_slot)``: where the rows of each point go, given ``counts`` per point.

    Shards first take the rows of their own points in ring order. The rest walks on clockwise, those that have waited longest first."""
    room, filled, plan = list(room), [0] * len(room), []
    left: dict[int, tuple[int, int]] = {}

    def put(point: int, start: int, n: int, shard: int) -> int:
        taken = min(n, room[shard])
        if taken:
            plan.append((point, start, start + taken, shard, filled[shard]))
            room[shard] -= taken
            filled[shard] += taken
        return taken

    for point, (_, shard) in enumerate(ring):
        taken = put(point, 0, counts[point], shard)
        if taken < counts[point]:
            left[point] = (taken, counts[point])
    walking: list[tuple[int, int, int]] = []
    for step in range(2 * len(ring)):
        point = step % len(ring)
        shard = ring[point][1]
        while walking and room[shard]:
            origin, start, end = walking[0]
            taken = put(origin, start, end - start, shard)
            walking[:1] = [(origin, start + taken, end)] if start + taken < end else []
        if point in left:
            walking.append((point, *left.pop(point)))
    return plan


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, the row's place in its shard without gaps from 0.

    No shard holds more than ``1 + slack`` times the mean; without slack the numbers of rows are at most one apart. More slack means that fewer
    rows move when the number of shards changes. Equal keys start at one place of the ring, and so do null keys; repeated rows are
    separate. The same files give the same shards. Columns of ``rows`` named ``shard`` or ``slot`` are replaced. An empty table gives
    an empty one. All columns are shuffled, so pass ids and not whole texts."""
    ring = ring_points(shards, points)
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("ring"), F.col(f"`{key}`")), 64 - PLACE_BITS).cast("double")
    rows = rows.drop("shard", "slot").select(F.struct("*").alias("row"), hashed.alias("place"), F.monotonically_increasing_id().alias("stored"))
    arcs = Bucketizer(splits=[-math.inf, *[float(place) for place, _ in ring], math.inf], inputCol="place", outputCol="arc")
    point, part = (F.col("arc") % len(ring)).cast("int"), (F.shiftright("stored", 33) % PARTS).cast("int")
    placed = materialize(arcs.transform(rows).select("row", "stored", point.alias("point"), part.alias("part")))

    parts = placed.groupBy("point", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = materialize(parts.withColumn("before", F.sum("n").over(Window.partitionBy("point").orderBy("part")) - F.col("n")))
    counts = [0] * len(ring)
    for found in parts.groupBy("point").agg(F.sum("n").alias("n")).collect():
        counts[found["point"]] = found["n"]
    plan = deal(counts, ring, bounds(sum(counts), ring, shards, slack))
    plan = placed.sparkSession.createDataFrame(plan, "of_point int, from_rank long, to_rank long, shard int, from_slot long")

    in_part = F.row_number().over(Window.partitionBy("point", "part").orderBy("stored")) - 1
    ranked = placed.withColumn("in_part", in_part).join(parts, ["point", "part"]).select("row", "point", (F.col("before") + F.col("in_part")).alias("rank"))
    # The plan has at most two rows for each point and one for each shard, whatever the number of rows.
    dealt = ranked.join(F.broadcast(plan), F.expr("point = of_point and rank >= from_rank and rank < to_rank"))
    return dealt.select("row.*", "shard", (F.col("from_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard from 0 to 39 for every document, with equal numbers of documents."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit("")).cast("binary")
    listed = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(listed, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
