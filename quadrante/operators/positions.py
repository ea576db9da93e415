"""Row positions and lagged values on long series without a per-series window.

A window partitioned by the series alone puts a whole series in one task, and
one series may hold a large share of all rows. Here rows are first placed in
time buckets; bucket row counts (a small table) give each bucket's offset, so
the position of a row is its offset plus its rank inside the bucket. Lags by
row are then taken inside fixed blocks of positions, with the last rows of the
previous block copied in front as a halo, so each block is processed in its own
task and every lag up to the halo width is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, keys: list[str], order: str, bucket: Column) -> DataFrame:
    """Add ``pos`` (1-based row number per series in ``order``) and ``n`` (rows
    in the series). ``bucket`` must be non-decreasing in ``order``, for example
    the day or week of a timestamp."""
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    offsets = counts.select(
        *keys, "_bucket",
        (F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_cnt"))
        .alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias("n"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    return (b.join(offsets, keys + ["_bucket"])
            .withColumn("pos", (F.col("_off") + F.row_number().over(inner)).cast("long"))
            .drop("_bucket", "_off", "_cnt"))


def with_halo(df: DataFrame, keys: list[str], halo: int, block: int = 65536, ahead: int = 0) -> DataFrame:
    """Assign each positioned row to block ``(pos - 1) // block`` and copy the
    last ``halo`` rows of each block into the next one, and the first ``ahead`` rows into the one before, with ``_halo`` true.
    Windows over ``keys + ['_block']`` ordered by ``pos`` then see ``halo``
    earlier and ``ahead`` later rows for every original row."""
    if max(halo, ahead) >= block:
        raise ValueError("halo must be smaller than the block")
    place, own = (F.col("pos") - 1) % block, F.floor((F.col("pos") - 1) / block)
    copy = lambda to, halo: F.struct(to.alias("_block"), F.lit(halo).alias("_halo"))
    copies = [copy(own, False), F.when(place >= block - halo, copy(own + 1, True))]
    if ahead:
        copies.append(F.when((place < ahead) & (own > 0), copy(own - 1, True)))
    # All copies of a row come from one pass: a union would compute the positions again for each kind of copy.
    return df.select("*", F.inline(F.array_compact(F.array(*copies))))


def row_leads(df: DataFrame, keys: list[str], value: str, steps: int, block: int = 65536) -> DataFrame:
    """Add ``seguintes``: the value of the row and of the ``steps - 1`` rows after it, for rows that have that many."""
    h = with_halo(df, keys, 0, block, ahead=steps - 1)
    w = Window.partitionBy(*keys, "_block").orderBy("pos").rowsBetween(0, steps - 1)
    h = h.withColumn("seguintes", F.collect_list(value).over(w))
    return h.filter(~F.col("_halo") & (F.col("pos") + steps - 1 <= F.col("n"))).drop("_block", "_halo")


def row_lags(df: DataFrame, keys: list[str], value: str, lags: list[int], block: int = 65536) -> DataFrame:
    """Add ``lag_k`` columns (value k rows earlier in the same series) for a
    positioned frame, computed per block with a halo."""
    h = with_halo(df, keys, max(lags), block)
    w = Window.partitionBy(*keys, "_block").orderBy("pos")
    for k in lags:
        h = h.withColumn(f"lag_{k}", F.lag(value, k).over(w))
    return h.filter(~F.col("_halo")).drop("_block", "_halo")


def row_history(df: DataFrame, keys: list[str], value: str, window: int, block: int = 65536) -> DataFrame:
    """Add ``historia``: the ``window`` previous values, oldest first, for rows
    that have that many earlier rows in their series."""
    h = with_halo(df, keys, window, block)
    w = Window.partitionBy(*keys, "_block").orderBy("pos").rowsBetween(-window, -1)
    h = h.withColumn("historia", F.collect_list(value).over(w))
    return h.filter(~F.col("_halo") & (F.col("pos") > window)).drop("_block", "_halo")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float | str]) -> DataFrame:
    """One row per group with a column for each entry of ``fractions``, interpolated
    linearly between neighbours; nulls in ``value`` are left out. A fraction may be the name of a
    column that is constant in each group. Equal values are counted first and then
    ranked in many buckets, so neither a large group nor a frequent value ends up in one task.
    Without ``keys`` all rows are one group."""
    v = F.col(value)
    own = [F.first(p).alias(p) for p in fractions.values() if isinstance(p, str)]
    counted = df.filter(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"), *own) \
        .withColumn("_bucket", F.signum(v) * F.floor(256 * F.log1p(F.abs(v))))
    so_far = lambda c, w: F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    buckets = counted.groupBy(*keys, "_bucket").agg(F.sum("_count").alias("_size"))
    before = buckets.select(*keys, "_bucket", (so_far("_size", Window.partitionBy(*keys).orderBy("_bucket")) - F.col("_size")).alias("_before"),
                            F.sum("_size").over(Window.partitionBy(*keys)).alias("_n"))
    ranked = counted.join(before, [*keys, "_bucket"]) \
        .withColumn("_end", F.col("_before") + so_far("_count", Window.partitionBy(*keys, "_bucket").orderBy(value)))

    def at(fraction: float | str) -> Column:
        place = (F.col("_n") - 1) * (F.col(fraction) if isinstance(fraction, str) else F.lit(fraction))
        low, high = (F.max(F.when((near(place) < F.col("_end")) & (near(place) >= F.col("_end") - F.col("_count")), v)) for near in (F.floor, F.ceil))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy(*keys).agg(*[at(p).alias(name) for name, p in fractions.items()])
