"""Segment panels and their repair: completeness, peer growth index, imputation
of missing quarters and smoothing of quarterly spikes.

All segments are repaired in one job: every window and aggregate is keyed by
the segment, and the per-segment settings are a small table joined to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrante.operators.positions import exact_percentiles
from quadrante.operators.summaries import SEGMENT, exact_sum
from quadrante.session import materialize

MEASURES = ["receita", "despesa"]
YEARS = (2018, 2021)

SEGMENT_PANEL_COLUMNS = SEGMENT + ["cd_ops", "ano", "trimestre", "receita", "despesa"]

# A share this little above a percentile counts as equal to it: entities imputed
# along the same index have equal shares on paper, which differ in their last bits.
SAME_SHARE = 1e-12


def excluded_entities(settings: DataFrame) -> DataFrame:
    """(segment, cd_ops) pairs barred by the settings."""
    return settings.select(*SEGMENT, F.explode("operadoras_excluidas").alias("cd_ops"))


def segment_panel(panel: DataFrame, settings: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Active, fully described rows of the chosen years, summed per segment,
    entity and quarter over vintage and funding; rows with a zero sum go."""
    rows = panel.filter(F.col("ano").between(*years)).na.drop(how="any")
    rows = rows.filter(~F.col("lg_cancelada"))
    rows = rows.join(excluded_entities(settings), SEGMENT + ["cd_ops"], "left_anti")
    agg = rows.groupBy(*SEGMENT, "cd_ops", "ano", "trimestre").agg(
        *[exact_sum(m).cast("double").alias(m) for m in MEASURES])
    return agg.filter((F.col("receita") != 0) & (F.col("despesa") != 0)).select(*SEGMENT_PANEL_COLUMNS)


def entity_completeness(seg: DataFrame) -> DataFrame:
    """Quarters per entity-year, and whether every year of the entity within
    its segment has all four."""
    per_year = seg.groupBy(*SEGMENT, "cd_ops", "ano").agg(
        F.count_distinct("trimestre").cast("int").alias("n_trimestres"))
    w = Window.partitionBy(*SEGMENT, "cd_ops")
    return per_year.withColumn("completa", F.bool_and(F.col("n_trimestres") == 4).over(w))


def quarter_calendar(first_year: int, last_year: int) -> Column:
    """Array of (ano, quarter, trimestre) structs for every quarter of the years."""
    items = [F.struct(F.lit(y).alias("ano"), F.lit(q).alias("quarter"), F.lit(f"{y}Q{q}").alias("trimestre"))
             for y in range(first_year, last_year + 1) for q in range(1, 5)]
    return F.array(*items)


def measure_percentiles(rows: DataFrame, cell: list[str], prefix: str, fractions: dict[str, float | str]) -> DataFrame:
    """Per cell, a column ``<name>_<measure>`` for each of the ``fractions`` of the column ``<prefix>_<measure>``."""
    own = [p for p in fractions.values() if isinstance(p, str)]
    values = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(f"{prefix}_{m}").alias("valor")) for m in MEASURES])
    long = rows.select(*cell, *own, F.explode(values).alias("x")).select(*cell, *own, "x.medida", "x.valor")
    found = exact_percentiles(long, [*cell, "medida"], "valor", fractions)
    return found.groupBy(*cell).agg(*[F.max(F.when(F.col("medida") == m, F.col(name))).alias(f"{name}_{m}") for name in fractions for m in MEASURES])


def peer_growth_index(seg: DataFrame, completeness: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Chained median growth of complete peers per segment and quarter.

    Ratios to the previous quarter of the same entity-year (0 for the first
    quarter) are kept when within the interquartile range of that quarter's
    peers on both measures; g is their median (0 becomes 1, no peers gives 1)
    and idx the running product of g within the year."""
    complete = completeness.filter("completa").select(*SEGMENT, "cd_ops").distinct()
    peers = seg.join(complete, SEGMENT + ["cd_ops"], "left_semi")
    w = Window.partitionBy(*SEGMENT, "cd_ops", "ano").orderBy("trimestre")
    for m in MEASURES:
        peers = peers.withColumn(f"r_{m}", F.coalesce(F.try_divide(F.col(m), F.lag(m).over(w)), F.lit(0.0)))
    cell = SEGMENT + ["ano", "trimestre"]
    peers = materialize(peers.select(*cell, *[f"r_{m}" for m in MEASURES]))
    bounds = measure_percentiles(peers, cell, "r", {"p25": 0.25, "p75": 0.75})
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(f"r_{m}").between(F.col(f"p25_{m}"), F.col(f"p75_{m}"))
    kept = peers.join(bounds, cell).filter(inside)
    g = kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("n_peers")).join(measure_percentiles(kept, cell, "r", {"g": 0.5}), cell)
    segments = seg.select(*SEGMENT).distinct()
    grid = segments.select(*SEGMENT, F.explode(quarter_calendar(*years)).alias("q")).select(
        *SEGMENT, F.col("q.ano").alias("ano"), F.col("q.trimestre").alias("trimestre"))
    full = grid.join(g, cell, "left")
    wy = Window.partitionBy(*SEGMENT, "ano").orderBy("trimestre").rowsBetween(Window.unboundedPreceding, 0)
    out = full.select(*cell, F.coalesce("n_peers", F.lit(0)).cast("bigint").alias("n_peers"),
                      *[F.when(F.col(f"g_{m}").isNull() | (F.col(f"g_{m}") == 0), F.lit(1.0))
                        .otherwise(F.col(f"g_{m}")).alias(f"g_{m}") for m in MEASURES])
    for m in MEASURES:
        out = out.withColumn(f"idx_{m}", F.product(f"g_{m}").over(wy))
    return out


def impute_missing_quarters(seg: DataFrame, completeness: DataFrame, index: DataFrame) -> DataFrame:
    """Complete entities pass unchanged; every year of an incomplete entity is
    rebuilt as four quarters following the peer index and keeping the annual
    total: m[q] = T/4 * idx[q], out[q] = m[q] - (sum(m) - T)/4. Entity-years
    whose quarterly mean is below 1 on either measure are dropped."""
    flags = completeness.select(*SEGMENT, "cd_ops", "ano", "completa")
    rows = seg.join(flags, SEGMENT + ["cd_ops", "ano"])
    complete = rows.filter("completa").select(*SEGMENT_PANEL_COLUMNS).withColumn("imputado", F.lit(False))
    years = rows.filter(~F.col("completa")).groupBy(*SEGMENT, "cd_ops", "ano").agg(
        *[exact_sum(m).cast("double").alias(f"t_{m}") for m in MEASURES])
    keep = F.lit(True)
    for m in MEASURES:
        keep = keep & ((F.col(f"t_{m}") / 4.0) >= 1)
    years = years.filter(keep)
    quarters = years.select("*", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter")) \
        .withColumn("trimestre", F.concat(F.col("ano").cast("string"), F.lit("Q"), F.col("quarter").cast("string")))
    idx = index.select(*SEGMENT, "trimestre", *[f"idx_{m}" for m in MEASURES])
    q = quarters.join(idx, SEGMENT + ["trimestre"], "left")
    w = Window.partitionBy(*SEGMENT, "cd_ops", "ano")
    for m in MEASURES:
        base = F.col(f"t_{m}") / 4.0
        q = q.withColumn(f"m_{m}", base * F.coalesce(F.col(f"idx_{m}"), F.lit(1.0)))
        q = q.withColumn(m, F.col(f"m_{m}") - (F.sum(f"m_{m}").over(w) - F.col(f"t_{m}")) / 4.0)
    imputed = q.select(*SEGMENT_PANEL_COLUMNS).withColumn("imputado", F.lit(True))
    return complete.unionByName(imputed)


def smooth_quarter_spikes(rows: DataFrame, years: Column, trigger: Column) -> DataFrame:
    """Reset quarters whose revenue share of the year is above a percentile of
    the segment's shares for that quarter to the median share, for both
    measures, and spread the removed amount evenly over the entity-year.

    ``years`` (array of ints) and ``trigger`` (fraction) are column
    expressions, so each segment can carry its own settings. Rows outside the
    chosen years pass unchanged."""
    base = rows.withColumn("_scope", F.coalesce(F.array_contains(years, F.col("ano")), F.lit(False))) \
        .withColumn("_trigger", trigger)
    inside = base.filter("_scope")
    ey = Window.partitionBy(*SEGMENT, "cd_ops", "ano")
    for m in MEASURES:
        inside = inside.withColumn(f"t_{m}", F.sum(m).over(ey))
        inside = inside.withColumn(f"s_{m}", F.when(F.col(f"t_{m}") != 0, F.col(m) / F.col(f"t_{m}")))
    cell = SEGMENT + ["ano", "trimestre"]
    j = inside.join(measure_percentiles(inside, cell, "s", {"med": 0.5, "limit": "_trigger"}), cell, "left")
    spike = F.col("s_receita") > F.col("limit_receita") + SAME_SHARE
    for m in MEASURES:
        reset = F.col(f"t_{m}") * F.col(f"med_{m}")
        j = j.withColumn(f"c_{m}", F.when(spike & (reset != 0), reset).otherwise(F.col(m)))
    n_q = F.count(F.lit(1)).over(ey)
    for m in MEASURES:
        j = j.withColumn(m, F.col(f"c_{m}") + F.sum(F.col(m) - F.col(f"c_{m}")).over(ey) / n_q)
    any_reset = spike & (((F.col("t_receita") * F.col("med_receita")) != 0)
                         | ((F.col("t_despesa") * F.col("med_despesa")) != 0))
    j = j.withColumn("suavizado", F.bool_or(any_reset).over(ey))
    other_cols = [c for c in rows.columns if c not in MEASURES]
    smoothed = j.select(*other_cols, *MEASURES, F.coalesce("suavizado", F.lit(False)).alias("suavizado"))
    untouched = base.filter(~F.col("_scope")).select(*other_cols, *MEASURES, F.lit(False).alias("suavizado"))
    return smoothed.unionByName(untouched).select(*rows.columns, "suavizado")


def attach_members(repaired: DataFrame, panel: DataFrame) -> DataFrame:
    """Members of the entity, contract and quarter from the panel, summed over
    vintage and funding; null when the entity has no member row then."""
    members = panel.groupBy("cd_ops", "contratacao", "trimestre").agg(
        F.sum("benef").cast("bigint").alias("benef"))
    return repaired.join(members, ["cd_ops", "contratacao", "trimestre"], "left")


def repair_all_segments(panel: DataFrame, settings: DataFrame) -> DataFrame:
    """The repair job over every segment at once, each following its settings
    row: impute or not, smoothing years and trigger. Segments without a row pass
    unrepaired. Returns the repaired rows with ``imputado`` and ``suavizado``."""
    seg = materialize(segment_panel(panel, settings))
    comp = entity_completeness(seg)
    index = peer_growth_index(seg, comp)
    imputed = impute_missing_quarters(seg, comp, index)
    conf = settings.select(*SEGMENT, "imputar", "anos_suavizar", "gatilho")
    use_imputed = imputed.join(conf.filter("imputar"), SEGMENT, "left_semi")
    plain = seg.join(conf.filter("imputar"), SEGMENT, "left_anti").withColumn("imputado", F.lit(False))
    rows = materialize(use_imputed.unionByName(plain).join(conf, SEGMENT, "left"))
    smoothed = smooth_quarter_spikes(rows, F.col("anos_suavizar"), F.coalesce(F.col("gatilho"), F.lit(0.51)))
    return smoothed.drop("imputar", "anos_suavizar", "gatilho")


REPAIRED_COLUMNS = SEGMENT + ["cd_ops", "ano", "trimestre", "receita", "despesa", "benef"]


def repaired_panel(panel: DataFrame, settings: DataFrame) -> DataFrame:
    """Repaired rows with members attached, in the published column order."""
    return attach_members(repair_all_segments(panel, settings), panel).select(*REPAIRED_COLUMNS)


def audit_repair(seg: DataFrame, repaired_flags: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Annual totals of every entity before (``seg``) and after repair.

    ``total_mantido`` tells whether both measures kept their annual total within
    the relative ``tolerance``. An entity-year that the repair dropped stays with
    ``descartado`` true and null later totals."""
    year = SEGMENT + ["cd_ops", "ano"]
    total = lambda when: [exact_sum(m).cast("double").alias(f"{m}_{when}") for m in MEASURES]
    after = repaired_flags.groupBy(*year).agg(*total("depois"), F.bool_or("imputado").alias("i"), F.bool_or("suavizado").alias("s"))
    kept = F.lit(True)
    for m in MEASURES:
        kept = kept & (F.abs(F.col(f"{m}_depois") - F.col(f"{m}_antes")) <= tolerance * F.abs(F.col(f"{m}_antes")))
    return seg.groupBy(*year).agg(*total("antes")).join(after, year, "left").select(
        *year, *[f"{m}_{when}" for m in MEASURES for when in ("antes", "depois")],
        F.coalesce("i", F.lit(False)).alias("imputado"), F.coalesce("s", F.lit(False)).alias("suavizado"),
        F.col("i").isNull().alias("descartado"), F.when(F.col("i").isNotNull(), kept).alias("total_mantido"))


def repair_counts(repaired_flags: DataFrame) -> DataFrame:
    """Per segment: imputed and smoothed entity-years."""
    ey = repaired_flags.groupBy(*SEGMENT, "cd_ops", "ano").agg(
        F.bool_or("imputado").alias("i"), F.bool_or("suavizado").alias("s"))
    return ey.groupBy(*SEGMENT).agg(F.count_if("i").alias("anos_imputados"),
                                    F.count_if("s").alias("anos_suavizados"))
