"""The market's outlook as the sum of its segments' forecasts, and the quarters whose absence keeps a family from forecasting a segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrante.operators import series as SE
from quadrante.operators.comparison import FAMILIES, INDICATORS, JOINT, WITH_INDICATORS, family_forecasts, per_family
from quadrante.operators.repair import YEARS, quarter_calendar
from quadrante.operators.summaries import SEGMENT

#: Consecutive quarters that each family needs for a forecast of the years ahead.
NEEDED = {**FAMILIES, "var": 16}


def chosen_forecasts(series: DataFrame, frame: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Each segment's forecasts for the quarters of ``frame`` by the family marked ``escolhida`` in ``accuracy``, fitted to all its quarters.

    One row per scenario, segment and quarter, with the family used: ``naive`` where none is marked or the marked one lacks any value."""
    chosen = accuracy.filter("escolhida").select(*SEGMENT, F.col("familia").alias("chosen")).distinct()
    used = {r["chosen"] for r in chosen.select("chosen").distinct().collect()} | {"naive"}
    found = family_forecasts(series, frame, [f for f in FAMILIES if f in used]).join(chosen, SEGMENT, "left") \
        .filter((F.col("familia") == F.col("chosen")) | (F.col("familia") == "naive"))
    finite = F.when(~F.isnan("previsao") & (F.abs("previsao") < float("inf")), F.col("previsao"))
    wide = found.groupBy("familia", "cenario", *SEGMENT, "trimestre").agg(*[F.max(F.when(F.col("medida") == m, finite)).alias(m) for m in SE.SERIES_MEASURES])
    values = sum(F.count(m) for m in SE.SERIES_MEASURES)
    asked = frame.groupBy(*SEGMENT).agg((F.count(F.lit(1)) * len(SE.SERIES_MEASURES)).alias("asked"))
    whole = wide.filter("familia <> 'naive'").groupBy(*SEGMENT, "familia").agg(values.alias("n")).join(asked, SEGMENT).filter("n = asked")
    family = F.coalesce("usable", F.lit("naive"))
    return wide.join(whole.select(*SEGMENT, F.col("familia").alias("usable")), SEGMENT, "left").filter(F.col("familia") == family).drop("usable")


def market_outlook(series: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actual and forecast quarters of the whole market (``nivel`` 0) and of each contract type (1), in every scenario, with ticket and loss ratio."""
    scenarios = [r[0] for r in forecasts.select("cenario").distinct().orderBy("cenario").collect()]
    columns = ["contratacao", "trimestre", "previsao", *SE.SERIES_MEASURES]
    past = series.withColumn("previsao", F.lit(False)).select(F.explode(F.array(*map(F.lit, scenarios)).cast("array<string>")).alias("cenario"), *columns)
    rows = past.unionByName(forecasts.withColumn("previsao", F.lit(True)).select("cenario", *columns))
    level = lambda n, contract: F.struct(F.lit(n).alias("nivel"), contract.cast("string").alias("contratacao"))
    rows = rows.withColumn("at", F.explode(F.array(level(0, F.lit(None)), level(1, F.col("contratacao")))))
    total = rows.groupBy("cenario", "at.nivel", "at.contratacao", "trimestre", "previsao").agg(
        F.count(F.lit(1)).alias("n_segmentos"), *[F.sum(m).alias(m) for m in SE.SERIES_MEASURES])
    ticket, ratio = SE.business_ratios(*[F.col(m) for m in SE.SERIES_MEASURES])
    return total.select("*", ticket.alias("ticket"), ratio.alias("ind_sinistralidade"))


def data_gaps(series: DataFrame, settings: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Per segment, measure and family: the quarters missing to the family, the longest run without one, and whether it is long enough.

    Segments come from ``settings`` and from ``series``."""
    segments = settings.select(*SEGMENT).unionByName(series.select(*SEGMENT)).distinct()
    grid = segments.select(*SEGMENT, F.posexplode(quarter_calendar(*years)).alias("k", "q")).select(*SEGMENT, "k", F.col("q.trimestre").alias("trimestre"))
    quarters = grid.join(series.select(*SEGMENT, "trimestre", *SE.SERIES_MEASURES, *INDICATORS), [*SEGMENT, "trimestre"], "left")
    lacks = lambda names: F.exists(F.array(*[F.col(c).isNull() for c in names]), lambda x: x)
    measures = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).isNull().alias("own")) for m in SE.SERIES_MEASURES])
    rows = quarters.select(*SEGMENT, "k", "trimestre", lacks(SE.SERIES_MEASURES).alias("any"), lacks(INDICATORS).alias("indicator"), F.explode(measures).alias("m")) \
        .withColumn("familia", F.explode(F.array(*map(F.lit, NEEDED))))
    missing = F.col("m.own") | (F.col("familia").isin(*JOINT) & F.col("any")) | (F.col("familia").isin(*WITH_INDICATORS) & F.col("indicator"))
    # A segment has one row per quarter of the years, so these arrays are short.
    listed = rows.groupBy(*SEGMENT, "m.medida", "familia").agg(F.array_sort(F.collect_list(F.when(missing, F.struct("k", "trimestre")))).alias("gone"))
    ends = F.concat(F.col("gone.k"), F.array(F.lit(4 * (years[1] - years[0] + 1))))
    runs = F.transform(ends, lambda end, i: end - F.when(i == 0, F.lit(-1)).otherwise(F.get(ends, i - 1)) - 1)
    least = per_family(list(NEEDED), NEEDED)
    found = listed.select(*SEGMENT, "medida", "familia", F.col("gone.trimestre").alias("faltantes"), F.array_max(runs).cast("int").alias("n_seguidos"), least.cast("int").alias("n_minimo"))
    enough = F.col("n_seguidos") >= F.col("n_minimo")
    reason = F.concat(F.lit("só "), F.col("n_seguidos"), F.lit(" trimestres seguidos de "), F.col("n_minimo"), F.lit(" necessários"))
    return found.select("*", enough.alias("suficiente"), F.when(~enough, reason).alias("motivo"))
