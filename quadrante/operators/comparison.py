"""Forecast families compared on held-out quarters.

Every family sees the training rows only: fits, scales and settings come from them, and of the held-out quarters just the
indicators. A family that cannot be fitted to a segment keeps its rows and says why."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrante.operators import kernels as KR
from quadrante.operators import learners as LR
from quadrante.operators import multivariate as MV
from quadrante.operators import series as SE
from quadrante.operators import var as V
from quadrante.operators.summaries import SEGMENT
from quadrante.session import in_parallel, materialize

#: Families in order of preference, with the consecutive quarters that each needs at least.
FAMILIES = {"naive": 1, "var": 10, "varx": 9, "varma": 10, "vecm": 13, "forest": 1, "boosted": 1, "kernel": 3}
#: Families that model the three measures together, and those that read the indicators.
JOINT, WITH_INDICATORS = ("var", "varx", "varma", "vecm"), ("varx", "forest", "boosted", "kernel")
INDICATORS = ["ipca", "selic", "dolar_diff", "pnad_diff"]


def family_forecasts(train: DataFrame, frame: DataFrame, families: list[str]) -> DataFrame:
    """``familia, cenario, segment, trimestre, medida, previsao`` of each family for the quarters of ``frame``, a future frame.

    Families that read no indicators forecast the same in every scenario. Independent fits run side by side."""
    last = train.groupBy(*SEGMENT).agg(F.max("t").alias("last"))
    horizon = int(frame.join(last, SEGMENT).agg(F.max(F.col("t") - F.col("last"))).first()[0] or 1)
    asked = frame.select("cenario", *SEGMENT, "trimestre")

    def naive() -> DataFrame:
        long = SE.to_long(train, SEGMENT, SE.SERIES_MEASURES, ["t"])
        last = long.groupBy(*SEGMENT, "medida").agg(F.max_by("valor", "t").alias("previsao"))
        return asked.join(last, SEGMENT)

    fits = {
        "naive": naive,
        "var": lambda: V.var_forecast(train, SEGMENT, SE.SERIES_MEASURES, p=2, horizon=horizon, min_rows=FAMILIES["var"]),
        "varx": lambda: SE.over_whole_horizon(train, frame, lambda whole: MV.varx_forecast(train, whole, p=1).filter("transformacao = 'nivel'")),
        "varma": lambda: MV.varma_forecast(train, p=1, q=1, horizon=horizon, trends=["c"]),
        "vecm": lambda: MV.vecm_forecast(train, horizon=horizon).filter("secao = 'previsao'").withColumnRenamed("valor", "previsao"),
        "forest": lambda: LR.ensemble_forecast(train, frame, "forest", SE.SERIES_MEASURES),
        "boosted": lambda: LR.ensemble_forecast(train, frame, "boosted", SE.SERIES_MEASURES),
        "kernel": lambda: KR.svr_forecast(train, frame, SE.SERIES_MEASURES, kernels=["rbf"]),
    }

    def one(name: str) -> DataFrame:
        found = fits[name]()
        keys = [c for c in asked.columns if c in found.columns]
        rows = asked.join(found.select(*keys, "medida", "previsao"), keys)
        return materialize(rows.select(F.lit(name).alias("familia"), *asked.columns, "medida", "previsao"))

    return reduce(DataFrame.unionByName, in_parallel(train.sparkSession, [partial(one, name) for name in families]))


def per_family(families: list[str], value: dict[str, object]) -> Column:
    """The entry of ``value`` for the column ``familia``."""
    return F.element_at(F.create_map(*[F.lit(x) for name in families for x in (name, value[name])]), F.col("familia"))


def holdout_accuracy(series: DataFrame, n_test: int = 2, families: list[str] = list(FAMILIES)) -> DataFrame:
    """Forecasts of the last ``n_test`` rows of each segment by every family, their errors, and the family to use.

    One row per segment, measure and family. ``escolhida`` marks the family with the least mean relative error over the three measures; one that
    lacks a measure cannot win, and of equals the first is taken. Segments with no more than ``n_test`` rows are left out."""
    marked = materialize(SE.mark_holdout(series, SEGMENT, "t", n_test))
    train, test = marked.filter("conjunto = 'treino'").drop("conjunto"), marked.filter("conjunto = 'teste'")
    test = test.join(train.select(*SEGMENT).distinct(), SEGMENT, "left_semi")
    frame = test.select(F.lit("teste").alias("cenario"), *SEGMENT, "trimestre", "t", "quarter", *INDICATORS, "pandemia")
    forecasts = family_forecasts(train, frame, families)

    order = F.row_number().over(Window.partitionBy(*SEGMENT, "medida").orderBy("t"))
    real = SE.to_long(test, SEGMENT, SE.SERIES_MEASURES, ["trimestre", "t"]).withColumn("passo", order).drop("t")
    rows = real.withColumn("familia", F.explode(F.array(*map(F.lit, families))))
    usable = F.when(~F.isnan("previsao") & (F.abs("previsao") < float("inf")), F.col("previsao"))
    pairs = materialize(rows.join(forecasts.withColumn("previsao", usable), [*SEGMENT, "trimestre", "medida", "familia"], "left")
                        .select(*SEGMENT, "medida", "familia", "passo", F.col("valor").alias("real"), F.col("previsao").alias("previsto")))
    keys = [*SEGMENT, "medida", "familia"]
    at = lambda c, k: F.max(F.when(F.col("passo") == k, F.col(c))).alias(f"{c}_{k}")
    wide = pairs.groupBy(*keys).agg(*[at(c, k) for c in ("real", "previsto") for k in range(1, n_test + 1)], F.bool_or(F.col("previsto").isNull()).alias("missing"))
    scores = SE.forecast_metrics(pairs, keys).select(*keys, "rmse", "mae", "mape")

    empty = lambda names: reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    known = train.groupBy(*SEGMENT).agg(F.count(F.lit(1)).alias("rows"), F.bool_or(empty(SE.SERIES_MEASURES)).alias("no_value"), F.bool_or(empty(INDICATORS)).alias("no_indicator"))
    least = per_family(families, FAMILIES)
    reason = (F.when(F.col("rows") < least, F.concat(F.lit("menos de "), least, F.lit(" trimestres")))
              .when(F.col("no_value"), F.lit("valor ausente em um trimestre"))
              .when(F.col("familia").isin(*WITH_INDICATORS) & F.col("no_indicator"), F.lit("indicador ausente em um trimestre"))
              .otherwise(F.lit("equações sem solução única")))
    found = wide.join(scores, keys, "left").join(known, SEGMENT).withColumn("motivo", F.when(F.col("missing"), reason))

    place = per_family(families, {name: k for k, name in enumerate(families)})
    means = found.groupBy(*SEGMENT, "familia").agg(F.avg("mape").alias("mean"), F.count("mape").alias("n")).filter(F.col("n") == len(SE.SERIES_MEASURES))
    best = means.groupBy(*SEGMENT).agg(F.min(F.struct("mean", place.alias("place"), "familia")).alias("best")).select(*SEGMENT, F.col("best.familia").alias("chosen"))
    return found.join(best, SEGMENT, "left").select(
        *keys, *[f"{c}_{k}" for c in ("real", "previsto") for k in range(1, n_test + 1)], "rmse", "mae", "mape",
        F.coalesce(F.col("familia") == F.col("chosen"), F.lit(False)).alias("escolhida"), "motivo")
