"""Segment time series: the quarterly forecasting table, differencing and its
inverse, scaling, holdout, future frames, naive forecasts and their scores.

A series is identified by key columns (the segment, and the measure name in
long form) and ordered by the calendar index ``t``. Windows are keyed by the
series, so every series is processed at once; a series is at most one row per
quarter, so no window group grows with the data.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.numbers import safe_div
from quadrante.functions.periods import label_of_index, quarter_index, quarter_of_label
from quadrante.operators.regression import fit_equations, product_sums, roll_forward
from quadrante.operators.summaries import SEGMENT, exact_sum
from quadrante.session import materialize

SERIES_MEASURES = ["receita", "despesa", "benefm"]
INDICATORS = ["ipca", "selic", "dolar", "pnad"]
PANDEMIC = ("2020Q1", "2020Q3")


def indicator_table(econ: DataFrame) -> DataFrame:
    """Indicators by quarter, rows without a quarter dropped, with the change of
    the exchange rate and unemployment from the previous calendar quarter."""
    e = econ.filter(F.col("trimestre").isNotNull()).groupBy("trimestre").agg(
        *[F.max(c).alias(c) for c in INDICATORS])
    e = e.withColumn("_qi", quarter_index("trimestre"))
    w = Window.orderBy("_qi")
    for c in ["dolar", "pnad"]:
        prev_ok = F.lag("_qi").over(w) == F.col("_qi") - 1
        e = e.withColumn(f"{c}_diff", F.when(prev_ok, F.col(c) - F.lag(c).over(w)))
    return e.drop("_qi")


def segment_quarterly_series(repaired: DataFrame, econ: DataFrame, first: str = "2018Q1",
                             last: str = "2021Q4") -> DataFrame:
    """Per segment and quarter: revenue, expense, average members (members / 3),
    calendar index, first and second differences, indicators and pandemic flag.
    Differences need the previous calendar quarter; otherwise they are null."""
    rows = repaired.filter(F.col("trimestre").between(first, last))
    s = rows.groupBy(*SEGMENT, "trimestre").agg(
        exact_sum("receita").cast("double").alias("receita"),
        exact_sum("despesa").cast("double").alias("despesa"),
        (F.sum("benef").cast("double") / 3.0).alias("benefm"))
    base = quarter_index(F.lit(first))
    s = s.withColumn("t", (quarter_index("trimestre") - base + 1).cast("int")) \
        .withColumn("quarter", quarter_of_label("trimestre").cast("int"))
    w = Window.partitionBy(*SEGMENT).orderBy("t")
    consecutive = F.lag("t").over(w) == F.col("t") - 1
    for m in SERIES_MEASURES:
        s = s.withColumn(f"d_{m}", F.when(consecutive, F.col(m) - F.lag(m).over(w)))
    for m in SERIES_MEASURES:
        s = s.withColumn(f"d2_{m}", F.when(consecutive, F.col(f"d_{m}") - F.lag(f"d_{m}").over(w)))
    ind = indicator_table(econ).select("trimestre", "ipca", "selic", "dolar_diff", "pnad_diff")
    s = s.join(ind, "trimestre", "left")
    return s.select(*SEGMENT, "trimestre", "t", "quarter", *SERIES_MEASURES,
                    *[f"d_{m}" for m in SERIES_MEASURES], *[f"d2_{m}" for m in SERIES_MEASURES],
                    "ipca", "selic", "dolar_diff", "pnad_diff",
                    F.col("trimestre").between(*PANDEMIC).alias("pandemia"))


def to_long(series: DataFrame, keys: list[str], measures: list[str], time: list[str]) -> DataFrame:
    """(keys, medida, time..., valor) rows from wide measure columns."""
    pairs = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast("double").alias("valor")) for m in measures])
    return series.select(*keys, *time, F.explode(pairs).alias("_p")).select(
        *keys, "_p.medida", *time, "_p.valor")


def difference(long: DataFrame, keys: list[str], order_col: str, max_order: int = 4) -> DataFrame:
    """Differences of order 1..max_order over rows: order k is the binomial sum
    of the current and k previous values, so one window pass gives all orders."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    out = long.withColumn("_pos", F.row_number().over(w))
    lags = {j: (F.col("valor") if j == 0 else F.lag("valor", j).over(w)) for j in range(max_order + 1)}
    for k in range(1, max_order + 1):
        expr = None
        for j in range(k + 1):
            term = lags[j] * float((-1) ** j * comb(k, j))
            expr = term if expr is None else expr + term
        out = out.withColumn(f"_d{k}", F.when(F.col("_pos") > k, expr))
    rest = [c for c in long.columns if c != "valor"]
    cols = [F.struct(F.lit(k).alias("ordem"), F.col(f"_d{k}").alias("v")) for k in range(1, max_order + 1)]
    return out.select(*rest, F.explode(F.array(*cols)).alias("_d")) \
        .select(*rest, F.col("_d.ordem").alias("ordem"), F.col("_d.v").alias("valor")) \
        .filter(F.col("valor").isNotNull())


def mark_holdout(series: DataFrame, keys: list[str], order_col: str, n_test: int = 2) -> DataFrame:
    """Add ``conjunto``: the last n_test rows of each series are 'teste'."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return series.withColumn("conjunto", F.when(F.row_number().over(w) <= n_test, F.lit("teste"))
                             .otherwise(F.lit("treino")))


def undifference(long: DataFrame, keys: list[str], order_col: str, n_test: int = 2) -> DataFrame:
    """Rebuild test levels from first or second differences, anchored at the
    last training row; here the true differences of the test rows stand in for
    predicted ones, so the result must equal the true test levels."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    x = long.withColumn("d1", F.col("valor") - F.lag("valor").over(w))
    x = x.withColumn("d2", F.col("d1") - F.lag("d1").over(w))
    x = mark_holdout(x, keys, order_col, n_test)
    train = x.filter(F.col("conjunto") == "treino")
    wl = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    anchors = train.withColumn("_r", F.row_number().over(wl)).filter("_r = 1").select(
        *keys, F.col("valor").alias("_last"), F.col("d1").alias("_last_d1"))
    test = x.filter(F.col("conjunto") == "teste").join(anchors, keys)
    run = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    lvl1 = F.col("_last") + F.sum("d1").over(run)
    test = test.withColumn("_fd", F.col("_last_d1") + F.sum("d2").over(run))
    lvl2 = F.col("_last") + F.sum("_fd").over(run)
    other = [c for c in long.columns if c not in ("valor",)]
    one = test.select(*other, F.lit(1).alias("ordem"), lvl1.alias("nivel"))
    two = test.select(*other, F.lit(2).alias("ordem"), lvl2.alias("nivel"))
    return one.unionByName(two)


def minmax_scale(long: DataFrame, keys: list[str], order_col: str, n_test: int = 2) -> DataFrame:
    """Scale with the minimum and maximum of the training rows; a constant
    training range scales by 1. The inverse is lo + escalado * range."""
    x = mark_holdout(long, keys, order_col, n_test)
    train = F.when(F.col("conjunto") == "treino", F.col("valor"))
    w = Window.partitionBy(*keys)
    x = x.withColumn("lo", F.min(train).over(w)).withColumn("hi", F.max(train).over(w))
    rng = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    return x.withColumn("escalado", (F.col("valor") - F.col("lo")) / rng).drop("conjunto")


def future_quarters(econ: DataFrame, scenarios: DataFrame, first: str = "2022Q1", last: str = "2024Q4",
                    t_first: int = 17) -> DataFrame:
    """Future indicator features per scenario: observed levels where known, else
    the scenario path, else the last known level held; differences of dolar
    and pnad from the previous quarter's level."""
    ind = indicator_table(econ).select("trimestre", *INDICATORS)
    sc = scenarios.select("cenario", "trimestre", *[F.col(c).alias(f"s_{c}") for c in INDICATORS])
    names = scenarios.select("cenario").distinct()
    start = quarter_index(F.lit(first)) - 1
    end = quarter_index(F.lit(last))
    frame = names.select("cenario", F.explode(F.sequence(start, end)).alias("_qi")) \
        .withColumn("trimestre", label_of_index("_qi"))
    frame = frame.join(ind, "trimestre", "left").join(sc, ["cenario", "trimestre"], "left")
    w = Window.partitionBy("cenario").orderBy("_qi").rowsBetween(Window.unboundedPreceding, 0)
    for c in INDICATORS:
        frame = frame.withColumn(c, F.last(F.coalesce(F.col(c), F.col(f"s_{c}")), ignorenulls=True).over(w))
    wl = Window.partitionBy("cenario").orderBy("_qi")
    for c in ["dolar", "pnad"]:
        frame = frame.withColumn(f"{c}_diff", F.col(c) - F.lag(c).over(wl))
    t0 = quarter_index(F.lit(first))
    return frame.filter(F.col("_qi") >= t0).select(
        "cenario", "trimestre", (F.col("_qi") - t0 + t_first).cast("int").alias("t"),
        quarter_of_label("trimestre").cast("int").alias("quarter"), "ipca", "selic", "dolar_diff", "pnad_diff",
        F.lit(False).alias("pandemia"))


def future_frame(series: DataFrame, future: DataFrame) -> DataFrame:
    """Every segment with every scenario quarter. Each segment gets the
    calendar indexes of the horizon, then an equi-join on the index brings in
    every scenario's row for it."""
    span = future.agg(F.min("t").alias("a"), F.max("t").alias("b")).first()
    if span is None or span["a"] is None:
        return future.select("cenario", *[F.lit(None).cast("string").alias(c) for c in SEGMENT], "trimestre", "t",
                             "quarter", "ipca", "selic", "dolar_diff", "pnad_diff", "pandemia").limit(0)
    segs = series.select(*SEGMENT).distinct() \
        .select(*SEGMENT, F.explode(F.sequence(F.lit(int(span["a"])), F.lit(int(span["b"])))).alias("t"))
    j = segs.join(future, "t", "inner")
    return j.select("cenario", *SEGMENT, "trimestre", "t", "quarter", "ipca", "selic", "dolar_diff",
                    "pnad_diff", "pandemia")


def whole_horizon(series: DataFrame, future: DataFrame) -> DataFrame:
    """``future`` and the quarters that it lacks between a segment's last row in ``series`` and its last forecast quarter.

    Their calendar and indicators come from other segments' rows; a quarter that no segment has stays out."""
    features = ["trimestre", "quarter", "ipca", "selic", "dolar_diff", "pnad_diff", "pandemia"]
    asked = future.select("cenario", *SEGMENT, "t", *features)
    last = series.groupBy(*SEGMENT).agg(F.max("t").alias("last"))
    spans = asked.groupBy("cenario", *SEGMENT).agg(F.max("t").alias("end")).join(last, SEGMENT).filter("last < end")
    lacking = spans.select("cenario", *SEGMENT, F.explode(F.sequence(F.col("last") + 1, F.col("end"))).alias("t")) \
        .join(asked, ["cenario", *SEGMENT, "t"], "left_anti")
    known = lambda rows, keys, name: rows.groupBy(*keys).agg(F.struct(*[F.max(c).alias(c) for c in features]).alias(name))
    found = lacking.join(known(series, ["t"], "past"), "t", "left").join(known(asked, ["cenario", "t"], "ahead"), ["cenario", "t"], "left") \
        .withColumn("at", F.coalesce("past", "ahead")).filter("at IS NOT NULL")
    return asked.unionByName(found.select("cenario", *SEGMENT, "t", "at.*"))


def over_whole_horizon(series: DataFrame, future: DataFrame, forecast: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The quarters of ``future`` out of a step-by-step ``forecast`` that starts right after each segment's last quarter."""
    found = forecast(materialize(whole_horizon(series, future)))
    return found.join(future.select("cenario", *SEGMENT, "trimestre"), ["cenario", *SEGMENT, "trimestre"], "left_semi").select(*found.columns)


def naive_forecast(long: DataFrame, keys: list[str]) -> DataFrame:
    """Previous value as forecast, in sample and for the next quarter."""
    w = Window.partitionBy(*keys).orderBy("t")
    ins = long.withColumn("previsto", F.lag("valor").over(w)).withColumn("_pos", F.row_number().over(w))
    ins = ins.filter(F.col("_pos") > 1).select(*keys, "trimestre", F.col("valor").alias("real"), "previsto")
    wl = Window.partitionBy(*keys).orderBy(F.col("t").desc())
    last = long.withColumn("_r", F.row_number().over(wl)).filter("_r = 1")
    nxt = last.select(*keys, label_of_index(quarter_index("trimestre") + 1).alias("trimestre"),
                      F.lit(None).cast("double").alias("real"), F.col("valor").alias("previsto"))
    return ins.unionByName(nxt)


def replace_with_neighbours(series: DataFrame, keys: list[str], measure: str, trimestre: str) -> DataFrame:
    """``series`` with the measure's value in one quarter replaced by the mean of the quarters before and after it.

    Without both neighbours the value stays."""
    w = Window.partitionBy(*keys).orderBy("t")
    beside = (F.lag("t").over(w) == F.col("t") - 1) & (F.lead("t").over(w) == F.col("t") + 1)
    mean = (F.lag(measure).over(w) + F.lead(measure).over(w)) / 2
    return series.withColumn(measure, F.when((F.col("trimestre") == trimestre) & beside, F.coalesce(mean, measure)).otherwise(F.col(measure)))


def differenced_equations(series: DataFrame, keys: list[str], measures: list[str], orders: tuple[int, ...] = (1, 2), lags: int = 2) -> DataFrame:
    """One row per series and order of differencing: the equations of a vector autoregression on the differences.

    ``recent`` holds the last ``lags`` rows of differences, newest first, ``ends`` for each measure its last level and lower differences, and
    ``last`` the last quarter. Series with a null measure or a gap are left out; ``equations`` is null where they are not unique."""
    w = Window.partitionBy(*keys).orderBy("t")
    whole = Window.partitionBy(*keys)
    gap = (F.max("t").over(whole) - F.min("t").over(whole) + 1 != F.count(F.lit(1)).over(whole))
    broken = F.bool_or(F.greatest(*[F.col(m).isNull() for m in measures])).over(whole) | gap
    x = series.select(*keys, "t", "trimestre", *[F.col(m).cast("double").alias(f"{m}_0") for m in measures], broken.alias("broken")).where("not broken")
    for k in range(1, max(orders) + 1):
        x = x.withColumns({f"{m}_{k}": F.col(f"{m}_{k - 1}") - F.lag(f"{m}_{k - 1}").over(w) for m in measures})
    row = F.explode(F.array(*[F.struct(
        F.lit(k).alias("ordem"), F.array(*[F.col(f"{m}_{k}") for m in measures]).alias("now"),
        F.array(*[F.array(*[F.col(f"{m}_{j}") for j in range(k)]) for m in measures]).alias("ends")) for k in orders])).alias("row")
    x = x.select(*keys, "t", "trimestre", row).select(*keys, "t", "trimestre", "row.*").where(~F.exists("now", lambda v: v.isNull()))
    by_order = Window.partitionBy(*keys, "ordem").orderBy("t")
    before = F.flatten(F.array(*[F.lag("now", j).over(by_order) for j in range(1, lags + 1)]))
    x = x.withColumns({"before": before, "recent": F.flatten(F.array(*[F.lag("now", j).over(by_order) if j else F.col("now") for j in range(lags)]))})
    n_in, n_out = lags * len(measures), len(measures)
    sums = product_sums([F.get("before", F.lit(i)) for i in range(n_in)], [F.get("now", F.lit(i)) for i in range(n_out)])
    fitted = x.where("before is not null").groupBy(*keys, "ordem").agg(sums.alias("sums"), *[F.max_by(c, "t").alias(c) for c in ("recent", "ends")], F.max("trimestre").alias("last"))
    return fit_equations(fitted, n_in, n_out)


def forecast_levels(fitted: DataFrame, keys: list[str], measures: list[str], steps: int = 12) -> DataFrame:
    """Levels forecast from :func:`differenced_equations`: ``keys, ordem, medida, trimestre, previsao``.

    Forecast differences are summed as often as they were taken, each time from the last observed value."""
    found = fitted.where("equations is not null").withColumn("found", roll_forward(F.col("equations"), F.col("recent"), steps))
    long = found.select(*keys, "ordem", "last", "ends", F.posexplode("found").alias("h", "values"))
    long = long.select(*keys, "ordem", "last", "h", "ends", F.posexplode("values").alias("m", "d"))
    so_far = Window.partitionBy(*keys, "ordem", "m").orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    end = F.get("ends", F.col("m"))
    once = long.withColumn("d", F.when(F.col("ordem") == 2, F.get(end, F.lit(1)) + F.sum("d").over(so_far)).otherwise(F.col("d")))
    level = F.get(end, F.lit(0)) + F.sum("d").over(so_far)
    return once.select(*keys, "ordem", F.element_at(F.array(*map(F.lit, measures)), F.col("m") + 1).alias("medida"),
                       label_of_index(quarter_index("last") + F.col("h") + 1).alias("trimestre"), level.alias("previsao"))


def forecast_metrics(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """SSE, MSE, RMSE, MAE, MAPE (fraction, zero actuals skipped and counted),
    R^2 and sMAPE per series over non-null pairs."""
    p = pairs.filter(F.col("real").isNotNull() & F.col("previsto").isNotNull())
    e = F.col("real") - F.col("previsto")
    w = Window.partitionBy(*keys)
    p = p.withColumn("_mean", F.avg("real").over(w))
    g = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("real") == 0).alias("n_zero"),
        F.sum(e * e).alias("sse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("real") != 0, F.abs(e) / F.abs(F.col("real")))).alias("mape"),
        F.sum((F.col("real") - F.col("_mean")) * (F.col("real") - F.col("_mean"))).alias("_sst"),
        F.avg(F.when((F.col("real") != 0) | (F.col("previsto") != 0),
                     F.abs(e) / ((F.abs(F.col("real")) + F.abs(F.col("previsto"))) / 2.0))).alias("smape"))
    return g.select(*keys, "n", "n_zero", "sse", (F.col("sse") / F.col("n")).alias("mse"),
                    F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "mae", "mape",
                    F.when(F.col("_sst") != 0, 1 - F.col("sse") / F.col("_sst")).alias("r2"), "smape")


def forecast_bias(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Mean error, mean percentage error, correlation, min/max accuracy and 1 - MAPE."""
    p = pairs.filter(F.col("real").isNotNull() & F.col("previsto").isNotNull())
    err = F.col("previsto") - F.col("real")
    mx = F.greatest("previsto", "real")
    g = p.groupBy(*keys).agg(
        F.avg(err).alias("me"),
        F.avg(F.when(F.col("real") != 0, err / F.col("real"))).alias("mpe"),
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("previsto").alias("_sp"), F.stddev_samp("real").alias("_sr"),
        F.covar_samp("previsto", "real").alias("_c"),
        F.avg(F.when(mx != 0, F.least("previsto", "real") / mx)).alias("_mm"),
        F.avg(F.when(F.col("real") != 0, F.abs(err) / F.abs(F.col("real")))).alias("_mape"))
    corr = F.when((F.col("_n") >= 2) & (F.col("_sp") != 0) & (F.col("_sr") != 0),
                  F.col("_c") / (F.col("_sp") * F.col("_sr")))
    return g.select(*keys, "me", "mpe", corr.alias("corr"), (1 - F.col("_mm")).alias("minmax"),
                    (1 - F.col("_mape")).alias("acuracia"))


def durbin_watson(pairs: DataFrame, keys: list[str]) -> DataFrame:
    p = pairs.filter(F.col("real").isNotNull() & F.col("previsto").isNotNull()) \
        .withColumn("_e", F.col("real") - F.col("previsto")).withColumn("_qi", quarter_index("trimestre"))
    w = Window.partitionBy(*keys).orderBy("_qi")
    de = F.col("_e") - F.lag("_e").over(w)
    g = p.withColumn("_de2", de * de).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("_de2").alias("_num"), F.sum(F.col("_e") * F.col("_e")).alias("_den"))
    return g.select(*keys, "n", F.when((F.col("n") >= 2) & (F.col("_den") != 0),
                                       F.col("_num") / F.col("_den")).alias("dw"))


def correlation_matrix(series: DataFrame, keys: list[str], variables: list[str]) -> DataFrame:
    """Pearson r for every unordered pair of variables and for each variable
    against its previous row, with n and the t statistic."""
    w = Window.partitionBy(*keys).orderBy("t")
    x = series
    for v in variables:
        x = x.withColumn(f"{v}_lag1", F.lag(v).over(w))
    names = sorted(variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]] + [(v, f"{v}_lag1") for v in variables]
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                             F.col(b).cast("double").alias("y")) for a, b in pairs])
    long = x.select(*keys, F.explode(arr).alias("_p")).select(*keys, "_p.a", "_p.b", "_p.x", "_p.y") \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = long.groupBy(*keys, "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_c"),
        F.stddev_samp("x").alias("_sx"), F.stddev_samp("y").alias("_sy"))
    r = F.when((F.col("n") >= 3) & (F.col("_sx") != 0) & (F.col("_sy") != 0),
               F.col("_c") / (F.col("_sx") * F.col("_sy")))
    g = g.withColumn("r", r)
    t = F.when(F.col("r").isNotNull() & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    return g.select(*keys, "a", "b", "n", "r", t.alias("t"))


def business_ratios(receita: Column, despesa: Column, benefm: Column) -> tuple[Column, Column]:
    """(ticket, loss ratio): monthly revenue per average member and
    100 x expense / revenue, null when a divisor is zero or null."""
    ticket = safe_div(safe_div(receita, F.lit(3.0)), benefm)
    ratio = safe_div(F.lit(100.0) * despesa, receita)
    return ticket, ratio

