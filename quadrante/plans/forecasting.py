"""Segment series for forecasting, their transforms, baseline forecasts,
scores and the vector-autoregression forecast report.

Query functions take (spark, folder of input tables). The ``*_SQL`` constants
state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.operators import comparison as CP
from quadrante.operators import diagnostics as DG
from quadrante.operators import kernels as KR
from quadrante.operators import learners as LR
from quadrante.operators import multivariate as MV
from quadrante.operators import outlook as OL
from quadrante.operators import series as SE
from quadrante.operators import var as V
from quadrante.operators.summaries import SEGMENT
from quadrante.plans import segments as SQ
from quadrante.plans.sqlcompose import compose
from quadrante.session import in_parallel, materialize, new_folder, written
from quadrante.sources.tables import read_table

MEASURE_KEYS = SEGMENT + ["medida"]


def segment_quarterly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The forecasting table, computed once per job (it feeds many models)."""
    return materialize(SE.segment_quarterly_series(SQ.repair_all_segments(spark, folder),
                                                   read_table(spark, folder, "econ_indicators")))


def _long(spark: SparkSession, folder: str) -> DataFrame:
    return SE.to_long(segment_quarterly_series(spark, folder), SEGMENT, SE.SERIES_MEASURES, ["trimestre", "t"])


def difference_series(spark: SparkSession, folder: str) -> DataFrame:
    d = SE.difference(_long(spark, folder), MEASURE_KEYS, "t", max_order=4)
    return d.select(*MEASURE_KEYS, "ordem", "trimestre", "valor")


def undifference_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    u = SE.undifference(_long(spark, folder), MEASURE_KEYS, "t", n_test=2)
    return u.select(*MEASURE_KEYS, "ordem", "trimestre", "nivel")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    m = SE.minmax_scale(_long(spark, folder), MEASURE_KEYS, "t", n_test=2)
    return m.select(*MEASURE_KEYS, "trimestre", "valor", "lo", "hi", "escalado")


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    h = SE.mark_holdout(segment_quarterly_series(spark, folder), SEGMENT, "t", n_test=2)
    return h.select(*SEGMENT, "trimestre", "conjunto")


def future_frame(spark: SparkSession, folder: str) -> DataFrame:
    fut = SE.future_quarters(read_table(spark, folder, "econ_indicators"),
                             read_table(spark, folder, "scenario_paths"))
    return SE.future_frame(segment_quarterly_series(spark, folder), fut)


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    n = SE.naive_forecast(_long(spark, folder), MEASURE_KEYS)
    return n.select(*MEASURE_KEYS, "trimestre", "real", "previsto")


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return SE.forecast_metrics(naive_forecast(spark, folder), MEASURE_KEYS)


def forecast_bias(spark: SparkSession, folder: str) -> DataFrame:
    return SE.forecast_bias(naive_forecast(spark, folder), MEASURE_KEYS)


def durbin_watson(spark: SparkSession, folder: str) -> DataFrame:
    return SE.durbin_watson(naive_forecast(spark, folder), MEASURE_KEYS)


CORRELATION_VARIABLES = ["receita", "despesa", "benefm", "ipca", "selic"]


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return SE.correlation_matrix(segment_quarterly_series(spark, folder), SEGMENT, CORRELATION_VARIABLES)


def var_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return V.var_forecast(segment_quarterly_series(spark, folder), SEGMENT, SE.SERIES_MEASURES, p=2, horizon=12)


def differenced_var_forecast(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Levels of 12 quarters from vector autoregressions on first and second differences.

    The expense of 2018Q4, a one-off spike, is first replaced by the mean of its neighbours. The coefficients are written to
    ``out``/coefficients, or to a folder of the run's own: one row per segment, order, equation and term."""
    series = segment_quarterly_series(spark, folder)
    full = series.join(series.groupBy(*SEGMENT).count().where("count = 16").drop("count"), SEGMENT, "left_semi")
    smooth = SE.replace_with_neighbours(full, SEGMENT, "despesa", "2018Q4")
    fitted = materialize(SE.differenced_equations(smooth, SEGMENT, SE.SERIES_MEASURES))
    terms = ["constante", *[f"{m}_{k}" for k in (1, 2) for m in SE.SERIES_MEASURES]]
    name = lambda names, place: F.element_at(F.array(*map(F.lit, names)), F.col(place) + 1)
    table = fitted.select(*SEGMENT, "ordem", F.posexplode("equations").alias("m", "equation")).select(*SEGMENT, "ordem", "m", F.posexplode("equation").alias("k", "coeficiente"))
    written(table.select(*SEGMENT, "ordem", name(SE.SERIES_MEASURES, "m").alias("equacao"), name(terms, "k").alias("termo"), "coeficiente"),
            f"{out or new_folder(spark, 'differenced-var')}/coefficients")
    return SE.forecast_levels(fitted, SEGMENT, SE.SERIES_MEASURES)


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actual quarters and VAR forecasts side by side with ticket and loss ratio."""
    actual = segment_quarterly_series(spark, folder).select(
        *SEGMENT, "trimestre", F.lit(False).alias("previsao"), *SE.SERIES_MEASURES)
    fc = var_forecast(spark, folder).groupBy(*SEGMENT, "trimestre").pivot("medida", SE.SERIES_MEASURES) \
        .agg(F.first("previsao")).select(*SEGMENT, "trimestre", F.lit(True).alias("previsao"), *SE.SERIES_MEASURES)
    rows = actual.unionByName(fc)
    ticket, ratio = SE.business_ratios(F.col("receita"), F.col("despesa"), F.col("benefm"))
    return rows.select(*SEGMENT, "trimestre", "previsao", *SE.SERIES_MEASURES,
                       ticket.alias("ticket"), ratio.alias("ind_sinistralidade"))


# ------------------------------------------------------------- reference SQL

_SEG = "contratacao, modalidade, port_ops"
_QI = "(substr({c}, 1, 4)::int * 4 + substr({c}, 6, 1)::int - 1)"
_LABEL = "((({i}) // 4)::varchar || 'Q' || (({i}) % 4 + 1)::varchar)"

INDICATORS_STEP = f"""
SELECT trimestre, ipca, selic,
  CASE WHEN lag(qi) OVER w = qi - 1 THEN dolar - lag(dolar) OVER w END AS dolar_diff,
  CASE WHEN lag(qi) OVER w = qi - 1 THEN pnad - lag(pnad) OVER w END AS pnad_diff,
  dolar, pnad, qi
FROM (SELECT trimestre, max(ipca) AS ipca, max(selic) AS selic, max(dolar) AS dolar, max(pnad) AS pnad,
        {_QI.format(c='trimestre')} AS qi
      FROM econ_indicators WHERE trimestre IS NOT NULL GROUP BY trimestre) e
WINDOW w AS (ORDER BY qi)
"""

SERIES_BASE_STEP = f"""
SELECT {_SEG}, trimestre,
  ({_QI.format(c='trimestre')} - {_QI.format(c="'2018Q1'")} + 1)::int AS t,
  substr(trimestre, 6, 1)::int AS quarter,
  sum(CAST(receita AS DECIMAL(38,6)))::double AS receita,
  sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa,
  sum(benef)::double / 3.0 AS benefm
FROM repaired WHERE trimestre BETWEEN '2018Q1' AND '2021Q4'
GROUP BY {_SEG}, trimestre
"""

SERIES_D1_STEP = f"""
SELECT *,
  CASE WHEN lag(t) OVER w = t - 1 THEN receita - lag(receita) OVER w END AS d_receita,
  CASE WHEN lag(t) OVER w = t - 1 THEN despesa - lag(despesa) OVER w END AS d_despesa,
  CASE WHEN lag(t) OVER w = t - 1 THEN benefm - lag(benefm) OVER w END AS d_benefm,
  lag(t) OVER w = t - 1 AS consecutive
FROM series_base WINDOW w AS (PARTITION BY {_SEG} ORDER BY t)
"""

SERIES_STEP = f"""
SELECT s.contratacao, s.modalidade, s.port_ops, s.trimestre, s.t, s.quarter, s.receita, s.despesa, s.benefm,
  s.d_receita, s.d_despesa, s.d_benefm,
  CASE WHEN s.consecutive THEN s.d_receita - lag(s.d_receita) OVER w END AS d2_receita,
  CASE WHEN s.consecutive THEN s.d_despesa - lag(s.d_despesa) OVER w END AS d2_despesa,
  CASE WHEN s.consecutive THEN s.d_benefm - lag(s.d_benefm) OVER w END AS d2_benefm,
  i.ipca, i.selic, i.dolar_diff, i.pnad_diff,
  s.trimestre BETWEEN '2020Q1' AND '2020Q3' AS pandemia
FROM series_d1 s LEFT JOIN indicators i USING (trimestre)
WINDOW w AS (PARTITION BY s.contratacao, s.modalidade, s.port_ops ORDER BY s.t)
"""

SERIES_STEPS = SQ.REPAIR_STEPS + [("indicators", INDICATORS_STEP), ("series_base", SERIES_BASE_STEP),
                                  ("series_d1", SERIES_D1_STEP), ("series", SERIES_STEP)]

LONG_STEP = f"""
SELECT {_SEG}, 'receita' AS medida, trimestre, t, receita AS valor FROM series
UNION ALL SELECT {_SEG}, 'despesa' AS medida, trimestre, t, despesa AS valor FROM series
UNION ALL SELECT {_SEG}, 'benefm' AS medida, trimestre, t, benefm AS valor FROM series
"""
LONG_STEPS = SERIES_STEPS + [("series_long", LONG_STEP)]
_W = f"PARTITION BY {_SEG}, medida ORDER BY t"

SEGMENT_QUARTERLY_SERIES_SQL = compose(SERIES_STEPS, "SELECT * FROM series")


def _diff_sql(k: int) -> str:
    from math import comb
    terms = []
    for j in range(k + 1):
        v = "valor" if j == 0 else f"lag(valor, {j}) OVER w"
        terms.append(f"{v} * {float((-1) ** j * comb(k, j))}")
    return " + ".join(terms)


DIFFERENCE_SERIES_SQL = compose(LONG_STEPS, f"""
SELECT {_SEG}, medida, ordem, trimestre, valor FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT {_SEG}, medida, {k} AS ordem, trimestre, CASE WHEN row_number() OVER w > {k} THEN {_diff_sql(k)} END AS valor "
    f"FROM series_long WINDOW w AS ({_W})" for k in range(1, 5)) + """
) d WHERE valor IS NOT NULL
""")

UNDIFF_STEP = f"""
SELECT *, row_number() OVER (PARTITION BY {_SEG}, medida ORDER BY t DESC) <= 2 AS teste FROM (
  SELECT *, valor - lag(valor) OVER w AS d1 FROM series_long WINDOW w AS ({_W})) a
"""

UNDIFFERENCE_FORECASTS_SQL = compose(LONG_STEPS + [("ud", f"""
SELECT *, d1 - lag(d1) OVER (PARTITION BY {_SEG}, medida ORDER BY t) AS d2 FROM ({UNDIFF_STEP}) b
""")], f"""
SELECT {_SEG}, medida, ordem, trimestre, nivel FROM (
  SELECT x.contratacao, x.modalidade, x.port_ops, x.medida, 1 AS ordem, x.trimestre,
    a.last_v + sum(x.d1) OVER r AS nivel
  FROM ud x JOIN (SELECT {_SEG}, medida, arg_max(valor, t) AS last_v, arg_max(d1, t) AS last_d1
                  FROM ud WHERE NOT teste GROUP BY {_SEG}, medida) a USING ({_SEG}, medida)
  WHERE x.teste
  WINDOW r AS (PARTITION BY x.contratacao, x.modalidade, x.port_ops, x.medida ORDER BY x.t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  UNION ALL
  SELECT contratacao, modalidade, port_ops, medida, 2 AS ordem, trimestre,
    last_v + sum(fd) OVER r AS nivel
  FROM (
    SELECT x.*, a.last_v, a.last_d1 + sum(x.d2) OVER r0 AS fd
    FROM ud x JOIN (SELECT {_SEG}, medida, arg_max(valor, t) AS last_v, arg_max(d1, t) AS last_d1
                    FROM ud WHERE NOT teste GROUP BY {_SEG}, medida) a USING ({_SEG}, medida)
    WHERE x.teste
    WINDOW r0 AS (PARTITION BY x.contratacao, x.modalidade, x.port_ops, x.medida ORDER BY x.t
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) y
  WINDOW r AS (PARTITION BY contratacao, modalidade, port_ops, medida ORDER BY t
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) z
""")

MINMAX_SCALE_SQL = compose(LONG_STEPS, f"""
SELECT {_SEG}, medida, trimestre, valor, lo, hi,
  (valor - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS escalado
FROM (
  SELECT *, min(CASE WHEN NOT teste THEN valor END) OVER p AS lo, max(CASE WHEN NOT teste THEN valor END) OVER p AS hi
  FROM (SELECT *, row_number() OVER (PARTITION BY {_SEG}, medida ORDER BY t DESC) <= 2 AS teste FROM series_long) a
  WINDOW p AS (PARTITION BY {_SEG}, medida)
) b
""")

HOLDOUT_SPLIT_SQL = compose(SERIES_STEPS, f"""
SELECT {_SEG}, trimestre,
  CASE WHEN row_number() OVER (PARTITION BY {_SEG} ORDER BY t DESC) <= 2 THEN 'teste' ELSE 'treino' END AS conjunto
FROM series
""")

FUTURE_STEP = f"""
SELECT cenario, trimestre, qi, ipca, selic, dolar, pnad,
  dolar - lag(dolar) OVER (PARTITION BY cenario ORDER BY qi) AS dolar_diff,
  pnad - lag(pnad) OVER (PARTITION BY cenario ORDER BY qi) AS pnad_diff
FROM (
  SELECT c.cenario, q.qi, {_LABEL.format(i='q.qi')} AS trimestre,
    last_value(coalesce(i.ipca, s.ipca) IGNORE NULLS) OVER w AS ipca,
    last_value(coalesce(i.selic, s.selic) IGNORE NULLS) OVER w AS selic,
    last_value(coalesce(i.dolar, s.dolar) IGNORE NULLS) OVER w AS dolar,
    last_value(coalesce(i.pnad, s.pnad) IGNORE NULLS) OVER w AS pnad
  FROM (SELECT DISTINCT cenario FROM scenario_paths) c
  CROSS JOIN (SELECT r AS qi FROM range({2021 * 4 + 3}, {2024 * 4 + 4}) t(r)) q
  LEFT JOIN indicators i ON i.qi = q.qi
  LEFT JOIN scenario_paths s ON s.cenario = c.cenario AND s.trimestre = {_LABEL.format(i='q.qi')}
  WINDOW w AS (PARTITION BY c.cenario ORDER BY q.qi ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) f
"""

FUTURE_FRAME_SQL = compose(SERIES_STEPS + [("future", FUTURE_STEP)], f"""
SELECT f.cenario, s.contratacao, s.modalidade, s.port_ops, f.trimestre,
  (f.qi - {2022 * 4} + 17)::int AS t, (f.qi % 4 + 1)::int AS quarter,
  f.ipca, f.selic, f.dolar_diff, f.pnad_diff, false AS pandemia
FROM (SELECT DISTINCT {_SEG} FROM series) s CROSS JOIN future f
WHERE f.qi >= {2022 * 4}
""")

NAIVE_STEP = f"""
SELECT {_SEG}, medida, trimestre, valor AS real, lag(valor) OVER w AS previsto, row_number() OVER w AS pos
FROM series_long WINDOW w AS ({_W})
"""

NAIVE_FORECAST_STEP = f"""
SELECT {_SEG}, medida, trimestre, real, previsto FROM naive_in WHERE pos > 1
UNION ALL
SELECT {_SEG}, medida, {_LABEL.format(i=_QI.format(c='trimestre') + ' + 1')} AS trimestre,
  NULL::double AS real, valor AS previsto
FROM (SELECT *, row_number() OVER (PARTITION BY {_SEG}, medida ORDER BY t DESC) AS r FROM series_long) l
WHERE r = 1
"""

NAIVE_STEPS = LONG_STEPS + [("naive_in", NAIVE_STEP), ("naive", NAIVE_FORECAST_STEP)]
NAIVE_FORECAST_SQL = compose(NAIVE_STEPS, "SELECT * FROM naive")

PAIRS_STEP = "SELECT * FROM naive WHERE real IS NOT NULL AND previsto IS NOT NULL"

FORECAST_METRICS_SQL = compose(NAIVE_STEPS + [("pairs", PAIRS_STEP)], f"""
SELECT {_SEG}, medida, n, n_zero, sse, sse / n AS mse, sqrt(sse / n) AS rmse, mae, mape,
  CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, smape
FROM (
  SELECT {_SEG}, medida, count(*) AS n, count(*) FILTER (WHERE real = 0) AS n_zero,
    sum((real - previsto) * (real - previsto)) AS sse, avg(abs(real - previsto)) AS mae,
    avg(CASE WHEN real <> 0 THEN abs(real - previsto) / abs(real) END) AS mape,
    sum((real - m) * (real - m)) AS sst,
    avg(CASE WHEN real <> 0 OR previsto <> 0 THEN abs(real - previsto) / ((abs(real) + abs(previsto)) / 2.0) END) AS smape
  FROM (SELECT *, avg(real) OVER (PARTITION BY {_SEG}, medida) AS m FROM pairs) p
  GROUP BY {_SEG}, medida
) g
""")

FORECAST_BIAS_SQL = compose(NAIVE_STEPS + [("pairs", PAIRS_STEP)], f"""
SELECT {_SEG}, medida, me, mpe,
  CASE WHEN n >= 2 AND sp <> 0 AND sr <> 0 THEN c / (sp * sr) END AS corr,
  1 - mm AS minmax, 1 - mape AS acuracia
FROM (
  SELECT {_SEG}, medida, avg(previsto - real) AS me,
    avg(CASE WHEN real <> 0 THEN (previsto - real) / real END) AS mpe, count(*) AS n,
    stddev_samp(previsto) AS sp, stddev_samp(real) AS sr, covar_samp(previsto, real) AS c,
    avg(CASE WHEN greatest(previsto, real) <> 0 THEN least(previsto, real) / greatest(previsto, real) END) AS mm,
    avg(CASE WHEN real <> 0 THEN abs(previsto - real) / abs(real) END) AS mape
  FROM pairs GROUP BY {_SEG}, medida
) g
""")

DURBIN_WATSON_SQL = compose(NAIVE_STEPS + [("pairs", PAIRS_STEP)], f"""
SELECT {_SEG}, medida, n, CASE WHEN n >= 2 AND den <> 0 THEN num / den END AS dw
FROM (
  SELECT {_SEG}, medida, count(*) AS n, sum(de * de) AS num, sum(e * e) AS den
  FROM (SELECT *, real - previsto AS e,
          (real - previsto) - lag(real - previsto) OVER (PARTITION BY {_SEG}, medida ORDER BY {_QI.format(c='trimestre')}) AS de
        FROM pairs) p
  GROUP BY {_SEG}, medida
) g
""")


def _corr_sql() -> str:
    names = sorted(CORRELATION_VARIABLES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]] + [(v, f"{v}_lag1") for v in CORRELATION_VARIABLES]
    lags = ", ".join(f"lag({v}) OVER (PARTITION BY {_SEG} ORDER BY t) AS {v}_lag1" for v in CORRELATION_VARIABLES)
    union = "\nUNION ALL\n".join(
        f"SELECT {_SEG}, '{a}' AS a, '{b}' AS b, {a}::double AS x, {b}::double AS y FROM corr_in" for a, b in pairs)
    return compose(SERIES_STEPS + [("corr_in", f"SELECT *, {lags} FROM series"),
                                   ("corr_long", f"SELECT * FROM ({union}) u WHERE x IS NOT NULL AND y IS NOT NULL")], f"""
SELECT {_SEG}, a, b, n, r, CASE WHEN r IS NOT NULL AND abs(r) < 1 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t
FROM (
  SELECT {_SEG}, a, b, count(*) AS n,
    CASE WHEN count(*) >= 3 AND stddev_samp(x) <> 0 AND stddev_samp(y) <> 0
         THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
  FROM corr_long GROUP BY {_SEG}, a, b
) g
""")


CORRELATION_MATRIX_SQL = _corr_sql()


# ---------------------------------------------------------------- diagnostics

def adf_stationarity(spark: SparkSession, folder: str) -> DataFrame:
    return DG.adf_stationarity(segment_quarterly_series(spark, folder))


def integration_order(spark: SparkSession, folder: str) -> DataFrame:
    return DG.integration_order(segment_quarterly_series(spark, folder))


def granger_causality_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return DG.granger_matrix(segment_quarterly_series(spark, folder), max_lag=12)


def johansen_rank(spark: SparkSession, folder: str) -> DataFrame:
    return DG.johansen_rank(segment_quarterly_series(spark, folder))


def var_lag_order(spark: SparkSession, folder: str) -> DataFrame:
    return DG.var_lag_order(segment_quarterly_series(spark, folder))


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return DG.residual_diagnostics(segment_quarterly_series(spark, folder))


def impulse_response(spark: SparkSession, folder: str) -> DataFrame:
    return DG.impulse_response(segment_quarterly_series(spark, folder))


def auto_arma_order(spark: SparkSession, folder: str) -> DataFrame:
    return DG.auto_arma_order(segment_quarterly_series(spark, folder))


# ------------------------------------------------------- multivariate models

def _future(spark: SparkSession, folder: str, series: DataFrame) -> DataFrame:
    fut = SE.future_quarters(read_table(spark, folder, "econ_indicators"),
                             read_table(spark, folder, "scenario_paths"))
    return SE.future_frame(series, fut)


def varx_forecast(spark: SparkSession, folder: str) -> DataFrame:
    series = segment_quarterly_series(spark, folder)
    return MV.varx_forecast(series, _future(spark, folder, series), p=1)


def varma_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return MV.varma_forecast(segment_quarterly_series(spark, folder), p=1, q=1, horizon=12)


def vecm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return MV.vecm_forecast(segment_quarterly_series(spark, folder), horizon=12)


# ------------------------------------------------------------ tree ensembles

def forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    series = segment_quarterly_series(spark, folder)
    return LR.ensemble_forecast(series, _future(spark, folder, series), "forest", SE.SERIES_MEASURES)


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    series = segment_quarterly_series(spark, folder)
    return LR.ensemble_forecast(series, _future(spark, folder, series), "boosted", SE.SERIES_MEASURES)


def segment_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Every forecast family scored on the last two quarters of each segment, and the one to use."""
    return CP.holdout_accuracy(segment_quarterly_series(spark, folder))


def market_outlook(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The market and each contract type to 2024, added up from every segment's forecast by the family that did best on held-out quarters.

    The segments' forecasts and the family used are written to ``out``/segment_forecasts, or to a folder of the run's own."""
    series = segment_quarterly_series(spark, folder)
    forecasts = OL.chosen_forecasts(series, _future(spark, folder, series), CP.holdout_accuracy(series))
    return OL.market_outlook(series, written(forecasts, f"{out or new_folder(spark, 'market-outlook')}/segment_forecasts"))


def segment_data_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarters keep a forecast family from being fitted to a segment."""
    return OL.data_gaps(segment_quarterly_series(spark, folder), SQ.repair_settings(spark, folder))


_ANY_MEASURE = " OR ".join(f"s.{m} IS NULL" for m in SE.SERIES_MEASURES)
_ANY_INDICATOR = " OR ".join(f"s.{c} IS NULL" for c in CP.INDICATORS)
_FAMILIES = ", ".join(f"('{f}', {n}, {f in CP.JOINT}, {f in CP.WITH_INDICATORS})" for f, n in OL.NEEDED.items())

SEGMENT_DATA_GAPS_SQL = compose(SERIES_STEPS, f"""
, seg AS (SELECT {_SEG} FROM repair_settings UNION SELECT {_SEG} FROM series),
cells AS (
  SELECT g.contratacao, g.modalidade, g.port_ops, m.medida, f.familia, f.n_minimo, k, (2018 + k // 4)::varchar || 'Q' || (k % 4 + 1)::varchar AS trimestre,
    (CASE m.medida WHEN 'receita' THEN s.receita WHEN 'despesa' THEN s.despesa ELSE s.benefm END) IS NULL
      OR (f.joint AND ({_ANY_MEASURE})) OR (f.indicators AND ({_ANY_INDICATOR})) AS missing
  FROM seg g CROSS JOIN range(0, 16) r(k) CROSS JOIN (VALUES ('receita'), ('despesa'), ('benefm')) m(medida)
  CROSS JOIN (VALUES {_FAMILIES}) f(familia, n_minimo, joint, indicators)
  LEFT JOIN series s ON (s.contratacao, s.modalidade, s.port_ops, s.t) = (g.contratacao, g.modalidade, g.port_ops, k + 1)),
islands AS (SELECT *, sum(missing::int) OVER (PARTITION BY {_SEG}, medida, familia ORDER BY k) AS island FROM cells),
runs AS (SELECT {_SEG}, medida, familia, island, count(*) FILTER (NOT missing) AS n FROM islands GROUP BY ALL),
longest AS (SELECT {_SEG}, medida, familia, max(n)::int AS n_seguidos FROM runs GROUP BY ALL),
gone AS (SELECT {_SEG}, medida, familia, n_minimo, coalesce(list(trimestre ORDER BY k) FILTER (missing), []) AS faltantes FROM cells GROUP BY ALL)
SELECT {_SEG}, medida, familia, faltantes, n_seguidos, n_minimo, n_seguidos >= n_minimo AS suficiente,
  CASE WHEN n_seguidos < n_minimo THEN 'só ' || n_seguidos || ' trimestres seguidos de ' || n_minimo || ' necessários' END AS motivo
FROM gone JOIN longest USING ({_SEG}, medida, familia)
""")


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of all measures step by step, showing the lagged difference and second
    difference fed back at each quarter."""
    series = segment_quarterly_series(spark, folder)
    future = _future(spark, folder, series)

    def forecast(whole: DataFrame) -> DataFrame:
        def one(measure: str) -> DataFrame:
            model, assembler, _ = LR.fit_measure(series, measure, "forest")
            return LR.recursive_forecast(series, whole, measure, model, assembler).withColumn("medida", F.lit(measure))

        return reduce(DataFrame.unionByName, in_parallel(spark, [partial(one, m) for m in SE.SERIES_MEASURES]))

    return SE.over_whole_horizon(series, future, forecast)


def cascade_forecast(spark: SparkSession, folder: str) -> DataFrame:
    series = segment_quarterly_series(spark, folder)
    return LR.cascade_forecast(series, _future(spark, folder, series), "forest")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    return LR.feature_importance(segment_quarterly_series(spark, folder), SE.SERIES_MEASURES, "forest")


# ------------------------------------------------------ support-vector models

def svr_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Epsilon-insensitive (0.01) regression with linear, polynomial and radial
    kernels, pooled over segments, rolled forward 12 quarters per scenario."""
    series = segment_quarterly_series(spark, folder)
    return KR.svr_forecast(series, _future(spark, folder, series), SE.SERIES_MEASURES)
