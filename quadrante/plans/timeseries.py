"""Hourly traffic and weekly store-sales series: cleaning, frames,
autocorrelations, folds, smoothing and single-series models run for every
station or store at once.

Query functions take (spark, folder of input tables). The ``*_SQL`` constants
state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrante.operators import stores as ST
from quadrante.operators import traffic as TR
from quadrante.sources.tables import read_table


def _traffic(spark: SparkSession, folder: str) -> DataFrame:
    return TR.traffic_clean(read_table(spark, folder, "hourly_traffic"))


def traffic_clean(spark: SparkSession, folder: str) -> DataFrame:
    return _traffic(spark, folder)


def supervised_frame(spark: SparkSession, folder: str) -> DataFrame:
    return TR.supervised_frame(_traffic(spark, folder), n_in=3)


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sequence_windows(_traffic(spark, folder), window=48)


def busy_hour_counts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.busy_hour_counts(_traffic(spark, folder))


def traffic_window_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Last ten hourly counts of each station from the 48 before them, fed back or predicted directly."""
    return TR.window_forecast(_traffic(spark, folder), window=48, steps=10)


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return TR.autocorrelation(_traffic(spark, folder), max_lag=20)


def partial_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    return TR.partial_autocorrelation(autocorrelation(spark, folder))


def walk_forward_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: AR(3) refitted at each of the last 24 hours, scored."""
    return TR.walk_forward_scores(TR.walk_forward(_traffic(spark, folder), n_test=24, p=3))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return ST.store_week_totals(read_table(spark, folder, "store_weekly_sales"))


def store_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder)


def rolling_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ST.rolling_trend(_totals(spark, folder))


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    return ST.expanding_folds(_totals(spark, folder), n_splits=5)


def store_fold_errors(spark: SparkSession, folder: str) -> DataFrame:
    return ST.fold_errors(_totals(spark, folder), n_splits=5, lags=5)


def store_series_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ST.series_matrix(read_table(spark, folder, "store_weekly_sales", ["store", "week_date", "weekly_sales", "is_holiday"]))


def ses_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ST.ses_forecast(_totals(spark, folder), alpha=0.5, horizon=12)


def ses_alpha_search(spark: SparkSession, folder: str) -> DataFrame:
    return ST.ses_alpha_search(_totals(spark, folder))


def linear_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ST.linear_trend(_totals(spark, folder))


def lagged_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ST.lagged_trend(_totals(spark, folder))


def transform_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return ST.transform_histograms(_totals(spark, folder))


def ar_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ST.ar_forecast(_totals(spark, folder), p=4, horizon=12)


def ma_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return ST.ma_forecast(_totals(spark, folder), q=2, horizon=12)


def box_cox_transform(spark: SparkSession, folder: str) -> DataFrame:
    return ST.box_cox_transform(_totals(spark, folder))


# ------------------------------------------------------------- reference SQL

TRAFFIC_CLEAN_STEP = """
SELECT station_id, date_time, traffic_volume, temp, weather_main,
  year(date_time)::int AS year, month(date_time)::int AS month, day(date_time)::int AS day,
  hour(date_time)::int AS hour, isodow(date_time)::int - 1 AS weekday, holiday <> 'None' AS feriado
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, date_time) AS c FROM hourly_traffic) t
WHERE c = 1
"""

TRAFFIC_CLEAN_SQL = TRAFFIC_CLEAN_STEP

SUPERVISED_FRAME_SQL = f"""
SELECT station_id, date_time, lag_3, lag_2, lag_1, y FROM (
  SELECT station_id, date_time, lag(traffic_volume, 3) OVER w AS lag_3, lag(traffic_volume, 2) OVER w AS lag_2,
    lag(traffic_volume, 1) OVER w AS lag_1, traffic_volume AS y, row_number() OVER w AS pos
  FROM ({TRAFFIC_CLEAN_STEP}) c WINDOW w AS (PARTITION BY station_id ORDER BY date_time)
) s WHERE pos > 3
"""

SEQUENCE_WINDOWS_SQL = f"""
SELECT station_id, date_time, historia, alvo FROM (
  SELECT station_id, date_time,
    list(traffic_volume) OVER (PARTITION BY station_id ORDER BY date_time ROWS BETWEEN 48 PRECEDING AND 1 PRECEDING)
      AS historia,
    traffic_volume AS alvo, row_number() OVER (PARTITION BY station_id ORDER BY date_time) AS pos
  FROM ({TRAFFIC_CLEAN_STEP}) c
) s WHERE pos > 48
"""

AUTOCORRELATION_SQL = f"""
WITH c AS ({TRAFFIC_CLEAN_STEP}),
d AS (SELECT station_id, date_time, traffic_volume - avg(traffic_volume) OVER (PARTITION BY station_id) AS dev,
        count(*) OVER (PARTITION BY station_id) AS n FROM c),
p AS (SELECT station_id, n, lag_k, dev * lag(dev, lag_k) OVER (PARTITION BY station_id, lag_k ORDER BY date_time) AS prod,
        dev * dev AS sq
      FROM d, range(0, 21) r(lag_k)),
s AS (SELECT station_id, lag_k, any_value(n) AS n, sum(prod) AS num, sum(sq) AS den FROM p GROUP BY station_id, lag_k)
SELECT s.station_id, s.lag_k::int AS lag,
  CASE WHEN z.den <> 0 THEN coalesce(s.num, 0) / z.den END AS acf
FROM s JOIN (SELECT station_id, den FROM s WHERE lag_k = 0) z USING (station_id)
WHERE s.lag_k <= s.n - 1
"""

STORE_TOTALS_STEP = """
SELECT store, week_date, sum(CAST(weekly_sales AS DECIMAL(38,6)))::double AS total, count(*) AS n_depts,
  bool_or(is_holiday) AS is_holiday
FROM store_weekly_sales GROUP BY store, week_date
"""

STORE_WEEK_TOTALS_SQL = STORE_TOTALS_STEP

ROLLING_TREND_SQL = f"""
SELECT store, week_date, total,
  CASE WHEN count(total) OVER f = 4 THEN avg(total) OVER f END AS media_4,
  CASE WHEN count(total) OVER f = 4 THEN regr_slope(total, n) OVER f END AS slope_4
FROM (SELECT *, row_number() OVER (PARTITION BY store ORDER BY week_date)::double AS n FROM ({STORE_TOTALS_STEP}) t) x
WINDOW f AS (PARTITION BY store ORDER BY week_date ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

EXPANDING_FOLDS_SQL = f"""
SELECT store, fold::int AS fold, week_date,
  CASE WHEN i < n - (6 - fold) * b + 1 THEN 'treino' ELSE 'teste' END AS conjunto
FROM (
  SELECT store, week_date, row_number() OVER (PARTITION BY store ORDER BY week_date) AS i,
    count(*) OVER (PARTITION BY store) AS n, floor(count(*) OVER (PARTITION BY store) / 6) AS b
  FROM ({STORE_TOTALS_STEP}) t
) x, range(1, 6) f(fold)
WHERE b > 0 AND i <= n - (5 - fold) * b
"""

BUSY_HOUR_COUNTS_SQL = f"""
WITH clean AS ({TRAFFIC_CLEAN_SQL}),
days AS (
  SELECT station_id, date_time::date AS dia, count(*) FILTER (traffic_volume >= 4000) AS n_horas
  FROM clean WHERE date_time IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT d.*, p.n_horas AS n_anterior FROM days d
  LEFT JOIN days p ON p.station_id = d.station_id AND p.dia = d.dia - 1)
SELECT *, CASE WHEN count(n_anterior) OVER s > 1
    AND min(n_horas) FILTER (n_anterior IS NOT NULL) OVER s < max(n_horas) FILTER (n_anterior IS NOT NULL) OVER s
    AND min(n_anterior) OVER s < max(n_anterior) OVER s THEN corr(n_horas, n_anterior) OVER s END AS r
FROM pairs WINDOW s AS (PARTITION BY station_id)
"""

STORE_SERIES_MATRIX_SQL = """
WITH v AS (SELECT week_date, store, avg(weekly_sales) AS v FROM store_weekly_sales GROUP BY ALL),
s AS (SELECT DISTINCT store FROM store_weekly_sales),
d AS (SELECT week_date, bool_or(is_holiday) AS feriado FROM store_weekly_sales GROUP BY ALL)
SELECT week_date, list(s.store ORDER BY s.store) AS lojas, list(v.v ORDER BY s.store) AS vendas, any_value(feriado) AS feriado
FROM d CROSS JOIN s LEFT JOIN v USING (week_date, store) GROUP BY week_date
"""
