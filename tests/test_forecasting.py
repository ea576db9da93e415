"""Segment series, transforms, baseline forecasts and scores against DuckDB,
plus laws of the transforms and the VAR forecast against a NumPy fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrante.plans import forecasting as Q
from tests.oracle import assert_same

CASES = [
    ("segment_quarterly_series", Q.segment_quarterly_series, Q.SEGMENT_QUARTERLY_SERIES_SQL),
    ("difference_series", Q.difference_series, Q.DIFFERENCE_SERIES_SQL),
    ("undifference_forecasts", Q.undifference_forecasts, Q.UNDIFFERENCE_FORECASTS_SQL),
    ("minmax_scale", Q.minmax_scale, Q.MINMAX_SCALE_SQL),
    ("holdout_split", Q.holdout_split, Q.HOLDOUT_SPLIT_SQL),
    ("future_frame", Q.future_frame, Q.FUTURE_FRAME_SQL),
    ("naive_forecast", Q.naive_forecast, Q.NAIVE_FORECAST_SQL),
    ("forecast_metrics", Q.forecast_metrics, Q.FORECAST_METRICS_SQL),
    ("forecast_bias", Q.forecast_bias, Q.FORECAST_BIAS_SQL),
    ("durbin_watson", Q.durbin_watson, Q.DURBIN_WATSON_SQL),
    ("correlation_matrix", Q.correlation_matrix, Q.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-6) > 0


def test_undifference_recovers_levels(spark, sf001):
    u = Q.undifference_forecasts(spark, sf001)
    long = Q._long(spark, sf001).select("contratacao", "modalidade", "port_ops", "medida", "trimestre", "valor")
    j = u.join(long, ["contratacao", "modalidade", "port_ops", "medida", "trimestre"])
    bad = j.filter(F.abs(F.col("nivel") - F.col("valor")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("valor")))
    assert j.count() > 0 and bad.count() == 0


def test_minmax_inverse(spark, sf001):
    m = Q.minmax_scale(spark, sf001)
    rng = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    back = F.col("lo") + F.col("escalado") * rng
    bad = m.filter(F.col("valor").isNotNull() & (F.abs(back - F.col("valor")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("valor"))))
    assert bad.count() == 0


def test_metrics_worked_example(spark):
    from quadrante.operators import series as SE
    df = spark.createDataFrame([("s", 100.0, 110.0), ("s", 200.0, 180.0)], ["k", "real", "previsto"])
    r = SE.forecast_metrics(df, ["k"]).collect()[0]
    assert r.mse == pytest.approx(250) and r.mae == pytest.approx(15)
    assert r.mape == pytest.approx(0.1) and r.r2 == pytest.approx(0.9)
    assert r.smape == pytest.approx(0.100251, abs=1e-6)


def test_var_matches_numpy(spark):
    # A planted VAR(2) series of 16 quarters; the forecast must equal a direct
    # NumPy least-squares fit rolled forward.
    from quadrante.operators.var import var_forecast
    rng = np.random.default_rng(3)
    y = np.zeros((16, 3))
    y[:2] = rng.normal(size=(2, 3)) + 10
    a1 = np.array([[0.5, 0.1, 0.0], [0.0, 0.4, 0.1], [0.1, 0.0, 0.3]])
    a2 = np.array([[0.2, 0.0, 0.0], [0.0, 0.1, 0.0], [0.0, 0.0, 0.2]])
    for t in range(2, 16):
        y[t] = 1 + a1 @ y[t - 1] + a2 @ y[t - 2] + rng.normal(scale=0.1, size=3)
    labels = [f"{2018 + i // 4}Q{i % 4 + 1}" for i in range(16)]
    rows = [("c", "m", "p", labels[i], i + 1, *map(float, y[i])) for i in range(16)]
    df = spark.createDataFrame(rows, ["contratacao", "modalidade", "port_ops", "trimestre", "t",
                                      "receita", "despesa", "benefm"])
    out = var_forecast(df, ["contratacao", "modalidade", "port_ops"], ["receita", "despesa", "benefm"]).toPandas()
    x = np.array([np.concatenate([[1.0], y[t - 1], y[t - 2]]) for t in range(2, 16)])
    b = np.linalg.lstsq(x, y[2:], rcond=None)[0]
    hist = list(y)
    for _ in range(12):
        hist.append(np.concatenate([[1.0], hist[-1], hist[-2]]) @ b)
    got = out[out.medida == "receita"].sort_values("trimestre").previsao.to_numpy()
    assert np.allclose(got, np.array(hist[16:])[:, 0], rtol=1e-8)
    assert list(out[out.medida == "receita"].sort_values("trimestre").trimestre)[0] == "2022Q1"


def test_forecast_report_shape(spark, sf001):
    rep = Q.forecast_report(spark, sf001)
    n = rep.groupBy("contratacao", "modalidade", "port_ops").agg(F.count_if("previsao").alias("f")).collect()
    assert all(r.f in (0, 12) for r in n)
