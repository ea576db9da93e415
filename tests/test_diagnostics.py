"""Diagnostics on planted series: known tail probabilities, a direct ADF
regression, detected causality and cointegration, and VAR moving-average terms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quadrante.functions.distributions import chi2_sf, normal_sf
from quadrante.operators import diagnostics as DG

SEG = ["contratacao", "modalidade", "port_ops"]


def test_tail_probabilities():
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, abs=1e-9)
    assert normal_sf(1.959963984540054) == pytest.approx(0.025, abs=1e-12)


def test_adf_statistic_matches_direct_regression():
    rng = np.random.default_rng(1)
    y = np.cumsum(rng.normal(size=60))
    r = DG.adf_test(y, max_lag=0)
    dy = np.diff(y)
    x = np.column_stack([np.ones(59), y[:-1]])
    b, *_ = np.linalg.lstsq(x, dy, rcond=None)
    e = dy - x @ b
    s2 = e @ e / (59 - 2)
    t = b[1] / np.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
    assert r["estatistica"] == pytest.approx(t, rel=1e-9)
    assert r["crit_5"] == pytest.approx(-2.86154 - 2.8903 / 59 - 4.234 / 59 ** 2 - 40.04 / 59 ** 3)
    stationary = DG.adf_test(rng.normal(size=60), max_lag=0)
    assert stationary["pvalor"] < 0.01 and stationary["estacionaria"]


def _frame(spark, y: np.ndarray, cols=("receita", "despesa", "benefm")):
    rows = [("c", "m", "p", i + 1, *map(float, y[i])) for i in range(len(y))]
    return spark.createDataFrame(pd.DataFrame(rows, columns=SEG + ["t", *cols]))


def test_granger_finds_planted_cause(spark):
    rng = np.random.default_rng(2)
    n = 40
    x = rng.normal(size=n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = 0.9 * x[t - 1] + 0.1 * rng.normal()
    z = rng.normal(size=n)
    out = DG.granger_matrix(_frame(spark, np.column_stack([x, y, z])), max_lag=2).toPandas()
    p_xy = out[(out.causa == "receita") & (out.efeito == "despesa")].pvalor_min.iloc[0]
    p_zy = out[(out.causa == "benefm") & (out.efeito == "despesa")].pvalor_min.iloc[0]
    assert p_xy < 0.001 and p_zy > 0.01


def test_johansen_finds_cointegration(spark):
    rng = np.random.default_rng(5)
    n = 200
    w = np.cumsum(rng.normal(size=n))
    y = np.column_stack([w + rng.normal(scale=0.5, size=n), 2 * w + rng.normal(scale=0.5, size=n),
                         np.cumsum(rng.normal(size=n))])
    out = DG.johansen_rank(_frame(spark, y)).toPandas()
    assert out.rank_escolhido.iloc[0] == 1


def test_ma_coefficients_of_var1():
    a = np.array([[0.5, 0.1], [0.2, 0.3]])
    coef = np.vstack([np.zeros((1, 2)), a.T])
    phi = DG.ma_coefficients(coef, 2, 1, 3)
    assert np.allclose(phi[3], np.linalg.matrix_power(a, 3))
