"""Test statistics against simulated series with a known answer, and exact text round trips."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from quadrante.functions.distributions import chi2_sf
from quadrante.operators.diagnostics import causality_wald, dickey_fuller_pvalue, hannan_rissanen
from quadrante.operators.multivariate import vecm_forecast
from quadrante.operators.summaries import SEGMENT
from quadrante.sources.locale_csv import read_locale_csv, write_locale_csv


def test_unit_root_pvalues_at_published_critical_values():
    for stat, p in [(-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10)]:
        assert dickey_fuller_pvalue(stat) == pytest.approx(p, abs=0.002)
    assert dickey_fuller_pvalue(-30.0) == 0 and dickey_fuller_pvalue(3.0) == 1


def test_causality_keeps_its_level_when_residuals_are_correlated():
    rng, rejected = np.random.default_rng(3), 0
    for _ in range(600):
        shocks = rng.standard_normal((401, 3)) @ np.linalg.cholesky(np.full((3, 3), 0.8) + 0.2 * np.eye(3)).T
        x = np.hstack([np.ones((400, 1)), shocks[:-1]])
        rejected += chi2_sf(causality_wald(x, shocks[1:], [1], [1, 2]), 2) < 0.05
    assert 0.025 < rejected / 600 < 0.08


def test_white_noise_seldom_gets_an_arma_order():
    rng, chosen = np.random.default_rng(4), 0
    for _ in range(200):
        y = rng.standard_normal(15)
        scores = {(p, q): hannan_rissanen(y, p, q, 3, 5) for p in range(8) for q in range(8)}
        scored = {order: s for order, s in scores.items() if s is not None}
        assert {n for _, n in scored.values()} == {10}
        chosen += min(scored, key=lambda order: scored[order][0]) != (0, 0)
    assert chosen / 200 < 0.25


def test_error_correction_is_given_in_the_units_of_the_series(spark):
    rng = np.random.default_rng(5)
    walk = np.cumsum(rng.standard_normal(60)) + 50
    levels = np.stack([walk + rng.standard_normal(60), 2 * walk + rng.standard_normal(60), np.cumsum(rng.standard_normal(60)) + 90], axis=1)
    columns = f"{', '.join(f'{c} string' for c in SEGMENT)}, t int, quarter int, trimestre string, receita double, despesa double, benefm double"

    def fit(factor):
        rows = [("a", "b", "c", t, t % 4 + 1, f"{2000 + t // 4}Q{t % 4 + 1}", float(a) * factor, float(b), float(c)) for t, (a, b, c) in enumerate(levels)]
        return {(r["secao"], r["medida"], r["indice"]): r["valor"] for r in vecm_forecast(spark.createDataFrame(rows, columns), rank=1).collect()}

    plain, large = fit(1.0), fit(1000.0)
    effect = lambda f, i, j: f["alpha", i, 1] * f["beta", j, 1]
    assert effect(large, "receita", "despesa") == pytest.approx(1000 * effect(plain, "receita", "despesa"))
    assert effect(large, "despesa", "receita") == pytest.approx(effect(plain, "despesa", "receita") / 1000)
    assert large["previsao", "receita", 3] == pytest.approx(1000 * plain["previsao", "receita", 3])


def test_text_files_give_back_every_value(spark, scratch_dir):
    schema = T.StructType([T.StructField("nome", T.StringType()), T.StructField("valor", T.DoubleType())])
    rows = [("  blanks kept ", 0.1234567890123456), ("a;b \"quoted\"", 1e-13), ("x", -12345678.5), ("y", 1e30), ("z", None)]
    write_locale_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/text")
    assert sorted(map(tuple, read_locale_csv(spark, f"{scratch_dir}/text", schema).collect())) == sorted(rows)
