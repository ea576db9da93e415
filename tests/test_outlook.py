"""Market outlook and missing quarters, on segment series made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from quadrante.operators import outlook
from quadrante.operators.series import SERIES_MEASURES
from quadrante.operators.summaries import SEGMENT
from quadrante.plans import forecasting as Q
from tests.oracle import assert_same

INDICATORS = "ipca double, selic double, dolar_diff double, pnad_diff double, pandemia boolean"
SERIES = ", ".join([*(f"{c} string" for c in SEGMENT), "trimestre string, t int, quarter int", *(f"{p}{m} double" for m in SERIES_MEASURES for p in ("", "d_", "d2_")), INDICATORS])


@pytest.fixture(scope="module")
def series(spark):
    """Segment a1 is whole, a2 ends a year early, b1 lacks the members of 2019Q1."""
    rows = []
    for k, (contract, name, last) in enumerate([("a", "a1", 16), ("a", "a2", 12), ("b", "b1", 16)]):
        rng = np.random.default_rng(k)
        y = 1000.0 * (k + 1) + np.cumsum(rng.normal(5, 20, (last, 3)), axis=0)
        d = np.diff(y, axis=0, prepend=np.nan)
        d2 = np.diff(d, axis=0, prepend=np.nan)
        for t in range(last):
            values = [None if np.isnan(x[t, m]) else float(x[t, m]) for m in range(3) for x in (y, d, d2)]
            if name == "b1" and t == 4:
                values[6] = None
            rows.append((contract, name, "p", f"{2018 + t // 4}Q{t % 4 + 1}", t + 1, t % 4 + 1, *values, *map(float, rng.normal(0, 1, 4)), False))
    return spark.createDataFrame(rows, SERIES).persist()


def test_outlook_adds_up_segments_and_misses_none(spark, series):
    future = [(s, f"2022Q{q}", 16 + q, q, 0.1, 0.2, 0.3, 0.4, False) for s in ("alta", "base") for q in (1, 2)]
    frame = series.select(*SEGMENT).distinct().join(spark.createDataFrame(future, f"cenario string, trimestre string, t int, quarter int, {INDICATORS}"))
    # The system of a1 can be fitted; that of b1 lacks a value, and a2 has no choice, so both hold their last values.
    accuracy = spark.createDataFrame([("a", "a1", "p", "var", True), ("b", "b1", "p", "var", True), ("a", "a2", "p", "naive", False)],
                                     ", ".join(f"{c} string" for c in SEGMENT) + ", familia string, escolhida boolean")
    forecasts = outlook.chosen_forecasts(series, frame, accuracy).persist()
    used = {(r["modalidade"], r["familia"]) for r in forecasts.collect()}
    assert used == {("a1", "var"), ("a2", "naive"), ("b1", "naive")} and forecasts.count() == 3 * 2 * 2
    last = series.filter("modalidade = 'a2' AND t = 12").first()
    assert all(r["receita"] == last["receita"] for r in forecasts.filter("modalidade = 'a2'").collect())

    found = {(r["cenario"], r["nivel"], r["contratacao"], r["trimestre"]): r for r in outlook.market_outlook(series, forecasts).collect()}
    assert len(found) == 2 * 3 * 18
    for (scenario, level, _, quarter), r in found.items():
        if level == 0:
            parts = [found[scenario, 1, c, quarter] for c in "ab"]
            assert r["previsao"] == quarter.startswith("2022") and r["n_segmentos"] == sum(p["n_segmentos"] for p in parts)
            assert r["n_segmentos"] == (2 if quarter.startswith("2021") else 3)
            assert all(r[m] == pytest.approx(sum(p[m] or 0 for p in parts)) for m in SERIES_MEASURES)
            assert r["ticket"] == pytest.approx(r["receita"] / 3 / r["benefm"]) and r["ind_sinistralidade"] == pytest.approx(100 * r["despesa"] / r["receita"])
    assert found["base", 1, "b", "2019Q1"]["benefm"] is None and found["base", 1, "b", "2019Q1"]["ticket"] is None


def test_gaps_name_quarters_and_runs(spark, series):
    settings = spark.createDataFrame([("a", "a1", "p"), ("c", "absent", "p")], ", ".join(f"{c} string" for c in SEGMENT))
    found = {(r["modalidade"], r["medida"], r["familia"]): r for r in outlook.data_gaps(series, settings).collect()}
    assert len(found) == 4 * 3 * len(outlook.NEEDED)
    brief = lambda *key: (found[key]["faltantes"], found[key]["n_seguidos"], found[key]["suficiente"], found[key]["motivo"] is None)
    assert brief("a1", "receita", "var") == ([], 16, True, True)
    assert brief("a2", "receita", "varx") == ([f"2021Q{q}" for q in range(1, 5)], 12, True, True)
    assert brief("b1", "receita", "naive") == ([], 16, True, True)
    assert brief("b1", "benefm", "naive") == (["2019Q1"], 11, True, True) and brief("b1", "receita", "var") == (["2019Q1"], 11, False, False)
    assert len(found["absent", "benefm", "naive"]["faltantes"]) == 16 and brief("absent", "benefm", "naive")[1:] == (0, False, False)


def test_gaps_match_sql(spark, sf0001):
    assert assert_same(Q.segment_data_gaps(spark, sf0001), Q.SEGMENT_DATA_GAPS_SQL, sf0001) > 0
