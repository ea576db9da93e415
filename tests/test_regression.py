"""Least squares from sums of products, and forecasts rolled forward, against NumPy refits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrante.operators import series as SE
from quadrante.operators.regression import roll_forward, solve_products

MEASURES = ["receita", "despesa", "benefm"]


def labels(n):
    return [f"{2018 + k // 4}Q{k % 4 + 1}" for k in range(n)]


def test_products_give_the_least_squares_solution():
    rng = np.random.default_rng(1)
    x, y = rng.normal(5e8, 1e6, (12, 4)), rng.normal(size=(12, 2))
    whole = np.column_stack([np.ones(12), x, y])
    sums = (whole.T @ whole)[np.triu_indices(7)]
    z = (x - x.mean(axis=0)) / 1e6
    slopes = np.linalg.lstsq(np.column_stack([np.ones(12), z]), y, rcond=None)[0][1:] / 1e6
    assert np.allclose(solve_products(sums, 4, 2)[:, 1:].T, slopes, rtol=1e-4)
    whole[:, 3] = 7.0
    assert solve_products((whole.T @ whole)[np.triu_indices(7)], 4, 2) is None
    assert solve_products((whole[:4].T @ whole[:4])[np.triu_indices(7)], 4, 2) is None


def test_history_window_moves_on_one_value_per_step(spark):
    equation, recent = [1.0, 0.5, -0.25, 0.125], [8.0, 4.0, 2.0]
    found = spark.range(1).select(roll_forward(F.lit([equation]), F.lit(recent), 12).alias("f")).first()["f"]
    state, expected = list(recent), []
    for _ in range(12):
        expected.append(equation[0] + sum(c * v for c, v in zip(equation[1:], state)))
        state = [expected[-1], *state[:-1]]
    assert [x for (x,) in found] == pytest.approx(expected)


def test_only_the_chosen_quarter_is_replaced(spark):
    rows = [("a", t, q, v) for t, q, v in zip(range(1, 6), labels(5), [1.0, 2.0, 3.0, 100.0, 5.0])] + [("b", 3, "2018Q3", 1.0), ("b", 4, "2018Q4", 9.0)]
    df = spark.createDataFrame(rows, "k string, t int, trimestre string, v double")
    found = {(r["k"], r["t"]): r["v"] for r in SE.replace_with_neighbours(df, ["k"], "v", "2018Q4").collect()}
    assert found == {(k, t): v for k, t, _, v in rows} | {("a", 4): 4.0}


def by_hand(y, order):
    d = np.diff(y, n=order, axis=0)
    x = np.column_stack([np.ones(len(d) - 2), d[1:-1], d[:-2]])
    coef = np.linalg.lstsq(x, d[2:], rcond=None)[0]
    history, out = list(d), []
    for _ in range(12):
        history.append(np.concatenate([[1.0], history[-1], history[-2]]) @ coef)
    steps = np.array(history[len(d):])
    if order == 2:
        steps = y[-1] - y[-2] + np.cumsum(steps, axis=0)
    return y[-1] + np.cumsum(steps, axis=0)


def test_differenced_forecasts_match_refits(spark):
    rng = np.random.default_rng(5)
    y = 100 + np.cumsum(rng.normal(size=(16, 3)), axis=0)
    rows = [("a", t + 1, q, *map(float, v)) for t, (q, v) in enumerate(zip(labels(16), y))]
    rows += [("constant", t + 1, q, 1.0, 2.0, 3.0) for t, q in enumerate(labels(16))]
    rows += [("null", t + 1, q, None if t == 3 else float(t**2), float(t**3), 1.0) for t, q in enumerate(labels(16))]
    df = spark.createDataFrame(rows, "k string, t int, trimestre string, receita double, despesa double, benefm double")
    fitted = SE.differenced_equations(df, ["k"], MEASURES)
    found = SE.forecast_levels(fitted, ["k"], MEASURES).toPandas()
    assert set(found["k"]) == {"a"} and len(found) == 2 * 3 * 12
    for order in (1, 2):
        mine = found[found["ordem"] == order].pivot(index="trimestre", columns="medida", values="previsao")[MEASURES].sort_index()
        assert list(mine.index) == [f"{y}Q{q}" for y in (2022, 2023, 2024) for q in range(1, 5)]
        assert np.allclose(mine.to_numpy(float), by_hand(y, order), rtol=1e-6)
