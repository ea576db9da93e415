"""Vector autoregressions fitted per series group.

Spark assembles each group's short series (one row per quarter of a segment,
so a group never grows with the raw data) and ``applyInPandas`` fits each group
in its own task with NumPy least squares, then rolls the fitted equations
forward. Groups whose design is singular or too short give no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def next_quarters(label: str, horizon: int) -> list[str]:
    """The ``horizon`` quarter labels after ``label`` (``2021Q4`` -> 2022Q1, ...)."""
    y, q = int(label[:4]), int(label[-1])
    out = []
    for _ in range(horizon):
        q += 1
        if q == 5:
            y, q = y + 1, 1
        out.append(f"{y}Q{q}")
    return out


def lagged_design(y: np.ndarray, p: int, exog: np.ndarray | None = None, trend: bool = False) -> tuple:
    """Rows t = p..n-1: [1, y_{t-1}, ..., y_{t-p}, exog_t, t] and targets y_t."""
    n = len(y)
    rows = []
    for t in range(p, n):
        parts = [np.ones(1)] + [y[t - i] for i in range(1, p + 1)]
        if exog is not None:
            parts.append(exog[t])
        if trend:
            parts.append(np.array([float(t + 1)]))
        rows.append(np.concatenate(parts))
    return np.array(rows), y[p:]


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Equation-wise least squares with columns scaled for conditioning; None
    when the design does not have full column rank."""
    if len(x) < x.shape[1]:
        return None
    scale = np.abs(x).max(axis=0)
    scale[scale == 0] = 1.0
    xs = x / scale
    if np.linalg.matrix_rank(xs) < x.shape[1]:
        return None
    coef, *_ = np.linalg.lstsq(xs, y, rcond=None)
    return coef / scale[:, None]


def var_fit_forecast(y: np.ndarray, p: int, horizon: int, exog: np.ndarray | None = None,
                     future_exog: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit a VAR(p) with constant (and exogenous columns), return (coefficients,
    forecasts of shape horizon x k) or None."""
    x, target = lagged_design(y, p, exog)
    coef = fit_least_squares(x, target)
    if coef is None:
        return None
    hist = [row for row in y]
    preds = []
    for h in range(horizon):
        parts = [np.ones(1)] + [hist[-i] for i in range(1, p + 1)]
        if exog is not None:
            parts.append(future_exog[h])
        yhat = np.concatenate(parts) @ coef
        preds.append(yhat)
        hist.append(yhat)
    return coef, np.array(preds)


def var_forecast(series: DataFrame, keys: list[str], measures: list[str], p: int = 2, horizon: int = 12,
                 min_rows: int = 16) -> DataFrame:
    """VAR(p) with a constant per group, forecast ``horizon`` quarters after the
    group's last quarter. Output is long: (keys, trimestre, medida, previsao)."""
    cols = keys + ["t", "trimestre"] + measures
    schema = ", ".join([f"{k} string" for k in keys] + ["trimestre string", "medida string", "previsao double"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        y = pdf[measures].to_numpy(dtype=float)
        empty = pd.DataFrame(columns=keys + ["trimestre", "medida", "previsao"])
        if len(pdf) < min_rows or not np.isfinite(y).all():
            return empty
        res = var_fit_forecast(y, p, horizon)
        if res is None:
            return empty
        _, preds = res
        labels = next_quarters(str(pdf["trimestre"].iloc[-1]), horizon)
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        out = [dict(key_vals, trimestre=labels[h], medida=m, previsao=float(preds[h, j]))
               for h in range(horizon) for j, m in enumerate(measures)]
        return pd.DataFrame(out, columns=keys + ["trimestre", "medida", "previsao"])

    return series.select(*cols).groupBy(*keys).applyInPandas(fit, schema)
