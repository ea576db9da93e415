"""Multivariate segment forecasts: VAR with exogenous indicators (VARX),
vector ARMA with deterministic trends, and the vector error-correction model.

Spark assembles each segment's quarterly history and its scenario paths into
one group (bounded by the calendar and the number of scenarios); each group is
fitted in its own task with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrante.operators.diagnostics import johansen
from quadrante.operators.summaries import SEGMENT
from quadrante.operators.var import fit_least_squares, next_quarters

MEASURES = ["receita", "despesa", "benefm"]
EXOG = ["ipca", "selic", "dolar_diff", "pnad_diff"]


def _history(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    h = pdf[pdf["cenario"].isna()].sort_values("t")
    return h.dropna(subset=columns)


# ------------------------------------------------------------------- VARX

def varx_fit_forecast(y: np.ndarray, x: np.ndarray, x_future: np.ndarray, p: int = 1) -> np.ndarray | None:
    """VAR(p) with constant and exogenous regressors; forecasts for the rows of
    ``x_future`` with predictions fed back."""
    n, k = y.shape
    rows = [np.concatenate([[1.0], *[y[t - i] for i in range(1, p + 1)], x[t]]) for t in range(p, n)]
    coef = fit_least_squares(np.array(rows), y[p:])
    if coef is None:
        return None
    hist = list(y)
    preds = []
    for xf in x_future:
        row = np.concatenate([[1.0], *[hist[-i] for i in range(1, p + 1)], xf])
        yhat = row @ coef
        preds.append(yhat)
        hist.append(yhat)
    return np.array(preds)


def varx_forecast(series: DataFrame, future: DataFrame, p: int = 1) -> DataFrame:
    """VAR(p) of revenue, expense and average members with the four indicators
    as exogenous regressors, on levels and on second differences (forecasts of
    second differences are integrated twice from the last observed quarter)."""
    hist = series.select(*SEGMENT, "t", "trimestre", *MEASURES, *EXOG).withColumn("cenario", F.lit(None).cast("string"))
    fut = future.select(*SEGMENT, "t", "trimestre", *[F.lit(None).cast("double").alias(m) for m in MEASURES],
                        *EXOG, "cenario")
    schema = ("cenario string, contratacao string, modalidade string, port_ops string, transformacao string, "
              "trimestre string, medida string, previsao double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = {k: pdf[k].iloc[0] for k in SEGMENT}
        h = _history(pdf, MEASURES + EXOG)
        out = []
        if len(h) < 8:
            return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])
        y = h[MEASURES].to_numpy(float)
        x = h[EXOG].to_numpy(float)
        for cen, f in pdf[pdf["cenario"].notna()].groupby("cenario"):
            f = f.sort_values("t")
            xf = f[EXOG].to_numpy(float)
            if not np.isfinite(xf).all():
                continue
            labels = list(f["trimestre"])
            lv = varx_fit_forecast(y, x, xf, p)
            if lv is not None:
                out += [dict(keys, cenario=cen, transformacao="nivel", trimestre=labels[i], medida=m,
                             previsao=float(lv[i, j])) for i in range(len(labels)) for j, m in enumerate(MEASURES)]
            d2 = np.diff(y, n=2, axis=0)
            dz = varx_fit_forecast(d2, x[2:], xf, p)
            if dz is not None:
                d1 = y[-1] - y[-2]
                level = y[-1].copy()
                for i in range(len(labels)):
                    d1 = d1 + dz[i]
                    level = level + d1
                    out += [dict(keys, cenario=cen, transformacao="diff2", trimestre=labels[i], medida=m,
                                 previsao=float(level[j])) for j, m in enumerate(MEASURES)]
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return hist.unionByName(fut).groupBy(*SEGMENT).applyInPandas(fit, schema)


# ------------------------------------------------------------------- VARMA

TRENDS = ["n", "c", "t", "ct"]


def _deterministic(t_index: np.ndarray, trend: str) -> np.ndarray:
    cols = []
    if "c" in trend:
        cols.append(np.ones(len(t_index)))
    if "t" in trend:
        cols.append(t_index.astype(float))
    return np.column_stack(cols) if cols else np.zeros((len(t_index), 0))


def varma_fit_forecast(y: np.ndarray, p: int, q: int, trend: str, horizon: int, long_ar: int = 2):
    """VARMA(p, q) by two least-squares passes (Hannan-Rissanen): a long VAR
    estimates the innovations, then y_t is regressed on deterministic terms,
    p lags of y and q lags of the innovations."""
    n, k = y.shape
    rows = [np.concatenate([[1.0], *[y[t - i] for i in range(1, long_ar + 1)]]) for t in range(long_ar, n)]
    c = fit_least_squares(np.array(rows), y[long_ar:])
    if c is None:
        return None
    e = np.zeros_like(y)
    e[long_ar:] = y[long_ar:] - np.array(rows) @ c
    start = max(p, long_ar + q)
    t_idx = np.arange(1, n + 1)
    det = _deterministic(t_idx, trend)
    x = np.array([np.concatenate([det[t], *[y[t - i] for i in range(1, p + 1)], *[e[t - j] for j in range(1, q + 1)]])
                  for t in range(start, n)])
    coef = fit_least_squares(x, y[start:]) if x.shape[1] else None
    if coef is None:
        return None
    resid = y[start:] - x @ coef
    e_hist = list(e[:start]) + list(resid)
    hist = list(y)
    preds = []
    for h in range(1, horizon + 1):
        d = _deterministic(np.array([n + h]), trend)[0]
        row = np.concatenate([d, *[hist[-i] for i in range(1, p + 1)], *[e_hist[-j] for j in range(1, q + 1)]])
        yhat = row @ coef
        preds.append(yhat)
        hist.append(yhat)
        e_hist.append(np.zeros(k))
    return np.array(preds)


def varma_forecast(series: DataFrame, p: int = 1, q: int = 1, horizon: int = 12,
                   trends: list[str] = TRENDS) -> DataFrame:
    schema = ("contratacao string, modalidade string, port_ops string, tendencia string, trimestre string, "
              "medida string, previsao double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        h = pdf.sort_values("t").dropna(subset=MEASURES)
        keys = {k: h[k].iloc[0] for k in SEGMENT} if len(h) else {}
        out = []
        if len(h) >= 10:
            y = h[MEASURES].to_numpy(float)
            scale = np.abs(y).max(axis=0).clip(min=1e-300)
            labels = next_quarters(str(h["trimestre"].iloc[-1]), horizon)
            for tr in trends:
                f = varma_fit_forecast(y / scale, p, q, tr, horizon)
                if f is None:
                    continue
                f = f * scale
                out += [dict(keys, tendencia=tr, trimestre=labels[i], medida=m, previsao=float(f[i, j]))
                        for i in range(horizon) for j, m in enumerate(MEASURES)]
        return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return series.select(*SEGMENT, "t", "trimestre", *MEASURES).groupBy(*SEGMENT).applyInPandas(fit, schema)


# -------------------------------------------------------------------- VECM

def _season_dummies(quarters: np.ndarray, seasons: int = 4) -> np.ndarray:
    """Centred dummies for seasons 1..seasons-1."""
    d = np.column_stack([(quarters == s).astype(float) for s in range(1, seasons)])
    return d - 1.0 / seasons


def vecm_fit(y: np.ndarray, quarters: np.ndarray, rank: int, seasons: int = 4):
    """Error-correction model with one lagged difference, the constant inside
    the cointegrating relation and centred seasonal dummies. Returns
    (alpha, beta, gamma, season coefficients, residual covariance, standard
    errors of alpha) or None."""
    n, k = y.shape
    dy = np.diff(y, axis=0)
    z0 = dy[1:]
    z1 = np.hstack([y[1:-1], np.ones((n - 2, 1))])
    sd = _season_dummies(quarters[2:], seasons)
    z2 = np.hstack([dy[:-1], sd])
    t = len(z0)
    if t <= z2.shape[1] + rank + k:
        return None
    proj = z2 @ np.linalg.pinv(z2)
    r0, r1 = z0 - proj @ z0, z1 - proj @ z1
    s00, s01, s11 = r0.T @ r0 / t, r0.T @ r1 / t, r1.T @ r1 / t
    if np.linalg.matrix_rank(s00) < k or np.linalg.matrix_rank(s11) < k + 1:
        return None
    vals, vecs = np.linalg.eig(np.linalg.solve(s11, s01.T @ np.linalg.solve(s00, s01)))
    order = np.argsort(-vals.real)
    beta = vecs.real[:, order[:rank]]
    head = beta[:rank, :rank]
    if abs(np.linalg.det(head)) < 1e-12:
        return None
    beta = beta @ np.linalg.inv(head)
    x = np.hstack([z1 @ beta, dy[:-1], sd])
    xtx = x.T @ x
    if np.linalg.matrix_rank(xtx) < x.shape[1]:
        return None
    coef = np.linalg.solve(xtx, x.T @ z0)
    resid = z0 - x @ coef
    dof = t - x.shape[1]
    if dof <= 0:
        return None
    sigma = resid.T @ resid / dof
    cov_diag = np.diag(np.linalg.inv(xtx))
    se = np.sqrt(np.outer(cov_diag, np.diag(sigma)))
    alpha = coef[:rank].T
    gamma = coef[rank:rank + k].T
    season = coef[rank + k:].T
    return alpha, beta, gamma, season, sigma, se[:rank].T


def vecm_forecast_paths(y, quarters, fit, horizon, seasons=4, z=1.959963984540054):
    """Level forecasts and 95% intervals from the fitted error-correction model,
    with forecast errors from its levels-VAR moving-average form."""
    alpha, beta, gamma, season, sigma, _ = fit
    k = y.shape[1]
    levels = [y[-2], y[-1]]
    q = int(quarters[-1])
    preds = []
    for _ in range(horizon):
        q = q % seasons + 1
        d_prev = levels[-1] - levels[-2]
        ect = beta.T @ np.concatenate([levels[-1], [1.0]])
        sd = _season_dummies(np.array([q]), seasons)[0]
        dy = alpha @ ect + gamma @ d_prev + season @ sd
        levels.append(levels[-1] + dy)
        preds.append(levels[-1])
    pi = alpha @ beta[:k].T
    a1, a2 = np.eye(k) + pi + gamma, -gamma
    phi = [np.eye(k)]
    for i in range(1, horizon):
        phi.append(phi[i - 1] @ a1 + (phi[i - 2] @ a2 if i >= 2 else 0))
    mse, acc = [], np.zeros((k, k))
    for i in range(horizon):
        acc = acc + phi[i] @ sigma @ phi[i].T
        mse.append(np.sqrt(np.clip(np.diag(acc), 0, None)))
    preds, mse = np.array(preds), np.array(mse)
    return preds, preds - z * mse, preds + z * mse


def vecm_forecast(series: DataFrame, horizon: int = 12, rank: int | None = None) -> DataFrame:
    """Per segment: loadings (alpha) with standard errors, the normalised
    cointegrating vectors (beta, constant last), and level forecasts with 95%
    intervals, all in the units of the series. The rank is the Johansen trace choice, kept between 1 and K-1,
    unless given."""
    schema = ("contratacao string, modalidade string, port_ops string, secao string, medida string, indice int, "
              "trimestre string, valor double, erro_padrao double, inferior double, superior double")
    cols = [c.split()[0] for c in schema.split(", ")]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        h = pdf.sort_values("t").dropna(subset=MEASURES)
        out = []
        if len(h) < 12:
            return pd.DataFrame(out, columns=cols)
        keys = {k: h[k].iloc[0] for k in SEGMENT}
        y = h[MEASURES].to_numpy(float)
        scale = np.abs(y).max(axis=0).clip(min=1e-300)
        ys = y / scale
        quarters = h["quarter"].to_numpy(int)
        k = len(MEASURES)
        r = rank
        if r is None:
            jo = johansen(ys)
            if jo is None:
                return pd.DataFrame(out, columns=cols)
            vals, _, t = jo
            crit = {1: 3.8415, 2: 15.4943, 3: 29.7961}
            r = next((i for i in range(k) if -t * np.log(1 - vals[i:]).sum() <= crit[k - i]), k)
        r = min(max(r, 1), k - 1)
        f = vecm_fit(ys, quarters, r)
        if f is None:
            return pd.DataFrame(out, columns=cols)
        alpha, beta, _, _, _, se = f
        for i, m in enumerate(MEASURES):
            for j in range(r):
                out.append(dict(keys, secao="alpha", medida=m, indice=j + 1, trimestre=None,
                                valor=float(alpha[i, j] * scale[i] / scale[j]),
                                erro_padrao=float(se[i, j] * scale[i] / scale[j]), inferior=None, superior=None))
        for i, m in enumerate(MEASURES + ["constante"]):
            for j in range(r):
                out.append(dict(keys, secao="beta", medida=m, indice=j + 1, trimestre=None,
                                valor=float(beta[i, j] * scale[j] / (scale[i] if i < k else 1)), erro_padrao=None, inferior=None, superior=None))
        preds, lo, hi = vecm_forecast_paths(ys, quarters, f, horizon)
        labels = next_quarters(str(h["trimestre"].iloc[-1]), horizon)
        for hh in range(horizon):
            for j, m in enumerate(MEASURES):
                out.append(dict(keys, secao="previsao", medida=m, indice=hh + 1, trimestre=labels[hh],
                                valor=float(preds[hh, j] * scale[j]), erro_padrao=None,
                                inferior=float(lo[hh, j] * scale[j]), superior=float(hi[hh, j] * scale[j])))
        return pd.DataFrame(out, columns=cols)

    return series.select(*SEGMENT, "t", "quarter", "trimestre", *MEASURES).groupBy(*SEGMENT).applyInPandas(fit, schema)

