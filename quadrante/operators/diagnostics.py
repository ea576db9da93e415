"""Statistical diagnostics of segment series: unit-root tests, integration
order, Granger causality, Johansen cointegration rank, VAR lag selection,
residual tests, impulse responses and ARMA order selection.

Spark builds every segment's quarterly series (one row per quarter, so a
group is bounded by the calendar, not by the data) and ``applyInPandas`` runs
each segment's small least-squares and eigenvalue work in its own task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quadrante.functions.distributions import chi2_sf, normal_sf
from quadrante.operators.summaries import SEGMENT

MEASURES = ["receita", "despesa", "benefm"]
ADF_VARIABLES = ["receita", "despesa", "benefm", "ipca", "selic", "dolar_diff", "pnad_diff"]

# MacKinnon (2010) response-surface coefficients for Dickey-Fuller critical
# values with a constant and one variable, at 1%, 5% and 10%:
# crit(T) = b0 + b1/T + b2/T^2 + b3/T^3.
ADF_CRITICAL_CONSTANT = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}

# MacKinnon (1994) approximation of the Dickey-Fuller distribution with a constant:
# the p-value is the normal probability of a polynomial in the statistic, with one
# polynomial up to the split and another beyond it.
ADF_P_SPLIT, ADF_P_LOWEST, ADF_P_HIGHEST = -1.61, -18.83, 2.74
ADF_P_SMALL = (2.1659, 1.4412, 0.038269)
ADF_P_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)

# 95% critical values of the Johansen trace statistic with an unrestricted
# constant, by the number of variables minus the hypothesised rank.
JOHANSEN_TRACE_95 = {1: 3.8415, 2: 15.4943, 3: 29.7961, 4: 47.8545, 5: 69.8189}


def _segment_apply(series: DataFrame, fn, schema: str, columns: list[str]) -> DataFrame:
    cols = SEGMENT + ["t"] + columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        keys = {k: pdf[k].iloc[0] for k in SEGMENT}
        rows = fn(pdf, keys)
        names = [f.split()[0] for f in schema.split(", ")]
        return pd.DataFrame(rows, columns=names)

    return series.select(*cols).groupBy(*SEGMENT).applyInPandas(run, schema)


def _ols(x: np.ndarray, y: np.ndarray):
    """Coefficients, residuals and (X'X)^-1, or None if X is rank deficient."""
    size = np.abs(x).max(axis=0, initial=0)
    if x.shape[0] <= x.shape[1] or not size.all() or np.linalg.matrix_rank(x / size) < x.shape[1]:
        return None
    scaled = x / size
    xtx_inv = np.linalg.inv(scaled.T @ scaled) / np.outer(size, size)
    beta = xtx_inv @ x.T @ y
    return beta, y - x @ beta, xtx_inv


# ------------------------------------------------------------------ unit root

def _adf_design(y: np.ndarray, lag: int, start: int) -> tuple[np.ndarray, np.ndarray]:
    dy = np.diff(y)
    rows, target = [], []
    for t in range(start, len(dy)):
        rows.append([1.0, y[t]] + [dy[t - i] for i in range(1, lag + 1)])
        target.append(dy[t])
    return np.array(rows), np.array(target)


def dickey_fuller_pvalue(stat: float) -> float:
    """Probability of a statistic as low as ``stat`` under a unit root, for a regression with a constant."""
    if stat <= ADF_P_LOWEST or stat >= ADF_P_HIGHEST:
        return float(stat >= ADF_P_HIGHEST)
    terms = ADF_P_SMALL if stat <= ADF_P_SPLIT else ADF_P_LARGE
    return normal_sf(-sum(c * stat ** i for i, c in enumerate(terms)))


def adf_critical_values(nobs: int) -> dict[str, float]:
    return {k: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3
            for k, (b0, b1, b2, b3) in ADF_CRITICAL_CONSTANT.items()}


def adf_test(y: np.ndarray, max_lag: int | None = None) -> dict | None:
    """Augmented Dickey-Fuller test with a constant; lags chosen by AIC on a
    common sample, then the chosen regression refitted on all usable rows. The
    p-value comes from MacKinnon's response surface."""
    y = np.asarray(y, dtype=float)
    y = y[np.isfinite(y)]
    n = len(y)
    if n < 6:
        return None
    if max_lag is None:
        max_lag = int(math.floor(12 * (n / 100.0) ** 0.25))
    while max_lag > 0 and (n - 1 - max_lag) - (2 + max_lag) < 3:
        max_lag -= 1
    best = None
    for lag in range(max_lag + 1):
        x, target = _adf_design(y, lag, max_lag)
        fit = _ols(x, target)
        if fit is None:
            continue
        ssr = float(fit[1] @ fit[1])
        m = len(target)
        if ssr <= 0:
            continue
        aic = m * math.log(ssr / m) + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return None
    lag = best[1]
    x, target = _adf_design(y, lag, lag)
    fit = _ols(x, target)
    if fit is None:
        return None
    beta, resid, inv = fit
    nobs = len(target)
    s2 = float(resid @ resid) / (nobs - x.shape[1])
    if s2 <= 0:
        return None
    stat = float(beta[1] / math.sqrt(s2 * inv[1, 1]))
    p = dickey_fuller_pvalue(stat)
    crit = adf_critical_values(nobs)
    return {"estatistica": stat, "pvalor": p, "lags": lag, "nobs": nobs, "crit_1": crit["1%"],
            "crit_5": crit["5%"], "crit_10": crit["10%"], "estacionaria": p <= 0.05}


ADF_SCHEMA = ("contratacao string, modalidade string, port_ops string, variavel string, estatistica double, "
              "pvalor double, lags int, nobs int, crit_1 double, crit_5 double, crit_10 double, estacionaria boolean")


def adf_stationarity(series: DataFrame, variables: list[str] = ADF_VARIABLES) -> DataFrame:
    def fn(pdf, keys):
        out = []
        for v in variables:
            r = adf_test(pdf[v].to_numpy(dtype=float))
            if r is not None:
                out.append({**keys, "variavel": v, **r})
        return out

    return _segment_apply(series, fn, ADF_SCHEMA, variables)


def integration_order(series: DataFrame, measures: list[str] = MEASURES, max_order: int = 2) -> DataFrame:
    """ADF on levels and on differences up to ``max_order``; the order is the
    first one whose test rejects a unit root at 5%."""
    schema = ("contratacao string, modalidade string, port_ops string, medida string, ordem int, "
              "estatistica double, pvalor double, estacionaria boolean, ordem_integracao int")

    def fn(pdf, keys):
        out = []
        for m in measures:
            y = pdf[m].to_numpy(dtype=float)
            y = y[np.isfinite(y)]
            rows, chosen = [], None
            for d in range(max_order + 1):
                r = adf_test(np.diff(y, n=d) if d else y)
                if r is None:
                    continue
                rows.append((d, r))
                if chosen is None and r["estacionaria"]:
                    chosen = d
            for d, r in rows:
                out.append({**keys, "medida": m, "ordem": d, "estatistica": r["estatistica"],
                            "pvalor": r["pvalor"], "estacionaria": r["estacionaria"], "ordem_integracao": chosen})
        return out

    return _segment_apply(series, fn, schema, measures)


# ---------------------------------------------------------------- causality

def _lag_matrix(v: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([v[start - i:len(v) - i] for i in range(1, lags + 1)])


def granger_pvalues(x: np.ndarray, y: np.ndarray, max_lag: int) -> list[tuple[int, float]]:
    """Chi-squared Granger test (x causes y) for lags 1..max_lag as sample allows."""
    out = []
    n = len(y)
    for lag in range(1, max_lag + 1):
        nobs = n - lag
        if nobs - (2 * lag + 1) < 2:
            break
        target = y[lag:]
        ones = np.ones((nobs, 1))
        xr = np.hstack([ones, _lag_matrix(y, lag, lag)])
        xu = np.hstack([xr, _lag_matrix(x, lag, lag)])
        fr, fu = _ols(xr, target), _ols(xu, target)
        if fr is None or fu is None:
            continue
        ssr_r, ssr_u = float(fr[1] @ fr[1]), float(fu[1] @ fu[1])
        if ssr_u <= 0:
            continue
        stat = nobs * (ssr_r - ssr_u) / ssr_u
        out.append((lag, chi2_sf(stat, lag)))
    return out


def granger_matrix(series: DataFrame, variables: list[str] = MEASURES, max_lag: int = 12) -> DataFrame:
    """For each ordered pair, the smallest p-value over the lags, rounded to 4
    places, with the lag that gave it and the largest lag the sample allowed."""
    schema = ("contratacao string, modalidade string, port_ops string, causa string, efeito string, "
              "pvalor_min double, lag_min int, max_lag int")

    def fn(pdf, keys):
        data = pdf[variables].dropna()
        out = []
        for c in variables:
            for e in variables:
                if c == e:
                    continue
                res = granger_pvalues(data[c].to_numpy(float), data[e].to_numpy(float), max_lag)
                if not res:
                    continue
                lag, p = min(res, key=lambda r: (r[1], r[0]))
                out.append({**keys, "causa": c, "efeito": e, "pvalor_min": round(p, 4), "lag_min": lag,
                            "max_lag": max(r[0] for r in res)})
        return out

    return _segment_apply(series, fn, schema, variables)


# -------------------------------------------------------------- Johansen

def johansen(y: np.ndarray, k_ar_diff: int = 1) -> tuple[np.ndarray, np.ndarray, int] | None:
    """Eigenvalues, eigenvectors and sample size of the Johansen reduced-rank
    problem with an unrestricted constant and ``k_ar_diff`` lagged differences."""
    dy = np.diff(y, axis=0)
    t0 = k_ar_diff
    z0 = dy[t0:]
    z1 = y[t0:-1]
    t = len(z0)
    parts = [np.ones((t, 1))] + [dy[t0 - i:len(dy) - i] for i in range(1, k_ar_diff + 1)]
    z2 = np.hstack(parts)
    if t <= z2.shape[1] + y.shape[1]:
        return None
    proj = z2 @ np.linalg.pinv(z2)
    r0 = z0 - proj @ z0
    r1 = z1 - proj @ z1
    s00, s01, s11 = r0.T @ r0 / t, r0.T @ r1 / t, r1.T @ r1 / t
    if np.linalg.matrix_rank(s00) < s00.shape[0] or np.linalg.matrix_rank(s11) < s11.shape[0]:
        return None
    m = np.linalg.solve(s11, s01.T @ np.linalg.solve(s00, s01))
    vals, vecs = np.linalg.eig(m)
    order = np.argsort(-vals.real)
    return np.clip(vals.real[order], 0.0, 1.0 - 1e-12), vecs.real[:, order], t


def johansen_rank(series: DataFrame, variables: list[str] = MEASURES,
                  critical: dict[int, float] = JOHANSEN_TRACE_95) -> DataFrame:
    """Trace statistic per hypothesised rank against 95% critical values; the
    selected rank is the first hypothesis not rejected."""
    schema = ("contratacao string, modalidade string, port_ops string, rank_hipotese int, autovalor double, "
              "traco double, critico_95 double, rejeita boolean, rank_escolhido int")

    def fn(pdf, keys):
        data = pdf[variables].dropna().to_numpy(float)
        res = johansen(data / np.abs(data).max(axis=0).clip(min=1e-300))
        if res is None:
            return []
        vals, _, t = res
        k = len(variables)
        rows, chosen = [], None
        for r in range(k):
            trace = float(-t * np.log(1 - vals[r:]).sum())
            crit = critical[k - r]
            rej = trace > crit
            if chosen is None and not rej:
                chosen = r
            rows.append({**keys, "rank_hipotese": r, "autovalor": float(vals[r]), "traco": trace,
                         "critico_95": crit, "rejeita": rej})
        for row in rows:
            row["rank_escolhido"] = k if chosen is None else chosen
        return rows

    return _segment_apply(series, fn, schema, variables)


# ----------------------------------------------------------- VAR helpers

def var_fit(y: np.ndarray, p: int, start: int | None = None):
    """Equation-wise least squares VAR(p) with constant on rows start..n-1
    (default p). Returns (coef (1+pK) x K, residuals, design) or None."""
    start = p if start is None else start
    n, k = y.shape
    if n - start <= 1 + p * k:
        return None
    x = np.hstack([np.ones((n - start, 1))] + [y[start - i:n - i] for i in range(1, p + 1)])
    target = y[start:]
    if len(target) <= x.shape[1]:
        return None
    scale = np.abs(x).max(axis=0)
    scale[scale == 0] = 1
    if np.linalg.matrix_rank(x / scale) < x.shape[1]:
        return None
    coef = np.linalg.lstsq(x / scale, target, rcond=None)[0] / scale[:, None]
    return coef, target - x @ coef, x


def var_lag_order(series: DataFrame, variables: list[str] = MEASURES, max_lag: int = 4) -> DataFrame:
    """AIC, BIC, FPE and HQIC of VAR(p), p = 1..max_lag, on a common sample,
    with the order each criterion picks."""
    schema = ("contratacao string, modalidade string, port_ops string, ordem int, aic double, bic double, "
              "fpe double, hqic double, escolhido_aic boolean, escolhido_bic boolean, escolhido_fpe boolean, "
              "escolhido_hqic boolean")

    def fn(pdf, keys):
        y = pdf[variables].dropna().to_numpy(float)
        y = y / np.abs(y).max(axis=0).clip(min=1e-300)
        k = y.shape[1]
        top = max_lag
        while top > 0 and len(y) - top <= 1 + top * k:
            top -= 1
        rows = []
        for p in range(1, top + 1):
            fit = var_fit(y, p, start=top)
            if fit is None:
                continue
            _, resid, _ = fit
            t = len(resid)
            sigma = resid.T @ resid / t
            det = np.linalg.det(sigma)
            if det <= 0:
                continue
            ld = math.log(det)
            free = k * (1 + p * k)
            rows.append({**keys, "ordem": p, "aic": ld + 2.0 * free / t, "bic": ld + math.log(t) * free / t,
                         "fpe": ((t + p * k + 1) / (t - p * k - 1)) ** k * det if t > p * k + 1 else None,
                         "hqic": ld + 2.0 * math.log(math.log(t)) * free / t})
        for crit in ["aic", "bic", "fpe", "hqic"]:
            vals = [(r[crit], r["ordem"]) for r in rows if r[crit] is not None]
            pick = min(vals)[1] if vals else None
            for r in rows:
                r[f"escolhido_{crit}"] = r["ordem"] == pick
        return rows

    return _segment_apply(series, fn, schema, variables)


def ma_coefficients(coef: np.ndarray, k: int, p: int, horizon: int) -> list[np.ndarray]:
    """Moving-average matrices Phi_0..Phi_horizon of a VAR(p)."""
    a = [coef[1 + i * k:1 + (i + 1) * k].T for i in range(p)]
    phi = [np.eye(k)]
    for i in range(1, horizon + 1):
        phi.append(sum(phi[i - j] @ a[j - 1] for j in range(1, min(i, p) + 1)))
    return phi


def impulse_response(series: DataFrame, variables: list[str] = MEASURES, p: int = 2, horizon: int = 12) -> DataFrame:
    """Moving-average coefficients and orthogonalised impulse responses (Cholesky
    factor of the residual covariance) of each segment's VAR(p)."""
    schema = ("contratacao string, modalidade string, port_ops string, choque string, resposta string, "
              "passo int, coef_ma double, irf double")

    def fn(pdf, keys):
        y = pdf[variables].dropna().to_numpy(float)
        k = y.shape[1]
        fit = var_fit(y, p)
        if fit is None:
            return []
        coef, resid, x = fit
        dof = len(resid) - x.shape[1]
        if dof <= 0:
            return []
        sigma = resid.T @ resid / dof
        try:
            chol = np.linalg.cholesky(sigma)
        except np.linalg.LinAlgError:
            return []
        phi = ma_coefficients(coef, k, p, horizon)
        out = []
        for h, m in enumerate(phi):
            theta = m @ chol
            for i, shock in enumerate(variables):
                for j, resp in enumerate(variables):
                    out.append({**keys, "choque": shock, "resposta": resp, "passo": h,
                                "coef_ma": float(m[j, i]), "irf": float(theta[j, i])})
        return out

    return _segment_apply(series, fn, schema, variables)


def causality_wald(x: np.ndarray, y: np.ndarray, lags: list[int], equations: list[int]) -> float | None:
    """Joint Wald statistic that the columns ``lags`` of ``x`` have no effect in ``equations``.

    The equations' residuals may be correlated: their covariance enters the statistic."""
    fit = _ols(x, y)
    if fit is None:
        return None
    beta, resid, inv = fit
    sigma = resid[:, equations].T @ resid[:, equations] / (len(resid) - x.shape[1])
    effect = beta[np.ix_(lags, equations)].T.reshape(-1)
    cov = np.kron(sigma, inv[np.ix_(lags, lags)])
    if np.linalg.matrix_rank(sigma) < len(equations):
        return None
    return float(effect @ np.linalg.solve(cov, effect))


def residual_diagnostics(series: DataFrame, variables: list[str] = MEASURES, p: int = 2, lags: int = 4) -> DataFrame:
    """Tests on the residuals of each segment's VAR(p): Jarque-Bera normality per
    equation, a portmanteau whiteness test, Granger causality of each variable
    on the others within the system, and instantaneous causality."""
    schema = ("contratacao string, modalidade string, port_ops string, teste string, variavel string, "
              "estatistica double, gl int, pvalor double")

    def fn(pdf, keys):
        y = pdf[variables].dropna().to_numpy(float)
        y = y / np.abs(y).max(axis=0).clip(min=1e-300)
        k = y.shape[1]
        fit = var_fit(y, p)
        if fit is None:
            return []
        coef, resid, x = fit
        t = len(resid)
        out = []
        for j, v in enumerate(variables):
            u = resid[:, j] - resid[:, j].mean()
            s2 = (u ** 2).mean()
            if s2 <= 0:
                continue
            skew = (u ** 3).mean() / s2 ** 1.5
            kurt = (u ** 4).mean() / s2 ** 2
            jb = t / 6.0 * (skew ** 2 + (kurt - 3) ** 2 / 4.0)
            out.append({**keys, "teste": "normalidade", "variavel": v, "estatistica": jb, "gl": 2,
                        "pvalor": chi2_sf(jb, 2)})
        c0 = resid.T @ resid / t
        if np.linalg.matrix_rank(c0) == k and lags > p:
            c0_inv = np.linalg.inv(c0)
            q = 0.0
            for h in range(1, lags + 1):
                ch = resid[h:].T @ resid[:-h] / t
                q += np.trace(ch.T @ c0_inv @ ch @ c0_inv)
            q *= t
            df = k * k * (lags - p)
            out.append({**keys, "teste": "brancura", "variavel": None, "estatistica": float(q), "gl": df,
                        "pvalor": chi2_sf(q, df)})
        for j, v in enumerate(variables):
            stat = causality_wald(x, y[p:], [1 + i * k + j for i in range(p)], [e for e in range(k) if e != j])
            if stat is not None:
                df = p * (k - 1)
                out.append({**keys, "teste": "granger", "variavel": v, "estatistica": stat, "gl": df,
                            "pvalor": chi2_sf(stat, df)})
            others = np.hstack([np.ones((t, 1)), np.delete(resid, j, axis=1)])
            f = _ols(others, resid[:, j])
            if f is not None:
                tss = float(((resid[:, j] - resid[:, j].mean()) ** 2).sum())
                r2 = 1 - float(f[1] @ f[1]) / tss if tss > 0 else 0.0
                out.append({**keys, "teste": "instantanea", "variavel": v, "estatistica": t * r2,
                            "gl": k - 1, "pvalor": chi2_sf(t * r2, k - 1)})
        return out

    return _segment_apply(series, fn, schema, variables)


# ---------------------------------------------------------------- ARMA order

def hannan_rissanen(y: np.ndarray, p: int, q: int, long_ar: int, start: int) -> tuple[float, int] | None:
    """ARMA(p, q) with constant by two least-squares passes over the rows from ``start``;
    (AIC corrected for small samples, nobs). None if the order needs earlier rows or too many."""
    n = len(y)
    if q > 0:
        fit = _ols(np.hstack([np.ones((n - long_ar, 1)), _lag_matrix(y, long_ar, long_ar)]), y[long_ar:])
        if fit is None:
            return None
        e = np.concatenate([np.zeros(long_ar), fit[1]])
    else:
        e = np.zeros(n)
    if start < max(p, q + (long_ar if q else 0)) or n - start <= p + q + 3:
        return None
    parts = [np.ones((n - start, 1))]
    if p:
        parts.append(_lag_matrix(y, p, start))
    if q:
        parts.append(_lag_matrix(e, q, start))
    fit = _ols(np.hstack(parts), y[start:])
    if fit is None:
        return None
    m = n - start
    s2 = float(fit[1] @ fit[1]) / m
    if s2 <= 0:
        return None
    k = p + q + 2
    return m * math.log(s2) + 2 * k + 2 * k * (k + 1) / (m - k - 1), m


def auto_arma_order(series: DataFrame, measures: list[str] = MEASURES, max_p: int = 7, max_q: int = 7) -> DataFrame:
    """Per segment measure, the ARMA order of the first differences with the
    lowest corrected AIC. All orders are scored on the same rows: those after the first
    third of the series, at most max_p + max_q, which also bounds the orders that a short series
    can support. Orders other than (0, 0) are marked as candidates for a vector ARMA."""
    schema = ("contratacao string, modalidade string, port_ops string, medida string, p int, q int, aic double, "
              "n_candidatos int, candidato_varma boolean")

    def fn(pdf, keys):
        out = []
        for m in measures:
            y = pdf[m].to_numpy(dtype=float)
            y = np.diff(y[np.isfinite(y)])
            if len(y) < 6:
                continue
            y = y / max(np.abs(y).max(), 1e-300)
            long_ar = max(1, min(4, len(y) // 4))
            best, n_cand, start = None, 0, min(len(y) // 3, max_p + max_q)
            for p in range(max_p + 1):
                for q in range(max_q + 1):
                    r = hannan_rissanen(y, p, q, long_ar, start)
                    if r is None:
                        continue
                    n_cand += 1
                    if best is None or r[0] < best[0] - 1e-12:
                        best = (r[0], p, q)
            if best is not None:
                out.append({**keys, "medida": m, "p": best[1], "q": best[2], "aic": best[0],
                            "n_candidatos": n_cand, "candidato_varma": (best[1], best[2]) != (0, 0)})
        return out

    return _segment_apply(series, fn, schema, measures)
