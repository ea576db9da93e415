"""Traffic and store series against DuckDB statements, and the per-series
models against direct NumPy calculations on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quadrante.operators import traffic as TR
from quadrante.plans import timeseries as Q
from tests.oracle import assert_same, duck

CASES = [
    ("traffic_clean", Q.traffic_clean, Q.TRAFFIC_CLEAN_SQL),
    ("supervised_frame", Q.supervised_frame, Q.SUPERVISED_FRAME_SQL),
    ("sequence_windows", Q.sequence_windows, Q.SEQUENCE_WINDOWS_SQL),
    ("busy_hour_counts", Q.busy_hour_counts, Q.BUSY_HOUR_COUNTS_SQL),
    ("autocorrelation", Q.autocorrelation, Q.AUTOCORRELATION_SQL),
    ("store_week_totals", Q.store_week_totals, Q.STORE_WEEK_TOTALS_SQL),
    ("rolling_trend", Q.rolling_trend, Q.ROLLING_TREND_SQL),
    ("store_series_matrix", Q.store_series_matrix, Q.STORE_SERIES_MATRIX_SQL),
    ("expanding_folds", Q.expanding_folds, Q.EXPANDING_FOLDS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-7) > 0


def test_positions_match_row_number_across_small_blocks(spark):
    from pyspark.sql import Window
    from quadrante.operators.positions import row_lags, with_positions
    rows = [(s, i, float(i * 10 + s)) for s in (1, 2) for i in range(1, 40) if not (s == 2 and i % 7 == 0)]
    df = spark.createDataFrame(rows, ["k", "t", "v"])
    p = with_positions(df, ["k"], "t", F.floor(F.col("t") / 5))
    lagged = row_lags(p, ["k"], "v", [1, 2, 3], block=4)
    w = Window.partitionBy("k").orderBy("t")
    ref = df.select("k", "t", F.row_number().over(w).alias("rp"),
                    *[F.lag("v", j).over(w).alias(f"r{j}") for j in (1, 2, 3)])
    j = lagged.join(ref, ["k", "t"])
    assert j.count() == len(rows)
    assert j.filter("pos <> rp").count() == 0
    for k in (1, 2, 3):
        assert j.filter(~F.col(f"lag_{k}").eqNullSafe(F.col(f"r{k}"))).count() == 0


def _store_series(spark, folder):
    t = Q.store_week_totals(spark, folder).toPandas()
    return {s: g.sort_values("week_date") for s, g in t.groupby("store")}


def test_ses_against_loop(spark, sf001):
    got = Q.ses_forecast(spark, sf001).toPandas()
    series = _store_series(spark, sf001)
    for s, g in list(series.items())[:5]:
        y = g["total"].to_numpy()
        level, sse = y[0], 0.0
        for v in y[1:]:
            sse += (v - level) ** 2
            level = 0.5 * v + 0.5 * level
        row = got[(got.store == s) & (got.h == 1)].iloc[0]
        assert row.previsao == pytest.approx(level) and row.sse == pytest.approx(sse)
    assert set(got.groupby("store").h.count()) == {12}


def test_linear_trend_against_lstsq(spark, sf001):
    got = Q.linear_trend_forecast(spark, sf001).toPandas()
    for s, g in list(_store_series(spark, sf001).items())[:5]:
        d = pd.to_datetime(g["week_date"])
        x = np.column_stack([np.ones(len(g)), d.dt.year, d.dt.month]).astype(float)
        b = np.linalg.lstsq(x, g["total"].to_numpy(), rcond=None)[0]
        row = got[got.store == s].iloc[0]
        assert row.b_ano == pytest.approx(b[1], rel=1e-6, abs=1e-6)
        assert row.b_mes == pytest.approx(b[2], rel=1e-6, abs=1e-6)


def test_ar_against_numpy(spark, sf001):
    got = Q.ar_forecast(spark, sf001).toPandas()
    for s, g in list(_store_series(spark, sf001).items())[:5]:
        y = g["total"].to_numpy()
        d = np.diff(y)
        n = len(d)
        c = d - d.mean()
        ac = np.array([np.dot(c[k:], c[:n - k]) / (n - k) for k in range(5)])
        r = np.array([[ac[abs(i - j)] for j in range(4)] for i in range(4)])
        phi = np.linalg.solve(r, ac[1:])
        hist, level, exp = list(d), y[-1], []
        for _ in range(12):
            nxt = sum(phi[i] * hist[-1 - i] for i in range(4))
            hist.append(nxt)
            level += nxt
            exp.append(level)
        mine = got[got.store == s].sort_values("h").previsao.to_numpy()
        assert np.allclose(mine, exp, rtol=1e-6)


def test_pacf_against_levinson(spark, sf001):
    acf = Q.autocorrelation(spark, sf001).toPandas()
    pacf = Q.partial_autocorrelation(spark, sf001).toPandas()
    sid = acf.station_id.iloc[0]
    r = acf[acf.station_id == sid].sort_values("lag").acf.to_numpy()
    for k in (1, 2, 5):
        mat = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(mat, r[1:k + 1])
        got = pacf[(pacf.station_id == sid) & (pacf.lag == k)].pacf.iloc[0]
        assert got == pytest.approx(phi[-1], rel=1e-6, abs=1e-9)


def test_walk_forward_matches_refits(spark):
    # A made-up hourly series with planted AR structure for one station.
    rng = np.random.default_rng(7)
    y = [100.0, 110.0, 105.0]
    for _ in range(200):
        y.append(20 + 0.5 * y[-1] + 0.2 * y[-2] + 0.1 * y[-3] + rng.normal(scale=2))
    ts = pd.date_range("2017-01-01", periods=len(y), freq="h")
    df = spark.createDataFrame(pd.DataFrame({"station_id": 1, "date_time": ts, "traffic_volume": np.round(y).astype(int)}))
    clean = df.withColumn("date_time", F.col("date_time").cast("timestamp_ntz"))
    pred = TR.walk_forward(clean, n_test=5, p=3).toPandas().sort_values("date_time")
    v = np.round(y)
    for idx, row in enumerate(pred.itertuples()):
        origin = len(v) - 5 + idx
        x = np.array([[1.0, v[t - 1], v[t - 2], v[t - 3]] for t in range(3, origin)])
        b = np.linalg.lstsq(x, v[3:origin], rcond=None)[0]
        assert row.previsto == pytest.approx(float(np.array([1.0, v[origin - 1], v[origin - 2], v[origin - 3]]) @ b),
                                             rel=1e-6)
        assert row.real == v[origin]


def _totals_frame(spark, series: dict[int, list[float]]):
    rows = [(s, d.date(), float(v)) for s, y in series.items() for d, v in zip(pd.date_range("2010-02-05", periods=len(y), freq="7D"), y)]
    return spark.createDataFrame(rows, "store long, week_date date, total double")


def _traffic_frame(spark, series: dict[int, list[float]]):
    """Clean counts made up for the test, one row per hour."""
    parts = [pd.DataFrame({"station_id": s, "date_time": pd.date_range("2017-01-01", periods=len(y), freq="h"), "traffic_volume": np.round(y).astype(int)}) for s, y in series.items()]
    return spark.createDataFrame(pd.concat(parts)).withColumn("date_time", F.col("date_time").cast("timestamp_ntz"))


def test_busy_hours_of_a_constant_station_have_no_correlation(spark):
    rng = np.random.default_rng(2)
    got = TR.busy_hour_counts(_traffic_frame(spark, {1: [10.0] * 72, 2: list(rng.integers(3000, 5000, 240))})).toPandas()
    assert got[got.station_id == 1].r.isna().all() and (got[got.station_id == 1].n_horas == 0).all()
    days = got[got.station_id == 2].sort_values("dia").n_horas.to_numpy(float)
    assert np.allclose(got[got.station_id == 2].r.astype(float), np.corrcoef(days[1:], days[:-1])[0, 1])


def test_window_forecasts_match_refits_across_blocks(spark):
    rng = np.random.default_rng(4)
    y = np.round(1000 + 100 * np.sin(np.arange(90) / 3) + rng.normal(scale=30, size=90))
    clean = _traffic_frame(spark, {1: list(y), 2: [5.0] * 40, 3: list(y[:9])})
    got = TR.window_forecast(clean, window=6, steps=4, block=16).toPandas()
    assert set(got.station_id) == {1, 2} and got[got.station_id == 2][["previsto", "rmse"]].isna().all().all()
    known, recent = y[:-4], y[-5:-11:-1]

    def equation(h):
        ends = range(5, len(known) - h)
        x = np.array([[1.0, *known[e - 5 : e + 1][::-1]] for e in ends])
        return np.linalg.lstsq(x, np.array([known[e + h] for e in ends]), rcond=None)[0]

    direct = [np.concatenate([[1.0], recent]) @ equation(h) for h in range(1, 5)]
    state, rolled = list(recent), []
    for _ in range(4):
        rolled.append(np.array([1.0, *state]) @ equation(1))
        state = [rolled[-1], *state[:-1]]
    for method, expected in (("direto", direct), ("recursivo", rolled)):
        mine = got[(got.station_id == 1) & (got.metodo == method)].sort_values("passo")
        assert np.allclose(mine.previsto.astype(float), expected, rtol=1e-6) and list(mine.real) == list(y[-4:])
        assert np.allclose(mine.rmse.astype(float), np.sqrt(np.mean((y[-4:] - expected) ** 2)))


def test_products_of_windows_are_taken_once_for_all_steps(spark):
    clean = _traffic_frame(spark, {1: [float(v) for v in range(20)]})
    plan = TR.window_forecast(clean, window=6, steps=4)._jdf.queryExecution().optimizedPlan().toString()
    per_block = [line for line in plan.splitlines() if "FlatMapGroupsInPandas" in line]
    assert per_block and not any("passo" in line for line in per_block)


def test_window_forecasts_of_short_series_and_missing_counts(spark):
    rng = np.random.default_rng(9)
    y = [float(v) for v in rng.integers(100, 900, 40)]
    # A window of 3 values needs 4 rows a step. Station 2 has them for the first step only. A count of -1 stands for a missing one.
    clean = _traffic_frame(spark, {1: y, 2: y[:9], 3: y[:5], 4: [*y[:38], -1, y[39]]})
    got = TR.window_forecast(clean.withColumn("traffic_volume", F.expr("nullif(traffic_volume, -1)")), window=3, steps=2, block=8).toPandas()
    found = got.groupby(["station_id", "metodo"]).previsto.count().unstack()
    assert len(got) == 16 and found.direto.to_dict() == {1: 2, 2: 1, 3: 0, 4: 2} and found.recursivo.to_dict() == {1: 2, 2: 2, 3: 0, 4: 2}


def test_each_target_is_fitted_on_the_rows_that_have_it(spark):
    from quadrante.operators.regression import fit_equations
    x, a, b = np.array([1.0, 2, 4, 7, 9]), np.array([3.0, 4, 9, 14, 20]), np.array([5.0, 1, 2, 8])
    full = np.column_stack([np.ones(3), x[:3], a[:3], b[:3]])
    rows = [(1, [float(v) for v in (full.T @ full)[np.triu_indices(4)]], [[7.0, 14.0, 8.0], [9.0, 20.0]]), (2, None, [[7.0, 14.0]])]
    got = {r.k: r.equations for r in fit_equations(spark.createDataFrame(rows, "k int, sums array<double>, late array<array<double>>"), 1, 2).collect()}
    assert np.allclose(got[1][0], np.polyfit(x, a, 1)[::-1]) and np.allclose(got[1][1], np.polyfit(x[:4], b, 1)[::-1]) and got[2] == [None, None]


def test_several_steps_ahead_match_a_plain_window(spark):
    from quadrante.operators.positions import row_leads, with_positions
    df = spark.createDataFrame([(1, i, i * i) for i in range(1, 41)], "k int, t int, v int")
    got = row_leads(with_positions(df, ["k"], "t", F.floor(F.col("t") / 5)), ["k"], "v", 3, block=4)
    assert {r["t"]: r["seguintes"] for r in got.collect()} == {i: [i * i, (i + 1) ** 2, (i + 2) ** 2] for i in range(1, 39)}
    clean = _traffic_frame(spark, {1: list(range(10))})
    assert [tuple(r)[2:] for r in TR.supervised_frame(clean, 2, 3).orderBy("date_time").collect()] == [(i - 2, i - 1, i, i + 1, i + 2) for i in range(2, 8)]
    assert [(r["historia"], r["alvo"]) for r in TR.sequence_windows(clean, 2, 2).orderBy("date_time").collect()] == [([i - 2, i - 1], [i, i + 1]) for i in range(2, 9)]


def test_rows_are_copied_to_both_neighbouring_blocks_in_one_pass(spark):
    from quadrante.operators.positions import with_halo
    df = spark.range(1, 11).select(F.lit(1).alias("k"), F.col("id").alias("pos"))
    copies = with_halo(df, ["k"], 3, block=4, ahead=2)
    moved = {0: (5, 6), 1: (2, 3, 4, 9, 10), 2: (6, 7, 8), 3: (10,)}
    expected = [(1, p, (p - 1) // 4, False) for p in range(1, 11)] + [(1, p, to, True) for to, rows in moved.items() for p in rows]
    assert copies.columns == ["k", "pos", "_block", "_halo"] and sorted(map(tuple, copies.collect())) == sorted(expected)
    assert copies._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_positions_are_taken_for_the_blocks_and_for_the_last_rows_only(spark):
    clean = _traffic_frame(spark, {1: [float(v) for v in range(20)]})
    plan = TR.window_forecast(clean, window=6, steps=4)._jdf.queryExecution().optimizedPlan().toString()
    # The last rows stand twice in the plan, for fitting and for forecasting, but are shuffled once.
    assert sum("Window [row_number()" in line for line in plan.splitlines()) == 3
