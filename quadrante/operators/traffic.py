"""Hourly counting-station series: cleaning, supervised frames, history
windows, autocorrelations and walk-forward validation.

Station series can be long, so every per-series step uses the distributed row
positions of :mod:`quadrante.operators.positions` instead of one window per
station.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.operators.positions import row_history, row_lags, row_leads, with_halo, with_positions
from quadrante.operators.regression import apply_equation, fit_equations, roll_forward

KEYS = ["station_id"]


def traffic_clean(raw: DataFrame) -> DataFrame:
    """Drop every station-hour that occurs more than once (all copies), then add
    calendar fields and the holiday flag (holiday text other than 'None')."""
    w = Window.partitionBy("station_id", "date_time")
    once = raw.withColumn("_c", F.count(F.lit(1)).over(w)).filter(F.col("_c") == 1)
    ts = F.col("date_time")
    return once.select(
        "station_id", "date_time", "traffic_volume", "temp", "weather_main",
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.hour(ts).alias("hour"), ((F.dayofweek(ts) + 5) % 7).alias("weekday"),
        (F.col("holiday") != "None").alias("feriado"))


def positioned(clean: DataFrame) -> DataFrame:
    """Clean rows with their position in the station's series (daily buckets)."""
    return with_positions(clean.select("station_id", "date_time", "traffic_volume"), KEYS, "date_time",
                          F.to_date("date_time"))


def supervised_frame(clean: DataFrame, n_in: int = 3, n_out: int = 1) -> DataFrame:
    """Rows of the n_in previous values (by row) and the current value ``y``. With ``n_out`` of 2 or more, ``y_2`` and on are the values
    after it, and rows without all of them drop out."""
    p = positioned(clean)
    later = [F.get("seguintes", F.lit(k)).alias(f"y_{k + 1}") for k in range(1, n_out)]
    if later:
        p = row_leads(p, KEYS, "traffic_volume", n_out)
    p = row_lags(p, KEYS, "traffic_volume", list(range(1, n_in + 1)))
    p = p.filter(F.col("pos") > n_in)
    return p.select("station_id", "date_time", *[F.col(f"lag_{k}") for k in range(n_in, 0, -1)],
                    F.col("traffic_volume").alias("y"), *later)


def sequence_windows(clean: DataFrame, window: int = 48, steps: int = 1) -> DataFrame:
    """Every target row with the ``window`` previous values as history. With ``steps`` of 2 or more the target is an array: the row's value and
    those after it."""
    p = positioned(clean)
    if steps > 1:
        p = row_leads(p, KEYS, "traffic_volume", steps)
    p = row_history(p, KEYS, "traffic_volume", window)
    return p.select("station_id", "date_time", "historia", F.col("seguintes" if steps > 1 else "traffic_volume").alias("alvo"))


def window_forecast(clean: DataFrame, window: int = 48, steps: int = 10, block: int = 65536) -> DataFrame:
    """Each station's last ``steps`` rows forecast from the ``window`` values before them, in two ways.

    ``direto`` has an equation for each step; ``recursivo`` applies the first one again and again, its forecasts entering the
    window. Equations are fitted on all windows whose target is not held out. Sums of products are taken once for all steps, per block of
    positions, and then added up, so a long series is shared by many tasks. Stations with too few rows are left out; where an
    equation is not unique, forecasts and error are null."""
    p = positioned(clean).filter(F.col("n") >= window + steps)
    early = p.filter(F.col("pos") <= F.col("n") - steps)
    span = window + steps
    upper = np.triu_indices(1 + span)

    def products(rows: pd.DataFrame) -> pd.DataFrame:
        """Sums over the windows that have a target for every step."""
        rows = rows.sort_values("pos")
        values, own = rows["traffic_volume"].to_numpy(float), ~rows["_halo"].to_numpy(bool)
        # A window belongs to the block of its last value.
        ends = np.flatnonzero(own[window - 1 : max(len(values) - steps, 0)])
        out = []
        if len(ends):
            spans = np.lib.stride_tricks.sliding_window_view(values, span)[ends[0] : ends[-1] + 1]
            x = np.column_stack([np.ones(len(spans)), spans[:, window - 1 :: -1], spans[:, window:]])
            out.append((rows["station_id"].iloc[0], (x.T @ x)[upper]))
        return pd.DataFrame(out, columns=["station_id", "products"])

    blocks = with_halo(early.select("station_id", "pos", "n", "traffic_volume"), KEYS, window - 1, block, ahead=steps)
    parts = blocks.groupBy("station_id", "_block").applyInPandas(products, "station_id long, products array<double>")
    # A block leaves one short row, so even the longest series can be added up in one task.
    places = parts.repartition("station_id").select("station_id", F.posexplode("products").alias("place", "product"))
    sums = places.groupBy("station_id", "place").agg(F.sum("product").alias("product")).groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "product")))["product"].alias("sums"))

    # One short list of rows per station, in order: the last known ones and the held-out ones.
    ends = p.filter(F.col("pos") > F.col("n") - steps - span + 1).groupBy("station_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "date_time", "traffic_volume"))).alias("rows"))
    known = F.slice("rows", F.lit(1), F.size("rows") - steps)["traffic_volume"].cast("array<double>")
    last = ends.select("station_id", F.reverse(known).alias("recent"), F.slice("rows", -steps, steps).alias("held"))
    # The last windows before the held-out rows have targets for the first steps only: as many as there are values after them.
    after = F.filter(F.sequence(F.lit(1), F.lit(steps - 1)), lambda k: k + window <= F.size("recent"))
    late = F.transform(after, lambda k: F.concat(F.slice("recent", k + 1, window), F.reverse(F.slice("recent", 1, k))))
    equations = fit_equations(last.join(sums, "station_id", "left").select("station_id", "sums", late.alias("late")), window, steps)

    first = F.get("equations", F.lit(0))
    rolled = F.when(first.isNotNull(), roll_forward(F.array(first), F.col("recent"), steps))
    ready = last.withColumn("recent", F.slice("recent", 1, window)).join(equations, "station_id", "left").withColumn("rolled", rolled)
    held = ready.select("*", F.posexplode("held").alias("place", "row")).select(
        "*", "row.date_time", F.col("row.traffic_volume").alias("real"), (F.col("place") + 1).alias("passo"))
    both = held.withColumn("metodo", F.explode(F.array(F.lit("direto"), F.lit("recursivo"))))
    direct = apply_equation(F.get("equations", F.col("passo") - 1), F.col("recent"))
    guess = F.when(F.col("metodo") == "direto", direct).otherwise(F.get(F.get("rolled", F.col("passo") - 1), F.lit(0)))
    found = both.select("station_id", "metodo", "passo", "date_time", "real", guess.alias("previsto"))
    of_method = Window.partitionBy("station_id", "metodo")
    error = F.sqrt(F.avg((F.col("real") - F.col("previsto")) ** 2).over(of_method))
    return found.withColumn("rmse", F.when(F.count("previsto").over(of_method) == steps, error))


def autocorrelation(clean: DataFrame, max_lag: int = 20) -> DataFrame:
    """Autocorrelation about the whole-series mean, lags 0..min(max_lag, n-1).
    Lag products are summed per block and then per station."""
    p = positioned(clean)
    mean = p.groupBy(*KEYS).agg(F.avg("traffic_volume").alias("_m"))
    h = with_halo(p.join(mean, KEYS), KEYS, max_lag)
    w = Window.partitionBy(*KEYS, "_block").orderBy("pos")
    dev = F.col("traffic_volume") - F.col("_m")
    h = h.withColumn("_dev", dev)
    for k in range(1, max_lag + 1):
        h = h.withColumn(f"_p{k}", F.col("_dev") * F.lag("_dev", k).over(w))
    h = h.filter(~F.col("_halo"))
    sums = h.groupBy(*KEYS).agg(F.first("n").alias("n"), F.sum(F.col("_dev") * F.col("_dev")).alias("_s0"),
                                *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, max_lag + 1)])
    arr = F.array(*[F.struct(F.lit(k).alias("lag"), (F.col("_s0") if k == 0 else F.col(f"_s{k}")).alias("s"))
                    for k in range(max_lag + 1)])
    long = sums.select(*KEYS, "n", "_s0", F.explode(arr).alias("_a"))
    return long.filter(F.col("_a.lag") <= F.col("n") - 1).select(
        *KEYS, F.col("_a.lag").cast("int").alias("lag"),
        F.when(F.col("_s0") != 0, F.coalesce(F.col("_a.s"), F.lit(0.0)) / F.col("_s0")).alias("acf"))


def _durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations from autocorrelations r[0..K] (r[0] = 1)."""
    k_max = len(r) - 1
    pacf = np.full(k_max + 1, np.nan)
    pacf[0] = 1.0
    phi = np.zeros(k_max + 1)
    v = 1.0
    for k in range(1, k_max + 1):
        acc = r[k] - sum(phi[j] * r[k - j] for j in range(1, k))
        if v == 0:
            break
        a = acc / v
        new = phi.copy()
        new[k] = a
        for j in range(1, k):
            new[j] = phi[j] - a * phi[k - j]
        phi = new
        v = v * (1 - a * a)
        pacf[k] = a
    return pacf


def partial_autocorrelation(acf: DataFrame) -> DataFrame:
    """Durbin-Levinson recursion on each station's autocorrelations (a short
    array per station, solved in its own task)."""
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        sid = pdf["station_id"].iloc[0]
        r = pdf["acf"].to_numpy(dtype=float)
        if len(r) == 0 or not np.isfinite(r).all():
            return pd.DataFrame({"station_id": [sid] * len(r), "lag": pdf["lag"], "pacf": [None] * len(r)})
        p = _durbin_levinson(r)
        return pd.DataFrame({"station_id": sid, "lag": pdf["lag"].astype("int32"), "pacf": p})

    return acf.groupBy(*KEYS).applyInPandas(solve, "station_id long, lag int, pacf double")


def walk_forward(clean: DataFrame, n_test: int = 24, p: int = 3) -> DataFrame:
    """At each of the last ``n_test`` rows of a station, refit an AR(p) with
    intercept by least squares on every earlier row and predict that row.

    The moments of all rows before the first origin are summed by Spark; only
    the last n_test rows (with their lags) go to the per-station solve, which
    adds one row to the moments per origin."""
    lags = list(range(1, p + 1))
    frame = row_lags(positioned(clean), KEYS, "traffic_volume", lags).filter(F.col("pos") > p)
    xcols = [F.lit(1.0)] + [F.col(f"lag_{k}").cast("double") for k in lags]
    y = F.col("traffic_volume").cast("double")
    k = len(xcols)
    first_origin = F.col("n") - n_test + 1
    early = frame.filter(F.col("pos") < first_origin)
    mom = early.groupBy(*KEYS).agg(
        *[F.sum(xcols[i] * xcols[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)],
        *[F.sum(xcols[i] * y).alias(f"xy_{i}") for i in range(k)])
    late = frame.filter(F.col("pos") >= first_origin).select(
        *KEYS, "pos", "date_time", y.alias("y"), *[F.col(f"lag_{j}").cast("double") for j in lags])
    joined = late.join(mom, KEYS, "left")
    names = [f"xx_{i}_{j}" for i in range(k) for j in range(i, k)] + [f"xy_{i}" for i in range(k)]

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        first = pdf.iloc[0]
        xx = np.zeros((k, k))
        xy = np.zeros(k)
        for i in range(k):
            xy[i] = 0.0 if pd.isna(first[f"xy_{i}"]) else first[f"xy_{i}"]
            for j in range(i, k):
                v = first[f"xx_{i}_{j}"]
                xx[i, j] = xx[j, i] = 0.0 if pd.isna(v) else v
        out = []
        for _, row in pdf.iterrows():
            x = np.array([1.0] + [row[f"lag_{j}"] for j in lags])
            pred = None
            if np.linalg.matrix_rank(xx) == k:
                beta = np.linalg.solve(xx, xy)
                pred = float(x @ beta)
            out.append((row["station_id"], row["date_time"], float(row["y"]), pred))
            xx += np.outer(x, x)
            xy += x * row["y"]
        return pd.DataFrame(out, columns=["station_id", "date_time", "real", "previsto"])

    return joined.select(*KEYS, "pos", "date_time", "y", *[f"lag_{j}" for j in lags], *names) \
        .groupBy(*KEYS).applyInPandas(solve, "station_id long, date_time timestamp_ntz, real double, previsto double")


def walk_forward_scores(predictions: DataFrame) -> DataFrame:
    """Per station: origins scored, RMSE, MAE and MAPE (zero actuals skipped)."""
    e = F.col("real") - F.col("previsto")
    ok = predictions.filter(F.col("previsto").isNotNull())
    return ok.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_origens"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(F.col("real") != 0, F.abs(e) / F.abs(F.col("real")))).alias("mape"))


def busy_hour_counts(clean: DataFrame, busy: int = 4000) -> DataFrame:
    """Hours of at least ``busy`` vehicles per station and day, beside the count of the preceding
    calendar day and the station's correlation between the two: how well one day predicts the next.
    The correlation is null with fewer than two pairs or a constant side."""
    days = clean.filter("date_time IS NOT NULL").groupBy("station_id", F.to_date("date_time").alias("dia")) \
        .agg(F.count_if(F.col("traffic_volume") >= busy).alias("n_horas"))
    before = days.select("station_id", F.date_add("dia", 1).alias("dia"), F.col("n_horas").alias("n_anterior"))
    pairs = days.join(before, ["station_id", "dia"], "left")
    # Built from its parts: the aggregate of the correlation itself divides by zero where a side is constant.
    parts = pairs.filter("n_anterior IS NOT NULL").groupBy("station_id").agg(
        F.covar_samp("n_horas", "n_anterior").alias("_c"), F.stddev_samp("n_horas").alias("_sx"), F.stddev_samp("n_anterior").alias("_sy"))
    both = parts.select("station_id", F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_c") / (F.col("_sx") * F.col("_sy"))).alias("r"))
    return pairs.join(both, "station_id", "left").select("station_id", "dia", "n_horas", "n_anterior", "r")
