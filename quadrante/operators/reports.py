"""Reports on the panel: rankings, expense per member, reporting continuity,
source reconciliation, and distributions of segment measures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.numbers import round_half_even
from quadrante.functions.periods import quarter_index
from quadrante.operators.positions import exact_percentiles
from quadrante.operators.summaries import SEGMENT, exact_sum, loss_ratio
from quadrante.session import materialize


# ------------------------------------------------------------------ rankings

def top_entities_per_quarter(panel: DataFrame, k: int = 100) -> DataFrame:
    """The k entities with most revenue in each quarter. The rank filter lets
    Spark cut each quarter to k rows before and after the shuffle."""
    per = panel.groupBy("trimestre", "cd_ops").agg(
        exact_sum("receita").cast("double").alias("receita"),
        exact_sum("despesa").cast("double").alias("despesa"),
        F.sum("benef").cast("bigint").alias("benef"))
    w = Window.partitionBy("trimestre").orderBy(F.col("receita").desc(), F.col("cd_ops").asc())
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("trimestre", F.col("rank").cast("int"), "cd_ops", "receita", "despesa", "benef"))


def top_entity_history(seg: DataFrame, k: int = 100) -> DataFrame:
    """All rows of the entities among each segment's first k entity-years,
    ordered by year ascending and revenue descending."""
    years = seg.groupBy(*SEGMENT, "cd_ops", "ano").agg(exact_sum("receita").alias("rev"))
    w = Window.partitionBy(*SEGMENT).orderBy(F.col("ano").asc(), F.col("rev").desc(), F.col("cd_ops").asc())
    top = years.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k) \
        .select(*SEGMENT, "cd_ops").distinct()
    return seg.join(top, SEGMENT + ["cd_ops"], "left_semi")


def ranked_entity_totals(panel: DataFrame, years: tuple[int, int] = (2018, 2021)) -> DataFrame:
    """Per entity, total revenue, expense and loss ratio over the years, ranked
    within entity type."""
    rows = panel.filter(F.col("ano").between(*years) & F.col("modalidade").isNotNull())
    per = rows.groupBy("modalidade", "cd_ops").agg(
        exact_sum("receita").cast("double").alias("receita"),
        exact_sum("despesa").cast("double").alias("despesa"))
    w = Window.partitionBy("modalidade").orderBy(F.col("receita").desc(), F.col("cd_ops").asc())
    return per.select("modalidade", F.row_number().over(w).cast("int").alias("rank"), "cd_ops",
                      "receita", "despesa",
                      loss_ratio(F.col("despesa"), F.col("receita")).alias("pct_despesa"))


# --------------------------------------------------------- expense per member

def unit_cost_rows(panel: DataFrame) -> DataFrame:
    """Per entity, contract and quarter: expense and members summed over vintage
    and funding, both positive, and dpb = expense / members."""
    rows = panel.filter(F.col("modalidade").isNotNull())
    per = rows.groupBy("cd_ops", "modalidade", "contratacao", "trimestre").agg(
        exact_sum("despesa").cast("double").alias("despesa"),
        F.sum("benef").cast("bigint").alias("benef"))
    per = per.filter((F.col("despesa") > 0) & (F.col("benef") > 0))
    return per.withColumn("dpb", F.col("despesa") / F.col("benef"))


def unit_cost_profile(rows: DataFrame) -> DataFrame:
    by = ["modalidade", "contratacao", "trimestre"]
    spread = exact_percentiles(rows, by, "dpb", {"p25": 0.25, "mediana": 0.5, "p75": 0.75})
    return rows.groupBy(*by).agg(
        (F.sum(F.col("dpb") * F.col("benef")) / F.sum("benef")).alias("media_ponderada"),
        F.sum("benef").cast("bigint").alias("benef_total"),
        F.count_distinct("cd_ops").alias("n_ops"),
        F.min("dpb").alias("minimo"), F.max("dpb").alias("maximo"),
        F.avg("dpb").alias("media"), F.stddev_samp("dpb").alias("desvio"),
    ).join(spread, by).select(*by, "media_ponderada", "benef_total", "n_ops", "minimo", "p25", "mediana", "p75", "maximo", "media", "desvio")


def tukey_fences(rows: DataFrame, value: str, by: list[str], whisker: float = 1.5) -> DataFrame:
    """Per group: lower and upper Tukey fences q1 - w*iqr and q3 + w*iqr."""
    q1, q3 = F.col("q1"), F.col("q3")
    return exact_percentiles(rows, by, value, {"q1": 0.25, "q3": 0.75}).select(
        *by, (q1 - F.lit(whisker) * (q3 - q1)).alias("limite_inferior"),
        (q3 + F.lit(whisker) * (q3 - q1)).alias("limite_superior"))


def unit_cost_outliers(rows: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Flag rows strictly outside the fences of their type, contract and quarter."""
    by = ["modalidade", "contratacao", "trimestre"]
    fences = tukey_fences(rows, "dpb", by, whisker)
    j = rows.join(fences, by)
    return j.select("cd_ops", "modalidade", "contratacao", "trimestre", "dpb", "limite_inferior",
                    "limite_superior",
                    ((F.col("dpb") < F.col("limite_inferior")) | (F.col("dpb") > F.col("limite_superior")))
                    .alias("outlier"))


def iqr_trim(rows: DataFrame, value: str, whisker: float = 1.5) -> DataFrame:
    """Rows whose value lies within the Tukey fences of all rows, ends included."""
    low, high = tukey_fences(rows, value, [], whisker).first()
    return rows.filter(F.col(value).between(F.lit(low), F.lit(high)))


def sector_cost_change(ledger: DataFrame, monthly: DataFrame, profile: DataFrame) -> DataFrame:
    """Distribution of the quarterly change in monthly expense per member, by
    contract type and weighted by members: over all rows (``aparado`` false) and
    over those within the Tukey fences of the whole sector (true).

    Covers established, active entities in quarters with expense, members and all
    three months reported, whose preceding quarter qualifies too."""
    unit = ["cd_ops", "contratacao", "trimestre"]
    cost = ledger.groupBy(*unit).agg(exact_sum("despesa").cast("double").alias("despesa"))
    members = (monthly.groupBy(*unit, "id_calendar").agg(F.sum("benef").alias("benef"))
               .groupBy(*unit).agg(F.avg("benef").alias("benefm"), F.count(F.lit(1)).alias("n_meses")))
    steady = profile.filter(~F.col("lg_cancelada") & ~F.col("lg_nova_ops")).select("cd_ops")
    rows = (cost.join(members.filter("n_meses = 3 AND benefm > 0"), unit).join(steady, "cd_ops").filter("despesa > 0")
            .select(*unit, "benefm", (F.col("despesa") / F.col("benefm") / 3).alias("dpb"), quarter_index("trimestre").alias("_q")))
    w = Window.partitionBy("cd_ops", "contratacao").orderBy("_q")
    rows = materialize(rows.withColumn("_before", F.when(F.lag("_q").over(w) == F.col("_q") - 1, F.lag("dpb").over(w)))
                       .filter("_before IS NOT NULL")
                       .select("cd_ops", "contratacao", "benefm", (100 * (F.col("dpb") / F.col("_before") - 1)).alias("vda")))
    both = rows.withColumn("aparado", F.lit(False)).unionByName(iqr_trim(rows, "vda").withColumn("aparado", F.lit(True)))
    by = ["contratacao", "aparado"]
    spread = exact_percentiles(both, by, "vda", {"p25": 0.25, "mediana": 0.5, "p75": 0.75})
    return both.groupBy(*by).agg(
        F.count_distinct("cd_ops").alias("n_ops"), F.count(F.lit(1)).alias("n_obs"),
        (F.sum(F.col("vda") * F.col("benefm")) / F.sum("benefm")).alias("media_ponderada"), F.sum("benefm").alias("benefm"),
        F.min("vda").alias("minimo"), F.max("vda").alias("maximo"), F.avg("vda").alias("media"), F.stddev_samp("vda").alias("desvio"),
    ).join(spread, by).select(*by, "n_ops", "n_obs", "benefm", "media_ponderada", "minimo", "p25", "mediana", "p75", "maximo", "media", "desvio")


def unit_cost_change(rows: DataFrame) -> DataFrame:
    """Percentage change of dpb against the immediately preceding calendar
    quarter of the same entity and contract; rows without one are dropped."""
    r = rows.withColumn("_qi", quarter_index("trimestre"))
    w = Window.partitionBy("cd_ops", "contratacao").orderBy("_qi")
    r = r.withColumn("dpb_anterior", F.lag("dpb").over(w)).withColumn("_prev_qi", F.lag("_qi").over(w))
    r = r.filter(F.col("_prev_qi") == F.col("_qi") - 1)
    return r.select("cd_ops", "contratacao", "trimestre", "dpb", "dpb_anterior",
                    (F.lit(100.0) * (F.col("dpb") / F.col("dpb_anterior") - 1)).alias("vda"))


# ---------------------------------------------------------------- continuity

def continuity_flags(panel: DataFrame, monthly_members: DataFrame, quarter_members: DataFrame,
                     first: str = "2018Q1", last: str = "2022Q1") -> DataFrame:
    """Per entity and contract over the quarters first..last: months with member
    data, and whether member or expense reporting breaks (a quarter absent or
    below 1, or a month count other than three per quarter)."""
    fy, fq = int(first[:4]), int(first[-1])
    ly, lq = int(last[:4]), int(last[-1])
    n_q = (ly * 4 + lq) - (fy * 4 + fq) + 1
    money = panel.filter(F.col("trimestre").between(first, last)).groupBy("cd_ops", "contratacao", "trimestre") \
        .agg(exact_sum("despesa").alias("d"))
    money_ok = money.groupBy("cd_ops", "contratacao").agg(
        F.count_if(F.col("d") >= 1).alias("q_despesa"))
    qe = quarter_members.filter(F.col("trimestre").between(first, last)).groupBy(
        "cd_ops", "contratacao", "trimestre").agg(F.sum("benef").alias("b"))
    qe_ok = qe.groupBy("cd_ops", "contratacao").agg(F.count_if(F.col("b") >= 1).alias("q_benef"))
    months = monthly_members.filter(F.col("trimestre").between(first, last)).groupBy("cd_ops", "contratacao") \
        .agg(F.count_distinct("id_calendar").cast("int").alias("n_meses"))
    keys = (panel.filter(F.col("trimestre").between(first, last)).select("cd_ops", "contratacao")
            .unionByName(monthly_members.filter(F.col("trimestre").between(first, last))
                         .select("cd_ops", "contratacao")).distinct())
    j = keys.join(months, ["cd_ops", "contratacao"], "left") \
        .join(qe_ok, ["cd_ops", "contratacao"], "left").join(money_ok, ["cd_ops", "contratacao"], "left")
    n_meses = F.coalesce(F.col("n_meses"), F.lit(0)).cast("int")
    return j.select(
        "cd_ops", "contratacao", n_meses.alias("n_meses"),
        ((F.coalesce("q_benef", F.lit(0)) < n_q) | (n_meses != 3 * n_q)).alias("flag_benef"),
        (F.coalesce("q_despesa", F.lit(0)) < n_q).alias("flag_despesa"))


def coverage_report(panel: DataFrame, flags: DataFrame, first: str = "2018Q1", last: str = "2022Q1") -> DataFrame:
    """Share of members and expense held by entity-contracts with clean reporting."""
    clean = flags.filter(~F.col("flag_benef") & ~F.col("flag_despesa")).select(
        "cd_ops", "contratacao", F.lit(True).alias("_clean"))
    rows = panel.filter(F.col("trimestre").between(first, last)).join(clean, ["cd_ops", "contratacao"], "left")
    is_clean = F.coalesce(F.col("_clean"), F.lit(False))
    g = rows.groupBy("trimestre").agg(
        F.sum("benef").alias("tb"), exact_sum("despesa").alias("td"),
        F.sum(F.when(is_clean, F.col("benef"))).alias("cb"),
        exact_sum(F.when(is_clean, F.col("despesa"))).alias("cd"),
        F.count_distinct(F.when(F.col("benef") > 0, F.col("cd_ops"))).alias("n_ops_benef"),
        F.count_distinct(F.when(F.col("despesa") > 0, F.col("cd_ops"))).alias("n_ops_despesa"))

    def pct(c, t):
        return F.when(F.col(t).isNull() | (F.col(t) == 0), F.lit(None).cast("double")).otherwise(
            round_half_even(F.lit(100.0) * F.coalesce(F.col(c), F.lit(0)).cast("double") / F.col(t).cast("double"), 2))

    return g.select("trimestre", pct("cb", "tb").alias("pct_benef"), pct("cd", "td").alias("pct_despesa"),
                    "n_ops_benef", "n_ops_despesa")


# ------------------------------------------------------------ reconciliation

def _money_by_contract(money: DataFrame) -> DataFrame:
    return money.groupBy("cd_ops", "contratacao", "trimestre").agg(
        exact_sum("receita").cast("double").alias("receita"),
        exact_sum("despesa").cast("double").alias("despesa"))


def _members_by_contract(quarter_members: DataFrame) -> DataFrame:
    return quarter_members.groupBy("cd_ops", "contratacao", "trimestre").agg(
        F.sum("benef").cast("bigint").alias("benef"))


def reconcile_sources(money: DataFrame, quarter_members: DataFrame, profile: DataFrame) -> DataFrame:
    """Money and members side by side per entity, contract and quarter (full
    outer join), for entities with a profile row."""
    m = _money_by_contract(money).withColumn("tem_dinheiro", F.lit(True))
    b = _members_by_contract(quarter_members).withColumn("tem_benef", F.lit(True))
    j = m.join(b, ["cd_ops", "contratacao", "trimestre"], "full")
    j = j.join(profile.select("cd_ops", "modalidade", "port_ops"), "cd_ops")
    return j.select("cd_ops", "contratacao", "trimestre", "receita", "despesa", "benef", "modalidade", "port_ops",
                    F.coalesce("tem_dinheiro", F.lit(False)).alias("tem_dinheiro"),
                    F.coalesce("tem_benef", F.lit(False)).alias("tem_benef"))


def key_gap_audit(money: DataFrame, quarter_members: DataFrame) -> DataFrame:
    """Keys present in one source and not the other."""
    keys = ["cd_ops", "contratacao", "trimestre"]
    a = money.select(*keys).distinct()
    b = quarter_members.select(*keys).distinct()
    only_money = a.join(b, keys, "left_anti").select(F.lit("so_dinheiro").alias("lado"), *keys)
    only_members = b.join(a, keys, "left_anti").select(F.lit("so_benef").alias("lado"), *keys)
    return only_money.unionByName(only_members)


# ------------------------------------------------------------- distributions

def long_measures(seg: DataFrame, measures: list[str] = ("receita", "despesa")) -> DataFrame:
    """Stack measures into (medida, valor) rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast("double").alias("valor")) for m in measures])
    others = [c for c in seg.columns if c not in measures]
    return seg.select(*others, F.explode(pairs).alias("_p")).select(*others, "_p.medida", "_p.valor")


def describe_measures(seg: DataFrame) -> DataFrame:
    long, by = long_measures(seg), [*SEGMENT, "ano", "medida"]
    spread = exact_percentiles(long, by, "valor", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return long.groupBy(*by).agg(
        F.count("valor").alias("n"), F.avg("valor").alias("media"), F.stddev_samp("valor").alias("desvio"),
        F.min("valor").alias("minimo"), F.max("valor").alias("maximo"),
    ).join(spread, by).select(*by, "n", "media", "desvio", "minimo", "p25", "p50", "p75", "maximo")


def measure_histogram(seg: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bin counts between the minimum and maximum of each segment
    measure; the last bin is closed. Empty bins are listed with count 0."""
    long = long_measures(seg)
    by = SEGMENT + ["medida"]
    rng = long.groupBy(*by).agg(F.min("valor").alias("_mn"), F.max("valor").alias("_mx"))
    rng = rng.select(*by,
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    counted = long.join(rng, by).withColumn(
        "bin", F.least(F.floor((F.col("valor") - F.col("_lo")) / width), F.lit(bins - 1)).cast("int") + 1)
    counts = counted.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    return out.select(*by, "bin",
                      (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                      (F.col("_lo") + F.col("bin") * width).alias("hi"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


REACH = 40.0


def measure_density(seg: DataFrame, points: int = 1000) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on a grid of ``points``
    from min - range/2 to max + range/2. Each value adds its kernel to the grid
    points where the kernel is not zero, inside its task, and the partial sums
    are combined before the shuffle, so a segment is never gathered into one
    task; the full grid is joined back so every point has a row."""
    long = long_measures(seg)
    by = SEGMENT + ["medida"]
    st = long.groupBy(*by).agg(F.count("valor").alias("_n"), F.stddev_samp("valor").alias("_s"),
                               F.min("valor").alias("_mn"), F.max("valor").alias("_mx"),
                               F.count_distinct("valor").alias("_nd")).filter(F.col("_nd") >= 2)
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))) \
        .withColumn("_lo", F.col("_mn") - (F.col("_mx") - F.col("_mn")) / 2.0) \
        .withColumn("_step", (F.col("_mx") - F.col("_mn")) * 2.0 / float(points - 1))
    # a value only reaches grid points within REACH bandwidths: beyond about
    # 38.6 the Gaussian term underflows to exactly 0.0 in double precision
    first = F.greatest(F.lit(1), (F.ceil((F.col("valor") - REACH * F.col("_h") - F.col("_lo")) / F.col("_step")) + 1)
                       .cast("int"))
    last = F.least(F.lit(points), (F.floor((F.col("valor") + REACH * F.col("_h") - F.col("_lo")) / F.col("_step")) + 1)
                   .cast("int"))
    reach = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    j = long.join(st, by).select(*by, "valor", "_h", "_lo", "_step", F.explode(reach).alias("ponto"))
    x = F.col("_lo") + (F.col("ponto") - 1) * F.col("_step")
    z = (x - F.col("valor")) / F.col("_h")
    kern = F.exp(-(z * z) / 2.0) / (F.col("_h") * math.sqrt(2 * math.pi))
    sums = j.groupBy(*by, "ponto").agg(F.sum(kern).alias("_k"))
    grid = st.select(*by, "_n", "_lo", "_step", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("ponto"))
    full = grid.join(sums, by + ["ponto"], "left")
    return full.select(*by, F.col("ponto").cast("int"),
                       (F.col("_lo") + (F.col("ponto") - 1) * F.col("_step")).alias("x"),
                       (F.coalesce(F.col("_k"), F.lit(0.0)) / F.col("_n")).alias("densidade"))
