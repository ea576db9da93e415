"""Monthly member counts: typing, recoding, quarter-end stocks and size bands.

Member counts are stocks, not flows: a quarter is represented by its last
month, and averages divide monthly sums by three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.numbers import round_half_even
from quadrante.functions.periods import parse_year_month, quarter_label
from quadrante.functions.text import fold_accents
from quadrante.session import materialize

# Contract labels as filed, with the canonical names used in the panel.
CONTRACT_LABELS = {
    "Individual ou familiar": "Individual",
    "Coletivo por adesão": "Adesao",
    "Coletivo empresarial": "Empresarial",
}

# Funding labels after accents are removed; 'Não identificado' is not kept.
FUNDING_LABELS = ["Pre-estabelecido", "Pos-estabelecido"]

MEDICAL_COVERAGE = "Médico-hospitalar"

# Size bands by members: above 100,000 large; 20,000 to 100,000 medium; else small.
SIZE_BANDS = [(100_000, "Grande"), (20_000, "Médio")]
SMALL_BAND = "Pequeno"

PLAN_KEYS = ["cd_ops", "vigencia", "contratacao", "financiamento"]


def typed_member_lines(raw: DataFrame, start: str = "2017-09-01", end: str = "2022-03-01") -> DataFrame:
    """Member lines with a valid month inside [start, end], all labels kept."""
    month = parse_year_month("mes")
    return (raw.select(
        F.col("cd_operadora").alias("cd_ops"),
        F.col("gr_modalidade"), F.col("vigencia_plano"), F.col("gr_contratacao"),
        F.col("tipo_financiamento"), month.alias("id_calendar"),
        F.coalesce(F.col("nr_benef").cast("bigint"), F.lit(0).cast("bigint")).alias("benef"))
        .filter(F.col("id_calendar").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def recode_contract(col: str = "gr_contratacao"):
    c = fold_accents(F.col(col))
    expr = None
    for label, canon in CONTRACT_LABELS.items():
        cond = c == fold_accents(F.lit(label))
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr


def recode_funding(col: str = "tipo_financiamento"):
    c = fold_accents(F.col(col))
    expr = None
    for label in FUNDING_LABELS:
        expr = F.when(c == label, F.lit(label)) if expr is None else expr.when(c == label, F.lit(label))
    return expr


def _in_months(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Lines whose month text may lie inside [start, end]. A plain comparison of
    the raw column, so the Parquet scan applies it before anything is summed."""
    return raw.filter(F.col("mes").between(*[d[:7].replace("-", "") for d in (start, end)]))


LABEL_COLUMNS = ["gr_modalidade", "gr_contratacao", "tipo_financiamento"]


def _label_key(cols: list[str]):
    """One text key for a combination of raw labels. Joining on it, rather
    than on the raw columns, keeps the optimizer from copying the label
    filters back onto every member line."""
    return F.concat_ws("\u001f", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in cols])


def member_vocabulary(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Canonical contract, funding and month of every distinct combination of raw
    labels and month text that is a medical plan of known contract and funding in
    [start, end], keyed by the label key. The vocabulary is tiny next to the member
    lines, so accent folding, recoding and parsing run once per combination instead
    of once per line; the distinct combinations are stored first, so the optimizer
    cannot push the label filter back below the de-duplication onto every line."""
    combos = materialize(raw.select(*LABEL_COLUMNS, "mes").distinct())
    return combos.filter(fold_accents(F.col("gr_modalidade")) == fold_accents(F.lit(MEDICAL_COVERAGE))).select(
        _label_key([*LABEL_COLUMNS, "mes"]).alias("_labels"),
        recode_contract().alias("contratacao"), recode_funding().alias("financiamento"), parse_year_month("mes").alias("id_calendar"),
    ).filter(F.col("contratacao").isNotNull() & F.col("financiamento").isNotNull()
             & F.col("id_calendar").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def member_months(raw: DataFrame, start: str = "2017-09-01", end: str = "2022-03-01") -> DataFrame:
    """Every distinct raw month text that parses to a month inside [start, end],
    keyed by the month key."""
    month = parse_year_month("mes")
    return materialize(raw.select("mes").distinct()).select(_label_key(["mes"]).alias("_mes"),
                                                            month.alias("id_calendar")) \
        .filter(F.col("id_calendar").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def ingest_members(raw: DataFrame, start: str = "2017-09-01", end: str = "2022-03-01") -> DataFrame:
    """Medical plans of known contract and funding, one row per entity, vintage,
    contract, funding and month with the summed member count. Municipality lines,
    repeats and late publications all add up.

    Each line looks up its canonical labels and month in the feed's vocabulary, which
    every task holds: known labels in a few spellings times the months. Lines are then
    summed inside each task before the shuffle, which keeps a dominant entity from
    landing whole in one task, and a report that needs only some months drops the
    others before that sum."""
    raw = _in_months(raw, start, end)
    lines = raw.select(F.col("cd_operadora").alias("cd_ops"), F.col("vigencia_plano").alias("vigencia"),
                       _label_key([*LABEL_COLUMNS, "mes"]).alias("_labels"), F.coalesce(F.col("nr_benef").cast("bigint"), F.lit(0).cast("bigint")).alias("benef"))
    monthly = lines.join(F.broadcast(member_vocabulary(raw, start, end)), "_labels") \
        .groupBy(*PLAN_KEYS, "id_calendar").agg(F.sum("benef").alias("benef"))
    return monthly.select(
        *PLAN_KEYS, "id_calendar", F.year("id_calendar").alias("ano"),
        quarter_label("id_calendar").alias("trimestre"), F.col("benef").cast("bigint").alias("benef"))


def quarter_end_members(monthly: DataFrame) -> DataFrame:
    """Quarter-end stock per plan: the last month's members, the running mean
    of the quarter's months up to it, and how many of its months are present.
    A quarter without its last month has no row."""
    part = Window.partitionBy(*PLAN_KEYS, "trimestre")
    run = part.orderBy("id_calendar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly.select(
        *PLAN_KEYS, "ano", "trimestre", "id_calendar", "benef",
        F.avg("benef").over(run).alias("benefm"),
        F.count(F.lit(1)).over(part).cast("int").alias("n_meses"),
    )
    return out.filter(F.month("id_calendar") % 3 == 0)


def size_bands(raw: DataFrame, month: str = "202203") -> DataFrame:
    """Band each entity by its members in one month over every label."""
    per = (raw.filter(F.col("mes") == month)
           .groupBy(F.col("cd_operadora").alias("cd_ops"))
           .agg(F.sum(F.coalesce(F.col("nr_benef").cast("bigint"), F.lit(0))).alias("benef")))
    band = None
    for floor, name in SIZE_BANDS:
        band = F.when(F.col("benef") > floor, F.lit(name)) if band is None else \
            band.when(F.col("benef") >= floor, F.lit(name))
    return per.select("cd_ops", F.col("benef").cast("bigint").alias("benef"),
                      band.otherwise(F.lit(SMALL_BAND)).alias("port_ops"))


def average_member_stock(raw: DataFrame, start: str = "2017-09-01", end: str = "2022-03-01") -> DataFrame:
    """Market average stock per quarter over every label: sum of the monthly
    counts divided by three, and the number of reporting entities. Lines are
    summed per entity and raw month inside each task first; months are parsed
    once per distinct month text."""
    raw = _in_months(raw, start, end)
    per = raw.groupBy(F.col("cd_operadora").alias("cd_ops"), _label_key(["mes"]).alias("_mes")).agg(
        F.sum(F.coalesce(F.col("nr_benef").cast("bigint"), F.lit(0).cast("bigint"))).alias("benef"))
    lines = per.join(member_months(raw, start, end), "_mes")
    return (lines.groupBy(F.year("id_calendar").alias("ano"),
                          quarter_label("id_calendar").alias("trimestre"))
            .agg(round_half_even(F.sum("benef") / 3.0, 0).cast("bigint").alias("benef"),
                 F.count_distinct("cd_ops").alias("n_ops")))


def contract_member_pivot(monthly: DataFrame, first: str = "2018Q1", last: str = "2021Q4") -> DataFrame:
    """Average quarterly members and entity counts spread wide by contract."""
    rows = monthly.filter(F.col("trimestre").between(first, last))
    names = {"Adesao": "adesao", "Empresarial": "empresarial", "Individual": "individual"}
    wide = rows.groupBy("trimestre").pivot("contratacao", list(names)).agg(
        round_half_even(F.sum("benef") / 3.0, 0).cast("bigint").alias("benef"),
        F.count_distinct("cd_ops").alias("n_ops"))
    return wide.select(
        "trimestre",
        *[F.col(f"{k}_benef").alias(f"benef_{v}") for k, v in names.items()],
        *[F.col(f"{k}_n_ops").alias(f"n_ops_{v}") for k, v in names.items()],
    )
