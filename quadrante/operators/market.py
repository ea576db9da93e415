"""Reports on the whole market: wide by year, drivers of the loss ratio, filings compared, late publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.numbers import safe_div
from quadrante.operators.summaries import SEGMENT, exact_sum, scaled

YEARS = (2018, 2019, 2020, 2021)


def overview_by_year(repaired: DataFrame, years: tuple[int, ...] = YEARS) -> DataFrame:
    """Entities, members, revenue and expense (in millions) of each segment, with a column for each year; null in years without rows."""
    totals = repaired.groupBy("contratacao", "port_ops", "modalidade", "ano").agg(
        F.count_distinct("cd_ops").alias("n_ops"), F.sum("benef").cast("bigint").alias("benef"),
        scaled(exact_sum("receita"), 1e6).alias("receita"), scaled(exact_sum("despesa"), 1e6).alias("despesa"))
    columns = [F.max(F.when(F.col("ano") == y, F.col(m))).alias(f"{m}_{y}") for m in ("n_ops", "benef", "receita", "despesa") for y in years]
    return totals.groupBy("contratacao", "port_ops", "modalidade").agg(*columns)


def loss_ratio_drivers(repaired: DataFrame) -> DataFrame:
    """What each segment adds to a year's change of the market's loss ratio.

    A segment acts through its own ratio and through its share of revenue. Both effects are taken at the mean of the two years, so
    they add up exactly to the market's change."""
    yearly = repaired.groupBy(*SEGMENT, "ano").agg(exact_sum("receita").alias("r"), exact_sum("despesa").alias("d"))
    market = yearly.groupBy("ano").agg(F.sum("r").cast("double").alias("mr"), F.sum("d").cast("double").alias("md"))
    market = market.select("ano", "mr", safe_div(100.0 * F.col("md"), F.col("mr")).alias("mi"))
    rows = yearly.join(market, "ano").select(*SEGMENT, "ano", safe_div(F.col("r"), F.col("mr")).alias("peso"), safe_div(100.0 * F.col("d").cast("double"), F.col("r")).alias("indice"))
    # Every row counts for its own year and as the year before of the next one.
    both = rows.select(*SEGMENT, F.explode(F.array(F.struct("ano", F.lit(True).alias("now")), F.struct((F.col("ano") + 1).alias("ano"), F.lit(False).alias("now")))).alias("of"), "peso", "indice")
    pick = lambda c, now: F.max(F.when(F.col("of.now") == now, F.col(c)))
    pairs = both.groupBy(*SEGMENT, F.col("of.ano").alias("ano")).agg(
        F.coalesce(pick("peso", True), F.lit(0.0)).alias("p1"), F.coalesce(pick("peso", False), F.lit(0.0)).alias("p0"), pick("indice", True).alias("i1"), pick("indice", False).alias("i0"))
    pairs = pairs.withColumns({"i1": F.coalesce("i1", "i0"), "i0": F.coalesce("i0", "i1")})
    before = market.select((F.col("ano") + 1).alias("ano"), F.col("mi").alias("mi0"))
    x = pairs.join(market.select("ano", F.col("mi").alias("mi1")), "ano").join(before, "ano")
    own = (F.col("p1") + F.col("p0")) / 2 * (F.col("i1") - F.col("i0"))
    share = (F.col("p1") - F.col("p0")) * ((F.col("i1") + F.col("i0")) / 2 - (F.col("mi1") + F.col("mi0")) / 2)
    return x.select(F.col("ano").cast("int").alias("ano"), *SEGMENT, F.col("p1").alias("peso"), F.col("i1").alias("indice"), own.alias("efeito_indice"),
                    share.alias("efeito_peso"), (own + share).alias("contribuicao"), (F.col("mi1") - F.col("mi0")).alias("variacao_mercado"))


def statement_ledger_check(measures: DataFrame, statements: DataFrame, first: int = 2017, last: int = 2021) -> DataFrame:
    """Yearly revenue and care expense of each entity in its ledger beside its annual statement, with the difference in percent.

    Statement lines that are equal in all columns count once. Entities found in one source only keep their row."""
    ledger = measures.filter(F.col("ano").between(first, last)).groupBy("cd_ops", "ano").agg(
        F.count_distinct("trimestre").alias("n_trimestres"), exact_sum("receita").cast("double").alias("receita_balancete"),
        exact_sum("despesa").cast("double").alias("despesa_balancete"), F.lit(True).alias("l"))
    annual = statements.filter(F.col("ano").between(first, last)).distinct().groupBy(F.col("operadora").alias("cd_ops"), "ano").agg(
        exact_sum("receita").cast("double").alias("receita_anual"), exact_sum("desp_ast").cast("double").alias("despesa_anual"), F.lit(True).alias("a"))
    x = ledger.join(annual, ["cd_ops", "ano"], "full")
    gap = lambda m: safe_div(100.0 * (F.col(f"{m}_balancete") - F.col(f"{m}_anual")), F.col(f"{m}_anual")).alias(f"dif_{m}")
    return x.select("cd_ops", F.col("ano").cast("int").alias("ano"), F.col("l").isNotNull().alias("tem_balancete"), F.col("a").isNotNull().alias("tem_anual"), "n_trimestres",
                    "receita_balancete", "despesa_balancete", "receita_anual", "despesa_anual", gap("receita"), gap("despesa"))


def member_revisions(lines: DataFrame) -> DataFrame:
    """How a month's member total grows with the delay of publication, in months; lines published before their month count as on time."""
    valid = lambda c: F.col(c).rlike("^[0-9]{4}(0[1-9]|1[0-2])$")
    month = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")
    # Months are few, so they are parsed after the lines are summed by their raw text and entity.
    raw = lines.groupBy("mes", "id_cmpt", "cd_operadora").agg(F.sum("nr_benef").alias("benef")).filter(valid("mes") & valid("id_cmpt"))
    late = raw.withColumn("atraso", F.greatest(F.lit(0), month("id_cmpt") - month("mes")).cast("int"))
    x = late.groupBy("mes", "atraso").agg(F.coalesce(F.sum("benef"), F.lit(0)).cast("bigint").alias("benef"), F.count_distinct("cd_operadora").alias("n_ops"))
    whole = Window.partitionBy("mes")
    so_far = F.sum("benef").over(whole.orderBy("atraso").rowsBetween(Window.unboundedPreceding, 0))
    return x.select("mes", "atraso", "benef", "n_ops", so_far.alias("acumulado"), safe_div(100.0 * so_far, F.sum("benef").over(whole)).alias("pct"))
