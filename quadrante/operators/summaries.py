"""Scaled totals, loss ratios and counts per period and segment.

Money is summed as decimals so a total does not depend on how rows are split
across partitions; the loss ratio is taken from the already rounded totals, as
the published summaries do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrante.functions.numbers import round_half_even

# Divisors named in the segment settings.
UNITS = {"billion": 1e9, "million": 1e6, "unit": 1.0}
DEFAULT_UNIT = "million"

SEGMENT = ["contratacao", "modalidade", "port_ops"]


def exact_sum(col: str | Column) -> Column:
    """Sum of a double column through decimal(38,6), independent of row order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,6)"))


def scaled(total: Column, divisor: Column | float, digits: int = 2) -> Column:
    d = divisor if isinstance(divisor, Column) else F.lit(float(divisor))
    return round_half_even(total.cast("double") / d, digits)


def loss_ratio(despesa: Column, receita: Column) -> Column:
    """100 x expense / revenue, rounded to 2 decimals; null for zero revenue."""
    return F.when(receita.isNull() | (receita == 0), F.lit(None).cast("double")).otherwise(
        round_half_even(F.lit(100.0) * despesa / receita, 2))


def period_summary(panel: DataFrame, by: list[str], money_divisor: float = 1e9,
                   member_divisor: float | None = 1e6) -> DataFrame:
    """Per group: scaled revenue and expense, members (scaled, or the plain sum
    when ``member_divisor`` is None), distinct entities and loss ratio."""
    benef = (scaled(F.sum("benef"), member_divisor) if member_divisor is not None
             else F.sum("benef").cast("bigint"))
    agg = panel.groupBy(*by).agg(
        scaled(exact_sum("receita"), money_divisor).alias("receita"),
        scaled(exact_sum("despesa"), money_divisor).alias("despesa"),
        benef.alias("benef"),
        F.count_distinct("cd_ops").alias("n_ops"),
    )
    return agg.withColumn("pct_despesa", loss_ratio(F.col("despesa"), F.col("receita")))


def market_summary(panel: DataFrame, first: str = "2018Q1", last: str = "2021Q4") -> DataFrame:
    rows = panel.filter(F.col("trimestre").between(first, last))
    return period_summary(rows, ["trimestre"]).select(
        "trimestre", "receita", "despesa", "benef", "n_ops", "pct_despesa")


def segment_rollup(panel: DataFrame, first: str = "2018Q1", last: str = "2021Q4") -> DataFrame:
    """The market summary at four levels in one pass: market, contract,
    contract x type, contract x type x size. ``rollup`` expands each row once
    per level, so distinct counts are recomputed per level. A group whose own
    grouping value is null is dropped from that level only."""
    rows = panel.filter(F.col("trimestre").between(first, last))
    agg = rows.rollup("trimestre", *SEGMENT).agg(
        F.grouping("trimestre").alias("_gt"),
        (F.grouping("contratacao") + F.grouping("modalidade") + F.grouping("port_ops")).alias("_rolled"),
        scaled(exact_sum("receita"), 1e9).alias("receita"),
        scaled(exact_sum("despesa"), 1e9).alias("despesa"),
        scaled(F.sum("benef"), 1e6).alias("benef"),
        F.count_distinct("cd_ops").alias("n_ops"),
    ).filter(F.col("_gt") == 0)
    nivel = (F.lit(3) - F.col("_rolled")).cast("int")
    keep = F.lit(True)
    for i, col in enumerate(SEGMENT):
        keep = keep & ((nivel <= i) | F.col(col).isNotNull())
    return agg.filter(keep).select(
        nivel.alias("nivel"), *SEGMENT, "trimestre", "receita", "despesa", "benef", "n_ops",
        loss_ratio(F.col("despesa"), F.col("receita")).alias("pct_despesa"))


def flag_counts(panel: DataFrame) -> DataFrame:
    """Per quarter: entities, and how many are cancelled, new or unregistered."""
    return panel.groupBy("trimestre").agg(
        F.count_distinct("cd_ops").alias("n_ops"),
        F.count_distinct(F.when(F.col("lg_cancelada"), F.col("cd_ops"))).alias("n_canceladas"),
        F.count_distinct(F.when(F.col("lg_nova_ops"), F.col("cd_ops"))).alias("n_novas"),
        F.count_distinct(F.when(F.col("lg_cancelada").isNull(), F.col("cd_ops"))).alias("n_sem_cadastro"),
    )


STATEMENT_MEASURES = ["receita", "outras_rec", "desp_ast", "desp_adm", "despesas_c", "outras_des"]


def annual_statement_totals(statements: DataFrame, divisor: float = 1e6) -> DataFrame:
    """Six statement measures per year and entity type, in millions."""
    return statements.groupBy("ano", "modalidade").agg(
        *[scaled(F.coalesce(exact_sum(m), F.lit(0).cast("decimal(38,6)")), divisor).alias(m)
          for m in STATEMENT_MEASURES],
        F.count_distinct("operadora").alias("n_ops"),
    )


def unit_divisor(unit: Column) -> Column:
    expr = None
    for name, value in UNITS.items():
        expr = F.when(unit == name, F.lit(value)) if expr is None else expr.when(unit == name, F.lit(value))
    return F.coalesce(expr, F.lit(UNITS[DEFAULT_UNIT]))


def segment_summary(repaired: DataFrame, settings: DataFrame) -> DataFrame:
    """Per segment and quarter of the repaired panel, money in the segment's unit.
    The settings table is one small row per segment."""
    units = settings.select(*SEGMENT, "unidade")
    agg = repaired.groupBy(*SEGMENT, "trimestre").agg(
        exact_sum("receita").alias("_r"), exact_sum("despesa").alias("_d"),
        F.sum("benef").cast("bigint").alias("benef"),
        F.count_distinct("cd_ops").alias("n_ops"))
    j = agg.join(units, SEGMENT, "left")
    div = unit_divisor(F.col("unidade"))
    out = j.select(*SEGMENT, "trimestre",
                   scaled(F.col("_r"), div).alias("receita"),
                   scaled(F.col("_d"), div).alias("despesa"), "benef", "n_ops")
    return out.withColumn("pct_despesa", loss_ratio(F.col("despesa"), F.col("receita")))
