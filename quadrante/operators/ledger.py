"""Accounting ledger: typing, account decoding and de-accumulation.

Balances are filed year to date. A filing line is kept when its account code
names revenue, claims or ceded risk for a known vintage, contract and funding.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.numbers import parse_decimal_comma
from quadrante.functions.periods import parse_day_first, quarter_label

# Account prefix rules: (measure group, code prefix, required 5th character or None).
ACCOUNT_GROUPS = [
    ("receita", "31111", None),
    ("corr_cedida", "31171", None),
    ("eventos", "411", "1"),
]

# 8th character of the code: plan vintage and contract type.
PLAN_DIGITS = {
    "1": ("A", "Individual"),
    "2": ("P", "Individual"),
    "3": ("A", "Adesao"),
    "4": ("P", "Adesao"),
    "5": ("A", "Empresarial"),
    "6": ("P", "Empresarial"),
}

# 6th character of the code: funding.
FUNDING_DIGITS = {"1": "Pre-estabelecido", "2": "Pos-estabelecido"}

LEDGER_KEYS = ["cd_ops", "vigencia", "contratacao", "financiamento"]


def _lookup(col, mapping: dict, pick=lambda v: v):
    expr = None
    for key, value in mapping.items():
        expr = (F.when(col == key, F.lit(pick(value))) if expr is None
                else expr.when(col == key, F.lit(pick(value))))
    return expr


def typed_ledger_lines(raw: DataFrame) -> DataFrame:
    """Raw ledger lines with parsed date and amount, before any rule.
    ``id_calendar`` is the filing date moved two months on (first day of the
    quarter's last month); ``valido`` is false when date or amount is unusable."""
    d = parse_day_first("data")
    amount = parse_decimal_comma("vl_saldo_final")
    return raw.select(
        F.col("reg_ans").alias("cd_ops"),
        F.col("cd_conta_contabil"),
        F.add_months(d, 2).alias("id_calendar"),
        amount.alias("amount"),
        F.col("data"),
        F.col("vl_saldo_final"),
    ).withColumn("valido", F.col("id_calendar").isNotNull() & F.col("amount").isNotNull())


def decode_accounts(df: DataFrame, code: str = "cd_conta_contabil") -> DataFrame:
    """Add grupo, vigencia, contratacao and financiamento from the account code.
    Codes that match no rule get nulls, which :func:`ingest_ledger` drops."""
    c = F.col(code)
    grupo = None
    for name, prefix, fifth in ACCOUNT_GROUPS:
        cond = c.startswith(prefix)
        if fifth is not None:
            cond = cond & (F.substring(c, 5, 1) == fifth)
        grupo = F.when(cond, F.lit(name)) if grupo is None else grupo.when(cond, F.lit(name))
    plan = F.substring(c, 8, 1)
    funding = F.substring(c, 6, 1)
    return df.select(
        "*",
        grupo.alias("grupo"),
        _lookup(plan, PLAN_DIGITS, lambda v: v[0]).alias("vigencia"),
        _lookup(plan, PLAN_DIGITS, lambda v: v[1]).alias("contratacao"),
        _lookup(funding, FUNDING_DIGITS).alias("financiamento"),
    )


def ingest_ledger(raw: DataFrame) -> DataFrame:
    """Typed and decoded ledger lines that survive the account rules: 9-character
    codes, non-zero valid amounts, a known group, plan digit and funding digit.
    Repeated lines stay repeated."""
    known = reduce(or_, [F.col("cd_conta_contabil").startswith(prefix) for _, prefix, _ in ACCOUNT_GROUPS])
    typed = typed_ledger_lines(raw.filter(known)).filter(
        (F.length("cd_conta_contabil") == 9) & F.col("id_calendar").isNotNull() & (F.col("amount") != 0))
    decoded = decode_accounts(typed)
    return decoded.filter(
        F.col("grupo").isNotNull() & F.col("vigencia").isNotNull() & F.col("financiamento").isNotNull()
    ).select("cd_ops", "cd_conta_contabil", "id_calendar", "grupo", "vigencia",
             "contratacao", "financiamento", "amount")


def rejected_ledger_lines(raw: DataFrame) -> DataFrame:
    """Lines whose date or amount cannot be parsed, kept aside for audit."""
    return typed_ledger_lines(raw).filter(~F.col("valido")).select(
        "cd_ops", "cd_conta_contabil", "data", "vl_saldo_final")


def ledger_measures(lines: DataFrame, keys: list[str] = LEDGER_KEYS) -> DataFrame:
    """Year-to-date revenue and expense per key and quarter: one aggregation with
    conditional sums (expense = claims - ceded), both made absolute. Sums stay
    decimal so totals do not depend on partitioning."""
    zero = F.lit(0).cast("decimal(20,2)")
    g = F.col("grupo")
    agg = lines.groupBy(*keys, "id_calendar").agg(
        F.sum(F.when(g == "receita", F.col("amount"))).alias("rec"),
        F.sum(F.when(g == "eventos", F.col("amount"))).alias("eve"),
        F.sum(F.when(g == "corr_cedida", F.col("amount"))).alias("ced"),
    )
    return agg.select(
        *keys, "id_calendar",
        F.abs(F.coalesce("rec", zero)).alias("ytd_receita"),
        F.abs(F.coalesce("eve", zero) - F.coalesce("ced", zero)).alias("ytd_despesa"),
    )


def deaccumulate(df: DataFrame, keys: list[str], time: str, measures: list[str],
                 absolute: bool = True) -> DataFrame:
    """Year-to-date to per-period values: subtract the previous present row of
    the same keys and year (the year is part of the partition, so January
    restarts). The first present row keeps its value. A skipped period is not
    filled, so the next one carries both."""
    w = Window.partitionBy(*keys, F.year(time)).orderBy(time)
    out = df
    for m in measures:
        diff = F.col(m) - F.coalesce(F.lag(m).over(w), F.lit(0))
        out = out.withColumn(m, F.abs(diff) if absolute else diff)
    return out


def quarterly_ledger_measures(lines: DataFrame) -> DataFrame:
    """Per-quarter revenue and expense per entity, vintage, contract, funding."""
    ytd = ledger_measures(lines)
    q = deaccumulate(ytd.withColumnsRenamed({"ytd_receita": "receita", "ytd_despesa": "despesa"}),
                     LEDGER_KEYS, "id_calendar", ["receita", "despesa"])
    return q.select(
        *LEDGER_KEYS,
        F.year("id_calendar").alias("ano"),
        quarter_label("id_calendar").alias("trimestre"),
        "id_calendar",
        F.col("receita").cast("double").alias("receita"),
        F.col("despesa").cast("double").alias("despesa"),
    )
