"""Faulty lines of the regulator feeds, counted by kind before a panel is built.

Copies are found by a digest of the whole line, so the shuffle carries a few bytes per line
and spreads the lines of a large entity over all tasks; lines are then summed per entity
inside each task before the next shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrante.functions.periods import parse_day_first


def matches(col: str, pattern: str) -> Column:
    """Whether the whole text, blanks included, has the form; false for null."""
    return F.coalesce(F.col(col).rlike(rf"\A(?:{pattern})\z"), F.lit(False))


MONTH = "[0-9]{4}(0[1-9]|1[0-2])"


def ledger_faults() -> dict[str, Column]:
    real_date = matches("data", "[0-9]{2}/[0-9]{2}/[0-9]{4}") & parse_day_first("data").isNotNull()
    return {"valor_invalido": ~matches("vl_saldo_final", "-?[0-9]+(,[0-9]+)?"), "data_invalida": ~real_date}


def member_faults() -> dict[str, Column]:
    late = matches("mes", MONTH) & matches("id_cmpt", MONTH) & (F.col("id_cmpt") > F.col("mes"))
    return {"mes_invalido": ~matches("mes", MONTH), "benef_nulo": F.col("nr_benef").isNull(), "publicacao_tardia": late}


def _report(per_entity: DataFrame, table: str, faults: list[str]) -> DataFrame:
    """One row per fault from line counts per entity, zeros included."""
    sums = per_entity.agg(*[F.struct(F.coalesce(F.sum(f), F.lit(0)).alias("n_linhas"), F.count_if(F.col(f) > 0).alias("n_entidades")).alias(f)
                            for f in faults])
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("problema"), F.col(f).alias("contagem")) for f in faults])).alias("linha")
    return sums.select(rows).select(F.lit(table).alias("tabela"), "linha.problema", "linha.contagem.n_linhas", "linha.contagem.n_entidades")


def line_digest(columns: list[str]) -> Column:
    """The first 96 bits of the SHA-256 of a line. Each value is preceded by its length
    and null has a mark of its own, so only lines equal in all columns share their digest: among
    a million million different lines, the chance that any two do is about one in 160,000."""
    texts = [F.col(c).cast("string") for c in columns]
    line = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
    return F.unhex(F.left(F.sha2(line, 256), F.lit(24)))


def faulty_lines(lines: DataFrame, table: str, entity: str, faults: dict[str, Column], registry: DataFrame) -> DataFrame:
    """Lines and entities per fault of one feed, with copies beyond the first
    of equal lines and lines of entities that the registry lacks."""
    n = F.col("_n")
    short = lines.select(F.col(entity).alias("_entity"), line_digest(lines.columns).alias("_digest"), *[fault.alias(name) for name, fault in faults.items()])
    # Most lines have no copy: combining them before the shuffle would only fill memory and spill.
    distinct = short.repartition("_digest").groupBy(*short.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_entity = distinct.groupBy("_entity").agg(
        F.sum(n).alias("_lines"), F.sum(n - 1).alias("linha_repetida"),
        *[F.sum(F.when(F.col(name), n).otherwise(0)).alias(name) for name in faults])
    known = registry.select(F.col("cd_operado").alias("_entity")).distinct().withColumn("_known", F.lit(True))
    checked = per_entity.join(known, "_entity", "left").withColumn("sem_cadastro", F.when(F.col("_known").isNull(), F.col("_lines")).otherwise(0))
    return _report(checked, table, [*faults, "linha_repetida", "sem_cadastro"])


def feed_quality_report(ledger: DataFrame, members: DataFrame, registry: DataFrame) -> DataFrame:
    """(tabela, problema, n_linhas, n_entidades) of every kind of fault, also
    those that no line has. A line may count under several faults."""
    repeated = registry.groupBy("cd_operado").count().select(F.when(F.col("count") > 1, F.col("count")).otherwise(0).alias("entidade_repetida"))
    return reduce(DataFrame.unionByName, [
        faulty_lines(ledger, "ledger_balances", "reg_ans", ledger_faults(), registry),
        faulty_lines(members, "member_counts", "cd_operadora", member_faults(), registry),
        _report(repeated, "operator_registry", ["entidade_repetida"])])
