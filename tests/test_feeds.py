"""Fault counts of the raw feeds, against SQL and on hand-made lines."""

from __future__ import annotations

import pytest

from quadrante.operators.feeds import feed_quality_report, line_digest
from quadrante.plans import panel as Q
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert assert_same(Q.feed_quality_report(spark, folder), Q.FEED_QUALITY_REPORT_SQL, folder) == 10


def test_each_fault_is_counted(spark):
    # Feed lines made up for the test, some deliberately broken.
    ledger = spark.createDataFrame(
        [("1", "01/01/2020", "-10,5"), ("1", "01/01/2020", "-10,5"), ("1", "30/02/2020", "7"), ("9", "01/01/2020 ", "1.000,0")],
        "reg_ans string, data string, vl_saldo_final string")
    members = spark.createDataFrame(
        [("1", "202013", "202101", 5), ("1", "202001", "202002", None), ("2", "202001", "202001", 3)],
        "cd_operadora string, mes string, id_cmpt string, nr_benef long")
    registry = spark.createDataFrame([("1",), ("2",), ("2",)], "cd_operado string")
    got = {(r.tabela, r.problema): (r.n_linhas, r.n_entidades) for r in feed_quality_report(ledger, members, registry).collect()}
    assert got == {
        ("ledger_balances", "valor_invalido"): (1, 1), ("ledger_balances", "data_invalida"): (2, 2),
        ("ledger_balances", "linha_repetida"): (1, 1), ("ledger_balances", "sem_cadastro"): (1, 1),
        ("member_counts", "mes_invalido"): (1, 1), ("member_counts", "benef_nulo"): (1, 1),
        ("member_counts", "publicacao_tardia"): (1, 1), ("member_counts", "linha_repetida"): (0, 0),
        ("member_counts", "sem_cadastro"): (0, 0), ("operator_registry", "entidade_repetida"): (2, 1)}
    empty = feed_quality_report(ledger.limit(0), members.limit(0), registry.limit(0)).collect()
    assert len(empty) == 10 and all(r.n_linhas == 0 for r in empty)


def test_only_lines_equal_in_every_column_are_copies(spark):
    # Made-up lines whose columns hold the same characters, cut at different places, and the marks that a null might be mistaken for.
    lines = [("1", "ab", "c"), ("1", "a", "bc"), ("1", None, "c"), ("1", "", "c"), ("1", "-", "c"), ("1", "1:a", "b"), ("1", "1", ":ab"), (None, None, None)]
    ledger = spark.createDataFrame([*lines, ("1", None, "c"), (None, None, None), (None, None, None)], "reg_ans string, data string, vl_saldo_final string")
    members = spark.createDataFrame([("1", "202001", "202001", n) for n in (1, 11, None, None)], "cd_operadora string, mes string, id_cmpt string, nr_benef long")
    registry = spark.createDataFrame([("1",)], "cd_operado string")
    got = {r.tabela: (r.n_linhas, r.n_entidades) for r in feed_quality_report(ledger, members, registry).filter("problema = 'linha_repetida'").collect()}
    assert got == {"ledger_balances": (3, 2), "member_counts": (1, 1)}


def test_lines_are_compared_without_moving_their_texts(spark, sf001):
    plan = Q.feed_quality_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line]
    assert moved and not any(text in line for line in moved for text in ("descricao", "vl_saldo_inicial", "cd_municipio"))


def test_a_line_travels_as_twelve_bytes(spark):
    lines = spark.createDataFrame([("1", "a" * 1000), ("2", None), (None, None)], "a string, b string")
    digests = [bytes(r.digest) for r in lines.select(line_digest(lines.columns).alias("digest")).collect()]
    assert len(set(digests)) == 3 and {len(d) for d in digests} == {12}
