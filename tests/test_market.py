"""Market reports against DuckDB statements, and the laws they state."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quadrante.plans import market as Q
from tests.oracle import assert_same

CASES = [
    ("treated_market_overview", Q.treated_market_overview, Q.TREATED_MARKET_OVERVIEW_SQL),
    ("loss_ratio_drivers", Q.loss_ratio_drivers, Q.LOSS_RATIO_DRIVERS_SQL),
    ("statement_ledger_check", Q.statement_ledger_check, Q.STATEMENT_LEDGER_CHECK_SQL),
    ("member_revisions", Q.member_revisions, Q.MEMBER_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-6) > 0


def test_effects_add_up_to_the_change_of_the_market(spark, sf001):
    found = Q.loss_ratio_drivers(spark, sf001).groupBy("ano").agg(F.sum("contribuicao").alias("c"), F.first("variacao_mercado").alias("v")).collect()
    assert {r["ano"] for r in found} == {2019, 2020, 2021} and all(r["c"] == pytest.approx(r["v"], abs=1e-9) for r in found)


def test_overview_may_be_written_twice(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    first, again = (sorted(map(str, Q.treated_market_overview(spark, sf0001, out).collect())) for _ in range(2))
    assert first == again and os.listdir(os.path.join(out, "segmentos")) and os.listdir(os.path.join(out, "resumo"))
