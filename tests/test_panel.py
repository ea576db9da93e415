"""The panel chain and its market reports against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from quadrante.plans import panel as Q


def test_member_lines_are_shuffled_once_as_sums(spark, sf001):
    plan = Q.member_ingest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) == 1 and "id_calendar" in moved[0] and "gr_modalidade" not in moved[0]
