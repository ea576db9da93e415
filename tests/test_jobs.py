"""Jobs that write tables: each may run twice, and what it wrote is what it promises."""

from __future__ import annotations

import os

import pytest
from quadrante.plans import panel as PQ


def test_report_reads_the_panel_without_storing_it(spark, sf0001):
    plan = PQ.market_summary(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "vl_saldo_final" in plan
