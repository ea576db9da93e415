"""Segment panels and repair against DuckDB statements, plus the totals law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadrante.plans import segments as Q


def test_repair_keeps_annual_totals(spark, sf001):
    seg = Q.segment_panel(spark, sf001)
    rep = Q.repair_all_segments(spark, sf001)
    keys = ["contratacao", "modalidade", "port_ops", "cd_ops", "ano"]
    a = seg.groupBy(*keys).agg(F.sum("receita").alias("a_r"), F.sum("despesa").alias("a_d"))
    b = rep.groupBy(*keys).agg(F.sum("receita").alias("b_r"), F.sum("despesa").alias("b_d"))
    j = a.join(b, keys)
    bad = j.filter((F.abs(F.col("a_r") - F.col("b_r")) > 1e-4 * F.greatest(F.lit(1.0), F.abs("a_r")))
                   | (F.abs(F.col("a_d") - F.col("b_d")) > 1e-4 * F.greatest(F.lit(1.0), F.abs("a_d"))))
    assert j.count() > 0
    assert bad.count() == 0


def test_impute_spreads_along_index(spark):
    # Worked case: total 400 and the chained index 1, 1.1, 1.21, 1.331.
    from quadrante.operators import repair as RP
    seg_cols = ["contratacao", "modalidade", "port_ops"]
    seg = spark.createDataFrame(
        [("Adesao", "Filantropia", "Grande", "e1", 2019, "2019Q1", 100.0, 100.0),
         ("Adesao", "Filantropia", "Grande", "e1", 2019, "2019Q2", 300.0, 300.0)],
        seg_cols + ["cd_ops", "ano", "trimestre", "receita", "despesa"])
    comp = RP.entity_completeness(seg)
    index = spark.createDataFrame(
        [("Adesao", "Filantropia", "Grande", 2019, f"2019Q{q}", 1, 1.0, 1.0, v, v)
         for q, v in zip(range(1, 5), [1.0, 1.1, 1.21, 1.331])],
        seg_cols + ["ano", "trimestre", "n_peers", "g_receita", "g_despesa", "idx_receita", "idx_despesa"])
    out = RP.impute_missing_quarters(seg, comp, index).orderBy("trimestre").collect()
    assert [round(r.receita, 3) for r in out] == [83.975, 93.975, 104.975, 117.075]
    assert all(r.imputado for r in out)


def test_smooth_worked_case(spark):
    # Worked case: shares 10, 10, 10, 70 reset where above the trigger.
    from quadrante.operators import repair as RP
    seg_cols = ["contratacao", "modalidade", "port_ops"]
    rows = [("c", "m", "p", "e1", 2018, f"2018Q{q}", v, v) for q, v in zip(range(1, 5), [10.0, 10.0, 10.0, 70.0])]
    # Peers hold shares of 0.25 in every quarter, so the median share is 0.25.
    for i in range(2, 6):
        rows += [("c", "m", "p", f"e{i}", 2018, f"2018Q{q}", 25.0, 25.0) for q in range(1, 5)]
    df = spark.createDataFrame(rows, seg_cols + ["cd_ops", "ano", "trimestre", "receita", "despesa"])
    out = RP.smooth_quarter_spikes(df, F.array(F.lit(2018)), F.lit(0.51)).filter("cd_ops = 'e1'") \
        .orderBy("trimestre").collect()
    assert [round(r.receita, 2) for r in out] == [21.25, 21.25, 21.25, 36.25]
    assert sum(r.receita for r in out) == pytest.approx(100.0)


def test_audit_names_what_the_repair_did(spark, sf001):
    from quadrante.plans import segments
    audit = [r.asDict() for r in segments.repaired_panel_audit(spark, sf001).collect()]
    year = ["contratacao", "modalidade", "port_ops", "cd_ops", "ano"]
    assert {tuple(r[c] for c in year) for r in audit} == {tuple(r) for r in segments.segment_panel(spark, sf001).select(*year).collect()}
    assert all(r["total_mantido"] is (None if r["descartado"] else True) for r in audit)
    assert any(r["imputado"] for r in audit) and any(r["suavizado"] for r in audit)


def test_audit_notices_changed_and_dropped_years(spark):
    from quadrante.operators.repair import audit_repair
    columns = "contratacao string, modalidade string, port_ops string, cd_ops string, ano int, trimestre string, receita double, despesa double"
    before = [("c", "m", "p", e, 2018, "2018Q1", 100.0, 50.0) for e in ("same", "changed", "dropped")]
    after = [(*before[0], True, False), (*before[1][:6], 100.0, 50.1, False, True)]
    found = audit_repair(spark.createDataFrame(before, columns), spark.createDataFrame(after, columns + ", imputado boolean, suavizado boolean"))
    assert {r["cd_ops"]: (r["imputado"], r["suavizado"], r["descartado"], r["total_mantido"]) for r in found.collect()} == {
        "same": (True, False, False, True), "changed": (False, True, False, False), "dropped": (False, False, True, None)}
