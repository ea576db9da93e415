"""Report queries against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quadrante.plans import reports as Q
from tests.oracle import assert_same

CASES = [
    ("top_entities_per_quarter", Q.top_entities_per_quarter, Q.TOP_ENTITIES_PER_QUARTER_SQL),
    ("top_entity_history", Q.top_entity_history, Q.TOP_ENTITY_HISTORY_SQL),
    ("ranked_entity_totals", Q.ranked_entity_totals, Q.RANKED_ENTITY_TOTALS_SQL),
    ("unit_cost_profile", Q.unit_cost_profile, Q.UNIT_COST_PROFILE_SQL),
    ("unit_cost_outliers", Q.unit_cost_outliers, Q.UNIT_COST_OUTLIERS_SQL),
    ("unit_cost_change", Q.unit_cost_change, Q.UNIT_COST_CHANGE_SQL),
    ("sector_cost_change", Q.sector_cost_change, Q.SECTOR_COST_CHANGE_SQL),
    ("continuity_flags", Q.continuity_flags, Q.CONTINUITY_FLAGS_SQL),
    ("coverage_report", Q.coverage_report, Q.COVERAGE_REPORT_SQL),
    ("reconcile_sources", Q.reconcile_sources, Q.RECONCILE_SOURCES_SQL),
    ("key_gap_audit", Q.key_gap_audit, Q.KEY_GAP_AUDIT_SQL),
    ("describe_measures", Q.describe_measures, Q.DESCRIBE_MEASURES_SQL),
    ("measure_histogram", Q.measure_histogram, Q.MEASURE_HISTOGRAM_SQL),
    ("measure_density", Q.measure_density, Q.MEASURE_DENSITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), sql, folder, rel=1e-7, abs_tol=1e-9) > 0


def test_histogram_counts_cover_rows(spark, sf001):
    from pyspark.sql import functions as F
    from quadrante.plans import segments
    seg = segments.segment_panel(spark, sf001)
    hist = Q.measure_histogram(spark, sf001).filter("medida = 'receita'")
    a = seg.groupBy("contratacao", "modalidade", "port_ops").count()
    b = hist.groupBy("contratacao", "modalidade", "port_ops").agg(F.sum("n").alias("s"))
    assert a.join(b, ["contratacao", "modalidade", "port_ops"]).filter("count <> s").count() == 0


def test_percentiles_of_uneven_groups(spark):
    import numpy as np
    from quadrante.operators.positions import exact_percentiles
    rng = np.random.default_rng(8)
    groups = {"a": rng.normal(0, 1e6, 501), "b": np.array([3.0]), "c": np.repeat([-2.0, 0.0, 5.5], [70, 1, 40]), "d": rng.normal(0, 1e-3, 200)}
    rows = spark.createDataFrame([(k, float(x)) for k, v in groups.items() for x in v] + [("b", None)], "k string, x double")
    found = {r["k"]: (r["low"], r["high"]) for r in exact_percentiles(rows, ["k"], "x", {"low": 0.1, "high": 0.75}).collect()}
    assert all(np.allclose(found[k], np.percentile(v, [10, 75]), rtol=1e-12) for k, v in groups.items())
    per_group = rows.withColumn("p", F.when(F.col("k") == "c", 0.9).otherwise(0.3))
    own = {r["k"]: r["x"] for r in exact_percentiles(per_group, ["k"], "x", {"x": "p"}).collect()}
    assert all(np.isclose(own[k], np.percentile(v, 90 if k == "c" else 30), rtol=1e-12) for k, v in groups.items())
    whole = exact_percentiles(rows, [], "x", {"half": 0.5}).first()["half"]
    assert np.isclose(whole, np.median(np.concatenate(list(groups.values()))), rtol=1e-12)
