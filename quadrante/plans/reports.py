"""Report queries over the panel and the segment panel.

Query functions take (spark, folder of input tables). The ``*_SQL`` constants
state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadrante.functions.stats import percentile_sql
from quadrante.operators import reports as RE
from quadrante.operators.members import quarter_end_members
from quadrante.plans import panel as PQ
from quadrante.plans import segments as SQ
from quadrante.plans.sqlcompose import compose
from quadrante.session import materialize


def top_entities_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return RE.top_entities_per_quarter(PQ.build_panel(spark, folder), k=100)


def top_entity_history(spark: SparkSession, folder: str) -> DataFrame:
    return RE.top_entity_history(SQ.segment_panel(spark, folder), k=100)


def ranked_entity_totals(spark: SparkSession, folder: str) -> DataFrame:
    return RE.ranked_entity_totals(PQ.build_panel(spark, folder))


def _unit_cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(RE.unit_cost_rows(PQ.build_panel(spark, folder)))


def unit_cost_profile(spark: SparkSession, folder: str) -> DataFrame:
    return RE.unit_cost_profile(_unit_cost_rows(spark, folder))


def unit_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return RE.unit_cost_outliers(_unit_cost_rows(spark, folder))


def unit_cost_change(spark: SparkSession, folder: str) -> DataFrame:
    return RE.unit_cost_change(_unit_cost_rows(spark, folder))


def sector_cost_change(spark: SparkSession, folder: str) -> DataFrame:
    return RE.sector_cost_change(PQ.quarterly_ledger_measures(spark, folder), PQ.member_ingest(spark, folder), PQ.operator_profile(spark, folder))


def _continuity_flags(spark: SparkSession, folder: str, panel: DataFrame) -> DataFrame:
    monthly = materialize(PQ.member_ingest(spark, folder))
    return RE.continuity_flags(panel, monthly, quarter_end_members(monthly))


def continuity_flags(spark: SparkSession, folder: str) -> DataFrame:
    return _continuity_flags(spark, folder, PQ.build_panel(spark, folder))


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    panel = PQ.stored_panel(spark, folder)
    return RE.coverage_report(panel, _continuity_flags(spark, folder, panel))


def reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    return RE.reconcile_sources(PQ.quarterly_ledger_measures(spark, folder),
                                PQ.quarter_end_members(spark, folder), PQ.operator_profile(spark, folder))


def key_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    return RE.key_gap_audit(PQ.quarterly_ledger_measures(spark, folder), PQ.quarter_end_members(spark, folder))


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    return RE.describe_measures(SQ.segment_panel(spark, folder))


def measure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return RE.measure_histogram(SQ.segment_panel(spark, folder))


def measure_density(spark: SparkSession, folder: str) -> DataFrame:
    return RE.measure_density(SQ.segment_panel(spark, folder))


# ------------------------------------------------------------- reference SQL

_SEG = "contratacao, modalidade, port_ops"


def _p(values: str, p: str) -> str:
    return percentile_sql(f"list_sort(list({values}))", p)


TOP_ENTITIES_PER_QUARTER_SQL = compose(PQ.PANEL_STEPS, """
SELECT trimestre, rank, cd_ops, receita, despesa, benef FROM (
  SELECT trimestre, cd_ops, receita, despesa, benef,
    row_number() OVER (PARTITION BY trimestre ORDER BY receita DESC, cd_ops ASC)::int AS rank
  FROM (SELECT trimestre, cd_ops, sum(CAST(receita AS DECIMAL(38,6)))::double AS receita,
          sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa, sum(benef)::bigint AS benef
        FROM panel GROUP BY trimestre, cd_ops) t
) r WHERE rank <= 100
""")

TOP_ENTITY_HISTORY_SQL = compose(SQ.SEGMENT_STEPS, f"""
SELECT s.* FROM segment_panel s
WHERE EXISTS (
  SELECT 1 FROM (
    SELECT {_SEG}, cd_ops, row_number() OVER (PARTITION BY {_SEG} ORDER BY ano ASC, rev DESC, cd_ops ASC) AS rn
    FROM (SELECT {_SEG}, cd_ops, ano, sum(CAST(receita AS DECIMAL(38,6))) AS rev FROM segment_panel
          GROUP BY {_SEG}, cd_ops, ano) y
  ) t
  WHERE t.rn <= 100 AND t.contratacao = s.contratacao AND t.modalidade = s.modalidade
    AND t.port_ops = s.port_ops AND t.cd_ops = s.cd_ops)
""")

RANKED_ENTITY_TOTALS_SQL = compose(PQ.PANEL_STEPS, f"""
SELECT modalidade, row_number() OVER (PARTITION BY modalidade ORDER BY receita DESC, cd_ops ASC)::int AS rank,
  cd_ops, receita, despesa, {PQ.loss_ratio_sql('despesa', 'receita')} AS pct_despesa
FROM (SELECT modalidade, cd_ops, sum(CAST(receita AS DECIMAL(38,6)))::double AS receita,
        sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa
      FROM panel WHERE ano BETWEEN 2018 AND 2021 AND modalidade IS NOT NULL GROUP BY modalidade, cd_ops) t
""")

UNIT_COST_STEP = """
SELECT *, despesa / benef AS dpb FROM (
  SELECT cd_ops, modalidade, contratacao, trimestre, sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa,
    sum(benef)::bigint AS benef
  FROM panel WHERE modalidade IS NOT NULL GROUP BY cd_ops, modalidade, contratacao, trimestre
) t WHERE despesa > 0 AND benef > 0
"""

UNIT_COST_STEPS = PQ.PANEL_STEPS + [("unit_cost", UNIT_COST_STEP)]

UNIT_COST_PROFILE_SQL = compose(UNIT_COST_STEPS, f"""
SELECT modalidade, contratacao, trimestre, sum(dpb * benef) / sum(benef) AS media_ponderada,
  sum(benef)::bigint AS benef_total, count(DISTINCT cd_ops) AS n_ops,
  min(dpb) AS minimo, {_p('dpb', '0.25')} AS p25, {_p('dpb', '0.5')} AS mediana, {_p('dpb', '0.75')} AS p75,
  max(dpb) AS maximo, avg(dpb) AS media, stddev_samp(dpb) AS desvio
FROM unit_cost GROUP BY modalidade, contratacao, trimestre
""")

FENCES_STEP = f"""
SELECT modalidade, contratacao, trimestre, q1 - 1.5 * (q3 - q1) AS limite_inferior, q3 + 1.5 * (q3 - q1) AS limite_superior
FROM (SELECT modalidade, contratacao, trimestre, {_p('dpb', '0.25')} AS q1, {_p('dpb', '0.75')} AS q3
      FROM unit_cost GROUP BY modalidade, contratacao, trimestre) t
"""

UNIT_COST_OUTLIERS_SQL = compose(UNIT_COST_STEPS + [("fences", FENCES_STEP)], """
SELECT u.cd_ops, u.modalidade, u.contratacao, u.trimestre, u.dpb, f.limite_inferior, f.limite_superior,
  (u.dpb < f.limite_inferior OR u.dpb > f.limite_superior) AS outlier
FROM unit_cost u JOIN fences f USING (modalidade, contratacao, trimestre)
""")

UNIT_COST_CHANGE_SQL = compose(UNIT_COST_STEPS, """
SELECT cd_ops, contratacao, trimestre, dpb, dpb_anterior, 100.0 * (dpb / dpb_anterior - 1) AS vda FROM (
  SELECT *, lag(dpb) OVER w AS dpb_anterior, lag(qi) OVER w AS prev_qi FROM (
    SELECT *, substr(trimestre, 1, 4)::int * 4 + substr(trimestre, 6, 1)::int - 1 AS qi FROM unit_cost) t
  WINDOW w AS (PARTITION BY cd_ops, contratacao ORDER BY qi)
) x WHERE prev_qi = qi - 1
""")

CONTINUITY_STEP = """
SELECT k.cd_ops, k.contratacao, coalesce(m.n_meses, 0)::int AS n_meses,
  (coalesce(b.q_benef, 0) < 17 OR coalesce(m.n_meses, 0) <> 51) AS flag_benef,
  coalesce(d.q_despesa, 0) < 17 AS flag_despesa
FROM (
  SELECT DISTINCT cd_ops, contratacao FROM panel WHERE trimestre BETWEEN '2018Q1' AND '2022Q1'
  UNION
  SELECT DISTINCT cd_ops, contratacao FROM member_ingest WHERE trimestre BETWEEN '2018Q1' AND '2022Q1'
) k
LEFT JOIN (SELECT cd_ops, contratacao, count(DISTINCT id_calendar) AS n_meses FROM member_ingest
           WHERE trimestre BETWEEN '2018Q1' AND '2022Q1' GROUP BY cd_ops, contratacao) m USING (cd_ops, contratacao)
LEFT JOIN (SELECT cd_ops, contratacao, count(*) FILTER (WHERE b >= 1) AS q_benef
           FROM (SELECT cd_ops, contratacao, trimestre, sum(benef) AS b FROM quarter_end_members
                 WHERE trimestre BETWEEN '2018Q1' AND '2022Q1' GROUP BY cd_ops, contratacao, trimestre) t
           GROUP BY cd_ops, contratacao) b USING (cd_ops, contratacao)
LEFT JOIN (SELECT cd_ops, contratacao, count(*) FILTER (WHERE d >= 1) AS q_despesa
           FROM (SELECT cd_ops, contratacao, trimestre, sum(CAST(despesa AS DECIMAL(38,6))) AS d FROM panel
                 WHERE trimestre BETWEEN '2018Q1' AND '2022Q1' GROUP BY cd_ops, contratacao, trimestre) t
           GROUP BY cd_ops, contratacao) d USING (cd_ops, contratacao)
"""

CONTINUITY_STEPS = PQ.PANEL_STEPS + [("continuity_flags", CONTINUITY_STEP)]
CONTINUITY_FLAGS_SQL = compose(CONTINUITY_STEPS, "SELECT * FROM continuity_flags")


def _pct_sql(c: str, t: str) -> str:
    return f"CASE WHEN {t} IS NULL OR {t} = 0 THEN NULL ELSE {PQ.round2(f'100.0 * CAST(coalesce({c}, 0) AS DOUBLE) / CAST({t} AS DOUBLE)')} END"


COVERAGE_REPORT_SQL = compose(CONTINUITY_STEPS, f"""
SELECT trimestre, {_pct_sql('cb', 'tb')} AS pct_benef, {_pct_sql('cd', 'td')} AS pct_despesa, n_ops_benef, n_ops_despesa
FROM (
  SELECT p.trimestre, sum(p.benef) AS tb, sum(CAST(p.despesa AS DECIMAL(38,6))) AS td,
    sum(CASE WHEN c.ok THEN p.benef END) AS cb,
    sum(CASE WHEN c.ok THEN CAST(p.despesa AS DECIMAL(38,6)) END) AS cd,
    count(DISTINCT CASE WHEN p.benef > 0 THEN p.cd_ops END) AS n_ops_benef,
    count(DISTINCT CASE WHEN p.despesa > 0 THEN p.cd_ops END) AS n_ops_despesa
  FROM panel p
  LEFT JOIN (SELECT cd_ops, contratacao, true AS ok FROM continuity_flags WHERE NOT flag_benef AND NOT flag_despesa) c
    USING (cd_ops, contratacao)
  WHERE p.trimestre BETWEEN '2018Q1' AND '2022Q1'
  GROUP BY p.trimestre
) t
""")

RECONCILE_SOURCES_SQL = compose(PQ.PANEL_STEPS, """
SELECT coalesce(m.cd_ops, b.cd_ops) AS cd_ops, coalesce(m.contratacao, b.contratacao) AS contratacao,
  coalesce(m.trimestre, b.trimestre) AS trimestre, m.receita, m.despesa, b.benef, p.modalidade, p.port_ops,
  m.cd_ops IS NOT NULL AS tem_dinheiro, b.cd_ops IS NOT NULL AS tem_benef
FROM (SELECT cd_ops, contratacao, trimestre, sum(CAST(receita AS DECIMAL(38,6)))::double AS receita,
        sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa
      FROM quarterly_ledger_measures GROUP BY cd_ops, contratacao, trimestre) m
FULL OUTER JOIN (SELECT cd_ops, contratacao, trimestre, sum(benef)::bigint AS benef FROM quarter_end_members
                 GROUP BY cd_ops, contratacao, trimestre) b
  ON m.cd_ops = b.cd_ops AND m.contratacao = b.contratacao AND m.trimestre = b.trimestre
JOIN operator_profile p ON p.cd_ops = coalesce(m.cd_ops, b.cd_ops)
""")

KEY_GAP_AUDIT_SQL = compose(PQ.LEDGER_STEPS + PQ.MEMBER_STEPS, """
SELECT 'so_dinheiro' AS lado, * FROM (
  SELECT DISTINCT cd_ops, contratacao, trimestre FROM quarterly_ledger_measures
  EXCEPT SELECT DISTINCT cd_ops, contratacao, trimestre FROM quarter_end_members)
UNION ALL
SELECT 'so_benef' AS lado, * FROM (
  SELECT DISTINCT cd_ops, contratacao, trimestre FROM quarter_end_members
  EXCEPT SELECT DISTINCT cd_ops, contratacao, trimestre FROM quarterly_ledger_measures)
""")

LONG_STEP = f"""
SELECT {_SEG}, cd_ops, ano, trimestre, 'receita' AS medida, receita AS valor FROM segment_panel
UNION ALL
SELECT {_SEG}, cd_ops, ano, trimestre, 'despesa' AS medida, despesa AS valor FROM segment_panel
"""

LONG_STEPS = SQ.SEGMENT_STEPS + [("seg_long", LONG_STEP)]

DESCRIBE_MEASURES_SQL = compose(LONG_STEPS, f"""
SELECT {_SEG}, ano, medida, count(valor) AS n, avg(valor) AS media, stddev_samp(valor) AS desvio,
  min(valor) AS minimo, {_p('valor', '0.25')} AS p25, {_p('valor', '0.5')} AS p50, {_p('valor', '0.75')} AS p75,
  max(valor) AS maximo
FROM seg_long GROUP BY {_SEG}, ano, medida
""")

HIST_RANGE_STEP = f"""
SELECT {_SEG}, medida,
  CASE WHEN min(valor) = max(valor) THEN min(valor) - 0.5 ELSE min(valor) END AS lo0,
  CASE WHEN min(valor) = max(valor) THEN max(valor) + 0.5 ELSE max(valor) END AS hi0
FROM seg_long GROUP BY {_SEG}, medida
"""

MEASURE_HISTOGRAM_SQL = compose(LONG_STEPS + [("hist_range", HIST_RANGE_STEP)], f"""
SELECT r.contratacao, r.modalidade, r.port_ops, r.medida, b.bin::int AS bin,
  r.lo0 + (b.bin - 1) * ((r.hi0 - r.lo0) / 10.0) AS lo, r.lo0 + b.bin * ((r.hi0 - r.lo0) / 10.0) AS hi,
  coalesce(c.n, 0)::bigint AS n
FROM hist_range r CROSS JOIN range(1, 11) b(bin)
LEFT JOIN (
  SELECT l.contratacao, l.modalidade, l.port_ops, l.medida,
    least(floor((l.valor - r.lo0) / ((r.hi0 - r.lo0) / 10.0)), 9)::int + 1 AS bin, count(*) AS n
  FROM seg_long l JOIN hist_range r USING ({_SEG}, medida)
  GROUP BY ALL
) c ON c.contratacao = r.contratacao AND c.modalidade = r.modalidade AND c.port_ops = r.port_ops
   AND c.medida = r.medida AND c.bin = b.bin
""")

MEASURE_DENSITY_SQL = compose(LONG_STEPS, f"""
SELECT s.contratacao, s.modalidade, s.port_ops, s.medida, g.ponto::int AS ponto,
  s.lo + (g.ponto - 1) * s.step AS x,
  sum(exp(-(((s.lo + (g.ponto - 1) * s.step) - l.valor) / s.h) * (((s.lo + (g.ponto - 1) * s.step) - l.valor) / s.h) / 2.0)
      / (s.h * sqrt(2 * pi()))) / s.n AS densidade
FROM (
  SELECT {_SEG}, medida, count(valor) AS n,
    stddev_samp(valor) * pow(count(valor)::double, -0.2) AS h,
    min(valor) - (max(valor) - min(valor)) / 2.0 AS lo,
    (max(valor) - min(valor)) * 2.0 / 999.0 AS step
  FROM seg_long GROUP BY {_SEG}, medida HAVING count(DISTINCT valor) >= 2
) s
CROSS JOIN range(1, 1001) g(ponto)
JOIN seg_long l USING ({_SEG}, medida)
GROUP BY s.contratacao, s.modalidade, s.port_ops, s.medida, g.ponto, s.lo, s.step, s.n
""")

SECTOR_COST_CHANGE_SQL = compose(PQ.LEDGER_STEPS + PQ.MEMBER_STEPS + PQ.PROFILE_STEPS + [
    ("cost", "SELECT cd_ops, contratacao, trimestre, sum(CAST(despesa AS DECIMAL(38,6)))::double AS despesa FROM quarterly_ledger_measures GROUP BY ALL"),
    ("members", """
SELECT cd_ops, contratacao, trimestre, avg(b) AS benefm, count(*) AS months
FROM (SELECT cd_ops, contratacao, trimestre, id_calendar, sum(benef) AS b FROM member_ingest GROUP BY ALL) t GROUP BY cd_ops, contratacao, trimestre"""),
    ("unit_cost", """
SELECT c.cd_ops, c.contratacao, benefm, despesa / benefm / 3 AS dpb, left(c.trimestre, 4)::int * 4 + right(c.trimestre, 1)::int AS q
FROM cost c JOIN members m ON m.cd_ops = c.cd_ops AND m.contratacao = c.contratacao AND m.trimestre = c.trimestre
JOIN operator_profile p ON p.cd_ops = c.cd_ops
WHERE NOT lg_cancelada AND NOT lg_nova_ops AND despesa > 0 AND benefm > 0 AND months = 3"""),
    ("change", """
SELECT a.cd_ops, a.contratacao, a.benefm, 100 * (a.dpb / b.dpb - 1) AS vda
FROM unit_cost a JOIN unit_cost b ON b.cd_ops = a.cd_ops AND b.contratacao = a.contratacao AND b.q = a.q - 1"""),
    ("fences", "SELECT quantile_cont(vda, 0.25) AS q1, quantile_cont(vda, 0.75) AS q3 FROM change"),
    ("both_forms", """
SELECT *, false AS aparado FROM change
UNION ALL SELECT change.*, true FROM change, fences WHERE vda BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""),
], """
SELECT contratacao, aparado, count(DISTINCT cd_ops) AS n_ops, count(*) AS n_obs, sum(benefm) AS benefm,
  sum(vda * benefm) / sum(benefm) AS media_ponderada, min(vda) AS minimo, quantile_cont(vda, 0.25) AS p25, median(vda) AS mediana,
  quantile_cont(vda, 0.75) AS p75, max(vda) AS maximo, avg(vda) AS media, stddev_samp(vda) AS desvio
FROM both_forms GROUP BY contratacao, aparado
""")
