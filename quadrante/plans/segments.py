"""Segment panels, their repair and the per-segment summary.

Query functions take (spark, folder of input tables). The ``*_SQL`` constants
state the same results in DuckDB SQL for testing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.functions.stats import percentile_sql
from quadrante.operators import repair as RP
from quadrante.operators import summaries as S
from quadrante.plans import panel as PQ
from quadrante.plans.sqlcompose import compose
from quadrante.session import materialize
from quadrante.sources.tables import read_table

SMOOTH_YEARS = [2018]
SMOOTH_TRIGGER = 0.51


def repair_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "repair_settings")


def segment_panel(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(RP.segment_panel(PQ.build_panel(spark, folder), repair_settings(spark, folder)))


def entity_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return RP.entity_completeness(segment_panel(spark, folder))


def peer_growth_index(spark: SparkSession, folder: str) -> DataFrame:
    seg = segment_panel(spark, folder)
    return RP.peer_growth_index(seg, RP.entity_completeness(seg))


def impute_missing_quarters(spark: SparkSession, folder: str) -> DataFrame:
    seg = segment_panel(spark, folder)
    comp = RP.entity_completeness(seg)
    return RP.impute_missing_quarters(seg, comp, RP.peer_growth_index(seg, comp))


def smooth_quarter_spikes(spark: SparkSession, folder: str) -> DataFrame:
    rows = impute_missing_quarters(spark, folder).drop("imputado")
    years = F.array(*[F.lit(y) for y in SMOOTH_YEARS])
    return RP.smooth_quarter_spikes(rows, years, F.lit(SMOOTH_TRIGGER))


def repair_all_segments(spark: SparkSession, folder: str) -> DataFrame:
    return RP.repaired_panel(PQ.stored_panel(spark, folder), repair_settings(spark, folder))


def repaired_panel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Annual totals before and after repair; logs how many entity-years changed theirs."""
    panel, settings = PQ.stored_panel(spark, folder), repair_settings(spark, folder)
    audit = materialize(RP.audit_repair(RP.segment_panel(panel, settings), RP.repair_all_segments(panel, settings)))
    logging.getLogger(__name__).info("entity-years whose total changed: %d", audit.filter("NOT total_mantido").count())
    return audit


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.segment_summary(repair_all_segments(spark, folder), repair_settings(spark, folder))


# ------------------------------------------------------------- reference SQL

_SEG = "contratacao, modalidade, port_ops"
_NOT_NULL = " AND ".join(f"p.{c} IS NOT NULL" for c in [
    "ano", "cd_ops", "razao_social", "modalidade", "port_ops", "vigencia", "contratacao", "financiamento",
    "id_calendar", "trimestre", "receita", "despesa", "benef", "lg_cancelada", "lg_nova_ops"])


def _pct(values: str, p: str, where: str | None = None) -> str:
    filt = f" FILTER (WHERE {where})" if where else ""
    return percentile_sql(f"list_sort(list({values}){filt})", p)


SEGMENT_PANEL_STEP = f"""
SELECT {_SEG}, cd_ops, ano, trimestre, receita, despesa FROM (
  SELECT p.contratacao, p.modalidade, p.port_ops, p.cd_ops, p.ano, p.trimestre,
    sum(CAST(p.receita AS DECIMAL(38,6)))::double AS receita,
    sum(CAST(p.despesa AS DECIMAL(38,6)))::double AS despesa
  FROM panel p
  WHERE p.ano BETWEEN 2018 AND 2021 AND {_NOT_NULL} AND NOT p.lg_cancelada
    AND NOT EXISTS (
      SELECT 1 FROM (SELECT {_SEG}, unnest(operadoras_excluidas) AS cd_ops FROM repair_settings) x
      WHERE x.contratacao = p.contratacao AND x.modalidade = p.modalidade AND x.port_ops = p.port_ops
        AND x.cd_ops = p.cd_ops)
  GROUP BY p.contratacao, p.modalidade, p.port_ops, p.cd_ops, p.ano, p.trimestre
) t WHERE receita <> 0 AND despesa <> 0
"""

COMPLETENESS_STEP = f"""
SELECT *, bool_and(n_trimestres = 4) OVER (PARTITION BY {_SEG}, cd_ops) AS completa FROM (
  SELECT {_SEG}, cd_ops, ano, count(DISTINCT trimestre)::int AS n_trimestres
  FROM segment_panel GROUP BY {_SEG}, cd_ops, ano) t
"""

PEER_ROWS_STEP = f"""
SELECT s.*,
  coalesce(s.receita / lag(s.receita) OVER w, 0) AS r_receita, coalesce(s.despesa / lag(s.despesa) OVER w, 0) AS r_despesa
FROM segment_panel s
WHERE EXISTS (SELECT 1 FROM entity_completeness c WHERE c.completa AND c.contratacao = s.contratacao
              AND c.modalidade = s.modalidade AND c.port_ops = s.port_ops AND c.cd_ops = s.cd_ops)
WINDOW w AS (PARTITION BY {_SEG}, cd_ops, ano ORDER BY trimestre)
"""

PEER_BOUNDS_STEP = f"""
SELECT {_SEG}, ano, trimestre,
  {_pct('r_receita', '0.25')} AS p25_receita, {_pct('r_receita', '0.75')} AS p75_receita,
  {_pct('r_despesa', '0.25')} AS p25_despesa, {_pct('r_despesa', '0.75')} AS p75_despesa
FROM peer_rows GROUP BY {_SEG}, ano, trimestre
"""

PEER_G_STEP = f"""
SELECT {_SEG}, ano, trimestre, count(*) AS n_peers,
  {_pct('r_receita', '0.5')} AS g_receita, {_pct('r_despesa', '0.5')} AS g_despesa
FROM peer_rows JOIN peer_bounds USING ({_SEG}, ano, trimestre)
WHERE r_receita BETWEEN p25_receita AND p75_receita AND r_despesa BETWEEN p25_despesa AND p75_despesa
GROUP BY {_SEG}, ano, trimestre
"""

PEER_INDEX_STEP = f"""
SELECT {_SEG}, ano, trimestre, n_peers, g_receita, g_despesa,
  product(g_receita) OVER w AS idx_receita, product(g_despesa) OVER w AS idx_despesa
FROM (
  SELECT s.contratacao, s.modalidade, s.port_ops, c.ano, c.trimestre,
    coalesce(g.n_peers, 0)::bigint AS n_peers,
    CASE WHEN g.g_receita IS NULL OR g.g_receita = 0 THEN 1.0 ELSE g.g_receita END AS g_receita,
    CASE WHEN g.g_despesa IS NULL OR g.g_despesa = 0 THEN 1.0 ELSE g.g_despesa END AS g_despesa
  FROM (SELECT DISTINCT {_SEG} FROM segment_panel) s
  CROSS JOIN (SELECT y::int AS ano, y::varchar || 'Q' || q::varchar AS trimestre
              FROM range(2018, 2022) a(y), range(1, 5) b(q)) c
  LEFT JOIN peer_g g ON g.contratacao = s.contratacao AND g.modalidade = s.modalidade
   AND g.port_ops = s.port_ops AND g.trimestre = c.trimestre
) t
WINDOW w AS (PARTITION BY {_SEG}, ano ORDER BY trimestre ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

IMPUTE_YEARS_STEP = f"""
SELECT {_SEG}, cd_ops, ano, t_receita, t_despesa, q AS quarter, ano::varchar || 'Q' || q::varchar AS trimestre
FROM (
  SELECT s.contratacao, s.modalidade, s.port_ops, s.cd_ops, s.ano,
    sum(CAST(s.receita AS DECIMAL(38,6)))::double AS t_receita,
    sum(CAST(s.despesa AS DECIMAL(38,6)))::double AS t_despesa
  FROM segment_panel s JOIN entity_completeness c USING ({_SEG}, cd_ops, ano)
  WHERE NOT c.completa GROUP BY s.contratacao, s.modalidade, s.port_ops, s.cd_ops, s.ano
) y, range(1, 5) r(q)
WHERE t_receita / 4.0 >= 1 AND t_despesa / 4.0 >= 1
"""

IMPUTE_M_STEP = f"""
SELECT y.*, (y.t_receita / 4.0) * coalesce(i.idx_receita, 1.0) AS m_receita,
  (y.t_despesa / 4.0) * coalesce(i.idx_despesa, 1.0) AS m_despesa
FROM impute_years y LEFT JOIN peer_growth_index i USING ({_SEG}, trimestre)
"""

IMPUTE_STEP = f"""
SELECT s.contratacao, s.modalidade, s.port_ops, s.cd_ops, s.ano, s.trimestre, s.receita, s.despesa, false AS imputado
FROM segment_panel s JOIN entity_completeness c USING ({_SEG}, cd_ops, ano) WHERE c.completa
UNION ALL
SELECT {_SEG}, cd_ops, ano, trimestre,
  m_receita - (sum(m_receita) OVER w - t_receita) / 4.0 AS receita,
  m_despesa - (sum(m_despesa) OVER w - t_despesa) / 4.0 AS despesa,
  true AS imputado
FROM impute_m
WINDOW w AS (PARTITION BY {_SEG}, cd_ops, ano)
"""

SEGMENT_STEPS = PQ.PANEL_STEPS + [("segment_panel", SEGMENT_PANEL_STEP), ("entity_completeness", COMPLETENESS_STEP)]
INDEX_STEPS = SEGMENT_STEPS + [("peer_rows", PEER_ROWS_STEP), ("peer_bounds", PEER_BOUNDS_STEP),
                               ("peer_g", PEER_G_STEP), ("peer_growth_index", PEER_INDEX_STEP)]
IMPUTE_STEPS = INDEX_STEPS + [("impute_years", IMPUTE_YEARS_STEP), ("impute_m", IMPUTE_M_STEP),
                              ("impute_missing_quarters", IMPUTE_STEP)]


def smooth_steps(source: str) -> list[tuple[str, str]]:
    """Smoothing over ``source``, which carries ``_years`` (int list) and ``_trigger``."""
    ey = f"PARTITION BY {_SEG}, cd_ops, ano"
    return [
        ("sm_base", f"SELECT *, coalesce(list_contains(_years, ano), false) AS _scope FROM {source}"),
        ("sm_in", f"""
SELECT *, CASE WHEN t_receita <> 0 THEN receita / t_receita END AS s_receita, CASE WHEN t_despesa <> 0 THEN despesa / t_despesa END AS s_despesa
FROM (SELECT *, sum(receita) OVER ({ey}) AS t_receita, sum(despesa) OVER ({ey}) AS t_despesa
      FROM sm_base WHERE _scope) t"""),
        ("sm_stats", f"""
SELECT {_SEG}, ano, trimestre,
  {_pct('s_receita', '0.5', 's_receita IS NOT NULL')} AS med_receita,
  {_pct('s_despesa', '0.5', 's_despesa IS NOT NULL')} AS med_despesa,
  {_pct('s_receita', 'first(_trigger)', 's_receita IS NOT NULL')} AS lim
FROM sm_in GROUP BY {_SEG}, ano, trimestre"""),
        ("sm_c", f"""
SELECT i.*, st.med_receita, st.med_despesa, (i.s_receita > st.lim + {RP.SAME_SHARE}) AS spike,
  CASE WHEN i.s_receita > st.lim + {RP.SAME_SHARE} AND i.t_receita * st.med_receita <> 0 THEN i.t_receita * st.med_receita
       ELSE i.receita END AS c_receita,
  CASE WHEN i.s_receita > st.lim + {RP.SAME_SHARE} AND i.t_despesa * st.med_despesa <> 0 THEN i.t_despesa * st.med_despesa
       ELSE i.despesa END AS c_despesa
FROM sm_in i JOIN sm_stats st USING ({_SEG}, ano, trimestre)"""),
        ("smoothed", f"""
SELECT {_SEG}, cd_ops, ano, trimestre,
  c_receita + sum(receita - c_receita) OVER ({ey}) / count(*) OVER ({ey}) AS receita,
  c_despesa + sum(despesa - c_despesa) OVER ({ey}) / count(*) OVER ({ey}) AS despesa,
  coalesce(bool_or(spike AND (t_receita * med_receita <> 0 OR t_despesa * med_despesa <> 0)) OVER ({ey}), false)
    AS suavizado
FROM sm_c
UNION ALL
SELECT {_SEG}, cd_ops, ano, trimestre, receita, despesa, false AS suavizado FROM sm_base WHERE NOT _scope"""),
    ]


SMOOTH_INPUT_STEP = f"""
SELECT {_SEG}, cd_ops, ano, trimestre, receita, despesa,
  [{', '.join(str(y) for y in SMOOTH_YEARS)}] AS _years, {SMOOTH_TRIGGER} AS _trigger
FROM impute_missing_quarters
"""

REPAIR_INPUT_STEP = f"""
SELECT i.contratacao, i.modalidade, i.port_ops, i.cd_ops, i.ano, i.trimestre, i.receita, i.despesa,
  c.anos_suavizar AS _years, coalesce(c.gatilho, 0.51) AS _trigger
FROM impute_missing_quarters i JOIN repair_settings c USING ({_SEG}) WHERE c.imputar
UNION ALL
SELECT s.contratacao, s.modalidade, s.port_ops, s.cd_ops, s.ano, s.trimestre, s.receita, s.despesa,
  c.anos_suavizar AS _years, coalesce(c.gatilho, 0.51) AS _trigger
FROM segment_panel s LEFT JOIN repair_settings c USING ({_SEG}) WHERE c.imputar IS NOT TRUE
"""

REPAIRED_STEP = f"""
SELECT r.contratacao, r.modalidade, r.port_ops, r.cd_ops, r.ano, r.trimestre, r.receita, r.despesa, b.benef
FROM smoothed r LEFT JOIN (
  SELECT cd_ops, contratacao, trimestre, sum(benef)::bigint AS benef FROM panel GROUP BY cd_ops, contratacao, trimestre
) b USING (cd_ops, contratacao, trimestre)
"""

REPAIR_STEPS = IMPUTE_STEPS + [("repair_input", REPAIR_INPUT_STEP)] + smooth_steps("repair_input") + [
    ("repaired", REPAIRED_STEP)]

SEGMENT_PANEL_SQL = compose(SEGMENT_STEPS, "SELECT * FROM segment_panel")
ENTITY_COMPLETENESS_SQL = compose(SEGMENT_STEPS, "SELECT * FROM entity_completeness")
PEER_GROWTH_INDEX_SQL = compose(INDEX_STEPS, "SELECT * FROM peer_growth_index")
IMPUTE_MISSING_QUARTERS_SQL = compose(IMPUTE_STEPS, "SELECT * FROM impute_missing_quarters")
SMOOTH_QUARTER_SPIKES_SQL = compose(
    IMPUTE_STEPS + [("smooth_input", SMOOTH_INPUT_STEP)] + smooth_steps("smooth_input"),
    "SELECT * FROM smoothed")
REPAIR_ALL_SEGMENTS_SQL = compose(REPAIR_STEPS, "SELECT * FROM repaired")
SEGMENT_SUMMARY_SQL = compose(REPAIR_STEPS, f"""
SELECT {_SEG}, trimestre, receita, despesa, benef, n_ops, {PQ.loss_ratio_sql('despesa', 'receita')} AS pct_despesa
FROM (
  SELECT a.contratacao, a.modalidade, a.port_ops, a.trimestre,
    {PQ.round2('CAST(a.r AS DOUBLE) / d.div')} AS receita,
    {PQ.round2('CAST(a.d AS DOUBLE) / d.div')} AS despesa, a.benef, a.n_ops
  FROM (SELECT {_SEG}, trimestre, sum(CAST(receita AS DECIMAL(38,6))) AS r, sum(CAST(despesa AS DECIMAL(38,6))) AS d,
          sum(benef)::bigint AS benef, count(DISTINCT cd_ops) AS n_ops
        FROM repaired GROUP BY {_SEG}, trimestre) a
  LEFT JOIN (SELECT {_SEG}, CASE unidade WHEN 'billion' THEN 1e9 WHEN 'million' THEN 1e6 WHEN 'unit' THEN 1.0 END AS u
             FROM repair_settings) s USING ({_SEG})
  CROSS JOIN LATERAL (SELECT coalesce(s.u, 1e6)::double AS div) d
) t
""")
