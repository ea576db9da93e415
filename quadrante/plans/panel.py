"""Raw feeds to the quarterly panel, and the market-level reports on it.

Each function takes (spark, folder) where the folder holds the input tables as
Parquet, and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over the input tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.operators import feeds as FD
from quadrante.operators import ledger as L
from quadrante.operators import members as M
from quadrante.operators import panel as P
from quadrante.operators import registry as R
from quadrante.operators import summaries as S
from quadrante.plans.sqlcompose import compose
from quadrante.session import materialize
from quadrante.sources.tables import read_table


# ----------------------------------------------------------------- Spark jobs

def ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return L.ingest_ledger(read_table(spark, folder, "ledger_balances",
                                      ["data", "reg_ans", "cd_conta_contabil", "vl_saldo_final"]))


def quarterly_ledger_measures(spark: SparkSession, folder: str) -> DataFrame:
    return L.quarterly_ledger_measures(ledger_ingest(spark, folder))


def _member_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_counts",
                      ["cd_operadora", "gr_modalidade", "vigencia_plano", "gr_contratacao",
                       "tipo_financiamento", "mes", "nr_benef"])


def member_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return M.ingest_members(_member_lines(spark, folder))


def quarter_end_members(spark: SparkSession, folder: str) -> DataFrame:
    return M.quarter_end_members(member_ingest(spark, folder))


def operator_size_bands(spark: SparkSession, folder: str) -> DataFrame:
    return M.size_bands(read_table(spark, folder, "member_counts", ["cd_operadora", "mes", "nr_benef"]))


def operator_profile(spark: SparkSession, folder: str) -> DataFrame:
    registry = read_table(spark, folder, "operator_registry",
                          ["cd_operado", "razao_social", "modalidade", "data_registro_ans",
                           "data_descredenciamento"])
    return R.operator_profile(registry, operator_size_bands(spark, folder))


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel as a plan: a report's own filters and columns reach its scans."""
    return P.assemble_panel(quarterly_ledger_measures(spark, folder), quarter_end_members(spark, folder), operator_profile(spark, folder))


def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel, computed once, for jobs that read it more than once."""
    return materialize(build_panel(spark, folder))


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.market_summary(build_panel(spark, folder))


def segment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return S.segment_rollup(build_panel(spark, folder))


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return S.flag_counts(build_panel(spark, folder))


def average_member_stock(spark: SparkSession, folder: str) -> DataFrame:
    return M.average_member_stock(_member_lines(spark, folder))


def contract_member_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return M.contract_member_pivot(member_ingest(spark, folder))


def annual_statement_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.annual_statement_totals(read_table(spark, folder, "annual_statements"))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Faulty lines of the ledger, member and registry feeds by kind of fault."""
    return FD.feed_quality_report(*[read_table(spark, folder, t) for t in ("ledger_balances", "member_counts", "operator_registry")])


# ------------------------------------------------------------- reference SQL

_QUARTER = "(year({d})::varchar || 'Q' || quarter({d})::varchar)"
_YM_VALID = "regexp_full_match({c}, '[0-9]{{4}}(0[1-9]|1[0-2])')"

LEDGER_INGEST_STEP = r"""
SELECT cd_ops, cd_conta_contabil, id_calendar, grupo, vigencia, contratacao, financiamento, amount
FROM (
  SELECT reg_ans AS cd_ops, cd_conta_contabil,
    CASE WHEN regexp_full_match(trim(data), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN (try_strptime(trim(data), '%d/%m/%Y')::date + INTERVAL 2 MONTH)::date END AS id_calendar,
    CASE WHEN regexp_full_match(replace(replace(trim(vl_saldo_final), '.', ''), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(vl_saldo_final), '.', ''), ',', '.') AS DECIMAL(20,2)) END AS amount,
    CASE WHEN starts_with(cd_conta_contabil, '31111') THEN 'receita'
         WHEN starts_with(cd_conta_contabil, '31171') THEN 'corr_cedida'
         WHEN starts_with(cd_conta_contabil, '411') AND substr(cd_conta_contabil, 5, 1) = '1' THEN 'eventos' END AS grupo,
    CASE substr(cd_conta_contabil, 8, 1) WHEN '1' THEN 'A' WHEN '3' THEN 'A' WHEN '5' THEN 'A'
         WHEN '2' THEN 'P' WHEN '4' THEN 'P' WHEN '6' THEN 'P' END AS vigencia,
    CASE substr(cd_conta_contabil, 8, 1) WHEN '1' THEN 'Individual' WHEN '2' THEN 'Individual'
         WHEN '3' THEN 'Adesao' WHEN '4' THEN 'Adesao' WHEN '5' THEN 'Empresarial' WHEN '6' THEN 'Empresarial' END AS contratacao,
    CASE substr(cd_conta_contabil, 6, 1) WHEN '1' THEN 'Pre-estabelecido' WHEN '2' THEN 'Pos-estabelecido' END AS financiamento
  FROM ledger_balances
) t
WHERE id_calendar IS NOT NULL AND amount IS NOT NULL AND length(cd_conta_contabil) = 9 AND amount <> 0
  AND grupo IS NOT NULL AND vigencia IS NOT NULL AND financiamento IS NOT NULL
"""

QUARTERLY_LEDGER_STEP = """
SELECT cd_ops, vigencia, contratacao, financiamento, year(id_calendar)::int AS ano,
  """ + _QUARTER.format(d="id_calendar") + """ AS trimestre, id_calendar,
  abs(ytd_r - coalesce(lag(ytd_r) OVER w, 0))::double AS receita,
  abs(ytd_d - coalesce(lag(ytd_d) OVER w, 0))::double AS despesa
FROM (
  SELECT cd_ops, vigencia, contratacao, financiamento, id_calendar,
    abs(coalesce(sum(CASE WHEN grupo = 'receita' THEN amount END), 0)) AS ytd_r,
    abs(coalesce(sum(CASE WHEN grupo = 'eventos' THEN amount END), 0)
        - coalesce(sum(CASE WHEN grupo = 'corr_cedida' THEN amount END), 0)) AS ytd_d
  FROM ledger_ingest GROUP BY cd_ops, vigencia, contratacao, financiamento, id_calendar
) y
WINDOW w AS (PARTITION BY cd_ops, vigencia, contratacao, financiamento, year(id_calendar) ORDER BY id_calendar)
"""

MEMBER_LINES_STEP = """
SELECT cd_operadora AS cd_ops, gr_modalidade, vigencia_plano, gr_contratacao, tipo_financiamento,
  CASE WHEN """ + _YM_VALID.format(c="mes") + """
       THEN make_date(substr(mes, 1, 4)::int, substr(mes, 5, 2)::int, 1) END AS id_calendar,
  coalesce(nr_benef, 0)::bigint AS benef
FROM member_counts
"""

MEMBER_INGEST_STEP = """
SELECT cd_ops, vigencia, contratacao, financiamento, id_calendar, year(id_calendar)::int AS ano,
  """ + _QUARTER.format(d="id_calendar") + """ AS trimestre, sum(benef)::bigint AS benef
FROM (
  SELECT cd_ops, vigencia_plano AS vigencia,
    CASE strip_accents(gr_contratacao) WHEN 'Individual ou familiar' THEN 'Individual'
      WHEN 'Coletivo por adesao' THEN 'Adesao' WHEN 'Coletivo empresarial' THEN 'Empresarial' END AS contratacao,
    CASE WHEN strip_accents(tipo_financiamento) IN ('Pre-estabelecido', 'Pos-estabelecido')
      THEN strip_accents(tipo_financiamento) END AS financiamento,
    id_calendar, benef
  FROM member_lines
  WHERE id_calendar BETWEEN DATE '2017-09-01' AND DATE '2022-03-01'
    AND strip_accents(gr_modalidade) = 'Medico-hospitalar'
) t
WHERE contratacao IS NOT NULL AND financiamento IS NOT NULL
GROUP BY cd_ops, vigencia, contratacao, financiamento, id_calendar
"""

QUARTER_END_STEP = """
SELECT cd_ops, vigencia, contratacao, financiamento, ano, trimestre, id_calendar, benef, benefm, n_meses
FROM (
  SELECT *,
    avg(benef) OVER (PARTITION BY cd_ops, vigencia, contratacao, financiamento, trimestre ORDER BY id_calendar
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS benefm,
    count(*) OVER (PARTITION BY cd_ops, vigencia, contratacao, financiamento, trimestre)::int AS n_meses
  FROM member_ingest
) t
WHERE month(id_calendar) % 3 = 0
"""

SIZE_BANDS_STEP = """
SELECT cd_ops, benef, CASE WHEN benef > 100000 THEN 'Grande' WHEN benef >= 20000 THEN 'Médio' ELSE 'Pequeno' END AS port_ops
FROM (SELECT cd_operadora AS cd_ops, sum(coalesce(nr_benef, 0))::bigint AS benef
      FROM member_counts WHERE mes = '202203' GROUP BY cd_operadora) t
"""

PROFILE_STEP = """
SELECT r.cd_ops, r.razao_social, r.modalidade, coalesce(b.port_ops, 'Pequeno') AS port_ops,
  coalesce(year(r.cancelamento) <= 2021, false) AS lg_cancelada,
  coalesce(year(r.registro) >= 2018, false) AS lg_nova_ops
FROM (
  SELECT *, row_number() OVER (PARTITION BY cd_ops ORDER BY cancelamento ASC NULLS LAST, razao_social, registro) AS rn
  FROM (
    SELECT cd_operado AS cd_ops, razao_social,
      CASE WHEN modalidade = 'Seguradora Especializada em Saúde' THEN 'Seguradora' ELSE modalidade END AS modalidade,
      CASE WHEN regexp_full_match(trim(data_registro_ans), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN try_strptime(trim(data_registro_ans), '%d/%m/%Y')::date END AS registro,
      CASE WHEN regexp_full_match(trim(data_descredenciamento), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN try_strptime(trim(data_descredenciamento), '%d/%m/%Y')::date END AS cancelamento
    FROM operator_registry
  ) x
  WHERE modalidade IN ('Autogestão', 'Cooperativa Médica', 'Filantropia', 'Medicina de Grupo', 'Seguradora')
) r
LEFT JOIN operator_size_bands b ON b.cd_ops = r.cd_ops
WHERE r.rn = 1
"""

PANEL_STEP = """
SELECT q.ano, q.cd_ops, p.razao_social, p.modalidade, p.port_ops, q.vigencia, q.contratacao, q.financiamento,
  q.id_calendar, q.trimestre, q.receita, q.despesa, m.benef, p.lg_cancelada, p.lg_nova_ops
FROM quarterly_ledger_measures q
LEFT JOIN quarter_end_members m
  ON m.cd_ops = q.cd_ops AND m.vigencia = q.vigencia AND m.contratacao = q.contratacao
 AND m.financiamento = q.financiamento AND m.trimestre = q.trimestre
LEFT JOIN operator_profile p ON p.cd_ops = q.cd_ops
"""

LEDGER_STEPS = [("ledger_ingest", LEDGER_INGEST_STEP), ("quarterly_ledger_measures", QUARTERLY_LEDGER_STEP)]
MEMBER_STEPS = [("member_lines", MEMBER_LINES_STEP), ("member_ingest", MEMBER_INGEST_STEP),
                ("quarter_end_members", QUARTER_END_STEP)]
PROFILE_STEPS = [("operator_size_bands", SIZE_BANDS_STEP), ("operator_profile", PROFILE_STEP)]
PANEL_STEPS = LEDGER_STEPS + MEMBER_STEPS + PROFILE_STEPS + [("panel", PANEL_STEP)]


def round2(expr: str, digits: int = 2) -> str:
    """DuckDB half-to-even rounding written the same way as the Spark side."""
    scale = float(10 ** digits)
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def scaled_sql(total: str, divisor: str) -> str:
    return round2(f"CAST({total} AS DOUBLE) / {divisor}")


def exact_sum_sql(col: str) -> str:
    return f"sum(CAST({col} AS DECIMAL(38,6)))"


def loss_ratio_sql(d: str, r: str) -> str:
    return f"CASE WHEN {r} IS NULL OR {r} = 0 THEN NULL ELSE {round2(f'100.0 * {d} / {r}')} END"


LEDGER_INGEST_SQL = compose(LEDGER_STEPS, "SELECT * FROM ledger_ingest")
QUARTERLY_LEDGER_MEASURES_SQL = compose(LEDGER_STEPS, "SELECT * FROM quarterly_ledger_measures")
MEMBER_INGEST_SQL = compose(MEMBER_STEPS, "SELECT * FROM member_ingest")
QUARTER_END_MEMBERS_SQL = compose(MEMBER_STEPS, "SELECT * FROM quarter_end_members")
OPERATOR_SIZE_BANDS_SQL = compose(PROFILE_STEPS, "SELECT * FROM operator_size_bands")
OPERATOR_PROFILE_SQL = compose(PROFILE_STEPS, "SELECT * FROM operator_profile")
BUILD_PANEL_SQL = compose(PANEL_STEPS, "SELECT * FROM panel")

MARKET_SUMMARY_SQL = compose(PANEL_STEPS, f"""
SELECT trimestre, receita, despesa, benef, n_ops, {loss_ratio_sql('despesa', 'receita')} AS pct_despesa
FROM (
  SELECT trimestre,
    {scaled_sql(exact_sum_sql('receita'), '1e9')} AS receita,
    {scaled_sql(exact_sum_sql('despesa'), '1e9')} AS despesa,
    {scaled_sql('sum(benef)', '1e6')} AS benef,
    count(DISTINCT cd_ops) AS n_ops
  FROM panel WHERE trimestre BETWEEN '2018Q1' AND '2021Q4' GROUP BY trimestre
) t
""")

SEGMENT_ROLLUP_SQL = compose(PANEL_STEPS, f"""
SELECT nivel, contratacao, modalidade, port_ops, trimestre, receita, despesa, benef, n_ops,
  {loss_ratio_sql('despesa', 'receita')} AS pct_despesa
FROM (
  SELECT (3 - grouping(contratacao) - grouping(modalidade) - grouping(port_ops))::int AS nivel,
    contratacao, modalidade, port_ops, trimestre,
    {scaled_sql(exact_sum_sql('receita'), '1e9')} AS receita,
    {scaled_sql(exact_sum_sql('despesa'), '1e9')} AS despesa,
    {scaled_sql('sum(benef)', '1e6')} AS benef,
    count(DISTINCT cd_ops) AS n_ops
  FROM panel WHERE trimestre BETWEEN '2018Q1' AND '2021Q4'
  GROUP BY GROUPING SETS ((trimestre), (trimestre, contratacao), (trimestre, contratacao, modalidade),
                          (trimestre, contratacao, modalidade, port_ops))
) t
WHERE (nivel < 1 OR contratacao IS NOT NULL) AND (nivel < 2 OR modalidade IS NOT NULL)
  AND (nivel < 3 OR port_ops IS NOT NULL)
""")

FLAG_COUNTS_SQL = compose(PANEL_STEPS, """
SELECT trimestre, count(DISTINCT cd_ops) AS n_ops,
  count(DISTINCT CASE WHEN lg_cancelada THEN cd_ops END) AS n_canceladas,
  count(DISTINCT CASE WHEN lg_nova_ops THEN cd_ops END) AS n_novas,
  count(DISTINCT CASE WHEN lg_cancelada IS NULL THEN cd_ops END) AS n_sem_cadastro
FROM panel GROUP BY trimestre
""")

AVERAGE_MEMBER_STOCK_SQL = compose([("member_lines", MEMBER_LINES_STEP)], f"""
SELECT year(id_calendar)::int AS ano, {_QUARTER.format(d='id_calendar')} AS trimestre,
  round_even(sum(benef)::double / 3.0, 0)::bigint AS benef, count(DISTINCT cd_ops) AS n_ops
FROM member_lines WHERE id_calendar BETWEEN DATE '2017-09-01' AND DATE '2022-03-01'
GROUP BY ALL
""")

CONTRACT_MEMBER_PIVOT_SQL = compose(MEMBER_STEPS, """
SELECT trimestre,
  max(CASE WHEN contratacao = 'Adesao' THEN b END) AS benef_adesao,
  max(CASE WHEN contratacao = 'Empresarial' THEN b END) AS benef_empresarial,
  max(CASE WHEN contratacao = 'Individual' THEN b END) AS benef_individual,
  max(CASE WHEN contratacao = 'Adesao' THEN n END) AS n_ops_adesao,
  max(CASE WHEN contratacao = 'Empresarial' THEN n END) AS n_ops_empresarial,
  max(CASE WHEN contratacao = 'Individual' THEN n END) AS n_ops_individual
FROM (
  SELECT trimestre, contratacao, round_even(sum(benef)::double / 3.0, 0)::bigint AS b, count(DISTINCT cd_ops) AS n
  FROM member_ingest WHERE trimestre BETWEEN '2018Q1' AND '2021Q4' GROUP BY trimestre, contratacao
) t GROUP BY trimestre
""")

ANNUAL_STATEMENT_TOTALS_SQL = "SELECT ano, modalidade, " + ", ".join(
    f"{scaled_sql(f'coalesce({exact_sum_sql(m)}, 0)', '1e6')} AS {m}" for m in S.STATEMENT_MEASURES
) + ", count(DISTINCT operadora) AS n_ops FROM annual_statements GROUP BY ano, modalidade"


def _faults_sql(table: str, entity: str, faults: dict[str, str]) -> str:
    every = {**{name: (cond, "n") for name, cond in faults.items()}, "linha_repetida": ("n > 1", "n - 1"),
             "sem_cadastro": (f"{entity} NOT IN (SELECT cd_operado FROM operator_registry)", "n")}
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS tabela, '{name}' AS problema, coalesce(sum(CASE WHEN {cond} THEN {weight} END), 0)::bigint AS n_linhas, "
        f"count(DISTINCT CASE WHEN {cond} THEN {entity} END) AS n_entidades FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) t"
        for name, (cond, weight) in every.items())


_LATE = " AND ".join(_YM_VALID.format(c=c) for c in ("mes", "id_cmpt")) + " AND id_cmpt > mes"

FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _faults_sql("ledger_balances", "reg_ans", {
        "valor_invalido": "NOT regexp_full_match(vl_saldo_final, '-?[0-9]+(,[0-9]+)?')",
        "data_invalida": "NOT regexp_full_match(data, '[0-9]{2}/[0-9]{2}/[0-9]{4}') OR try_strptime(data, '%d/%m/%Y') IS NULL"}),
    _faults_sql("member_counts", "cd_operadora", {
        "mes_invalido": f"NOT {_YM_VALID.format(c='mes')}", "benef_nulo": "nr_benef IS NULL", "publicacao_tardia": _LATE}),
    """SELECT 'operator_registry', 'entidade_repetida', coalesce(sum(c), 0)::bigint, count(*)
FROM (SELECT count(*) AS c FROM operator_registry GROUP BY cd_operado HAVING count(*) > 1) r"""])
