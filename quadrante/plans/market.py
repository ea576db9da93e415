"""Reports on the whole market, from the raw feeds.

Query functions take (spark, folder of input tables). The ``*_SQL`` constants state the same results in DuckDB SQL for testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrante.operators import market as M
from quadrante.operators.repair import REPAIRED_COLUMNS
from quadrante.operators.summaries import SEGMENT
from quadrante.plans import panel as PQ
from quadrante.plans import segments as SQ
from quadrante.plans.sqlcompose import compose
from quadrante.session import new_folder
from quadrante.sources.locale_csv import write_locale_csv
from quadrante.sources.tables import read_table
from quadrante.sources.text_tables import read_by_header


def treated_market_overview(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The repaired segments exported as text, read back, and reported wide by year.

    ``out``, or a folder of the run's own, gets ``segmentos`` (a folder for each segment) and the report as ``resumo``."""
    out = out or new_folder(spark, "market-overview")
    repaired = SQ.repair_all_segments(spark, folder)
    write_locale_csv(repaired, f"{out}/segmentos", partition_by=SEGMENT)
    text = read_by_header(spark, f"{out}/segmentos", REPAIRED_COLUMNS, ";")
    number = lambda c, kind: F.translate(c, ",", ".").try_cast(kind).alias(c)
    typed = text.select(*SEGMENT, "cd_ops", number("ano", "int"), "trimestre", number("receita", "double"), number("despesa", "double"), number("benef", "bigint"))
    report = M.overview_by_year(typed)
    write_locale_csv(report, f"{out}/resumo")
    return report


def loss_ratio_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return M.loss_ratio_drivers(SQ.repair_all_segments(spark, folder))


def statement_ledger_check(spark: SparkSession, folder: str) -> DataFrame:
    return M.statement_ledger_check(PQ.quarterly_ledger_measures(spark, folder), read_table(spark, folder, "annual_statements"))


def member_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return M.member_revisions(read_table(spark, folder, "member_counts", ["mes", "id_cmpt", "cd_operadora", "nr_benef"]))


_SEG = "contratacao, modalidade, port_ops"
_WIDE = ", ".join(f"max(CASE WHEN ano = {y} THEN {m} END) AS {m}_{y}" for m in ("n_ops", "benef", "receita", "despesa") for y in M.YEARS)

TREATED_MARKET_OVERVIEW_SQL = compose(SQ.REPAIR_STEPS, f"""
SELECT contratacao, port_ops, modalidade, {_WIDE}
FROM (SELECT contratacao, port_ops, modalidade, ano, count(DISTINCT cd_ops) AS n_ops, sum(benef)::bigint AS benef,
        {PQ.scaled_sql(PQ.exact_sum_sql('receita'), '1e6')} AS receita, {PQ.scaled_sql(PQ.exact_sum_sql('despesa'), '1e6')} AS despesa
      FROM repaired GROUP BY ALL) y
GROUP BY contratacao, port_ops, modalidade
""")

LOSS_RATIO_DRIVERS_SQL = compose(SQ.REPAIR_STEPS, f"""
, y AS (SELECT {_SEG}, ano, sum(receita) AS r, sum(despesa) AS d FROM repaired GROUP BY ALL),
m AS (SELECT ano, sum(r) AS mr, 100 * sum(d) / sum(r) AS mi FROM y GROUP BY ano),
k AS (SELECT DISTINCT {_SEG}, a AS ano FROM (SELECT *, unnest([ano, ano + 1]) AS a FROM y)),
x AS (
  SELECT k.*, coalesce(a.r / ma.mr, 0) AS p1, coalesce(b.r / mb.mr, 0) AS p0, ma.mi AS mi1, mb.mi AS mi0,
    coalesce(100 * a.d / nullif(a.r, 0), 100 * b.d / nullif(b.r, 0)) AS i1, coalesce(100 * b.d / nullif(b.r, 0), 100 * a.d / nullif(a.r, 0)) AS i0
  FROM k JOIN m ma ON ma.ano = k.ano JOIN m mb ON mb.ano = k.ano - 1
  LEFT JOIN y a ON (a.contratacao, a.modalidade, a.port_ops, a.ano) = (k.contratacao, k.modalidade, k.port_ops, k.ano)
  LEFT JOIN y b ON (b.contratacao, b.modalidade, b.port_ops, b.ano) = (k.contratacao, k.modalidade, k.port_ops, k.ano - 1))
SELECT ano, {_SEG}, p1 AS peso, i1 AS indice, (p1 + p0) / 2 * (i1 - i0) AS efeito_indice,
  (p1 - p0) * ((i1 + i0) / 2 - (mi1 + mi0) / 2) AS efeito_peso,
  (p1 + p0) / 2 * (i1 - i0) + (p1 - p0) * ((i1 + i0) / 2 - (mi1 + mi0) / 2) AS contribuicao, mi1 - mi0 AS variacao_mercado
FROM x
""")

STATEMENT_LEDGER_CHECK_SQL = compose(PQ.LEDGER_STEPS, """
, l AS (SELECT cd_ops, ano, count(DISTINCT trimestre) AS n, sum(receita) AS r, sum(despesa) AS d
        FROM quarterly_ledger_measures WHERE ano BETWEEN 2017 AND 2021 GROUP BY ALL),
a AS (SELECT operadora AS cd_ops, ano, sum(receita) AS r, sum(desp_ast) AS d
      FROM (SELECT DISTINCT * FROM annual_statements) s WHERE ano BETWEEN 2017 AND 2021 GROUP BY ALL)
SELECT coalesce(l.cd_ops, a.cd_ops) AS cd_ops, coalesce(l.ano, a.ano) AS ano, l.ano IS NOT NULL AS tem_balancete, a.ano IS NOT NULL AS tem_anual,
  l.n AS n_trimestres, l.r AS receita_balancete, l.d AS despesa_balancete, a.r AS receita_anual, a.d AS despesa_anual,
  100 * (l.r - a.r) / nullif(a.r, 0) AS dif_receita, 100 * (l.d - a.d) / nullif(a.d, 0) AS dif_despesa
FROM l FULL JOIN a ON l.cd_ops = a.cd_ops AND l.ano = a.ano
""")

MEMBER_REVISIONS_SQL = """
SELECT mes, atraso, benef, n_ops, acumulado, 100.0 * acumulado / nullif(sum(benef) OVER (PARTITION BY mes), 0) AS pct
FROM (SELECT *, (sum(benef) OVER (PARTITION BY mes ORDER BY atraso))::bigint AS acumulado
  FROM (SELECT mes, greatest(0, datediff('month', strptime(mes, '%Y%m'), strptime(id_cmpt, '%Y%m')))::int AS atraso,
          sum(coalesce(nr_benef, 0))::bigint AS benef, count(DISTINCT cd_operadora) AS n_ops
        FROM member_counts
        WHERE regexp_full_match(mes, '[0-9]{4}(0[1-9]|1[0-2])') AND regexp_full_match(id_cmpt, '[0-9]{4}(0[1-9]|1[0-2])')
        GROUP BY ALL) a) b
"""
