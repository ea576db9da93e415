"""The quarterly panel: ledger money joined to quarter-end members and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PANEL_COLUMNS = [
    "ano", "cd_ops", "razao_social", "modalidade", "port_ops", "vigencia", "contratacao",
    "financiamento", "id_calendar", "trimestre", "receita", "despesa", "benef",
    "lg_cancelada", "lg_nova_ops",
]

PANEL_KEYS = ["cd_ops", "vigencia", "contratacao", "financiamento", "trimestre"]


def assemble_panel(money: DataFrame, quarter_members: DataFrame, profile: DataFrame) -> DataFrame:
    """Left-join quarterly money to quarter-end members on the plan key and quarter,
    then to the entity profile. Both right sides are unique on their join keys,
    so money rows are never repeated or changed. The profile is one row per
    entity; Spark's adaptive execution broadcasts it when it is small."""
    members = quarter_members.select(*PANEL_KEYS, "benef")
    prof = profile.select("cd_ops", "razao_social", "modalidade", "port_ops",
                          "lg_cancelada", "lg_nova_ops")
    return (money.join(members, PANEL_KEYS, "left")
            .join(prof, "cd_ops", "left")
            .select(*PANEL_COLUMNS))
