"""Entity registry: one profile row per medical-plan entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrante.functions.periods import parse_day_first
from quadrante.operators.members import SMALL_BAND

# Registry type labels that are shortened in the panel.
TYPE_RECODE = {"Seguradora Especializada em Saúde": "Seguradora"}

# Entity types of medical plans kept in the panel.
MEDICAL_TYPES = ["Autogestão", "Cooperativa Médica", "Filantropia", "Medicina de Grupo", "Seguradora"]

CANCELLED_BY_YEAR = 2021
NEW_FROM_YEAR = 2018


def lifecycle_flags(registered, cancelled, cancelled_by: int = CANCELLED_BY_YEAR,
                    new_from: int = NEW_FROM_YEAR):
    """(lg_cancelada, lg_nova_ops): cancelled by a year, registered from a year.
    A null date gives false."""
    return (F.coalesce(F.year(cancelled) <= cancelled_by, F.lit(False)),
            F.coalesce(F.year(registered) >= new_from, F.lit(False)))


def operator_profile(registry: DataFrame, bands: DataFrame) -> DataFrame:
    """One row per medical entity: short type, size band (small when the entity
    has no members in the banding month) and lifecycle flags. An entity listed
    twice keeps its row with the earliest cancellation date, else the row with
    the smallest name, so the choice never depends on file order."""
    m = F.col("modalidade")
    recoded = None
    for label, short in TYPE_RECODE.items():
        recoded = F.when(m == label, F.lit(short)) if recoded is None else recoded.when(m == label, F.lit(short))
    reg = registry.select(
        F.col("cd_operado").alias("cd_ops"), "razao_social",
        recoded.otherwise(m).alias("modalidade"),
        parse_day_first("data_registro_ans").alias("registro"),
        parse_day_first("data_descredenciamento").alias("cancelamento"),
    ).filter(F.col("modalidade").isin(MEDICAL_TYPES))
    w = Window.partitionBy("cd_ops").orderBy(
        F.col("cancelamento").asc_nulls_last(), F.col("razao_social").asc(), F.col("registro").asc())
    one = reg.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    cancelled, new = lifecycle_flags(F.col("registro"), F.col("cancelamento"))
    return (one.join(bands.select("cd_ops", "port_ops"), "cd_ops", "left")
            .select("cd_ops", "razao_social", "modalidade",
                    F.coalesce("port_ops", F.lit(SMALL_BAND)).alias("port_ops"),
                    cancelled.alias("lg_cancelada"), new.alias("lg_nova_ops")))
