"""Forecast families compared on made-up segment series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quadrante.operators import series as SE
from quadrante.operators.comparison import FAMILIES, holdout_accuracy
from quadrante.operators.summaries import SEGMENT

COLUMNS = ("contratacao string, modalidade string, port_ops string, cd_ops string, trimestre string, receita double, despesa double, benef double")


@pytest.fixture(scope="module")
def series(spark):
    """Eight whole segments, one of five quarters, one of two, and one with a missing value."""
    rng = np.random.default_rng(8)
    labels = [f"{2017 + k // 4}Q{k % 4 + 1}" for k in range(20)]
    econ = spark.createDataFrame(pd.DataFrame({"trimestre": labels, **{c: rng.normal(5, 1, 20) for c in SE.INDICATORS}}))
    rows = []
    for name, n in [*((f"s{k}", 16) for k in range(8)), ("short", 5), ("tiny", 2), ("null", 16)]:
        y = 1000 + np.cumsum(rng.normal(5, 20, (n, 3)), axis=0)
        rows += [("c", name, "p", "1", q, *map(float, v)) for q, v in zip(labels[4:], y)]
        if name == "null":
            rows[-9] = (*rows[-9][:5], None, *rows[-9][6:])
    return SE.segment_quarterly_series(spark.createDataFrame(rows, COLUMNS), econ)


def test_every_family_is_scored_and_ignores_held_out_values(spark, series):
    found = holdout_accuracy(series).toPandas()
    assert len(found) == 10 * 3 * len(FAMILIES) and "tiny" not in set(found.modalidade)
    whole = found[found.modalidade.str.startswith("s") & (found.modalidade != "short")]
    assert whole.previsto_1.notna().all() and whole.motivo.isna().all()
    assert (whole[whole.escolhida].groupby("modalidade").familia.nunique() == 1).all() and whole.escolhida.sum() == 8 * 3
    means = whole.groupby(["modalidade", "familia"]).mape.mean().unstack()
    assert (means.idxmin(axis=1) == whole[whole.escolhida].groupby("modalidade").familia.first()).all()
    short = found[(found.modalidade == "short") & found.familia.isin(["var", "varx", "varma", "vecm"])]
    assert short.previsto_1.isna().all() and short.motivo.str.startswith("menos de").all()
    row = whole.iloc[0]
    errors = np.array([row.real_1 - row.previsto_1, row.real_2 - row.previsto_2])
    assert row.rmse == pytest.approx(np.sqrt(np.mean(errors**2))) and row.mae == pytest.approx(np.abs(errors).mean())

    last = F.col("t") >= F.when(F.col("modalidade") == "short", 4).otherwise(15)
    changed = series.select(*[F.when(last, F.col(c) * 3 + 7).otherwise(F.col(c)).alias(c) if c.split("_")[-1] in SE.SERIES_MEASURES else F.col(c) for c in series.columns])
    again = holdout_accuracy(changed).toPandas()
    keys = [*SEGMENT, "medida", "familia"]
    both = found.merge(again, on=keys)
    assert len(both) == len(found) and np.allclose(both.previsto_2_x.astype(float), both.previsto_2_y.astype(float), equal_nan=True, rtol=1e-9)
