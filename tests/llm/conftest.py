"""Small document tables with odd rows, all made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, `keys` string, n_lines string"


@pytest.fixture()
def table(spark):
    """Build a documents table with two extra columns, one named like a result; values are (doc_id, text) or (doc_id, text, lang)."""

    def build(*rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "en", "k", "other") for r in rows], DOCUMENTS).repartition(3)

    return build
