"""The Spark session and table builder of the corpus tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def table(spark):
    """Builds a small ``documents`` table; texts are made up for the tests."""

    def build(texts, **columns):
        rows = [(i, text, *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
        schema = ", ".join(["doc_id long", "text string", *[f"{name} string" for name in columns]])
        return spark.createDataFrame(rows, schema)

    return build
