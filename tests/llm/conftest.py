"""Tables of invented documents for the corpus operators."""

from __future__ import annotations

import pytest
from llm.rows import DOCUMENTS, odd_rows


@pytest.fixture()
def make_docs(spark):
    def make(rows, schema: str = DOCUMENTS):
        return spark.createDataFrame(rows, schema)
    return make


@pytest.fixture()
def odd_docs(make_docs):
    """The odd rows in a table whose other columns have names that operators use."""
    names = ("key row text_hash fp fingerprint component_id size copies host line lines shard slot "
             "rules spans source_size target lang_pred score").split()
    docs = make_docs(odd_rows())
    return docs.selectExpr("*", *[f"'own {n}' as `{n}`" for n in names])
