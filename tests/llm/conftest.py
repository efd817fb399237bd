"""Fixtures for building document DataFrames."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, SCHEMA


@pytest.fixture(scope="session")
def docs_of(table):
    """Return a document DataFrame factory. IDs start at 0 by default; extra columns collide with internal names."""

    def make_docs(texts, ids=None):
        df = table(SCHEMA, list(zip(ids or range(len(texts)), texts)))
        return df.repartition(3).withColumns(
            {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        )

    return make_docs
