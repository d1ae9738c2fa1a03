from __future__ import annotations

import pytest

from tillwatch.llm.queries import word_encoder
from tillwatch.runtime import create_small_dataframe


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory for ``(doc_id, text)`` DataFrames with multiple partitions."""
    return lambda rows, session=spark: create_small_dataframe(
        session, rows, "doc_id long, text string"
    ).repartition(3)


@pytest.fixture(scope="session")
def encoder(spark):
    return word_encoder(spark)
