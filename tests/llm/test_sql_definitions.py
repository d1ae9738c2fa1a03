"""Compare the corpus queries that can be expressed in SQL against their reference SQL in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from tests.llm.texts import collect_row_counts
from tillwatch.llm.queries import (
    benchmark_contamination,
    near_duplicate_components,
    nearest_vectors,
)
from tillwatch.plans.catalog import get_reference_sql


@pytest.mark.parametrize(
    "query", [benchmark_contamination, near_duplicate_components, nearest_vectors]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_reference_sql(query))
        actual = query(spark, medium_dir)
        assert actual.columns == expected.columns
        assert collect_row_counts(actual) == Counter(expected.fetchall())
