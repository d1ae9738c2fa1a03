"""Check that every query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tillwatch.plans.catalog import discover_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# Maps each dataset fixture to the Spark session fixture used to query it.
SESSION_FIXTURES = {
    "small_dir": "spark",
    "odd_dir": "spark_without_broadcasts",
    "empty_dir": "spark",
}


def _assert_query_matches_sql(name, session, data_dir):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](session, data_dir),
        get_reference_sql(QUERIES_WITH_SQL[name]),
        data_dir,
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since each query uses only one core on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(
            _assert_query_matches_sql,
            name,
            get_fixture(SESSION_FIXTURES[tables]),
            get_fixture(tables),
        )
        for name, tables in [(case["name"], case["tables"]) for case in cases]
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
