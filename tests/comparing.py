"""Helpers for comparing results with each other, with reference SQL queries, and with brute-force metrics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillwatch.sources.inputs import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 9) for value in row if isinstance(value, float)]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_equal(actual_row, expected_row)
    ]
    assert not mismatches[
        :1
    ], f"{len(mismatches)} of {len(actual)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of the DuckDB query."""
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


def collect_sorted_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_cols`` (the first column by default)."""
    return [row.asDict() for row in df.orderBy(*sort_cols or df.columns[:1]).collect()]


def values(df: DataFrame, column: str, *sort_cols: str) -> list:
    """Collect the values of one column, ordered as in :func:`collect_sorted_records`."""
    return [row[column] for row in collect_sorted_records(df, *sort_cols)]


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute ROC AUC by comparing every fraud row with every non-fraud row."""
    is_fraud = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    if is_fraud.all() or not is_fraud.any():
        return None
    return float(
        (np.sign(scores[is_fraud][:, None] - scores[~is_fraud]).mean() + 1) / 2
    )


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float | None:
    """Compute average precision as the mean precision with each fraud row's score as the threshold."""
    is_fraud, scores = np.asarray(labels, dtype=bool), np.asarray(scores)
    return (
        float(
            np.mean(
                [is_fraud[scores >= threshold].mean() for threshold in scores[is_fraud]]
            )
        )
        if is_fraud.any()
        else None
    )


def local(df: DataFrame) -> pd.DataFrame:
    """Collect all rows into a pandas DataFrame."""
    return df.toArrow().to_pandas()
