"""Tests for stratified splits and folds: exact sizes, random assignment and reproducibility."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, format_string

from tests.comparing import assert_same_rows
from tillwatch.models.sampling import stratified_folds, stratified_split


def _make_labelled_df(spark, row_count, fraud_count):
    label = (col("id") < fraud_count).cast("int").alias("label")
    return spark.range(row_count).select(
        "id", format_string("TX-%05d", "id").alias("transaction_id"), label
    )


@pytest.mark.parametrize(
    "size, frauds", [(1, 0), (2, 2), (7, 3), (15, 0), (10_001, 151)]
)
def test_split_holds_out_20_percent_and_preserves_class_ratio(spark, size, frauds):
    split_rows = stratified_split(_make_labelled_df(spark, size, frauds)).collect()
    test_rows = [row for row in split_rows if row.split_name == "test"]
    assert sorted(row.id for row in split_rows) == list(range(size))
    assert len(test_rows) == math.ceil(size / 5)
    assert (
        abs(sum(row.label for row in test_rows) - len(test_rows) * frauds / size) <= 0.5
    )


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = _make_labelled_df(spark, 2000, 100)
    split_rows = stratified_split(df).collect()
    assert_same_rows(
        stratified_split(df.orderBy(desc("id")).repartition(5)).collect(), split_rows
    )
    assert set(stratified_split(df, seed=1).collect()) != set(split_rows)


def test_split_assignment_is_uniform_across_id_ranges(spark):
    test_df = stratified_split(_make_labelled_df(spark, 20_000, 300)).filter(
        "split_name = 'test'"
    )
    decile_counts = Counter(row.id // 2000 for row in test_df.collect())
    assert all(330 < decile_counts[decile] < 470 for decile in range(10))


@pytest.mark.parametrize("size, frauds", [(1003, 17), (9, 2)])
def test_folds_differ_by_at_most_one_row_within_each_label(spark, size, frauds):
    counts = Counter(
        (row.label, row.fold_no)
        for row in stratified_folds(_make_labelled_df(spark, size, frauds), 5).collect()
    )
    fold_sizes_by_label = [
        [counts[label, fold] for fold in range(1, 6)] for label in (0, 1)
    ]
    assert [sum(fold_sizes) for fold_sizes in fold_sizes_by_label] == [
        size - frauds,
        frauds,
    ]
    assert all(
        max(fold_sizes) - min(fold_sizes) <= 1 for fold_sizes in fold_sizes_by_label
    )
