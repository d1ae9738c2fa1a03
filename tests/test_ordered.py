"""Tests that blockwise window functions match native windows while distributing large groups across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from tests.comparing import assert_matches_sql, assert_same_rows, values
from tillwatch.operators import cards, ordered
from tillwatch.plans.catalog import discover_queries, get_reference_sql
from tillwatch.sources.inputs import card_transactions

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half of the rows share one key, a sixth have a null key and the rest form small groups."""
    key = when(col("id") % 2 == 0, -1).when(col("id") % 3 != 0, col("id") % 101)
    return spark.range(ROWS).select(
        "id", key.alias("key"), pmod(F.hash("id"), lit(1000)).alias("value")
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_blockwise_functions_match_native_windows(skewed, keys):
    value = col("value")
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    pairs = {
        "so_far": (ordered.running_sum(value), F.sum(value).over(window)),
        "total": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy(*keys)),
        ),
        "peak": (ordered.running_max(value), F.max(value).over(window)),
        "peak_ahead": (
            ordered.reverse_running_max(value),
            F.max(value).over(Window.partitionBy(*keys).orderBy("id")),
        ),
        "before": (ordered.lag(value), lag(value).over(window)),
        "after": (ordered.following(value), lead(value).over(window)),
    }
    actual_df = ordered.over_large_groups(
        skewed, keys, [desc("id")], **{name: pair[0] for name, pair in pairs.items()}
    )
    assert_same_rows(
        actual_df.collect(),
        skewed.withColumns({name: pair[1] for name, pair in pairs.items()}).collect(),
    )


def test_hot_key_is_distributed_evenly_across_tasks(skewed):
    running_sum_df = ordered.over_large_groups(
        skewed, ["key"], ["id"], so_far=ordered.running_sum(col("value"))
    )
    partition_sizes_df = running_sum_df.groupBy(spark_partition_id()).agg(
        count("so_far").alias("rows")
    )
    assert max(values(partition_sizes_df, "rows", "rows")) < ROWS * 0.3


def test_row_numbers_are_consecutive_in_sort_order(skewed):
    numbered_rows = ordered.number_rows(skewed, [desc("value"), "id"]).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.value, row.id))
    assert [row.row_no for row in sorted_rows] == list(range(1, ROWS + 1))


@pytest.mark.parametrize("busy_above", [0, 35])
@pytest.mark.parametrize(
    "features", [cards.card_rolling_features, cards.card_history_features]
)
def test_card_features_match_reference_sql_regardless_of_skew_threshold(
    spark, odd_dir, features, busy_above
):
    reference_sql = get_reference_sql(discover_queries()[features.__name__])
    assert_matches_sql(
        features(card_transactions(spark, odd_dir), busy_above), reference_sql, odd_dir
    )
