"""Tests for joins: broadcasting based on measured size, with hot-key salting as the fallback."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, repeat, spark_partition_id, when

from tests.comparing import assert_same_rows, values
from tillwatch.operators.joins import (
    BROADCAST_SETTING,
    broadcast_if_small,
    join_by_partition,
    lookup_join,
)
from tillwatch.runtime import session_setting

ROWS = 8000


@pytest.fixture(scope="module")
def skewed(spark_without_broadcasts):
    """Return a DataFrame where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 999 + 1)
    return spark_without_broadcasts.range(ROWS, numPartitions=16).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(spark_without_broadcasts):
    return spark_without_broadcasts.range(600).select(
        (col("id") % 500).alias("key"), col("id").alias("found")
    )


@pytest.mark.parametrize(
    "width, join", [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, capsys, width, join):
    lookup_df = spark.range(10).withColumn(
        "text", repeat(col("id").cast("string"), width)
    )
    with session_setting(spark, BROADCAST_SETTING, "5000"):
        joined_df = spark.range(10**8).join(broadcast_if_small(lookup_df), "id")
    joined_df.explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_rows(
        lookup_join(skewed, lookup, ["key"], how).collect(),
        skewed.join(lookup, "key", how).collect(),
    )


def test_hot_key_is_distributed_across_tasks(skewed, lookup):
    joined_df = lookup_join(skewed, lookup, ["key"], "left_semi").withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = values(joined_df.filter("key = 0").groupBy("task").count(), "count")
    assert sum(rows_per_task) == ROWS / 2 and max(rows_per_task) <= ROWS / 4


def test_only_partitions_with_large_lookup_are_shuffled(spark):
    partition_key = when(col("id") >= 10, col("id") % 4)
    df = spark.range(ROWS, numPartitions=2).withColumn("part", partition_key)
    lookup_df = df.filter("part = 3 OR id < 30").withColumn("found", col("id") * 2)
    with session_setting(spark, BROADCAST_SETTING, "5000"):
        joined_rows = (
            join_by_partition(df, lookup_df, ["id"], "part", "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row[:-1] for row in joined_rows) == sorted(
        df.join(lookup_df, ["id", "part"], "left").collect()
    )
    assert (
        len({row.task for row in joined_rows if row.part != 3})
        == 2
        < len({row.task for row in joined_rows if row.part == 3})
    )
