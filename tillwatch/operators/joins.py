"""Joins that choose their strategy from the estimated size of one side.

Spark only learns the size of a computed side after it has started shuffling the other one. Measuring it
up front avoids shuffling the large table whenever the computed side is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwatch.runtime import checkpoint

BROADCAST_SETTING = "spark.tillwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"
_MAX_HOT_KEYS = 1_000


def _row_bytes(df: DataFrame) -> Column:
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    concatenated = concat_ws(
        "", *[df[name].cast("string") for name in variable_width_cols]
    )
    return octet_length(concatenated) + 8 * (len(df.columns) + 1)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def choose_join_strategy(df: DataFrame) -> str:
    """Return ``broadcast`` if a materialised DataFrame fits in ``spark.tillwatch.broadcastBytes``, else ``merge``.

    Row size is estimated as one 8-byte word per column, plus the string length of the variable-width columns.
    """
    size_bytes = df.agg(F.sum(_row_bytes(df))).first()[0] or 0
    return "broadcast" if size_bytes <= _broadcast_limit(df) else "merge"


def with_join_hint(df: DataFrame) -> DataFrame:
    """Apply the hint from :func:`choose_join_strategy` to a materialised DataFrame."""
    return df.hint(choose_join_strategy(df))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it is computed only once, then apply the hint from :func:`choose_join_strategy`."""
    return with_join_hint(checkpoint(df))


def join_by_partition(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    partition_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join two materialised DataFrames on ``on`` and a low-cardinality ``partition_col``, such as a date.

    The smallest partitions of ``lookup`` are broadcast, as many as fit within the limit together, so ``df`` is
    shuffled only for the remaining partitions. ``how`` must be an inner, left, semi or anti join.
    """
    partition_sizes = sorted(
        lookup.groupBy(partition_col).agg(F.sum(_row_bytes(lookup))).collect(),
        key=lambda row: row[1],
    )
    limit = _broadcast_limit(df)
    cumulative_sizes = accumulate(size for _, size in partition_sizes)
    exceeds_limit = (
        col(partition_col)
        .isin(
            [
                value
                for (value, _), total in zip(partition_sizes, cumulative_sizes)
                if total > limit
            ]
        )
        .eqNullSafe(True)
    )
    broadcast_joined, merge_joined = (
        df.filter(predicate).join(
            lookup.filter(predicate).hint(strategy), [*on, partition_col], how
        )
        for predicate, strategy in (
            (~exceeds_limit, "broadcast"),
            (exceeds_limit, "merge"),
        )
    )
    return broadcast_joined.union(merge_joined)


def _find_hot_keys(df: DataFrame, key: Column, num_partitions: int) -> list[int]:
    """Return the keys with more rows than an average partition, using a frequent-items sketch."""
    sketch = call_function("approx_top_k", key, lit(_MAX_HOT_KEYS))
    total_rows, frequent_items = df.agg(F.count("*"), sketch).first()
    return [
        item for item, count in frequent_items if count * num_partitions > total_rows
    ]


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join an arbitrarily skewed ``df`` to a ``lookup`` with few rows per key.

    Each hot key is salted across all shuffle partitions, and its lookup rows are replicated for each salt.
    Adaptive query execution is not enough here: it does not split a hot key when the next step groups by it.
    ``how`` must be an inner, left, semi or anti join.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*on)
    num_salts = when(
        key_hash.isin(_find_hot_keys(df, key_hash, num_partitions)), num_partitions
    ).otherwise(1)
    salted = df.withColumn(_SALT, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint ``lookup``, then use a broadcast join if it is small enough, or :func:`salted_join` otherwise."""
    lookup = checkpoint(lookup)
    if choose_join_strategy(lookup) == "broadcast":
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)
