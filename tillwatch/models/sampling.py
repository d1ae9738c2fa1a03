"""Class weights and reproducible stratified splits with exact class proportions.

``randomSplit`` and ``sampleBy`` give only approximate sizes and depend on partitioning. Here the rows of each
label are ordered by a seeded hash of their id and split at exact ranks. Only the boundary rows are looked up;
the full table is neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

SEED = 42
TEST_FRACTION = 0.2


def class_counts(rows: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(
            rows.agg(*[count_if(col("label") == label) for label in (0, 1)]).first()
        )
    )


def class_weight(counts: Mapping[int, int]) -> Column:
    """Return the balanced class weight ``N / (2 * n)`` for a row whose class has n of the N rows."""
    class_size = when(col("label") == 1, counts[1]).otherwise(counts[0])
    return try_divide(lit(sum(counts.values()) / 2), class_size)


def with_class_weights(train: DataFrame) -> DataFrame:
    """Add each row's class ``weight``."""
    return train.withColumn("weight", class_weight(class_counts(train)))


def _split_index(
    rows: DataFrame,
    counts: Mapping[int, int],
    cuts: Mapping[int, Sequence[int]],
    seed: int,
) -> Column:
    """Return how many of its label's ``cuts`` precede each row, where a cut at k follows the first k rows.

    Rows are ordered by hash bucket, then hash. With about sqrt(N) buckets, both the list of buckets and
    any bucket containing a cut are small enough for a single task.
    """
    row_hash = xxhash64(lit(seed), "transaction_id")
    bucket = pmod(row_hash, lit(math.isqrt(sum(counts.values())) + 1))
    sort_cols = {
        "bucket": bucket,
        "draw": row_hash,
        "transaction_id": col("transaction_id"),
    }
    hashed = rows.select(
        "label", *[value.alias(name) for name, value in sort_cols.items()]
    )

    label_cuts = when(col("label") == 1, lit(list(cuts[1]))).otherwise(
        lit(list(cuts[0]))
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("label").orderBy("bucket")
    ) - col("count")
    cut_buckets = (
        hashed.groupBy("label", "bucket")
        .count()
        .withColumn("before", rows_before)
        .withColumn("cut", explode(label_cuts))
        .withColumn("rank", col("cut") - col("before") + 1)
        .filter(col("rank").between(1, col("count")))
    )
    row_number = F.row_number().over(
        Window.partitionBy("label", "cut").orderBy(*sort_cols)
    )
    candidates = hashed.join(
        broadcast(cut_buckets.distinct()), ["label", "bucket"]
    ).withColumn("place", row_number)

    sort_key = struct(*[value.alias(name) for name, value in sort_cols.items()])
    split_index = lit(0)
    for boundary in candidates.filter(col("place") == col("rank")).collect():
        is_after_cut = sort_key >= struct(
            *[lit(boundary[name]).alias(name) for name in sort_cols]
        )
        split_index += when(
            (col("label") == boundary.label) & is_after_cut,
            cuts[boundary.label].count(boundary.cut),
        ).otherwise(0)
    return split_index


def stratified_split(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name``: ``test`` for exactly ``ceil(test_fraction * N)`` rows stratified by label, else ``train``."""
    counts = class_counts(rows)
    total = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_fraction)) * total)
    n_test_frauds = round(Fraction(n_test * counts[1], total or 1))
    split_index = _split_index(
        rows, counts, {0: [n_test - n_test_frauds], 1: [n_test_frauds]}, seed
    )
    return rows.withColumn(
        "split_name", when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(rows: DataFrame, folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold_no``. Within each label, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    counts = class_counts(rows)
    cuts = {
        label: [size * fold // folds for fold in range(1, folds)]
        for label, size in counts.items()
    }
    return rows.withColumn("fold_no", _split_index(rows, counts, cuts, seed) + 1)


def split_summary(rows: DataFrame) -> DataFrame:
    """Count the rows and frauds in each split."""
    return rows.groupBy("split_name").agg(
        count("*").alias("row_count"), F.sum("label").alias("fraud_count")
    )
