"""Approximate metrics with known error bounds, for frequent monitoring of very large transaction histories.

Each task aggregates its rows into a fixed-size sketch, so shuffle size does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import written
from tillwatch.operators.overview import fraud_only

QUANTILE_PERCENTAGES = (1, 25, 50, 75, 95, 99)

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14


def amount_quantiles(
    transactions: DataFrame,
    percentages: Sequence[int] = QUANTILE_PERCENTAGES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate amount quantiles per category and label. Each is an observed amount, within ``rank_error`` in rank."""
    estimates = percentile_approx(
        "amount", [pct / 100 for pct in percentages], math.ceil(1 / rank_error)
    )
    groups = transactions.groupBy("category", "is_fraud").agg(
        count("*").alias("tx_count"),
        map_from_arrays(lit(list(percentages)), estimates).alias("estimates"),
    )
    return groups.select(
        "*", explode("estimates").alias("pct", "amount_estimate")
    ).select("category", "is_fraud", "pct", "tx_count", "amount_estimate")


def distinct_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active and defrauded cards per date and country, with totals over either or both as null keys.

    Only the finest grain is sketched from the rows; the totals are unions of those sketches.
    """
    # The sketch ignores empty strings, so hash the id first.
    card_hash = xxhash64("card_id")
    cards = {"active_cards": card_hash, "fraud_cards": when(col("is_fraud"), card_hash)}
    sketches = transactions.groupBy(
        to_date("tx_timestamp").alias("tx_date"), "country"
    ).agg(
        count("*").alias("tx_count"),
        *[hll_sketch_agg(ids, _HLL_BITS).alias(name) for name, ids in cards.items()],
    )
    return sketches.cube("tx_date", "country").agg(
        F.sum("tx_count").alias("tx_count"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in cards],
    )


def fraud_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find merchants and cards with at least ``min_share`` of all frauds, using frequent-item sketches.

    Each count is off by at most ``max_error`` times the total fraud count. Every entity at or above ``min_share``
    is returned, and none below ``min_share - 2 * max_error``.
    """
    share_threshold = min_share - max_error
    top_k = math.ceil(1 / (share_threshold - max_error))
    max_items_tracked = math.ceil(4 / max_error)
    entity_columns = {"merchant": "merchant", "card": "card_id"}
    sketches = fraud_only(transactions).agg(
        count("*").alias("total_frauds"),
        *[
            call_function(
                "approx_top_k", col(column), lit(top_k), lit(max_items_tracked)
            ).alias(entity_type)
            for entity_type, column in entity_columns.items()
        ],
    )
    return (
        sketches.unpivot("total_frauds", list(entity_columns), "entity_type", "items")
        .select(
            "entity_type",
            inline("items").alias("entity", "fraud_estimate"),
            "total_frauds",
        )
        .filter(col("fraud_estimate") >= col("total_frauds") * share_threshold)
    )


def _with_score_bucket(scored: DataFrame, max_boundaries: int) -> DataFrame:
    """Add each score's bucket as ``cell``: odd if it equals a sorted boundary in ``marks``, even otherwise."""

    def get_boundary(position: Column) -> Column:
        return try_element_at("marks", position)

    # Binary search for the number of boundaries below the score.
    num_below = col("below")
    scored = scored.withColumn("below", lit(0))
    for power in reversed(range(max_boundaries.bit_length())):
        probe = num_below + 2**power
        scored = scored.withColumn(
            "below",
            when(get_boundary(probe) < col("score"), probe).otherwise(num_below),
        )
    return scored.withColumn(
        "cell",
        num_below * 2
        + get_boundary(num_below + 1).eqNullSafe(col("score")).cast("int"),
    )


def estimate_ranking_metrics(
    scored: DataFrame, by: Sequence[str], resolution: int = 1000
) -> DataFrame:
    """Estimate ROC AUC and average precision per group without sorting the scored rows.

    Rows are counted in buckets on and between ``resolution`` quantiles of the group's *fraud* scores. Only the
    order within a bucket between two quantiles is lost, and such a bucket holds about ``1 / resolution`` of the
    frauds regardless of the score distribution. This bounds the AUC error by ``1 / resolution`` and the
    average precision error by about ``ln(resolution) / resolution``. Results are exact for groups with few frauds.
    """
    by = list(by)
    scored = written(scored.select(*by, "label", "score"))
    probabilities = expr(
        f"array({', '.join(f'{step / resolution}D' for step in range(resolution + 1))})"
    )
    quantiles = array_distinct(
        percentile_approx("score", probabilities, 10 * resolution)
    )
    boundaries = (
        scored.filter(col("label") == 1).groupBy(*by).agg(quantiles.alias("marks"))
    )
    with_boundaries = lookup_join(scored, boundaries, by, "left")
    buckets = (
        _with_score_bucket(with_boundaries, resolution + 1)
        .groupBy(*by, "cell")
        .agg(count("*").alias("n"), count_if(col("label") == 1).alias("frauds"))
    )

    n, frauds = col("n"), col("frauds")
    desc_window = Window.partitionBy(*by).orderBy(desc("cell"))
    cumulative = buckets.withColumns(
        {
            "caught": F.sum(frauds).over(desc_window),
            "flagged": F.sum(n).over(desc_window),
        }
    )
    # Tied scores are flagged together. Between two boundaries, assume each fraud ranks in the middle of its bucket.
    share_below = when(col("cell") % 2 == 0, 0.5).otherwise(0.0)
    precision = (col("caught") - share_below * (frauds - 1)) / (
        col("flagged") - share_below * (n - 1)
    )
    concordant_pairs = (n - frauds) * (col("caught") - frauds / 2)
    return cumulative.groupBy(*by).agg(
        F.sum(n).alias("scored_count"),
        F.sum(frauds).alias("fraud_count"),
        try_divide(
            F.sum(concordant_pairs), F.sum(frauds).cast("double") * F.sum(n - frauds)
        ).alias("auc_estimate"),
        try_divide(F.sum(frauds * precision), F.sum(frauds)).alias("ap_estimate"),
    )
