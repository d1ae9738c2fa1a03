"""Measure drift in model features and scores over time. No labels are required."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.clock import timestamp_ntz_literal, week_start
from tillwatch.functions.money import zero_if_null
from tillwatch.operators.metrics import clean_scores
from tillwatch.operators.ordered import group_sum, over_large_groups, running_sum
from tillwatch.operators.profile import explode_feature_values
from tillwatch.runtime import checkpoint

MONITORED_FEATURES = ("country", "category", "hour", "day_of_week", "amount")

# Added to every count to keep the log ratio finite for values seen in only one distribution.
_SMOOTHING = 0.5


def value_counts(
    transactions: DataFrame,
    period: Column,
    features: Sequence[str] = MONITORED_FEATURES,
) -> DataFrame:
    """Return the transaction count ``n`` per ``period``, ``feature`` and ``value``."""
    values = transactions.select(
        period.alias("period"), explode_feature_values(features)
    )
    return values.groupBy("period", "feature", "value").agg(count("*").alias("n"))


def population_stability(
    baseline_counts: DataFrame, period_counts: DataFrame
) -> DataFrame:
    """Compute the population stability index ``psi`` per period and feature from two tables of value counts.

    PSI is the sum of ``(w - b) * ln(w / b)`` over the smoothed proportions of the period and the baseline.
    Both distributions sum to 1, so their denominators cancel out of the logarithm and one aggregation suffices.
    """
    distinct_periods = period_counts.agg(collect_set("period")).scalar()
    baseline_per_period = baseline_counts.withColumn(
        "calendar", distinct_periods
    ).select(
        explode("calendar").alias("period"), "feature", "value", col("n").alias("base")
    )
    bins = (
        period_counts.unionByName(baseline_per_period, allowMissingColumns=True)
        .groupBy("period", "feature", "value")
        .agg(
            zero_if_null(F.sum("n")).alias("n"),
            zero_if_null(F.sum("base")).alias("base"),
        )
    )
    actual = col("n") + _SMOOTHING
    expected = col("base") + _SMOOTHING
    log_ratio = log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return bins.groupBy("period", "feature").agg(
        count("*").alias("bin_count"),
        F.sum("base").alias("baseline_rows"),
        F.sum("n").alias("period_rows"),
        greatest(psi, lit(0.0)).alias("psi"),
    )


def feature_drift(transactions: DataFrame, baseline_cutoff: date) -> DataFrame:
    """Compute the weekly PSI of each monitored feature against the rows before ``baseline_cutoff``."""
    week = when(
        col("tx_timestamp") >= timestamp_ntz_literal(baseline_cutoff),
        week_start("tx_timestamp"),
    )
    counts = checkpoint(value_counts(transactions, week))
    in_baseline = col("period").isNull()
    drift = population_stability(
        counts.filter(in_baseline), counts.filter(~in_baseline)
    )
    return drift.withColumnsRenamed(
        {"period": "week_start", "period_rows": "week_rows"}
    )


def score_drift(risk_scores: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each scorer's scores in consecutive weeks."""
    keys = ["scorer", "week_start"]
    week = week_start("scored_at")
    # Emit each score twice: as the current sample for its own week and as the reference for the next week.
    week_assignments = array(
        struct(week.alias("week_start"), lit(True).alias("is_present")),
        struct(date_add(week, 7).alias("week_start"), lit(False).alias("is_present")),
    )
    counts = (
        clean_scores(risk_scores)
        .select("scorer", "score", inline(week_assignments))
        .groupBy(*keys, "score")
        .agg(
            count_if("is_present").alias("present"),
            count_if(~col("is_present")).alias("past"),
        )
    )
    current_count = col("present")
    previous_count = col("past")
    cumulative = over_large_groups(
        counts,
        keys,
        ["score"],
        present_so_far=running_sum(current_count),
        past_so_far=running_sum(previous_count),
        present_total=group_sum(current_count),
        past_total=group_sum(previous_count),
    )
    cdf_diff = F.abs(
        try_divide("present_so_far", "present_total")
        - try_divide("past_so_far", "past_total")
    )
    weekly_stats = cumulative.groupBy(*keys).agg(
        F.sum(current_count).alias("score_count"),
        F.sum(previous_count).alias("previous_count"),
        try_divide(F.sum(current_count * col("score")), F.sum(current_count)).alias(
            "mean_score"
        ),
        try_divide(F.sum(previous_count * col("score")), F.sum(previous_count)).alias(
            "previous_mean"
        ),
        F.max(cdf_diff).alias("ks_distance"),
    )
    return weekly_stats.filter((col("score_count") > 0) & (col("previous_count") > 0))
