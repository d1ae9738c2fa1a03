"""Exact amount distributions: quartiles, histograms, box plot statistics, outliers and sigma-clipped ranges.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts each distinct
value first and accumulates the counts across tasks. Amounts are handled in cents, so that quartiles and
fences, which are multiples of an eighth of a cent, compare exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    percentile_approx,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tillwatch.functions.clock import epoch_micros
from tillwatch.functions.money import cents, from_cents, zero_if_null
from tillwatch.operators.joins import choose_join_strategy, lookup_join
from tillwatch.operators.ordered import group_sum, over_large_groups, running_sum
from tillwatch.runtime import checkpoint, create_small_dataframe
from tillwatch.schemas import AMOUNT

HISTOGRAM_BINS = 50

# Tukey fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_SKETCH_ACCURACY = 10_000


def _cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each group's distinct values with count ``n``, cumulative count ``at_or_below`` and group ``total``."""
    counts = (
        df.groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("n"))
        .dropna(subset=["value"])
    )
    return over_large_groups(
        counts,
        keys,
        ["value"],
        at_or_below=running_sum(col("n")),
        total=group_sum(col("n")),
    )


def _quantile(q: float) -> Column:
    """Build an aggregate over cumulative counts that interpolates at zero-based position ``(total - 1) * q``."""
    position = (col("total") - 1) * q
    lower = F.min(when(col("at_or_below") > floor(position), col("value")))
    upper = F.min(when(col("at_or_below") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def _box_plot_stats(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    quartiles = ranked.groupBy(*keys).agg(
        *[_quantile(q).alias(name) for name, q in _QUARTILES.items()]
    )
    margin = (col("q3") - col("q1")) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def _exact_quartiles(
    df: DataFrame, counts: Mapping[str, int]
) -> dict[str, Sequence[float]]:
    """Compute exact quartiles of integer columns with the given non-null ``counts``, ranking only a few values.

    A sketch with a guaranteed rank error brackets each quartile. Clamping every other value to the edge of the
    bracket below preserves the row order, and therefore the quartiles, while reducing the cardinality.
    """

    def estimate_bounds(name: str) -> Column:
        margin = 3 / _SKETCH_ACCURACY + 2 / counts[name]
        probabilities = [
            min(max(q + offset, 0.0), 1.0)
            for q in _QUARTILES.values()
            for offset in (-margin, margin)
        ]
        return percentile_approx(name, probabilities, _SKETCH_ACCURACY)

    def clamp_to_bounds(name: str, bounds: Sequence[int]) -> Column:
        value = col(name)
        edges = [
            when(value >= low, least(value, lit(high)))
            for low, high in zip(bounds[::2], bounds[1::2])
        ]
        return greatest(when(value < bounds[0], bounds[0]), *edges).alias(name)

    if not counts:
        return {}
    clamped = df.select(
        *map(clamp_to_bounds, counts, df.agg(*map(estimate_bounds, counts)).first())
    )
    ranked = _cumulative_value_counts(
        clamped.unpivot([], list(counts), "measure", "raw"), ["measure"], col("raw")
    )
    return {
        row.measure: [row[name] for name in _QUARTILES]
        for row in _box_plot_stats(ranked, ["measure"]).collect()
    }


def describe_columns(transactions: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of amounts and timestamps.

    Timestamps are in wall-clock seconds since 1970, and their standard deviation is left null.
    """
    scales = {"amount": 100, "tx_seconds": 1_000_000}
    values = transactions.select(
        cents("amount").alias("amount"),
        epoch_micros("tx_timestamp").alias("tx_seconds"),
    )
    aggregates = (F.count, avg, stddev_samp, F.min, F.max)
    summary = values.agg(
        *[struct(*[stat(name) for stat in aggregates]).alias(name) for name in scales]
    ).first()
    quartiles = _exact_quartiles(
        values, {name: count for name in scales if (count := summary[name][0])}
    )

    def describe_column(name: str) -> list[float | None]:
        count, mean, stddev, min_value, max_value = summary[name]
        stats = [
            mean,
            stddev if name == "amount" else None,
            min_value,
            *quartiles.get(name, [None] * 3),
            max_value,
        ]
        return [
            count,
            *[None if stat is None else stat / scales[name] for stat in stats],
        ]

    rows = zip(
        ["count", "mean", "std", "min", "25%", "50%", "75%", "max"],
        *map(describe_column, scales),
    )
    return create_small_dataframe(
        transactions.sparkSession,
        rows,
        "statistic string, amount double, tx_seconds double",
    )


def amount_histogram(transactions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count transactions per label in equal-width amount bins shared by both labels, including empty bins.

    Bins include their lower edge, and the last also includes the maximum. A zero-width range is padded by 0.5.
    """
    amounts = transactions.select("is_fraud", cents("amount").alias("cents")).dropna(
        subset=["cents"]
    )
    low, high = amounts.agg(
        zero_if_null(F.min("cents")), zero_if_null(F.max("cents"))
    ).first()
    if low == high:
        low, high = low - 50, high + 50

    def bin_edge(edge_index: Column) -> Column:
        return (low + edge_index.cast("double") * (high - low) / bins) / 100

    bin_index = call_function("div", (col("cents") - low) * bins, lit(high - low))
    counts = amounts.groupBy(
        "is_fraud", least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")
    ).count()
    counts_by_bin = map_from_entries(collect_list(struct("bin_no", "count")))
    by_label = counts.groupBy("is_fraud").agg(counts_by_bin.alias("bins"))
    return by_label.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        "is_fraud",
        "bin_no",
        bin_edge(col("bin_no") - 1).alias("bin_low"),
        bin_edge(col("bin_no")).alias("bin_high"),
        zero_if_null(try_element_at("bins", "bin_no")).alias("tx_count"),
    )


def amount_box_stats(transactions: DataFrame) -> DataFrame:
    """Compute amount quartiles, whiskers and outlier counts per category and label.

    A whisker extends to the most extreme amount within its fence, and never ends inside the box.
    """
    keys = ["category", "is_fraud"]
    ranked = checkpoint(_cumulative_value_counts(transactions, keys, cents("amount")))
    is_inlier = col("value").between(col("lower_fence"), col("upper_fence"))
    inlier_value = when(is_inlier, col("value"))
    return (
        lookup_join(ranked, _box_plot_stats(ranked, keys), keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("tx_count"),
            *[(F.max(name) / 100).alias(name) for name in _QUARTILES],
            (F.min(least(inlier_value, "q1")) / 100).alias("whisker_low"),
            (F.max(greatest(inlier_value, "q3")) / 100).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n"))).alias("outlier_count"),
        )
    )


def find_amount_outliers(transactions: DataFrame) -> DataFrame:
    """Find transactions above their category's upper fence, with each amount's empirical CDF in that category."""
    ranked = checkpoint(
        _cumulative_value_counts(transactions, ["category"], cents("amount"))
    )
    outliers = (
        lookup_join(ranked, _box_plot_stats(ranked, ["category"]), ["category"])
        .filter(col("value") > col("upper_fence"))
        .select(
            "category",
            from_cents(col("value"), AMOUNT).alias("amount"),
            (col("upper_fence") / 100).alias("upper_fence"),
            (col("at_or_below") / col("total")).alias("share_at_or_below"),
        )
    )
    return lookup_join(transactions, outliers, ["category", "amount"]).select(
        "transaction_id",
        "card_id",
        "category",
        "amount",
        "is_fraud",
        "upper_fence",
        "share_at_or_below",
    )


def _sigma_clip_step(
    amounts: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Run one sigma clipping iteration: summarize each category's amounts within ``bounds`` and tighten the bounds."""
    n, x = col("n"), col("x")
    weight = when(x.between(col("low"), col("high")), n)
    offset = x - col("centre")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    variance = greatest(
        F.sum(weight * offset * offset) / F.sum(weight) - mean_offset * mean_offset,
        lit(0.0),
    )
    stats = (
        amounts.join(bounds, "category")
        .groupBy("category")
        .agg(
            F.max("trims").alias("trims"),
            F.sum(weight).alias("kept_count"),
            F.sum(when(weight.isNull(), n).otherwise(0)).alias("removed_count"),
            F.sum(when(weight.isNull(), col("frauds")).otherwise(0)).alias(
                "removed_frauds"
            ),
            F.min(when(weight.isNotNull(), col("amount"))).alias("usual_min"),
            F.max(when(weight.isNotNull(), col("amount"))).alias("usual_max"),
            (F.max("centre") + mean_offset).alias("centre"),
            # The tolerance keeps amounts that lie exactly on a bound despite floating-point rounding in the sums.
            (sqrt(variance) * num_stddevs * (1 + 1e-10)).alias("reach"),
        )
    )
    log_min = log1p("usual_min")
    log_max = log1p("usual_max")
    low = col("centre") - col("reach")
    high = col("centre") + col("reach")
    needs_clipping = (log_min < log_max) & ((log_min < low) | (log_max > high))
    return stats.withColumns(
        {
            "trimming": needs_clipping,
            "trims": col("trims") + needs_clipping.cast("int"),
            "low": when(needs_clipping, greatest(low, log_min)).otherwise(log_min),
            "high": when(needs_clipping, least(high, log_max)).otherwise(log_max),
        }
    )


def sigma_clipped_amount_ranges(
    transactions: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute the typical amount range of each category by sigma clipping ``ln(1 + amount)``.

    Each iteration removes amounts more than ``num_stddevs`` population standard deviations from the mean of the
    remaining ones, until none are removed. The transactions are read once; the iterations run over the
    counts of the distinct amounts.
    """
    amounts = checkpoint(
        transactions.groupBy("category", "amount")
        .agg(F.count("*").alias("n"), count_if("is_fraud").alias("frauds"))
        .withColumn("x", log1p("amount"))
    )
    ranges = checkpoint(
        amounts.groupBy("category").agg(
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            (F.sum(col("n") * col("x")) / F.sum("n")).alias("centre"),
            lit(0).alias("trims"),
        )
    )
    join_strategy = choose_join_strategy(ranges)
    while True:
        ranges = checkpoint(
            _sigma_clip_step(amounts, ranges.hint(join_strategy), num_stddevs)
        )
        if ranges.filter("trimming").isEmpty():
            break
    count_columns = ["kept_count", "removed_count", "removed_frauds"]
    return ranges.select(
        "category",
        col("trims").alias("rounds"),
        *count_columns,
        "usual_min",
        "usual_max",
    )
