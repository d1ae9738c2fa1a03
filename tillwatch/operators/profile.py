"""Table profiling, fraud rate breakdowns and feature relevance metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from tillwatch.functions.clock import is_night, timestamp_ntz_literal
from tillwatch.functions.money import amount_band, zero_if_null, percentage
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.overview import union_tables


def table_profile(df: DataFrame) -> DataFrame:
    """Return the data type, non-null count and exact distinct count of each column of a flat table in one scan."""
    string_values = array(
        *[df[position].cast("string") for position in range(len(df.columns))]
    )
    value_counts = (
        df.select(posexplode(string_values).alias("position", "text"))
        .groupBy("position", "text")
        .count()
    )
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("text").isNotNull(), col("count"))).alias("non_null_count"),
        F.count("text").alias("distinct_count"),
    )

    def get_column_stat(name: str, position: int) -> Column:
        return zero_if_null(F.max(when(col("position") == position, col(name)))).alias(
            name
        )

    # A global aggregation returns one row even for an empty table, so every column is always listed.
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(position + 1).alias("column_no"),
            lit(data_type).alias("data_type"),
            get_column_stat("row_count", position),
            lit(len(df.columns)).alias("column_count"),
            get_column_stat("non_null_count", position),
            get_column_stat("distinct_count", position),
        )
        for position, (name, data_type) in enumerate(df.dtypes)
    ]
    return column_stats.agg(array(*column_profiles).alias("lines")).select(
        inline("lines")
    )


def count_by_rate_dimensions(transactions: DataFrame) -> DataFrame:
    """Pre-aggregate by label, country and hour of day. ``row_count`` can be used as the weight when computing rates."""
    hour = F.hour("tx_timestamp").alias("hour")
    grouped = transactions.groupBy("is_fraud", "country", hour)
    return grouped.agg(
        F.count("*").alias("row_count"), F.min("tx_timestamp").alias("tx_timestamp")
    ).drop("hour")


def _rates(
    transactions: DataFrame, group_col: Column | str, weight: Column | None
) -> DataFrame:
    weight = lit(1) if weight is None else weight
    fraud_count = F.sum(when(col("is_fraud"), weight).otherwise(0))
    counts = transactions.groupBy(group_col).agg(
        F.sum(weight).alias("total"), fraud_count.alias("frauds")
    )
    share_pct = col("total") * 100 / F.sum("total").over(Window.partitionBy())
    return counts.withColumns(
        {"share_pct": share_pct, "rate_pct": percentage("frauds", "total")}
    )


def _with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    # Labels, hours and two-letter country codes have low cardinality, so a single-partition window is safe.
    return df.select(row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*")


def class_balance(transactions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the row count and share per label, most frequent first."""
    return _with_row_number(
        _rates(transactions, "is_fraud", weight), desc("total"), "is_fraud"
    )


def country_rates(transactions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the row count, fraud count and unrounded fraud rate per country, highest rate first."""
    return _with_row_number(
        _rates(transactions, "country", weight), desc("rate_pct"), "country"
    )


def hourly_rates(transactions: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return the row count, fraud count and unrounded fraud rate per hour of day, ordered by hour."""
    return _with_row_number(
        _rates(transactions, F.hour("tx_timestamp").alias("hour"), weight), "hour"
    )


def rate_sections(
    by_label: DataFrame, by_country: DataFrame, by_hour: DataFrame
) -> DataFrame:
    """Union the class balance, country rates and hourly rates into one table with a ``section`` column."""

    def build_section(rates: DataFrame, group_col: str) -> DataFrame:
        return rates.select(
            col(group_col).cast("string").alias("group_value"), "*"
        ).drop(group_col)

    sections = {
        "label": build_section(by_label, "is_fraud"),
        "country": build_section(by_country, "country"),
        "hour": build_section(by_hour, "hour"),
    }
    return union_tables(sections, "section")


def explode_feature_values(features: Sequence[str]) -> Column:
    """Return a generator column with one (``feature``, ``value``) row per feature. Amounts use power-of-two bins."""
    derived_features = {
        "hour": F.hour("tx_timestamp"),
        "day_of_week": weekday("tx_timestamp"),
        "amount": amount_band("amount"),
    }
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            derived_features.get(name, col(name)).cast("string").alias("value"),
        )
        for name in features
    ]
    return inline(array(*feature_structs))


def feature_mutual_information(
    transactions: DataFrame,
    features: Sequence[str] = ("country", "hour", "amount", "category", "merchant"),
) -> DataFrame:
    """Compute each feature's mutual information with the label, its entropy (both in nats) and its gain ratio.

    Mutual information is H(label) - H(label | feature). Both terms are sums over value counts, so no join
    is needed.
    """

    def weighted_entropy(frauds: Column, total: Column) -> Column:
        """Return the label entropy of a group, multiplied by its row count ``total``."""
        return sum(
            when(count > 0, count * log(total / count)).otherwise(0.0)
            for count in (frauds, total - frauds)
        )

    by_value = transactions.select(
        "is_fraud", explode_feature_values(features)
    ).groupBy("feature", "value")
    value_counts = by_value.agg(
        F.count("*").alias("n"), count_if("is_fraud").alias("frauds")
    )
    n, frauds = col("n"), col("frauds")
    mutual_information = (
        weighted_entropy(F.sum(frauds), F.sum(n)) - F.sum(weighted_entropy(frauds, n))
    ) / F.sum(n)
    feature_entropy = log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)
    feature_stats = value_counts.groupBy("feature").agg(
        F.count("*").alias("value_count"),
        greatest(mutual_information, lit(0.0)).alias("mutual_information"),
        when(F.count("*") > 1, feature_entropy).otherwise(0.0).alias("feature_entropy"),
    )
    return feature_stats.withColumn(
        "gain_ratio", try_divide("mutual_information", "feature_entropy")
    )


def pattern_backtest(
    transactions: DataFrame,
    test_from: date,
    num_risky_countries: int = 5,
    amount_factor: int = 3,
) -> DataFrame:
    """Backtest the night, risky-country and high-amount fraud flags on transactions from ``test_from`` onward.

    Risky countries are those with the highest fraud rates in the training period before that date. An amount
    is high if it exceeds ``amount_factor`` times its category's mean non-fraud amount in the training period.
    Returns one row per observed combination of the three flags.
    """
    is_test = col("tx_timestamp") >= timestamp_ntz_literal(test_from)
    train = transactions.filter(~is_test)
    top_countries = [
        row.country
        for row in country_rates(train)
        .filter(col("row_no") <= num_risky_countries)
        .collect()
    ]
    category_baselines = (
        train.filter(~col("is_fraud"))
        .groupBy("category")
        .agg(F.sum("amount").alias("usual_sum"), F.count("amount").alias("usual_count"))
    )
    is_high_amount = (
        col("amount") * col("usual_count") > col("usual_sum") * amount_factor
    )
    counts = (
        lookup_join(
            transactions.filter(is_test), category_baselines, ["category"], "left"
        )
        .groupBy(
            is_night("tx_timestamp").alias("is_night"),
            col("country").isin(top_countries).alias("risky_country"),
            is_high_amount.eqNullSafe(True).alias("high_amount"),
        )
        .agg(F.count("*").alias("tx_count"), count_if("is_fraud").alias("fraud_count"))
    )
    return counts.withColumns(
        {
            "fraud_rate": col("fraud_count") / col("tx_count"),
            "share_of_frauds": try_divide(
                "fraud_count", F.sum("fraud_count").over(Window.partitionBy())
            ),
        }
    )
