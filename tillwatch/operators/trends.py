"""Fraud trends over time. Window functions run over daily or weekly aggregates, never over raw transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence, to_date, unix_date

from tillwatch.functions.clock import week_start
from tillwatch.functions.money import zero_if_null, percentage
from tillwatch.operators.marts import TOP_MERCHANTS, measure_sums, with_measures
from tillwatch.operators.ordered import top_rows_per_group
from tillwatch.runtime import checkpoint


def daily_fraud_trend(transactions: DataFrame, prior_days: int = 7) -> DataFrame:
    """Return each country's daily fraud rate and its rate over the previous ``prior_days``, filling date gaps."""
    count_cols = ["total_transactions", "fraud_count"]
    by_day = with_measures(transactions).groupBy(
        "country", to_date("tx_timestamp").alias("tx_date")
    )
    daily = checkpoint(by_day.agg(*[F.sum(name).alias(name) for name in count_cols]))
    min_date, max_date = (
        lit(day).cast("date")
        for day in daily.agg(F.min("tx_date"), F.max("tx_date")).first()
    )
    date_spine = (
        daily.select("country")
        .distinct()
        .withColumn("tx_date", explode(sequence(min_date, max_date)))
    )
    trailing_window = (
        Window.partitionBy("country").orderBy("tx_date").rowsBetween(-prior_days, -1)
    )
    return (
        date_spine.join(daily, ["country", "tx_date"], "left")
        .fillna(0, count_cols)
        .withColumns(
            {
                "rate_pct": percentage("fraud_count", "total_transactions"),
                "prior_transactions": zero_if_null(
                    F.sum("total_transactions").over(trailing_window)
                ),
                "prior_frauds": zero_if_null(
                    F.sum("fraud_count").over(trailing_window)
                ),
            }
        )
        .withColumn("prior_rate_pct", percentage("prior_frauds", "prior_transactions"))
    )


def weekly_top_fraud_merchants(
    transactions: DataFrame, n: int = TOP_MERCHANTS
) -> DataFrame:
    """Return the top ``n`` merchants by fraud count per category and week, with the previous week's fraud count."""
    keys = ["week_start", "category", "merchant"]
    by_week = (
        with_measures(transactions)
        .withColumn("week_start", week_start("tx_timestamp"))
        .groupBy(*keys)
    )
    lag_window = (
        Window.partitionBy("category", "merchant")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    fraud_merchants = (
        by_week.agg(*measure_sums())
        .filter(col("fraud_count") > 0)
        .withColumn(
            "previous_fraud_count", zero_if_null(F.sum("fraud_count").over(lag_window))
        )
    )
    ranked = top_rows_per_group(
        fraud_merchants,
        ["week_start", "category"],
        [desc("fraud_count"), "merchant"],
        n,
    )
    return ranked.select(
        *keys,
        "rank_no",
        "total_transactions",
        "fraud_count",
        "fraud_amount",
        "previous_fraud_count",
    )
