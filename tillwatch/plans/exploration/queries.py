"""Queries that profile the tables and explore fraud patterns."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.analysis import explore_table, run_eda
from tillwatch.operators import cards, distributions, estimates, overview, profile
from tillwatch.plans.periods import TEST_FROM
from tillwatch.runtime import scratch_folder
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.inputs import card_transactions, transaction_feed


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return the class balance and fraud rates by country and hour."""
    return run_eda(card_transactions(spark, data_dir), scratch_folder(spark, "eda"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest transactions, with all columns."""
    return overview.preview(
        card_transactions(spark, data_dir), ["tx_timestamp", "transaction_id"]
    )


def fraud_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions labelled as fraud, with all columns."""
    return overview.fraud_only(card_transactions(spark, data_dir))


def fraud_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five fraudulent transactions with the lowest ids."""
    return overview.fraud_sample(card_transactions(spark, data_dir))


def fraud_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, fraud count and fraud percentage."""
    return overview.fraud_overview(card_transactions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per category, largest first."""
    return overview.category_counts(card_transactions(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of fraud and non-fraud transactions."""
    return profile.class_balance(card_transactions(spark, data_dir)).drop(
        "frauds", "rate_pct"
    )


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by unrounded fraud rate."""
    return profile.country_rates(card_transactions(spark, data_dir))


def hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume and unrounded fraud rate per hour of day."""
    return profile.hourly_rates(card_transactions(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's shape and each column's data type, non-null count and distinct count."""
    return profile.table_profile(transaction_feed(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for amounts and timestamps, including exact quartiles."""
    return distributions.describe_columns(card_transactions(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per label in 50 equal-width amount bins."""
    return distributions.amount_histogram(card_transactions(spark, data_dir))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for amounts per category and label."""
    return distributions.amount_box_stats(card_transactions(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions whose amount is unusually high for their category."""
    return distributions.find_amount_outliers(card_transactions(spark, data_dir))


def usual_amount_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's amount range after sigma clipping until no outliers remain."""
    return distributions.sigma_clipped_amount_ranges(card_transactions(spark, data_dir))


def feature_signal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information with the label for country, hour, amount, category and merchant."""
    return profile.feature_mutual_information(card_transactions(spark, data_dir))


def fraud_pattern_backtest(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Backtest the night, risky-country and high-amount fraud flags on the last week."""
    return profile.pattern_backtest(card_transactions(spark, data_dir), test_from)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges: the same card, merchant and amount within two minutes, but with a different id."""
    return cards.double_charges(card_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate amount quantiles per category and label."""
    return estimates.amount_quantiles(card_transactions(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active and defrauded cards per day and country, with totals."""
    return estimates.distinct_cards(card_transactions(spark, data_dir))


def approx_fraud_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants and cards with at least 0.5% of all fraudulent transactions, with approximate counts."""
    return estimates.fraud_heavy_hitters(card_transactions(spark, data_dir))
