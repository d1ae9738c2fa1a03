"""Queries that build, publish and refresh the fraud marts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.jobs.full_run import publish_tables
from tillwatch.jobs.incremental import get_received_dates, refresh_daily_mart
from tillwatch.jobs.publishing import (
    aggregate_deliveries,
    aggregate_with_inferred_schema,
    publish_marts,
    write_aggregates,
)
from tillwatch.operators import cards, marts, trends
from tillwatch.operators.constraints import conform_to_schema
from tillwatch.operators.overview import union_tables
from tillwatch.plans.periods import TEST_FROM
from tillwatch.plans.staging import create_empty_warehouse, stage_deliveries
from tillwatch.runtime import scratch_folder
from tillwatch.schemas import (
    CATEGORY_MART,
    COUNTRY_MART,
    HOUR_MART,
    MARTS,
    MERCHANT_MART,
)
from tillwatch.sources.csv_files import has_line_breaks, write_csv
from tillwatch.sources.inputs import card_transactions, stored_alerts, transaction_feed
from tillwatch.sources.warehouse import Warehouse

_COUNTRY_TOTALS_SQL = """
SELECT country, sum(total_transactions) AS total_transactions, sum(fraud_count) AS fraud_count,
    count_if(origin = 'transactions') AS stored_transactions,
    count_if(origin = 'by card') AS card_alerts, count_if(origin = 'by day') AS day_alerts
FROM (
    SELECT country, total_transactions, fraud_count, 'mart' AS origin FROM mart_fraud_by_country
    UNION ALL SELECT country, 0, 0, 'transactions' FROM transactions
    UNION ALL SELECT country, 0, 0, 'by card' FROM alerts_by_card
    UNION ALL SELECT country, 0, 0, 'by day' FROM alerts_by_day
)
GROUP BY country
"""


def _read_aggregates(warehouse: Warehouse) -> DataFrame:
    dimension_cols = ["category", "country", "hour_of_day", "merchant"]
    ratio_cols = ["avg_amount", "avg_fraud_amount", "fraud_rate_pct"]
    aggregates = union_tables(
        {name: warehouse.read_aggregate(name) for name in MARTS}, "dataset"
    )
    return aggregates.select("dataset", *dimension_cols, *marts.MEASURES, *ratio_cols)


def mart_fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume, amounts and fraud rate per merchant category."""
    return conform_to_schema(
        marts.fraud_by_category(card_transactions(spark, data_dir)), CATEGORY_MART
    )


def mart_fraud_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume, amount and fraud rate per country."""
    return conform_to_schema(
        marts.fraud_by_country(card_transactions(spark, data_dir)), COUNTRY_MART
    )


def mart_fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume and fraud rate per hour of day."""
    return conform_to_schema(
        marts.fraud_by_hour(card_transactions(spark, data_dir)), HOUR_MART
    )


def mart_top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 merchants by fraud count."""
    return conform_to_schema(
        marts.top_fraud_merchants(card_transactions(spark, data_dir)), MERCHANT_MART
    )


def aggregate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all parseable CSV records and return the union of the four stored aggregates."""
    warehouse = create_empty_warehouse(spark)
    aggregate_deliveries(stage_deliveries(spark, data_dir), warehouse)
    return _read_aggregates(warehouse)


def aggregate_inferred_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four stored aggregates from a history CSV export with a ``timestamp`` column, inferring the schema."""
    transactions = card_transactions(spark, data_dir)
    export_dir = scratch_folder(spark, "export")
    write_csv(transactions, export_dir, time_name="timestamp")
    warehouse = create_empty_warehouse(spark)
    aggregate_with_inferred_schema(export_dir, warehouse, has_line_breaks(transactions))
    return _read_aggregates(warehouse)


def publish_data_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the aggregates, publish them as marts and return the five highest-risk countries."""
    warehouse = create_empty_warehouse(spark)
    write_aggregates(card_transactions(spark, data_dir), warehouse)
    return publish_marts(warehouse)


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart per date and category after a backfill and an incremental run for the feed's last day."""
    history = card_transactions(spark, data_dir)
    feed = transaction_feed(spark, data_dir)
    warehouse_root = create_empty_warehouse(spark).root
    *earlier_dates, last_date = get_received_dates(feed) or [date.max]
    if earlier_dates:
        refresh_daily_mart(history, feed, warehouse_root, earlier_dates[-1])
    return refresh_daily_mart(history, feed, warehouse_root, last_date)


def fraud_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube over category, country and hour, with all subtotals."""
    return marts.fraud_cube(card_transactions(spark, data_dir))


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's daily fraud rate and its rate over the previous seven days."""
    return trends.daily_fraud_trend(card_transactions(spark, data_dir))


def weekly_top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top merchants by fraud count per category and week, with the previous week's fraud count."""
    return trends.weekly_top_fraud_merchants(card_transactions(spark, data_dir))


def card_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending, fraud and stored alerts per card."""
    return cards.card_fraud_summary(
        card_transactions(spark, data_dir), stored_alerts(spark, data_dir)
    )
