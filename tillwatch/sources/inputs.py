"""Readers for the input tables. Each is a ``<name>.parquet`` file or folder, read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import ALERT_FIELDS, FEED_FIELDS, TRANSACTIONS, ddl

SCHEMAS = {
    "card_transactions": TRANSACTIONS.ddl,
    "transaction_feed": ddl(FEED_FIELDS),
    "csv_lines": "line_id bigint, delivered_on date, file_name string, line_no int, line_text string",
    "stored_alerts": ddl(ALERT_FIELDS),
    "risk_scores": "transaction_id string, scorer string, scored_at timestamp_ntz, score double",
    "alert_requests": "request_id bigint, card_id string, alert_date date",
    "fraud_reports": (
        "report_id bigint, reported_at timestamp_ntz, card_id string, misused_at timestamp_ntz, transaction_id string"
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table by name."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validated transaction history, one row per transaction."""
    return read_input(spark, data_dir, "card_transactions")


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated terminal messages: new transactions, retries and corrections."""
    return read_input(spark, data_dir, "transaction_feed")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV deliveries, one row per raw line."""
    return read_input(spark, data_dir, "csv_lines")


def stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the alerts from previous loads."""
    return read_input(spark, data_dir, "stored_alerts")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the risk scores logged by external scoring services."""
    return read_input(spark, data_dir, "risk_scores")


def alert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup requests that analysts sent to the alert store."""
    return read_input(spark, data_dir, "alert_requests")


def fraud_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card fraud reports, including when each was reported to the bank."""
    return read_input(spark, data_dir, "fraud_reports")
