"""Queries that load, validate, merge and export transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import loading
from tillwatch.jobs.full_run import run_batch
from tillwatch.jobs.merging import merge_feed, with_outcomes
from tillwatch.operators import constraints, deliveries, overview, versions
from tillwatch.plans.staging import (
    create_empty_warehouse,
    stage_deliveries,
    create_warehouse_with_alerts,
)
from tillwatch.runtime import scratch_folder
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources import csv_files
from tillwatch.sources.inputs import (
    SCHEMAS,
    card_transactions,
    csv_lines,
    read_input,
    transaction_feed,
)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an atomic full refresh from each CSV delivery and return the resulting transaction table."""
    table = create_empty_warehouse(spark).transactions
    loading.load_deliveries(stage_deliveries(spark, data_dir), table)
    return table.read()


def reload_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction table after a full refresh from the history, validating all constraints and the key."""
    table = create_empty_warehouse(spark).transactions
    loading.reload_transactions(card_transactions(spark, data_dir), table)
    return table.read()


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline from CSV files to marts and return the control totals for all seven tables."""
    return run_batch(
        stage_deliveries(spark, data_dir), create_warehouse_with_alerts(spark, data_dir)
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivery to detect schema drift."""
    return deliveries.infer_types(
        csv_files.scan_lines(spark, stage_deliveries(spark, data_dir))
    )


def read_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each delivery with the strict reader and return its typed records, valid or not, or its rejection."""
    return loading.read_deliveries_with_outcomes(
        spark, stage_deliveries(spark, data_dir)
    )


def read_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a CSV export of the history with schema inference: amounts become doubles and empty strings become null."""
    transactions = card_transactions(spark, data_dir)
    export_dir = scratch_folder(spark, "export")
    csv_files.write_csv(transactions, export_dir)
    return csv_files.read_csv_inferred(
        spark, export_dir, csv_files.has_line_breaks(transactions)
    )


def load_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records, quarantine the rest and return every record with its load status."""
    records = loading.load_with_quarantine(
        csv_lines(spark, data_dir), create_empty_warehouse(spark)
    )
    return records.select("line_id", "status", *TRANSACTIONS.columns)


def delivery_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a full refresh would accept each delivery, with the reason for any rejection."""
    return deliveries.delivery_report(csv_lines(spark, data_dir))


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to CSV and return the exported record for each transaction."""
    export_dir = scratch_folder(spark, "export")
    csv_files.write_csv(card_transactions(spark, data_dir), export_dir)
    return csv_files.read_exported_records(spark, export_dir)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's violations of each transaction table constraint."""
    return constraints.constraint_violations(
        transaction_feed(spark, data_dir), TRANSACTIONS, "message_id"
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction keys and alert keys that occur more than once in the feed."""
    return versions.find_conflicting_keys(transaction_feed(spark, data_dir))


def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored history and return each resulting row with its merge outcome."""
    warehouse = create_empty_warehouse(spark)
    warehouse.transactions.replace(card_transactions(spark, data_dir))
    outcomes = merge_feed(transaction_feed(spark, data_dir), warehouse)
    return with_outcomes(warehouse.transactions.read(), outcomes)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table as control totals for a load."""
    return overview.table_row_counts(
        {name: read_input(spark, data_dir, name) for name in SCHEMAS}
    )
