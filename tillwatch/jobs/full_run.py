"""End-to-end batch pipeline from CSV deliveries to transactions, alerts, aggregates and marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.money import zero_if_null
from tillwatch.jobs.alerting import load_fraud_alerts
from tillwatch.jobs.loading import load_deliveries, reload_transactions
from tillwatch.jobs.publishing import publish_marts, write_aggregates
from tillwatch.operators.overview import union_tables
from tillwatch.runtime import checkpoint
from tillwatch.schemas import (
    AMOUNT_SUM,
    CATEGORY_MART,
    COUNTRY_MART,
    HOUR_MART,
    TRANSACTIONS,
)
from tillwatch.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Raised when a mart's control totals do not match the transaction table."""


def _control_totals(df: DataFrame) -> DataFrame:
    def sum_first_existing(*candidate_cols: str, sql_type: str) -> Column:
        """Sum the first candidate column present in ``df``, or return null if there is none."""
        column = next((name for name in candidate_cols if name in df.columns), None)
        return (
            zero_if_null(F.sum(col(column).cast(sql_type))) if column else lit(None)
        ).cast(sql_type)

    return df.agg(
        count("*").alias("row_count"),
        sum_first_existing("is_fraud", "fraud_count", sql_type="bigint").alias(
            "fraud_total"
        ),
        sum_first_existing(
            "amount", "total_amount", "fraud_amount", sql_type=AMOUNT_SUM
        ).alias("amount_total"),
        sum_first_existing("total_transactions", sql_type="bigint").alias(
            "summarised_rows"
        ),
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the control totals (row count, fraud count and amount) for each table.

    Raises :class:`ReconciliationError` if the totals of the category, country or hour mart do not match the
    transaction table.
    """
    table_totals = {
        table.spec.name: _control_totals(table.read()) for table in warehouse.tables
    }
    totals = checkpoint(union_tables(table_totals, "table_name"))
    rows_by_table = {row.table_name: row for row in totals.collect()}
    source = rows_by_table[TRANSACTIONS.name]
    for mart in (
        rows_by_table[spec.name] for spec in (CATEGORY_MART, COUNTRY_MART, HOUR_MART)
    ):
        counts_match = (mart.summarised_rows, mart.fraud_total) == (
            source.row_count,
            source.fraud_total,
        )
        if not counts_match or mart.amount_total not in (None, source.amount_total):
            raise ReconciliationError(f"{mart} does not add up to {source}")
    return totals.drop("summarised_rows")


def _build_derived_tables(warehouse: Warehouse) -> None:
    transactions = warehouse.transactions.read()
    load_fraud_alerts(transactions, warehouse)
    write_aggregates(transactions, warehouse)
    publish_marts(warehouse)


def run_batch(
    landing_path: str, warehouse: Warehouse, multi_line: bool = False
) -> DataFrame:
    """Run the load, alert, aggregate and mart stages in order, and return the reconciled totals of all tables.

    Every stage is idempotent, so rerunning after a failure at any point produces the same tables as an
    uninterrupted run.
    """
    warehouse.ensure_tables()
    load_deliveries(landing_path, warehouse.transactions, multi_line)
    _build_derived_tables(warehouse)
    return reconcile(warehouse)


def publish_tables(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the transaction table and the marts from typed rows, and upsert the fraud alerts."""
    warehouse.ensure_tables()
    reload_transactions(transactions, warehouse.transactions)
    _build_derived_tables(warehouse)
