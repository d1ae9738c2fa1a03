"""Helpers that stage the input tables, unmodified, in the layout that jobs expect in production."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillwatch.jobs.alerting import upsert_alerts
from tillwatch.runtime import scratch_folder
from tillwatch.sources.csv_files import restore_deliveries
from tillwatch.sources.inputs import csv_lines, stored_alerts
from tillwatch.sources.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def create_warehouse_with_alerts(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and seed both alert tables with alerts from previous loads."""
    warehouse = create_empty_warehouse(spark)
    upsert_alerts(stored_alerts(spark, data_dir), warehouse.alert_tables)
    return warehouse


def stage_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries as CSV files in a new landing folder and return its path."""
    landing_dir = scratch_folder(spark, "landing")
    restore_deliveries(csv_lines(spark, data_dir), landing_dir)
    return landing_dir
