"""Build the four Parquet aggregates from transactions and publish them as typed mart tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwatch.functions.money import zero_if_null, rounded_percentage
from tillwatch.operators.constraints import conform_to_schema, enforce_constraints
from tillwatch.operators.deliveries import (
    is_record,
    parse_records,
    get_well_formed_transactions,
)
from tillwatch.operators.marts import (
    fraud_aggregates,
    sort_for_report,
    top_risk_countries,
)
from tillwatch.operators.overview import table_row_counts
from tillwatch.reporting import report
from tillwatch.runtime import run_concurrently
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.csv_files import read_csv_inferred, scan_lines
from tillwatch.sources.relational import DatabaseTable
from tillwatch.sources.tables import Table
from tillwatch.sources.warehouse import Warehouse


def write_aggregates(transactions: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the four aggregates of ``transactions`` and preview each."""
    aggregates = fraud_aggregates(transactions)

    def write_and_preview(name: str) -> None:
        warehouse.write_aggregate(name, aggregates[name])
        report(name, sort_for_report(name, warehouse.read_aggregate(name)), max_rows=24)

    run_concurrently(warehouse.spark, write_and_preview, aggregates)


def _aggregated_totals(warehouse: Warehouse) -> DataFrame:
    # The hourly aggregate counts every record exactly once, so summing it avoids parsing the input again.
    totals = warehouse.read_aggregate("fraud_by_hour").agg(
        zero_if_null(F.sum("total_transactions")).alias("rows"),
        zero_if_null(F.sum("fraud_count")).alias("frauds"),
    )
    return totals.withColumn("fraud_pct", rounded_percentage("frauds", "rows"))


def aggregate_deliveries(
    landing_path: str, warehouse: Warehouse, multi_line: bool = False
) -> None:
    """Aggregate all well-formed records under ``landing_path`` without validation or deduplication."""
    lines = scan_lines(warehouse.spark, landing_path, multi_line=multi_line)
    write_aggregates(get_well_formed_transactions(parse_records(lines)), warehouse)
    malformed_count = lines.filter(is_record()).count() - col("rows")
    report(
        "Records read",
        _aggregated_totals(warehouse).withColumn("skipped_malformed", malformed_count),
    )


def aggregate_with_inferred_schema(
    path: str, warehouse: Warehouse, multi_line: bool = False
) -> None:
    """Aggregate CSV files, taking column names from the header and inferring their types.

    Amounts are inferred as doubles and rounded to the nearest cent before they are summed.
    """
    write_aggregates(
        conform_to_schema(
            read_csv_inferred(warehouse.spark, path, multi_line), TRANSACTIONS
        ),
        warehouse,
    )
    report("Records read", _aggregated_totals(warehouse))


def publish_marts(
    warehouse: Warehouse, targets: Mapping[str, Table | DatabaseTable] | None = None
) -> DataFrame:
    """Publish each stored aggregate to its mart, and return the highest-risk countries from the country mart.

    ``targets`` maps aggregate names to tables to use instead of the warehouse's marts. If a constraint is
    violated, that mart is left unchanged; the others are still published before the error is raised.
    """
    marts = targets or warehouse.marts

    def publish_mart(name: str) -> None:
        marts[name].replace(
            enforce_constraints(warehouse.read_aggregate(name), marts[name].spec)
        )

    run_concurrently(warehouse.spark, publish_mart, marts)
    report(
        "Marts published",
        table_row_counts({mart.spec.name: mart.read() for mart in marts.values()}),
    )
    return top_risk_countries(marts["fraud_by_country"].read())
