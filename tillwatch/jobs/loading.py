"""Load CSV deliveries into the transaction table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillwatch.operators.constraints import enforce_constraints
from tillwatch.operators.deliveries import (
    QUARANTINE_FIELDS,
    delivery_report,
    parse_records,
    get_quarantined_records,
    get_well_formed_transactions,
    mark_superseded_records,
)
from tillwatch.operators.overview import category_counts, fraud_overview
from tillwatch.reporting import log, report
from tillwatch.runtime import (
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    written,
)
from tillwatch.schemas import TRANSACTIONS, TableSpec
from tillwatch.sources.csv_files import (
    MALFORMED_ERROR_PREFIX,
    list_delivery_dates,
    read_csv_typed,
    scan_lines,
)
from tillwatch.sources.relational import DatabaseTable
from tillwatch.sources.tables import Table
from tillwatch.sources.warehouse import Warehouse

CSV_QUARANTINE = TableSpec("csv_quarantine", QUARANTINE_FIELDS)


def _report_load(target: Table | DatabaseTable) -> None:
    loaded = target.read()
    report("Transactions loaded", fraud_overview(loaded))
    report("Transactions per category", category_counts(loaded))


def reload_transactions(transactions: DataFrame, target: Table | DatabaseTable) -> None:
    """Overwrite the table with ``transactions``, or raise ``ConstraintError`` and leave it unchanged.

    The input is checkpointed first, so the rows written are exactly the rows validated. If the ``is_fraud``
    column is missing, it defaults to false.
    """
    target.create()
    target.replace(enforce_constraints(checkpoint(transactions), TRANSACTIONS))
    _report_load(target)


def _is_delivery_accepted(lines: DataFrame, delivery_name: date | str) -> bool:
    # Validation needs neither the date nor the file name, so use literals to avoid parsing every line's path.
    summary = delivery_report(
        lines.withColumns({"delivered_on": lit(""), "file_name": lit("")})
    ).first()
    if summary:
        log.info(
            "Delivery %s is %s: %d records, %d malformed, %d invalid, %d repeated ids",
            delivery_name,
            "accepted" if summary.accepted else "rejected",
            summary.record_count,
            summary.malformed_count,
            summary.invalid_count,
            summary.duplicate_ids,
        )
    return bool(summary and summary.accepted)


def load_deliveries(
    landing_path: str, target: Table | DatabaseTable, multi_line: bool = False
) -> bool:
    """Load the latest accepted CSV delivery under ``landing_path`` as an atomic full refresh.

    A delivery is rejected if it has a malformed or invalid record, or a duplicate id. An accepted delivery
    supersedes all earlier ones, so deliveries are validated newest first, stopping at the first accepted one.
    Returns whether a delivery was loaded; if not, the table keeps its rows. Landed files must be immutable.
    """
    target.create()
    for delivery_date in list_delivery_dates(target.spark, landing_path):
        lines = scan_lines(target.spark, landing_path, [delivery_date], multi_line)
        if _is_delivery_accepted(lines, delivery_date or landing_path):
            target.replace(get_well_formed_transactions(parse_records(lines)))
            _report_load(target)
            return True
    return False


def read_deliveries_with_outcomes(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read each delivery with the strict reader and return its records with ``delivered_on`` and ``outcome``.

    The outcome is ``read`` or ``refused``. A rejected or empty delivery produces one row with null transaction fields.
    """
    placeholder = create_small_dataframe(
        spark, [[None] * len(TRANSACTIONS.fields)], TRANSACTIONS.ddl
    )

    def with_outcome(
        records: DataFrame, delivery_date: date | None, outcome: str
    ) -> DataFrame:
        return records.select(
            lit(delivery_date).cast("date").alias("delivered_on"),
            lit(outcome).alias("outcome"),
            "*",
        )

    def read_delivery(delivery_date: date | None) -> DataFrame:
        try:
            records = written(read_csv_typed(spark, landing_path, [delivery_date]))
        except (Py4JJavaError, PySparkException) as error:
            if MALFORMED_ERROR_PREFIX not in str(error):
                raise
            log.info(
                "Delivery %s is refused: %s",
                delivery_date,
                str(error).partition(MALFORMED_ERROR_PREFIX)[2].splitlines()[0],
            )
            return with_outcome(placeholder, delivery_date, "refused")
        return with_outcome(
            placeholder if records.isEmpty() else records, delivery_date, "read"
        )

    deliveries = run_concurrently(
        spark, read_delivery, list_delivery_dates(spark, landing_path)
    )
    return reduce(
        lambda acc, df: acc.union(df),
        deliveries,
        with_outcome(placeholder.limit(0), None, ""),
    )


def load_with_quarantine(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the latest valid record for each transaction, and quarantine malformed and invalid records.

    Returns every record with its status: ``loaded``, ``superseded``, ``invalid`` or ``malformed``.
    """
    parsed = parse_records(lines).withColumn(
        "line_text", when(col("status") != "valid", col("line_text"))
    )
    records = checkpoint(mark_superseded_records(checkpoint(parsed)))
    warehouse.table(CSV_QUARANTINE).replace(get_quarantined_records(records))
    warehouse.transactions.replace(records.filter(col("status") == "loaded"))
    report("Records by status", records.groupBy("status").count().orderBy("status"))
    return records
