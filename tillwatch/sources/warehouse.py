"""The warehouse folder, which holds the transaction table, alert tables, aggregates and marts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwatch.schemas import (
    ALERTS_BY_CARD,
    ALERTS_BY_DAY,
    MARTS,
    TRANSACTIONS,
    TableSpec,
)
from tillwatch.sources.folders import create_overwrite_writer
from tillwatch.sources.tables import Table

ALERT_NAMESPACE = "alerts"
CARD_BUCKETS = 8


class Warehouse:
    """The collection of tables stored under ``root``.

    Alerts are stored twice: partitioned by date, and hashed by card into ``card_buckets`` buckets with sorted
    files. The number of buckets is fixed when that table is created. Each bucket is subpartitioned by month, so
    compaction does not rewrite old alerts, which are retained indefinitely.

    If ``namespace`` is set, each table is also registered as a view of the same name in the Spark catalog and
    refreshed on every write. Any session that shares the catalog can then query it in plain SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        card_buckets: int = CARD_BUCKETS,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.namespace = namespace
        if namespace:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{folder}}",
                folder=f"{root}/_catalog",
            )
        bucket_expr = f"pmod(xxhash64(card_id), {card_buckets})"
        month_expr = "trunc(alert_date, 'month')"
        by_card_spec = replace(ALERTS_BY_CARD, partition_by=(bucket_expr, month_expr))
        self.transactions = self.table(TRANSACTIONS)
        self.alerts_by_card = Table(
            spark, f"{root}/{ALERT_NAMESPACE}", by_card_spec, namespace
        )
        self.alerts_by_day = Table(
            spark, f"{root}/{ALERT_NAMESPACE}", ALERTS_BY_DAY, namespace
        )
        self.alert_tables = [self.alerts_by_card, self.alerts_by_day]
        self.marts = {aggregate: self.table(spec) for aggregate, spec in MARTS.items()}
        self.tables = [self.transactions, *self.alert_tables, *self.marts.values()]

    def table(self, spec: TableSpec) -> Table:
        """Return the warehouse table for ``spec``."""
        return Table(self.spark, self.root, spec, self.namespace)

    def ensure_tables(self) -> None:
        """Create any missing tables, and register all tables in the catalog if a namespace is set."""
        for table in self.tables:
            table.create()

    def create_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for table in self.tables:
            table.read().createOrReplaceTempView(table.spec.name)

    def write_aggregate(self, name: str, df: DataFrame) -> None:
        """Overwrite a named aggregate. Aggregates are plain Parquet folders that any tool can read."""
        create_overwrite_writer(df, f"{self.root}/aggregates/{name}").format(
            "parquet"
        ).save()

    def read_aggregate(self, name: str) -> DataFrame:
        """Read a named aggregate."""
        return self.spark.read.parquet(f"{self.root}/aggregates/{name}")
