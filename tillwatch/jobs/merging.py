"""Merge new and corrected transactions from the feed into the transaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillwatch.operators.joins import join_by_partition
from tillwatch.operators.versions import (
    get_invalid_messages,
    get_latest_versions,
    get_transaction_upserts,
)
from tillwatch.reporting import report
from tillwatch.runtime import checkpoint
from tillwatch.schemas import FEED_FIELDS, TRANSACTIONS, TableSpec, fields
from tillwatch.sources.warehouse import Warehouse

FEED_QUARANTINE = TableSpec(
    "feed_quarantine",
    FEED_FIELDS + fields(broken_rules="string"),
    key=("message_id",),
    partition_by=("to_date(received_at)",),
)


def merge_feed(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest valid version of each transaction in ``feed``, and quarantine the invalid messages.

    Only date partitions in which an existing row changes are rewritten. The commit is atomic, so an
    interrupted merge leaves the table unchanged. The table does not store message ids, so feed batches must be
    merged in arrival order. Returns the ids that were ``inserted`` or ``updated``, each with its current
    ``tx_date``.
    """
    table = warehouse.transactions
    warehouse.table(FEED_QUARANTINE).upsert(get_invalid_messages(feed))

    upserts = checkpoint(
        get_transaction_upserts(table.read(), get_latest_versions(feed))
    )
    updates = upserts.filter(col("outcome") == "updated")
    affected_partitions = table.partitions_of(
        updates.select(col("stored_timestamp").alias("tx_timestamp"))
    )
    table.exchange(
        updates.select("transaction_id"),
        upserts.select(*TRANSACTIONS.columns),
        affected_partitions,
    )
    report("Transactions merged", upserts.groupBy("outcome").count().orderBy("outcome"))
    return upserts.select(
        "transaction_id", "outcome", to_date("tx_timestamp").alias("tx_date")
    )


def with_outcomes(merged: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the ``outcome`` from :func:`merge_feed` to each merged transaction, defaulting to ``unchanged``.

    Date partitions with few changes, typically most of the history, are joined without a shuffle.
    """
    with_date = merged.withColumn("tx_date", to_date("tx_timestamp"))
    joined = join_by_partition(
        with_date, outcomes, ["transaction_id"], "tx_date", "left"
    )
    return joined.drop("tx_date").fillna({"outcome": "unchanged"})
