"""Incremental mart maintenance from the transaction feed.

Measures are additive, so a mart is updated by adding a transaction's new version and retracting the previous one.
The history is never rewritten: versions from the feed are stored in a ledger table alongside the mart, and
the original versions are looked up in a narrow projection of the history, sorted by transaction id.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from tillwatch.operators.marts import MEASURES, fraud_rate, measure_sums, with_measures
from tillwatch.operators.versions import (
    get_latest_versions,
    newest,
    get_superseding_versions,
)
from tillwatch.reporting import log
from tillwatch.runtime import checkpoint
from tillwatch.schemas import AMOUNT, TableSpec, fields
from tillwatch.sources.tables import Table

DAILY_CATEGORY_MART = TableSpec(
    "mart_daily_fraud_by_category",
    fields(tx_date="date", category="string", **MEASURES),
    key=("tx_date", "category"),
    partition_by=("tx_date",),
)

_FACT_COLUMNS = {
    "tx_date": "date",
    "category": "string",
    "country": "string",
    "amount": AMOUNT,
    "is_fraud": "boolean",
}
_LEDGER_FIELDS = fields(
    step="int", transaction_id="string", message_id="bigint", **_FACT_COLUMNS
)


def _select_facts(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    return transactions.withColumn("tx_date", to_date("tx_timestamp")).select(
        "transaction_id", *extra_cols, *_FACT_COLUMNS
    )


def build_ledger_spec(mart_spec: TableSpec) -> TableSpec:
    """Return the spec of a mart's ledger, which stores the applied transaction versions partitioned by step."""
    return TableSpec(
        f"{mart_spec.name}_ledger",
        _LEDGER_FIELDS,
        key=("transaction_id",),
        partition_by=("step",),
    )


class IncrementalMart:
    """A mart that aggregates ``history`` by the key of ``spec`` and is updated incrementally from feed messages.

    Each :meth:`apply` is a *step* that writes the ledger and then the mart. The mart records the number of
    committed steps, so a step that fails between the two writes is ignored and redone.
    """

    def __init__(
        self, history: DataFrame, root: str, spec: TableSpec, ledger_steps: int = 30
    ):
        self.history = _select_facts(history)
        self.ledger_steps = ledger_steps
        self.table = Table(history.sparkSession, root, spec)
        self.ledger = Table(history.sparkSession, root, build_ledger_spec(spec))
        history_spec = TableSpec(
            f"{spec.name}_history", fields(transaction_id="string", **_FACT_COLUMNS)
        )
        self.history_by_id = Table(history.sparkSession, root, history_spec)

    def read(self) -> DataFrame:
        """Read the stored mart and add the fraud rate."""
        return self.table.read().select("*", fraud_rate())

    def build(self) -> None:
        """Build the mart from the history if it does not already exist."""
        if not self.history_by_id.exists():
            self.history_by_id.replace(self.history.orderBy("transaction_id"))
        if not self.table.exists():
            self.table.replace(
                self._totals(with_measures(self.history_by_id.read())),
                progress={"steps": 0},
            )

    def apply(
        self, messages: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Apply feed messages, which may be out of order, overwriting only the affected mart partitions.

        A message is applied only if it is valid and newer than the version already in the mart, so replaying
        messages is idempotent.
        """
        self.build()
        step = self.table.progress()["steps"]
        existing_versions = self._versions_before(step).unionByName(
            self.history_by_id.read(), allowMissingColumns=True
        )
        changes = checkpoint(
            get_superseding_versions(
                existing_versions,
                _select_facts(get_latest_versions(messages), "message_id"),
            )
        )

        new_versions = changes.select("transaction_id", "new.*")
        old_measures = with_measures(
            changes.filter(col("old").isNotNull()).select("transaction_id", "old.*")
        )
        retractions = old_measures.withColumns({name: -col(name) for name in MEASURES})
        delta = checkpoint(
            self._totals(with_measures(new_versions).unionByName(retractions))
        )
        affected_partitions = self.table.partitions_of(delta)
        updated = self._totals(
            self.table.read(affected_partitions).unionByName(delta)
        ).filter(col("total_transactions") > 0)

        self.ledger.put(str(step), new_versions.withColumn("step", lit(step)))
        self.table.replace(
            updated, affected_partitions, {**(progress or {}), "steps": step + 1}
        )

    def _versions_before(self, step: int) -> DataFrame:
        """Read the ledger partitions before ``step``, compacting them into the last if they exceed ``ledger_steps``."""
        committed_partitions = [
            name for name in self.ledger.partitions() if int(name) < step
        ]
        if len(committed_partitions) > self.ledger_steps:
            compacted = newest(
                self.ledger.read(committed_partitions), ["transaction_id"]
            )
            self.ledger.replace(compacted.withColumn("step", lit(step - 1)))
            committed_partitions = self.ledger.partitions()
        return self.ledger.read(committed_partitions).drop("step")

    def _totals(self, measures: DataFrame) -> DataFrame:
        return measures.groupBy(*self.table.spec.key).agg(*measure_sums())


def get_received_dates(feed: DataFrame) -> list[date]:
    """Return the distinct dates on which messages were received, in ascending order."""
    return sorted(
        row[0] for row in feed.select(to_date("received_at")).distinct().collect()
    )


def refresh_daily_mart(
    history: DataFrame, feed: DataFrame, root: str, run_date: date
) -> DataFrame:
    """Incrementally refresh the daily category mart through ``run_date`` and return it.

    Each run processes the received dates that have not been applied yet and commits them with the mart. Run it
    only for dates whose messages have all been received.
    """
    mart = IncrementalMart(history, root, DAILY_CATEGORY_MART)
    mart.build()
    applied_dates = mart.table.progress().get("applied_dates", [])
    received_date = to_date("received_at")
    pending = feed.filter(
        (received_date <= lit(run_date))
        & ~received_date.isin(*map(date.fromisoformat, applied_dates))
    )
    pending_dates = [day.isoformat() for day in get_received_dates(pending)]
    if pending_dates:
        mart.apply(
            pending.filter(received_date >= pending_dates[0]),
            {"applied_dates": sorted(applied_dates + pending_dates)},
        )
    log.info(
        "The run of %s took in the messages of %d dates", run_date, len(pending_dates)
    )
    return mart.read()
