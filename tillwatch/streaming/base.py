"""Base class for streaming jobs, with shared helpers for filtering, deduplication and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import ntz_to_utc, interval_literal
from tillwatch.operators.versions import get_valid_messages
from tillwatch.runtime import cached, session_setting, create_small_dataframe
from tillwatch.schemas import TableSpec
from tillwatch.sources.tables import Table

# A message is on time if it is received at most this long after its payment.
MAX_DELAY = timedelta(hours=24)

# Deduplication key for payments. A correction to the card or timestamp counts as a separate event.
PAYMENT_KEY = ("card_id", "tx_timestamp", "transaction_id")

# Spark's default state store keeps all state on the heap, so a backlog causes GC pressure. RocksDB keeps it on
# disk. Write buffers are small because a join opens several stores per task. Session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


def is_late() -> Column:
    """Return whether a message was received more than :data:`MAX_DELAY` after its payment."""
    return col("received_at") > col("tx_timestamp") + interval_literal(MAX_DELAY)


def filter_on_time_messages(feed_df: DataFrame) -> DataFrame:
    """Return the valid messages that are neither late nor timestamped after they were received.

    The filter uses only the message's own fields, so results do not depend on micro-batch timing, and a
    terminal with clock skew cannot advance the watermark past other terminals' events.
    """
    return get_valid_messages(feed_df).filter(
        (col("received_at") >= col("tx_timestamp")) & ~is_late()
    )


def deduplicate_stream(
    df: DataFrame,
    time_column: str,
    delay: timedelta = MAX_DELAY,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate a stream, adding a watermarked ``event_time`` so that state older than ``delay`` is evicted.

    If ``key`` is given, only ``key`` and the event time are kept in state, so rows that match on ``key`` and
    ``time_column`` must be exact duplicates.
    """

    # Spark's streaming deduplication has no map-side step, so one task would receive all duplicates of a row.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    locally_deduplicated_df = df.mapInArrow(deduplicate_within_batches, df.schema)
    # Spark also drops rows exactly *at* the watermark, so add one minute to the delay.
    watermark_delay = f"{(delay + timedelta(minutes=1)).total_seconds():.0f} seconds"
    watermarked_df = locally_deduplicated_df.withColumn(
        "event_time", ntz_to_utc(time_column)
    ).withWatermark("event_time", watermark_delay)
    return watermarked_df.dropDuplicates([*(key or df.columns), "event_time"])


def deduplicate_payments(feed_df: DataFrame) -> DataFrame:
    """Return the key and ``event_time`` of each distinct on-time payment."""
    return deduplicate_stream(
        filter_on_time_messages(feed_df).select(*PAYMENT_KEY), "tx_timestamp"
    )


def append_batch_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch unless it is already committed to the table, as can happen after a mid-batch failure."""
    if batch_id > table.progress().get("batch_id", -1):
        table.append(df, progress={"batch_id": batch_id})


class StreamJob(ABC):
    """A streaming query that maintains tables under ``root``.

    Offsets and state are checkpointed in the same folder, so a new instance with the same ``root`` resumes where
    the last one stopped. Spark may then replay the last micro-batch, so :meth:`store` must be idempotent. The
    tables include windows that are still open, so results do not wait for the watermark.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        """Return this job's table for ``spec``."""
        return Table(self.spark, self.root, spec)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one non-empty micro-batch from :meth:`transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``; without one, process available input and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.root}/_checkpoints/{self.name}"
        )
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in _STATE_DEFAULTS.items()
        }
        # A no-data micro-batch would only evict state, which the next batch with data does anyway.
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(session_setting(self.spark, name, value))
            return writer.foreachBatch(self._on_batch).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input, blocking until the query terminates."""
        self.start(*streams).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() evaluates every partition once, which commits the query's state even if the batch is skipped.
        with cached(batch_df):
            if batch_df.count():
                # AQE is disabled in a stateful query's session; the union rebinds the batch to the job's session.
                self.store(
                    create_small_dataframe(
                        self.spark, [], batch_df.schema.toDDL()
                    ).union(batch_df),
                    batch_id,
                )
