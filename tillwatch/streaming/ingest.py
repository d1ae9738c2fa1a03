"""Streaming ingestion jobs that validate incoming CSV files and deduplicate the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.operators.deliveries import (
    QUARANTINE_FIELDS,
    parse_records,
    get_quarantined_records,
)
from tillwatch.runtime import cached
from tillwatch.schemas import TRANSACTIONS, TableSpec, fields
from tillwatch.sources.csv_files import number_lines
from tillwatch.streaming.base import (
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
    filter_on_time_messages,
)

LANDED_TRANSACTIONS = TableSpec(
    "landed_transactions", fields(file_name="string") + TRANSACTIONS.fields
)
LANDING_QUARANTINE = TableSpec("landing_quarantine", QUARANTINE_FIELDS)
DISTINCT_TRANSACTIONS = TableSpec("distinct_transactions", TRANSACTIONS.fields)


class CsvIngest(StreamJob):
    """Append valid records from incoming CSV files to a landing table, and quarantine the rest."""

    name = "csv_ingest"

    def transform(self, raw_lines_df: DataFrame) -> DataFrame:
        return raw_lines_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_records(number_lines(batch_df))) as records_df:
            append_batch_idempotently(
                self.table(LANDED_TRANSACTIONS),
                records_df.filter(col("status") == "valid"),
                batch_id,
            )
            append_batch_idempotently(
                self.table(LANDING_QUARANTINE),
                get_quarantined_records(records_df),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.table(LANDED_TRANSACTIONS).read()


class FeedDeduplication(StreamJob):
    """Append distinct on-time transactions, dropping redeliveries and retries but keeping corrections."""

    name = "deduplicate_feed"

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            filter_on_time_messages(feed_df).select(*TRANSACTIONS.columns),
            "tx_timestamp",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch_idempotently(self.table(DISTINCT_TRANSACTIONS), batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table(DISTINCT_TRANSACTIONS).read()
