"""Streaming jobs that maintain running aggregates: hourly fraud rates, the country mart and feed quality metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    lit,
    log1p,
    stddev_pop,
    timestamp_add,
    to_date,
    try_divide,
    when,
)

from tillwatch.jobs.incremental import IncrementalMart
from tillwatch.operators.constraints import is_valid
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.marts import MEASURES, fraud_rate
from tillwatch.runtime import checkpoint
from tillwatch.schemas import PERCENTAGE, TableSpec, fields
from tillwatch.streaming.base import (
    MAX_DELAY,
    StreamJob,
    append_batch_idempotently,
    deduplicate_stream,
    is_late,
    filter_on_time_messages,
)

HOURLY_FRAUD_RATE = TableSpec(
    "hourly_fraud_rate",
    fields(
        window_start="timestamp_ntz",
        category="string",
        total_transactions="bigint",
        fraud_count="bigint",
        fraud_rate_pct=PERCENTAGE,
    ),
    key=("window_start", "category"),
    partition_by=("to_date(window_start)",),
)
LIVE_COUNTRY_MART = TableSpec(
    "mart_live_fraud_by_country", fields(country="string", **MEASURES), key=("country",)
)
_QUALITY_COUNT_COLUMNS = [
    "message_count",
    "invalid_count",
    "late_count",
    "unseen_count",
]
FEED_QUALITY = TableSpec(
    "feed_quality",
    fields(
        received_date="date",
        **dict.fromkeys(_QUALITY_COUNT_COLUMNS, "bigint"),
        log_amount_sum="double",
    ),
    key=("received_date",),
)
COUNTED_MESSAGES = TableSpec(
    "feed_quality_messages",
    fields(message_id="bigint", received_date="date"),
    key=("message_id",),
    partition_by=("received_date",),
)


class HourlyFraudRate(StreamJob):
    """Count distinct on-time transactions, both total and fraudulent, per clock hour and category.

    Structured Streaming does not support exact distinct counts. Instead, each transaction is deduplicated to one
    row for the total and, if any of its messages is marked as fraud, a second row for the fraud count.
    """

    name = "hourly_fraud_rate"
    output_mode = "update"

    def transform(self, feed_df: DataFrame) -> DataFrame:
        hour = timestamp_add(
            "HOUR",
            F.hour("tx_timestamp"),
            to_date("tx_timestamp").cast("timestamp_ntz"),
        )
        fraud_flags = when(col("is_fraud"), lit([False, True])).otherwise(lit([False]))
        exploded_df = filter_on_time_messages(feed_df).select(
            hour.alias("window_start"),
            "category",
            "transaction_id",
            explode(fraud_flags).alias("as_fraud"),
        )
        return (
            deduplicate_stream(
                exploded_df, "window_start", MAX_DELAY + timedelta(hours=1)
            )
            .groupBy("event_time", "window_start", "category")
            .agg(
                count_if(~col("as_fraud")).alias("total_transactions"),
                count_if("as_fraud").alias("fraud_count"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table(HOURLY_FRAUD_RATE).upsert(batch_df.select("*", fraud_rate()))

    def result(self) -> DataFrame:
        return self.table(HOURLY_FRAUD_RATE).read()


class LiveCountryMart(StreamJob):
    """Build the country mart from history and apply every valid message, including late and out-of-order ones."""

    name = "live_country_mart"

    def __init__(self, history_df: DataFrame, root: str):
        super().__init__(history_df.sparkSession, root)
        self.mart = IncrementalMart(history_df, root, LIVE_COUNTRY_MART)
        self.mart.build()

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.mart.apply(batch_df)

    def result(self) -> DataFrame:
        return self.mart.read().drop("fraud_amount")


class DriftMonitor(StreamJob):
    """Count messages per received date that are invalid, late, or have a country or category not seen in history.

    ``amount_shift`` is the drift in the mean of ``ln(1 + amount)``, in historical standard deviations.
    Messages may arrive in any order: they are deduplicated against IDs stored by date, without a watermark.
    """

    name = "drift_monitor"

    def __init__(self, history_df: DataFrame, root: str):
        super().__init__(history_df.sparkSession, root)
        log_amount = log1p("amount")
        has_variance = F.min("amount") < F.max("amount")
        self.mean, self.deviation = history_df.agg(
            avg(log_amount), when(has_variance, stddev_pop(log_amount))
        ).first()
        self.known_values = {
            name: broadcast_if_small(
                history_df.select(name, lit(True).alias(f"known_{name}")).distinct()
            )
            for name in ("country", "category")
        }

    def transform(self, feed_df: DataFrame) -> DataFrame:
        for name, lookup_df in self.known_values.items():
            feed_df = feed_df.join(lookup_df, name, "left")
        valid = col("valid")
        unseen = col("known_country").isNull() | col("known_category").isNull()
        count_conditions = zip(
            _QUALITY_COUNT_COLUMNS,
            [lit(True), ~valid, valid & is_late(), valid & unseen],
        )
        return feed_df.withColumn("valid", is_valid()).select(
            "message_id",
            to_date("received_at").alias("received_date"),
            *[
                condition.cast("bigint").alias(name)
                for name, condition in count_conditions
            ],
            when(valid, log1p("amount")).alias("log_amount_sum"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        quality_table = self.table(FEED_QUALITY)
        processed_table = self.table(COUNTED_MESSAGES)
        # Duplicates share a date partition, and filtering on the ID range lets the scan skip most of that partition.
        in_id_range = col("message_id").between(
            *batch_df.agg(F.min("message_id"), F.max("message_id")).first()
        )
        processed_df = processed_table.read(
            processed_table.partitions_of(batch_df)
        ).filter(in_id_range)
        new_df = checkpoint(
            batch_df.dropDuplicates(["message_id"]).join(
                processed_df, "message_id", "left_anti"
            )
        )
        # Write the totals first, so a batch replayed after a failure between the writes sees the same IDs as new.
        if batch_id > quality_table.progress().get("batch_id", -1):
            by_date = (
                quality_table.read()
                .unionByName(new_df.drop("message_id"))
                .groupBy("received_date")
            )
            totals_df = by_date.agg(
                *[F.sum(name).alias(name) for name in FEED_QUALITY.columns[1:]]
            )
            quality_table.replace(totals_df, progress={"batch_id": batch_id})
        append_batch_idempotently(processed_table, new_df, batch_id)

    def result(self) -> DataFrame:
        mean = try_divide("log_amount_sum", col("message_count") - col("invalid_count"))
        amount_shift = ((mean - self.mean) / self.deviation).alias("amount_shift")
        return (
            self.table(FEED_QUALITY)
            .read()
            .select("received_date", *_QUALITY_COUNT_COLUMNS, amount_shift)
        )
