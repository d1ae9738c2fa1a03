"""Streaming jobs that monitor card activity: payment velocity, sessions and country hops.

None of them keys state by card alone, which would cause skew by sending all of a fleet card's payments to one task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, window

from tillwatch.functions.clock import (
    utc_to_ntz,
    epoch_micros,
    time_bucket_index,
    timestamp_ntz_literal,
)
from tillwatch.operators.bursts import assign_burst_numbers, aggregate_spans_by_slot
from tillwatch.operators.cards import HOP_WINDOW, country_hops
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.operators.versions import newest
from tillwatch.runtime import checkpoint
from tillwatch.schemas import AMOUNT, TableSpec, fields
from tillwatch.streaming.base import (
    PAYMENT_KEY,
    StreamJob,
    append_batch_idempotently,
    deduplicate_payments,
    deduplicate_stream,
    filter_on_time_messages,
)

VELOCITY_WINDOW = "10 minutes"
VELOCITY_SLIDE = "5 minutes"
VELOCITY_MIN_PAYMENTS = 3
SESSION_GAP = timedelta(minutes=30)

CARD_VELOCITY = TableSpec(
    "card_velocity",
    fields(
        card_id="string",
        window_start="timestamp_ntz",
        event_count="bigint",
        first_time="timestamp_ntz",
        last_time="timestamp_ntz",
    ),
    key=("card_id", "window_start"),
    partition_by=("to_date(window_start)",),
)
CARD_SESSIONS = TableSpec(
    "card_sessions",
    fields(
        card_id="string",
        session_start="timestamp_ntz",
        session_end="timestamp_ntz",
        message_count="bigint",
        any_fraud="boolean",
        max_amount=AMOUNT,
    ),
    key=("card_id", "session_end"),
    partition_by=("to_date(session_end)",),
)
_PAYMENT_COUNTRY_FIELDS = fields(
    card_id="string",
    tx_timestamp="timestamp_ntz",
    transaction_id="string",
    country="string",
)
PAYMENT_COUNTRIES = TableSpec(
    "payment_countries",
    _PAYMENT_COUNTRY_FIELDS + fields(message_id="bigint"),
    partition_by=("to_date(tx_timestamp)",),
    sort_by=PAYMENT_KEY,
)
COUNTRY_HOPS = TableSpec(
    "country_hops",
    _PAYMENT_COUNTRY_FIELDS
    + fields(
        previous_transaction_id="string",
        previous_timestamp="timestamp_ntz",
        previous_country="string",
    ),
    key=PAYMENT_KEY,
    partition_by=("to_date(tx_timestamp)",),
)


class CardVelocity(StreamJob):
    """Flag the sliding ten-minute windows in which a card makes three or more payments."""

    name = "card_velocity"
    output_mode = "update"

    def transform(self, feed_df: DataFrame) -> DataFrame:
        windows = deduplicate_payments(feed_df).groupBy(
            "card_id", window("event_time", VELOCITY_WINDOW, VELOCITY_SLIDE)
        )
        counts_df = windows.agg(
            count("*").alias("event_count"),
            F.min("tx_timestamp").alias("first_time"),
            F.max("tx_timestamp").alias("last_time"),
        )
        return counts_df.filter(col("event_count") >= VELOCITY_MIN_PAYMENTS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table(CARD_VELOCITY).upsert(
            batch_df.withColumn("window_start", utc_to_ntz("window.start"))
        )

    def result(self) -> DataFrame:
        return self.table(CARD_VELOCITY).read()


class CardSessions(StreamJob):
    """Group each card's on-time messages into sessions with no gap over 30 minutes.

    Spark's built-in session windows emit a session only after it closes. This job merges each micro-batch with
    the stored sessions it could extend, so open sessions are visible and an out-of-order message can merge two
    sessions. Only changed sessions are written.
    """

    name = "card_sessions"

    def transform(self, feed_df: DataFrame) -> DataFrame:
        messages_df = filter_on_time_messages(feed_df).select(
            "message_id", "card_id", "tx_timestamp", "is_fraud", "amount"
        )
        return deduplicate_stream(messages_df, "tx_timestamp", key=["message_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table(CARD_SESSIONS)
        if batch_id <= table.progress().get("batch_id", -1):
            return
        min_session_end = batch_df.agg(F.min("tx_timestamp")).first()[0] - SESSION_GAP
        candidate_partitions = [
            day
            for day in table.partitions()
            if day >= min_session_end.date().isoformat()
        ]
        cards_df = broadcast_if_small(batch_df.select("card_id").distinct())
        existing_df = table.read(candidate_partitions).filter(
            col("session_end") >= timestamp_ntz_literal(min_session_end)
        )
        existing_df = checkpoint(existing_df.join(cards_df, "card_id", "left_semi"))
        existing_spans_df = existing_df.withColumnsRenamed(
            {"session_start": "span_start", "session_end": "span_end"}
        )
        new_spans_df = aggregate_spans_by_slot(
            batch_df,
            "tx_timestamp",
            SESSION_GAP,
            count("*").alias("message_count"),
            F.max("is_fraud").alias("any_fraud"),
            F.max("amount").alias("max_amount"),
        )
        sessions_df = (
            assign_burst_numbers(
                existing_spans_df.unionByName(new_spans_df), SESSION_GAP
            )
            .groupBy("card_id", "burst_no")
            .agg(
                F.min("span_start").alias("session_start"),
                F.max("span_end").alias("session_end"),
                F.sum("message_count").alias("message_count"),
                F.max("any_fraud").alias("any_fraud"),
                F.max("max_amount").alias("max_amount"),
            )
        )
        table.revise(existing_df, checkpoint(sessions_df), {"batch_id": batch_id})

    def result(self) -> DataFrame:
        return self.table(CARD_SESSIONS).read()


def _with_slot(payments_df: DataFrame) -> DataFrame:
    return payments_df.withColumn(
        "slot", time_bucket_index(epoch_micros("tx_timestamp"), HOP_WINDOW)
    )


def _get_adjacent_slots(payments_df: DataFrame, *offsets: int) -> DataFrame:
    adjacent_slot = explode(array(*[col("slot") + offset for offset in offsets])).alias(
        "slot"
    )
    return broadcast_if_small(
        _with_slot(payments_df).select("card_id", adjacent_slot).distinct()
    )


def _get_adjacent_dates(dates: set[str], *offsets: int) -> set[str]:
    return {
        (date.fromisoformat(day) + timedelta(days=offset)).isoformat()
        for day in dates
        for offset in offsets
    }


class CountryHops(StreamJob):
    """Flag payments made in another country within an hour of the card's previous payment.

    An out-of-order or corrected payment can add or remove a hop, but only in its own hour and the next. Payments
    are therefore logged on arrival, and hops are recomputed only for the affected cards and hours.
    """

    name = "country_hops"

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return filter_on_time_messages(feed_df).select(*PAYMENT_COUNTRIES.columns)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_table = self.table(PAYMENT_COUNTRIES)
        hops_table = self.table(COUNTRY_HOPS)
        append_batch_idempotently(payments_table, batch_df, batch_id)

        join_keys = ["card_id", "slot"]
        dates = payments_table.partitions_of(batch_df)
        affected_slots_df = _get_adjacent_slots(batch_df, 0, 1)
        min_time, max_time = batch_df.agg(
            F.min("tx_timestamp"), F.max("tx_timestamp")
        ).first()
        in_time_range = col("tx_timestamp").between(
            timestamp_ntz_literal(min_time - 2 * HOP_WINDOW),
            timestamp_ntz_literal(max_time + 2 * HOP_WINDOW),
        )
        payments_df = _with_slot(
            payments_table.read(_get_adjacent_dates(dates, -1, 0, 1)).filter(
                in_time_range
            )
        )
        latest_payments_df = newest(
            payments_df.join(
                _get_adjacent_slots(batch_df, -1, 0, 1), join_keys, "left_semi"
            ),
            PAYMENT_KEY,
        )
        recomputed_df = _with_slot(country_hops(latest_payments_df)).join(
            affected_slots_df, join_keys, "left_semi"
        )
        existing_df = _with_slot(
            hops_table.read(_get_adjacent_dates(dates, 0, 1)).filter(in_time_range)
        ).join(affected_slots_df, join_keys, "left_semi")
        hops_table.revise(checkpoint(existing_df), checkpoint(recomputed_df))

    def result(self) -> DataFrame:
        return self.table(COUNTRY_HOPS).read()
