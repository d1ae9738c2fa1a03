"""Streaming jobs that raise alerts and enrich live payments with scores."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from tillwatch.functions.clock import (
    epoch_micros,
    interval_literal,
    duration_micros,
    time_bucket_index,
)
from tillwatch.jobs.alerting import read_alert_tables, upsert_feed_alerts
from tillwatch.models.features import engineer_features
from tillwatch.models.scoring import score_transactions
from tillwatch.operators.alerts import as_alerts, build_alerts
from tillwatch.operators.metrics import is_flagged, is_valid_score
from tillwatch.operators.versions import get_valid_messages
from tillwatch.schemas import TableSpec, fields
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.base import (
    PAYMENT_KEY,
    StreamJob,
    deduplicate_payments,
    deduplicate_stream,
)

# A risk score is on time if it arrives at most this long after the payment.
SCORE_DEADLINE = timedelta(minutes=10)

_JOIN_SLOT = timedelta(hours=1)

MESSAGE_SCORES = TableSpec(
    "message_scores",
    fields(
        message_id="bigint",
        transaction_id="string",
        card_id="string",
        score="double",
        prediction="int",
        received_at="timestamp_ntz",
    ),
    key=("message_id",),
    partition_by=("to_date(received_at)",),
)
PAYMENT_SCORES = TableSpec(
    "payment_scores",
    fields(
        card_id="string",
        tx_timestamp="timestamp_ntz",
        transaction_id="string",
        scored_at="timestamp_ntz",
        score="double",
    ),
    key=PAYMENT_KEY,
    partition_by=("to_date(tx_timestamp)",),
)


class FraudAlerts(StreamJob):
    """Upsert an alert into both alert tables for every valid fraud message, including late and out-of-order ones."""

    name = "fraud_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return build_alerts(get_valid_messages(feed_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_feed_alerts(batch_df, self.warehouse.alert_tables)

    def result(self) -> DataFrame:
        return read_alert_tables(self.warehouse.alert_tables)


class ModelScoring(StreamJob):
    """Score every valid message with a saved model, and raise an alert for each predicted fraud."""

    name = "model_scoring"

    def __init__(self, warehouse: Warehouse, model_path: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.warehouse = warehouse
        self.model = PipelineModel.load(model_path)

    def transform(self, feed_df: DataFrame) -> DataFrame:
        return score_transactions(
            self.model, engineer_features(get_valid_messages(feed_df))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table(MESSAGE_SCORES).upsert(
            batch_df.select(*MESSAGE_SCORES.columns).distinct()
        )
        upsert_feed_alerts(
            as_alerts(batch_df.filter(is_flagged()), col("score")),
            self.warehouse.alert_tables,
        )

    def result(self) -> DataFrame:
        return self.table(MESSAGE_SCORES).read().drop("received_at")


class ScoreJoin(StreamJob):
    """Join each on-time payment to its risk score from one scorer, leaving nulls until an on-time score arrives.

    A stream-stream outer join would delay unmatched payments until the watermark passes. Instead, every payment
    is written immediately, and an inner join fills in its score regardless of which side arrives first.
    """

    name = "join_scores"

    def __init__(self, spark: SparkSession, root: str, scorer: str):
        super().__init__(spark, root)
        self.scorer = scorer

    def transform(self, feed_df: DataFrame, risk_scores_df: DataFrame) -> DataFrame:
        # Include the payment hour in the join key to avoid skew when a faulty terminal sends the same ID all day.
        payments_df = deduplicate_payments(feed_df).withColumn(
            "slot", time_bucket_index(epoch_micros("tx_timestamp"), _JOIN_SLOT)
        )
        valid_scores_df = risk_scores_df.filter(
            (col("scorer") == self.scorer) & is_valid_score()
        ).drop("scorer")
        scored_at_micros = epoch_micros("scored_at")
        slots = sequence(
            *[
                time_bucket_index(micros, _JOIN_SLOT)
                for micros in (
                    scored_at_micros - duration_micros(SCORE_DEADLINE),
                    scored_at_micros,
                )
            ]
        )
        scores_df = deduplicate_stream(
            valid_scores_df, "scored_at", key=["transaction_id"]
        ).withColumn("slot", explode(slots))
        within_deadline = scores_df.event_time.between(
            payments_df.event_time,
            payments_df.event_time + interval_literal(SCORE_DEADLINE),
        )
        key_conditions = [
            scores_df[name] == payments_df[name] for name in ("transaction_id", "slot")
        ]
        matched_df = payments_df.join(scores_df, [*key_conditions, within_deadline])
        scored_payments_df = matched_df.select(
            *[payments_df[name] for name in PAYMENT_KEY], "scored_at", "score"
        )
        return scored_payments_df.unionByName(
            payments_df.select(*PAYMENT_KEY), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.groupBy(*PAYMENT_KEY).agg(
            F.max("scored_at").alias("scored_at"), F.max("score").alias("score")
        )
        self.table(PAYMENT_SCORES).upsert(payments_df)

    def result(self) -> DataFrame:
        return self.table(PAYMENT_SCORES).read()
