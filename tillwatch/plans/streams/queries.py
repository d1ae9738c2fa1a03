"""Queries that replay the archived tables through the streaming jobs and return their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.training import train_and_save
from tillwatch.plans.staging import create_empty_warehouse, create_warehouse_with_alerts
from tillwatch.runtime import scratch_folder
from tillwatch.sources.inputs import (
    card_transactions,
    csv_lines,
    risk_scores,
    transaction_feed,
)
from tillwatch.streaming.cards import CardSessions, CardVelocity, CountryHops
from tillwatch.streaming.inbox import replay_deliveries, replay_feed
from tillwatch.streaming.ingest import CsvIngest, FeedDeduplication
from tillwatch.streaming.monitors import DriftMonitor, HourlyFraudRate, LiveCountryMart
from tillwatch.streaming.scoring import FraudAlerts, ModelScoring, ScoreJoin


def _new_stream_root(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid records from CSV files as they arrive."""
    return replay_deliveries(
        CsvIngest(spark, _new_stream_root(spark)), csv_lines(spark, data_dir)
    )


def stream_deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed, dropping redeliveries and retries but keeping corrections."""
    return replay_feed(
        FeedDeduplication(spark, _new_stream_root(spark)),
        transaction_feed(spark, data_dir),
    )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both alert tables from the live feed."""
    return replay_feed(
        FraudAlerts(create_warehouse_with_alerts(spark, data_dir)),
        transaction_feed(spark, data_dir),
    )


def stream_live_country_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country mart from historical transactions and the live feed, applying corrections."""
    job = LiveCountryMart(card_transactions(spark, data_dir), _new_stream_root(spark))
    return replay_feed(job, transaction_feed(spark, data_dir))


def stream_hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and fraud rate per category in hourly event-time windows."""
    return replay_feed(
        HourlyFraudRate(spark, _new_stream_root(spark)),
        transaction_feed(spark, data_dir),
    )


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with multiple transactions within a ten-minute sliding window."""
    return replay_feed(
        CardVelocity(spark, _new_stream_root(spark)), transaction_feed(spark, data_dir)
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize live transactions by card and flag sessions that contain fraud."""
    return replay_feed(
        CardSessions(spark, _new_stream_root(spark)), transaction_feed(spark, data_dir)
    )


def stream_country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live transactions made within an hour of the card's previous one but in a different country."""
    return replay_feed(
        CountryHops(spark, _new_stream_root(spark)), transaction_feed(spark, data_dir)
    )


def stream_join_scores(
    spark: SparkSession, data_dir: str, scorer: str = "incumbent"
) -> DataFrame:
    """Left-join live transactions to live risk scores, leaving the score null if none arrives in time."""
    job = ScoreJoin(spark, _new_stream_root(spark), scorer)
    return replay_feed(
        job, transaction_feed(spark, data_dir), risk_scores(spark, data_dir)
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then use it to score live messages and raise alerts."""
    model_path = scratch_folder(spark, "model")
    train_and_save(card_transactions(spark, data_dir), model_path)
    return replay_feed(
        ModelScoring(create_empty_warehouse(spark), model_path),
        transaction_feed(spark, data_dir),
    )


def stream_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's invalid rows, late rows and values unseen in the history, per day."""
    job = DriftMonitor(card_transactions(spark, data_dir), _new_stream_root(spark))
    return replay_feed(job, transaction_feed(spark, data_dir))
