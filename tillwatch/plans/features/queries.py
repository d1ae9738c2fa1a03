"""Queries that derive and preprocess model features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.models import features, oversampling, sampling
from tillwatch.models.validation import split_by_time
from tillwatch.operators import cards, reports
from tillwatch.operators.versions import get_latest_versions
from tillwatch.plans.periods import TEST_FROM
from tillwatch.reporting import log, report
from tillwatch.sources.inputs import card_transactions, fraud_reports, transaction_feed


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and 0/1 label for each transaction."""
    return features.select_model_input(card_transactions(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split with exact class proportions."""
    split = sampling.stratified_split(
        engineer_features(spark, data_dir).select("transaction_id", "label")
    )
    report("Training and test sets", sampling.split_summary(split))
    return split


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and fraud counts for the training and test sets of the 80/20 split."""
    return sampling.split_summary(
        sampling.stratified_split(engineer_features(spark, data_dir))
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """One-hot encode country and category, fitting the vocabulary on the training set only."""
    train, _ = split_by_time(card_transactions(spark, data_dir), test_from)
    return features.one_hot(train, engineer_features(spark, data_dir)).drop(
        *features.INPUTS, "label"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Scale numeric features to z-scores, using statistics from the training set only."""
    train, _ = split_by_time(card_transactions(spark, data_dir), test_from)
    return features.standardize(train, engineer_features(spark, data_dir)).drop(
        *features.INPUTS, "label"
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-row weights that balance the fraud and non-fraud classes."""
    return sampling.with_class_weights(
        engineer_features(spark, data_dir).select("transaction_id", "label")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed transactions as feature vectors, with the encoder fitted on historical transactions."""
    history = engineer_features(spark, data_dir)
    encoder = features.fit_feature_encoder(history)
    log.info("Features in vector order: %s", encoder.feature_names())
    feed_features = features.select_model_input(
        get_latest_versions(transaction_feed(spark, data_dir))
    )
    matrix = feed_features.select(
        "transaction_id", encoder.feature_array().alias("features"), "label"
    )
    return matrix.limit(0) if history.isEmpty() else matrix


def card_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling card activity over the hour, day and week before each transaction."""
    return cards.card_rolling_features(card_transactions(spark, data_dir))


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction with its card's history: time gap, country change, new merchant and typical amount."""
    return cards.card_history_features(card_transactions(spark, data_dir))


def reported_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features from the fraud reported for each transaction's merchant and card."""
    return reports.reported_fraud_features(
        card_transactions(spark, data_dir), fraud_reports(spark, data_dir)
    )


def smote_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SMOTE samples to balance the classes, each between a fraud row and one of its five nearest neighbours."""
    return oversampling.smote(engineer_features(spark, data_dir))
