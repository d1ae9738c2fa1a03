"""Queries that evaluate external scorers against fraud labels and monitor drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import week_start
from tillwatch.operators import drift, estimates, metrics
from tillwatch.plans.periods import BASELINE_UNTIL
from tillwatch.sources.inputs import card_transactions, risk_scores


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.label_scores(
        risk_scores(spark, data_dir), card_transactions(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each scorer."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, data_dir), ["scorer"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each scorer, plus accuracy and averages."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir), ["scorer"]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each scorer, dropping redundant points."""
    return metrics.roc_curve(_load_labelled_scores(spark, data_dir), ["scorer"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each scorer."""
    return metrics.roc_auc(_load_labelled_scores(spark, data_dir), ["scorer"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision for each scorer, with the fraud rate as the random baseline."""
    return metrics.average_precision(_load_labelled_scores(spark, data_dir), ["scorer"])


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold for each scorer."""
    return metrics.precision_recall_curve(
        _load_labelled_scores(spark, data_dir), ["scorer"]
    )


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest alert thresholds that reach 80%, 90%, 95% and 99% recall, and the cost of each."""
    return metrics.threshold_for_recall(
        _load_labelled_scores(spark, data_dir), ["scorer"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each scorer's calibration by comparing mean score with observed fraud rate in ten bins."""
    return metrics.score_calibration(_load_labelled_scores(spark, data_dir), ["scorer"])


def weekly_scorer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly performance metrics for each scorer to track degradation."""
    group_cols = ["scorer", "week_start"]
    weekly = metrics.ranking_summary(
        _load_labelled_scores(spark, data_dir).withColumn(
            "week_start", week_start("tx_timestamp")
        ),
        group_cols,
    )
    return weekly.select(
        *group_cols,
        "scored_count",
        "fraud_count",
        "flagged_count",
        "precision",
        "recall",
        "roc_auc",
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per scorer and category."""
    return estimates.estimate_ranking_metrics(
        _load_labelled_scores(spark, data_dir), ["scorer", "category"]
    )


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_until: date = BASELINE_UNTIL
) -> DataFrame:
    """Measure the weekly drift of each model feature against the baseline period."""
    return drift.feature_drift(card_transactions(spark, data_dir), baseline_until)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week score drift for each scorer."""
    return drift.score_drift(risk_scores(spark, data_dir))
