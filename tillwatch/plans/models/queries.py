"""Queries that train, validate and explain the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillwatch.jobs import retraining, training
from tillwatch.models import classifiers, validation
from tillwatch.models.features import select_model_input
from tillwatch.models.forest_shapley import explain_forest
from tillwatch.models.linear_shapley import explain_logistic
from tillwatch.plans.periods import TEST_FROM, WEEKLY_CUTOFFS
from tillwatch.runtime import scratch_folder
from tillwatch.sources.inputs import card_transactions, fraud_reports, transaction_feed


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_model_input(card_transactions(spark, data_dir))


def _train_forest(history: DataFrame) -> PipelineModel:
    """Train a random forest on ``history``, which is backed by a stored table and needs no materialized copy."""
    return classifiers.random_forest(classifiers.TrainingSet.over(history))


def train_and_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression and a random forest and return their holdout scores with each model's metrics."""
    comparison = training.train_and_compare(
        card_transactions(spark, data_dir), scratch_folder(spark, "evaluation")
    )
    return comparison.scored.join(broadcast(comparison.metrics), "model")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the class-weighted logistic regression."""
    return classifiers.coefficients(
        spark, classifiers.logistic_regression(_history(spark, data_dir))
    )


def score_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a logistic regression, then use it to score the feed's transactions."""
    scoring_dir = scratch_folder(spark, "scoring")
    training.train_and_save(card_transactions(spark, data_dir), f"{scoring_dir}/model")
    return training.score_feed(
        transaction_feed(spark, data_dir), f"{scoring_dir}/model", scoring_dir
    )


def random_forest_backtest(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Score the last week with a random forest trained on the preceding weeks."""
    return validation.backtest(
        card_transactions(spark, data_dir), test_from, _train_forest
    )


def gradient_boosting_backtest(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Score the last week with gradient-boosted trees trained on the preceding weeks."""
    return validation.backtest(
        card_transactions(spark, data_dir), test_from, classifiers.gradient_boosting
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Score each week with a logistic regression whose training labels use only fraud reported before that week."""
    return training.replay_retraining(
        card_transactions(spark, data_dir), fraud_reports(spark, data_dir), cutoffs
    )


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by random forest importance."""
    return classifiers.top_feature_importances(
        spark, _train_forest(_history(spark, data_dir))
    )


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's out-of-fold score from stratified five-fold cross-validation."""
    return validation.cross_validate(_history(spark, data_dir))


def grid_search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regularisation strengths by cross-validated ROC AUC, then refit and save the best model."""
    return training.tune_and_save(
        card_transactions(spark, data_dir), scratch_folder(spark, "model")
    )


def logistic_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive feature contributions (SHAP values) for each logistic regression score."""
    history = _history(spark, data_dir)
    return explain_logistic(classifiers.logistic_regression(history), history)


def forest_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each random forest score."""
    history = _history(spark, data_dir)
    return explain_forest(_train_forest(history), history)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily model performance and drift, and whether the model was kept, retrained or replaced."""
    history = card_transactions(spark, data_dir)
    feed = transaction_feed(spark, data_dir)
    return retraining.retrain_on_drift(
        history, feed, scratch_folder(spark, "retraining")
    )
