"""Jobs for model training, comparison, persistence and batch scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwatch.jobs.analysis import write_analyses
from tillwatch.models.classifiers import (
    FOREST_DEPTH,
    TrainingSet,
    logistic_regression,
    random_forest,
    top_feature_importances,
)
from tillwatch.models.features import select_model_input
from tillwatch.models.sampling import split_summary, stratified_split
from tillwatch.models.scoring import score_transactions
from tillwatch.models.validation import (
    ModelComparison,
    Learner,
    compare_models,
    grid_search,
    walk_forward,
)
from tillwatch.operators.metrics import (
    classification_report,
    confusion_matrix,
    ranking_summary,
    roc_curve,
)
from tillwatch.operators.versions import get_latest_versions
from tillwatch.reporting import report
from tillwatch.runtime import written
from tillwatch.schemas import TableSpec, fields
from tillwatch.sources.tables import Table

TRANSACTION_SCORES = TableSpec(
    "transaction_scores",
    fields(
        transaction_id="string", message_id="bigint", score="double", prediction="int"
    ),
    key=("transaction_id",),
)


def train_and_compare(
    transactions: DataFrame, output_path: str, forest_depth: int = FOREST_DEPTH
) -> ModelComparison:
    """Fit a logistic regression and a random forest on the same stratified split, and evaluate both on the test set.

    Each model's classification report, confusion matrix and ROC curve, and the random forest's top feature
    importances, are written as Parquet directories under ``output_path``.
    """
    split = written(stratified_split(select_model_input(transactions)))
    report("Training and test sets", split_summary(split))
    is_test = col("split_name") == "test"
    learners: Mapping[str, Learner] = {
        "logistic_regression": logistic_regression,
        "random_forest": partial(random_forest, depth=forest_depth),
    }
    comparison = compare_models(
        TrainingSet.over(split.filter(~is_test)), split.filter(is_test), learners
    )

    importances = top_feature_importances(
        transactions.sparkSession, comparison.models["random_forest"]
    )
    evaluations = {
        "roc_curve": partial(roc_curve, by=["model"]),
        "classification_report": partial(classification_report, by=["model"]),
        "confusion_matrix": partial(confusion_matrix, by=["model"]),
        "feature_importances": lambda _: importances,
    }
    tables = write_analyses(comparison.scored, evaluations, output_path)
    report("Ranking quality", comparison.metrics)
    report("Classification report", tables["classification_report"])
    report("Confusion matrix", tables["confusion_matrix"])
    report("Most important features of the forest", tables["feature_importances"])
    return comparison


def replay_retraining(
    transactions: DataFrame, reports: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Backtest with :func:`~tillwatch.models.validation.walk_forward` and report ranking metrics for each cutoff."""
    scored = walk_forward(transactions, reports, cutoffs)
    metrics = ranking_summary(scored.dropna(subset="score"), ["cutoff_date"]).orderBy(
        "cutoff_date"
    )
    report(
        "Quality after each cutoff",
        metrics.select("cutoff_date", "roc_auc", "average_precision"),
    )
    return scored


def train_and_save(
    transactions: DataFrame, model_path: str, learner: Learner = logistic_regression
) -> None:
    """Fit a model on all transactions and save it with its preprocessing. ``model_path`` must not already exist."""
    learner(select_model_input(transactions)).save(model_path)


def tune_and_save(transactions: DataFrame, model_path: str) -> DataFrame:
    """Tune logistic regression regularisation by cross-validation, save the best model and return all results."""
    search = grid_search(select_model_input(transactions))
    search.model.save(model_path)
    return search.results


def score_feed(feed: DataFrame, model_path: str, root: str) -> DataFrame:
    """Score the latest valid version of each transaction with a saved model, then write and return the scores."""
    table = Table(feed.sparkSession, root, TRANSACTION_SCORES)
    table.replace(
        score_transactions(
            PipelineModel.load(model_path),
            select_model_input(get_latest_versions(feed), "message_id"),
        )
    )
    return table.read()
