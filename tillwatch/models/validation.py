"""Classifier evaluation on held-out data: backtests, cross-validation and grid search.

Preprocessing and class weights are always fitted on the training set only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    when,
)

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.models.classifiers import TrainingSet, logistic_regression
from tillwatch.models.features import select_model_input
from tillwatch.models.sampling import class_counts, stratified_folds
from tillwatch.models.scoring import logistic_score, score_transactions
from tillwatch.operators.metrics import ranking_summary, roc_auc
from tillwatch.operators.overview import union_tables
from tillwatch.operators.reports import with_known_at
from tillwatch.runtime import (
    checkpoint,
    run_concurrently,
    create_small_dataframe,
    written,
)

Learner = Callable[[DataFrame | TrainingSet], PipelineModel]

C_VALUES = (0.01, 0.1, 1.0, 10.0)

_MAX_SCORE_BINS = 2**20

_PREDICTION_COLUMNS = ["transaction_id", "label", "score", "prediction"]
_FOLD_COLUMNS = ["transaction_id", "fold_no", "label"]


class ModelComparison(NamedTuple):
    """Fitted models by name, their test set scores, and one row of ranking metrics per model."""

    models: dict[str, PipelineModel]
    scored: DataFrame
    metrics: DataFrame


class GridSearchResult(NamedTuple):
    """Cross-validation metrics for each ``c``, and the best model refitted on all rows."""

    results: DataFrame
    best_c: float
    model: PipelineModel


def split_by_time(
    transactions: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split the model input into a training set before ``test_from`` and a test set from that date onwards."""
    is_test = col("tx_timestamp") >= timestamp_ntz_literal(test_from)
    return select_model_input(transactions.filter(~is_test)), select_model_input(
        transactions.filter(is_test)
    )


def backtest(transactions: DataFrame, test_from: date, learner: Learner) -> DataFrame:
    """Train on the transactions before ``test_from`` and score the rest."""
    train, test = split_by_time(transactions, test_from)
    return score_transactions(learner(train), test).select(*_PREDICTION_COLUMNS)


def walk_forward(
    transactions: DataFrame, reports: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Retrain a logistic regression at each cutoff and score the transactions up to the next cutoff.

    Each model trains on all earlier transactions, labelled as fraud only if reported before its cutoff. The returned
    ``label`` is the final label and is never used for training. ``score`` is null if the training set lacks a class.
    """
    rows = written(
        select_model_input(
            with_known_at(transactions, reports), "tx_timestamp", "known_at"
        )
    )
    starts = sorted(set(cutoffs))

    def score_period(period: tuple[date, date | None]) -> DataFrame:
        start, end = period
        is_train = col("tx_timestamp") < timestamp_ntz_literal(start)
        is_known_fraud = (col("known_at") < timestamp_ntz_literal(start)).eqNullSafe(
            True
        )
        train = rows.filter(is_train).withColumn("label", is_known_fraud.cast("int"))
        counts = class_counts(train)
        score = (
            logistic_score(logistic_regression(train))
            if all(counts.values())
            else lit(None).cast("double")
        )
        return rows.filter(
            ~is_train & (col("tx_timestamp") < timestamp_ntz_literal(end))
            if end
            else ~is_train
        ).select(
            "transaction_id",
            lit(start).alias("cutoff_date"),
            lit(sum(counts.values())).cast("bigint").alias("training_rows"),
            lit(counts[1]).cast("bigint").alias("known_frauds"),
            "label",
            score.alias("score"),
        )

    scored_periods = run_concurrently(
        rows.sparkSession, score_period, zip(starts, [*starts[1:], None])
    )
    return reduce(lambda acc, df: acc.union(df), scored_periods)


def compare_models(
    train: DataFrame | TrainingSet, test: DataFrame, learners: Mapping[str, Learner]
) -> ModelComparison:
    """Fit each named learner on ``train`` and evaluate all models on the same ``test`` rows."""
    train_set = TrainingSet.of(train)
    models = dict(
        zip(
            learners,
            run_concurrently(
                test.sparkSession, lambda fit: fit(train_set), learners.values()
            ),
        )
    )
    predictions = {
        name: score_transactions(model, test).select(*_PREDICTION_COLUMNS)
        for name, model in models.items()
    }
    scored = written(union_tables(predictions, "model"))
    metrics = checkpoint(
        ranking_summary(scored, ["model"]).select(
            "model", "roc_auc", "average_precision"
        )
    )
    return ModelComparison(models, scored, metrics)


def _held_out_scores(
    rows_with_folds: DataFrame, folds: int, c_values: Sequence[float]
) -> DataFrame:
    """Return the out-of-fold logistic regression score of each materialised row, once per ``c_value``."""
    spark = rows_with_folds.sparkSession

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold_no") == fold
        train_set = TrainingSet.over(rows_with_folds.filter(~is_held_out))
        model, scores = None, []
        for c in c_values:
            model = logistic_regression(train_set, c, near=model)
            scores.append(logistic_score(model))
        score_by_c = map_from_arrays(lit([float(c) for c in c_values]), array(*scores))
        return rows_with_folds.filter(is_held_out).select(
            *_FOLD_COLUMNS, explode(score_by_c).alias("c_value", "score")
        )

    return reduce(
        lambda acc, df: acc.union(df),
        run_concurrently(spark, score_fold, range(1, folds + 1)),
    )


def cross_validate(rows: DataFrame, folds: int = 5) -> DataFrame:
    """Return each row's out-of-fold logistic regression score along with its fold's ROC AUC."""
    rows_with_folds = written(stratified_folds(rows, folds))
    scored = written(_held_out_scores(rows_with_folds, folds, [1.0]).drop("c_value"))
    fold_aucs = roc_auc(scored, ["fold_no"]).select(
        "fold_no", col("roc_auc").alias("fold_auc")
    )
    return scored.join(broadcast(fold_aucs), "fold_no").select(
        *scored.columns, "fold_auc"
    )


def _collapse_scores_between_frauds(
    scored: DataFrame, by: Sequence[str], n_frauds: int
) -> DataFrame:
    """Quantise the scores in bins without a fraud, leaving far fewer distinct values to sort and the same ROC AUC.

    The score range from 0 to 1 is divided into a few bins per fraud, given ``n_frauds`` per group. A bitmap
    records which bins contain a fraud.
    """
    n_bins = min(2 << n_frauds.bit_length(), _MAX_SCORE_BINS)
    binned = scored.withColumn("step", floor(col("score") * n_bins))
    with_bits = binned.selectExpr(
        "*", "step div 64 AS word", "shiftleft(1L, int(step % 64)) AS bit"
    )
    fraud_bitmap = (
        with_bits.filter(col("label") == 1)
        .groupBy(*by, "word")
        .agg(bit_or("bit").alias("fraud_bits"))
    )
    score = when(expr("(fraud_bits & bit) != 0"), col("score")).otherwise(
        col("step") / n_bins
    )
    return with_bits.join(broadcast(fraud_bitmap), [*by, "word"], "left").select(
        *by, "label", score.alias("score")
    )


def grid_search(
    rows: DataFrame, c_values: Sequence[float] = C_VALUES, folds: int = 3
) -> GridSearchResult:
    """Choose the regularisation with the best mean ROC AUC over the same folds; ties go to the lower ``c``."""
    counts = class_counts(rows)
    if min(counts.values()) < folds:
        raise ValueError(
            f"each class needs at least {folds} rows, so that every fold has both"
        )
    rows_with_folds = written(stratified_folds(rows, folds))
    scored = _held_out_scores(rows_with_folds, folds, c_values)
    by = ["c_value", "fold_no"]
    trials = (
        roc_auc(_collapse_scores_between_frauds(scored, by, counts[1] // folds), by)
        .orderBy("fold_no")
        .collect()
    )
    aucs = {
        float(c): [trial.roc_auc for trial in trials if trial.c_value == c]
        for c in c_values
    }
    ranking = sorted(aucs, key=lambda c: (-fmean(aucs[c]), c))
    result_rows = [
        (
            c,
            aucs[c],
            fmean(aucs[c]),
            sum(trial.scored_count for trial in trials if trial.c_value == c),
            rank,
        )
        for rank, c in enumerate(ranking, start=1)
    ]
    schema = "c_value double, fold_aucs array<double>, mean_auc double, rows_scored bigint, rank_no int"
    best_model = logistic_regression(TrainingSet.over(rows_with_folds), ranking[0])
    return GridSearchResult(
        create_small_dataframe(rows.sparkSession, result_rows, schema),
        ranking[0],
        best_model,
    )
