"""Exact evaluation metrics for fraud scores.

*Scored rows* have a ``label`` (1 for fraud, otherwise 0) and a ``score`` from 0 to 1. Every metric is grouped
by the ``by`` columns, such as a scorer, a model or a fold. Each distinct score in a group is a *threshold*
that flags the rows with at least that score. Curves and their areas are computed without binning scores,
and no group has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.money import zero_if_null
from tillwatch.operators.ordered import (
    BlockFunction,
    following,
    group_sum,
    over_large_groups,
    running_sum,
)
from tillwatch.schemas import AMOUNT_SUM

# A transaction is classified as fraud if its score is strictly above this threshold.
DECISION_THRESHOLD = 0.5

RECALL_TARGETS = (80, 90, 95, 99)


def is_flagged(score_col: str = "score") -> Column:
    """Return whether the score exceeds the decision threshold."""
    return col(score_col) > DECISION_THRESHOLD


def is_valid_score(score_col: str = "score") -> Column:
    """Return whether the score is in [0, 1]. Scoring services report a failure as null or -1."""
    return col(score_col).between(0, 1)


def clean_scores(risk_scores: DataFrame) -> DataFrame:
    """Drop invalid scores from the scoring log and deduplicate by scorer and transaction."""
    return risk_scores.filter(is_valid_score()).dropDuplicates(
        ["scorer", "transaction_id"]
    )


def label_scores(risk_scores: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build scored rows by joining the cleaned scoring log to the labelled transactions."""
    labelled = transactions.withColumn("label", col("is_fraud").cast("int"))
    return clean_scores(risk_scores).join(labelled, "transaction_id")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(try_divide(numerator, denominator))


def _confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    is_fraud = col("label") == 1
    flagged = is_flagged()
    outcomes = {
        "tn": ~is_fraud & ~flagged,
        "fp": ~is_fraud & flagged,
        "fn": is_fraud & ~flagged,
        "tp": is_fraud & flagged,
    }
    return scored.groupBy(*by).agg(
        *[count_if(condition).alias(name) for name, condition in outcomes.items()]
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows by actual and predicted class, returning four rows per group, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            col(name).alias("tx_count"),
        )
        for name, actual, predicted in [
            ("tn", 0, 0),
            ("fp", 0, 1),
            ("fn", 1, 0),
            ("tp", 1, 1),
        ]
    ]
    return _confusion_counts(scored, by).select(*by, inline(array(*cells)))


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages.

    Division by zero yields 0. The ``accuracy`` row stores its value in ``f1``.
    """
    tn, fp, fn, tp = map(col, ["tn", "fp", "fn", "tp"])
    negatives, positives = tn + fp, fn + tp
    total = negatives + positives

    def compute_class_metrics(
        correct: Column, predicted: Column, support: Column
    ) -> list[Column]:
        return [
            _ratio_or_zero(correct, predicted),
            _ratio_or_zero(correct, support),
            _ratio_or_zero(2 * correct, predicted + support),
        ]

    negative_metrics = compute_class_metrics(tn, tn + fn, negatives)
    positive_metrics = compute_class_metrics(tp, tp + fp, positives)
    report = {
        "non_fraud": [*negative_metrics, negatives],
        "fraud": [*positive_metrics, positives],
        "accuracy": [lit(None), lit(None), _ratio_or_zero(tn + tp, total), total],
        "macro_avg": [
            *[(neg + pos) / 2 for neg, pos in zip(negative_metrics, positive_metrics)],
            total,
        ],
        "weighted_avg": [
            *[
                _ratio_or_zero(neg * negatives + pos * positives, total)
                for neg, pos in zip(negative_metrics, positive_metrics)
            ],
            total,
        ],
    }
    metric_names = ["precision", "recall", "f1", "support"]
    rows = [
        struct(
            lit(name).alias("row_name"),
            *[value.alias(metric) for value, metric in zip(values, metric_names)],
        )
        for name, values in report.items()
    ]
    return _confusion_counts(scored, by).select(*by, inline(array(*rows)))


def score_calibration(
    scored: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare the mean score with the observed fraud rate in equal-width score bins; the last bin includes 1.

    The two match if the scores are calibrated probabilities. After training with class weights they do not.
    """
    band_no = (
        least(floor(col("score") * num_bins) + 1, lit(num_bins))
        .cast("int")
        .alias("band_no")
    )
    return scored.groupBy(*by, band_no).agg(
        count("*").alias("scored_count"),
        F.sum("label").alias("fraud_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("fraud_share"),
        avg((col("score") - col("label")) ** 2).alias("brier_score"),
    )


def _thresholds(
    scored: DataFrame,
    by: Sequence[str],
    *aggregates: Column,
    **functions: BlockFunction,
) -> DataFrame:
    """Return one row per threshold with class counts at that score, at or above it, and for the whole group."""
    score_counts = scored.groupBy(*by, col("score").alias("threshold")).agg(
        count_if(col("label") == 1).alias("frauds"),
        count_if(col("label") == 0).alias("others"),
        *aggregates,
    )
    return over_large_groups(
        score_counts,
        by,
        [desc("threshold")],
        true_positives=running_sum(col("frauds")),
        false_positives=running_sum(col("others")),
        all_frauds=group_sum(col("frauds")),
        all_others=group_sum(col("others")),
        **functions,
    ).withColumn("flagged_count", col("true_positives") + col("false_positives"))


def _precision() -> Column:
    return col("true_positives") / col("flagged_count")


def _recall() -> Column:
    return try_divide("true_positives", "all_frauds")


def ranking_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with counts, precision, recall, ``roc_auc`` and ``average_precision``."""
    positives = col("frauds")
    negatives = col("others")
    flagged = is_flagged("threshold")
    # Each negative forms a concordant pair with every higher-scoring positive; ties count as half.
    concordant_pairs = negatives * (col("true_positives") - positives / 2)
    summary = (
        _thresholds(scored, by)
        .groupBy(*by)
        .agg(
            count("*").alias("threshold_count"),
            F.sum(positives + negatives).alias("scored_count"),
            F.sum(positives).alias("fraud_count"),
            F.sum(when(flagged, positives + negatives).otherwise(0)).alias(
                "flagged_count"
            ),
            F.sum(when(flagged, positives).otherwise(0)).alias("caught_count"),
            try_divide(
                F.sum(concordant_pairs),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_auc"),
            try_divide(F.sum(positives * _precision()), F.sum(positives)).alias(
                "average_precision"
            ),
        )
    )
    true_positives = col("caught_count")
    return summary.withColumns(
        {
            "precision": _ratio_or_zero(true_positives, col("flagged_count")),
            "recall": _ratio_or_zero(true_positives, col("fraud_count")),
        }
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of (fraud, non-fraud) pairs where the fraud scores higher. Ties count as half."""
    return ranking_summary(scored, by).select(
        *by, "scored_count", "fraud_count", "roc_auc"
    )


def average_precision(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute average precision, along with the fraud rate as the random-classifier baseline.

    This sums precision times recall gain over all thresholds, unlike MLlib's trapezoidal ``areaUnderPR``.
    """
    fraud_share = (col("fraud_count") / col("scored_count")).alias("fraud_share")
    return ranking_summary(scored, by).select(
        *by, "threshold_count", fraud_share, "average_precision"
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall at every threshold."""
    return _thresholds(scored, by).select(
        *by,
        "threshold",
        "flagged_count",
        "true_positives",
        _precision().alias("precision"),
        _recall().alias("recall"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the points of the ROC curve, starting at the origin (threshold infinity, ``point_no`` 0).

    A point between two equal steps is collinear with its neighbours and is dropped.
    """
    step = struct("frauds", "others")
    is_first = col("flagged_count") == col("frauds") + col("others")
    corners = _thresholds(scored, by, next_step=following(step)).filter(
        is_first | ~step.eqNullSafe(col("next_step"))
    )
    origin = {
        "point_no": 0,
        "threshold": float("inf"),
        "false_positives": 0,
        "true_positives": 0,
    }
    total_cols = ["all_others", "all_frauds"]
    numbered = over_large_groups(
        corners.select(
            *by, "threshold", "false_positives", "true_positives", *total_cols
        ),
        by,
        [desc("threshold")],
        point_no=running_sum(lit(1)),
    )
    origin_point = struct(*[lit(value).alias(name) for name, value in origin.items()])
    point = struct(*origin)
    points = when(col("point_no") == 1, array(origin_point, point)).otherwise(
        array(point)
    )
    return numbered.select(*by, inline(points), *total_cols).select(
        *by,
        *origin,
        try_divide("false_positives", "all_others").alias("fpr"),
        _recall().alias("tpr"),
    )


def threshold_for_recall(
    scored: DataFrame, by: Sequence[str] = (), targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest threshold meeting each recall target, with its false positives and missed fraud amount.

    Targets are percentages. ``scored`` must have an ``amount`` column. Groups without fraud produce no rows.
    """
    fraud_amount = F.sum(when(col("label") == 1, col("amount")).otherwise(0)).alias(
        "fraud_amount"
    )
    thresholds = _thresholds(
        scored,
        by,
        fraud_amount,
        caught_amount=running_sum(col("fraud_amount")),
        all_amount=group_sum(col("fraud_amount")),
    )
    scaled_target = col("target_pct") * col("all_frauds")
    true_positives = col("true_positives")
    return (
        thresholds.filter(col("frauds") > 0)
        .withColumn("target_pct", explode(lit(list(targets))))
        .filter(
            (true_positives * 100 >= scaled_target)
            & ((true_positives - col("frauds")) * 100 < scaled_target)
        )
        .select(
            *by,
            "target_pct",
            "threshold",
            "true_positives",
            "false_positives",
            _precision().alias("precision"),
            _recall().alias("recall"),
            (col("all_amount") - col("caught_amount"))
            .cast(AMOUNT_SUM)
            .alias("missed_amount"),
        )
    )
