"""Tests for classification metrics on eight scored rows with hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows, values
from tillwatch.operators import metrics
from tillwatch.runtime import create_small_dataframe


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (1, 0.9),
        (0, 0.8),
        (1, 0.8),
        (0, 0.5),
        (1, 0.4),
        (0, 0.3),
        (0, 0.1),
        (0, 0.1),
    ]
    return create_small_dataframe(spark, rows, "label int, score double")


def test_score_equal_to_threshold_predicts_non_fraud(scored):
    assert_same_rows(
        metrics.confusion_matrix(scored).collect(),
        [(0, 0, 4), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    )


def test_classification_report(scored):
    expected = [
        ("non_fraud", 0.8, 0.8, 0.8, 5),
        ("fraud", 2 / 3, 2 / 3, 2 / 3, 3),
        ("accuracy", None, None, 0.75, 8),
        ("macro_avg", 11 / 15, 11 / 15, 11 / 15, 8),
        ("weighted_avg", 0.75, 0.75, 0.75, 8),
    ]
    assert_same_rows(metrics.classification_report(scored).collect(), expected)


def test_roc_curve_starts_at_origin_and_groups_tied_scores(scored):
    points = metrics.roc_curve(scored).orderBy("point_no").collect()
    assert [point.threshold for point in points] == [
        float("inf"),
        0.9,
        0.8,
        0.5,
        0.4,
        0.3,
        0.1,
    ]
    assert [point.fpr for point in points] == pytest.approx(
        [0, 0, 0.2, 0.4, 0.4, 0.6, 1]
    )
    assert [point.tpr for point in points] == pytest.approx(
        [0, 1 / 3, 2 / 3, 2 / 3, 1, 1, 1]
    )


def test_roc_curve_drops_collinear_points(spark):
    df = create_small_dataframe(
        spark,
        [(int(step > 5), step / 10) for step in range(10)],
        "label int, score double",
    )
    assert values(metrics.roc_curve(df), "threshold") == [float("inf"), 0.9, 0.6, 0.0]


def test_roc_auc_depends_only_on_score_ranking(scored):
    rescaled_df = scored.withColumn("score", 0.5 + col("score") * 1e-12)
    exact_evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert (
        metrics.roc_auc(rescaled_df).first().roc_auc
        == pytest.approx(5 / 6)
        == exact_evaluator.evaluate(scored)
    )


def test_average_precision_does_not_use_trapezoidal_rule(scored):
    assert metrics.average_precision(scored).first().average_precision == pytest.approx(
        (1 + 2 / 3 + 3 / 5) / 3
    )


def test_selects_highest_threshold_meeting_recall_target(scored):
    thresholds_df = metrics.threshold_for_recall(
        scored.withColumn("amount", lit(10)), targets=[33, 34, 100]
    )
    assert [
        (row.threshold, row.missed_amount)
        for row in thresholds_df.orderBy("target_pct").collect()
    ] == [
        (0.9, 20),
        (0.8, 10),
        (0.4, 0),
    ]
