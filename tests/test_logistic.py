"""Tests for logistic regression and its downstream uses against an exact reference solution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from tests.building import SAMPLE_TRANSACTIONS, transaction
from tests.comparing import local, pairwise_auc
from tests.exact_models import ReferenceLogisticRegression, build_design_matrix
from tillwatch.models import classifiers, newton, validation
from tillwatch.models.features import (
    MAX_VOCABULARY,
    fit_vocabularies,
    select_model_input,
)
from tillwatch.models.linear_shapley import explain_logistic
from tillwatch.models.sampling import stratified_folds
from tillwatch.models.scoring import logistic_score
from tillwatch.operators.metrics import roc_auc
from tillwatch.operators.versions import get_latest_versions, get_valid_messages
from tillwatch.plans.models import queries
from tillwatch.plans.streams.queries import stream_model_scoring
from tillwatch.sources.inputs import card_transactions, fraud_reports, transaction_feed


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return card_transactions(spark, odd_dir)


@pytest.fixture(scope="module")
def exact(history):
    return ReferenceLogisticRegression(local(history))


@pytest.fixture(scope="module")
def model(history):
    return classifiers.logistic_regression(select_model_input(history))


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
def test_coefficients_minimize_objective(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    reference = ReferenceLogisticRegression(local(card_transactions(spark, data_dir)))
    coefficients = dict(queries.logistic_coefficients(spark, data_dir).collect())
    assert list(coefficients) == reference.names
    assert (
        reference.objective(np.array(list(coefficients.values())))
        <= reference.objective(reference.optimum) * 1.0002
    )


def test_score_expression_matches_model_transform(model, history):
    scored_df = model.transform(select_model_input(history))
    score_pairs = np.array(
        scored_df.select(
            logistic_score(model), vector_to_array("probability")[1]
        ).collect()
    )
    assert score_pairs[:, 0] == pytest.approx(score_pairs[:, 1], abs=1e-12)


def test_saved_model_scores_latest_version_of_each_transaction(spark, odd_dir, exact):
    latest_pdf = local(get_latest_versions(transaction_feed(spark, odd_dir)))
    actual_pdf = local(queries.score_new_transactions(spark, odd_dir))
    scored_pdf = latest_pdf.merge(actual_pdf, on=["transaction_id", "message_id"])
    assert len(scored_pdf) == len(actual_pdf) == len(latest_pdf)
    assert np.abs(scored_pdf.score - exact.scores(scored_pdf)).mean() < 0.002
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


def test_stream_scores_each_valid_message_once(spark, odd_dir, exact):
    messages_pdf = local(
        get_valid_messages(transaction_feed(spark, odd_dir)).distinct()
    )
    actual_pdf = local(stream_model_scoring(spark, odd_dir))
    scored_pdf = messages_pdf.merge(
        actual_pdf, on=["message_id", "transaction_id", "card_id"]
    )
    assert len(scored_pdf) == len(actual_pdf) == len(messages_pdf)
    assert np.abs(scored_pdf.score - exact.scores(scored_pdf)).mean() < 0.002


def test_shap_values_are_centred_terms_that_sum_to_log_odds(spark, model, history):
    shap_pdf = local(history).merge(
        local(explain_logistic(model, select_model_input(history))), on="transaction_id"
    )
    terms = build_design_matrix(shap_pdf, shap_pdf) * dict(
        classifiers.coefficients(spark, model).collect()
    )
    for feature in (
        "country",
        "category",
        "amount",
        "log_amount",
        "hour",
        "day_of_week",
        "is_night",
    ):
        term = terms.filter(regex=f"^{feature}").sum(axis=1)
        assert list(shap_pdf[f"shap_{feature}"]) == pytest.approx(
            list(term - term.mean()), abs=1e-9
        )
    log_odds = shap_pdf.base_value + shap_pdf.filter(like="shap_").sum(axis=1)
    assert list(1 / (1 + np.exp(-log_odds))) == pytest.approx(
        list(shap_pdf.score), abs=1e-9
    )


def test_cross_validation_returns_out_of_fold_scores(spark, odd_dir, history):
    scored_pdf = local(history).merge(
        local(queries.cross_validated_scores(spark, odd_dir)), on="transaction_id"
    )
    assert len(scored_pdf) == history.count() and set(scored_pdf.fold_no) == {
        1,
        2,
        3,
        4,
        5,
    }
    for _, fold in scored_pdf.groupby("fold_no"):
        assert (
            np.abs(
                fold.score
                - ReferenceLogisticRegression(scored_pdf.drop(fold.index)).scores(fold)
            ).mean()
            < 0.002
        )
        assert list(fold.fold_auc.unique()) == pytest.approx(
            [pairwise_auc(fold.label, fold.score)]
        )


def test_grid_search_uses_same_folds_for_all_candidates_and_refits_best(history):
    search = validation.grid_search(select_model_input(history), c_values=[0.01, 10])
    folds_pdf = local(
        stratified_folds(select_model_input(history), 3).select(
            "transaction_id", "fold_no"
        )
    )
    history_pdf = local(history).merge(folds_pdf)
    results = search.results.orderBy("rank_no").collect()
    for result in results:
        expected_aucs = [
            pairwise_auc(
                fold.is_fraud,
                ReferenceLogisticRegression(
                    history_pdf.drop(fold.index), result.c_value
                ).scores(fold),
            )
            for _, fold in history_pdf.groupby("fold_no")
        ]
        assert result.fold_aucs == pytest.approx(
            expected_aucs, abs=0.002
        ) and result.rows_scored == len(history_pdf)
    assert (
        results[0].mean_auc >= results[1].mean_auc
        and results[0].c_value == search.best_c
    )
    assert search.model.stages[-1].getRegParam() == pytest.approx(
        1 / (search.best_c * len(history_pdf))
    )


def test_training_rejects_insufficient_rows_per_class(frame):
    with pytest.raises(ValueError, match="both classes"):
        classifiers.logistic_regression(
            select_model_input(frame([transaction(1), transaction(2)]))
        )
    with pytest.raises(ValueError, match="both classes"):
        classifiers.random_forest(select_model_input(frame([])))
    with pytest.raises(ValueError, match="at least 3 rows"):
        validation.grid_search(select_model_input(frame(SAMPLE_TRANSACTIONS[1:])))


def test_fit_vocabularies_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="values to encode"):
        fit_vocabularies(spark.range(MAX_VOCABULARY + 1), ["id"])


def test_weekly_backtest_matches_reference_fit_on_labels_known_before_cutoff(
    spark, odd_dir, history
):
    payments_pdf = local(history)
    reports_pdf = local(fraud_reports(spark, odd_dir))
    scored_pdf = local(queries.walk_forward_backtest(spark, odd_dir)).merge(
        payments_pdf, on="transaction_id"
    )
    assert (
        len(scored_pdf) == (payments_pdf.tx_timestamp >= "2025-03-17").sum()
        and (scored_pdf.label == scored_pdf.is_fraud).all()
    )
    for cutoff, week in scored_pdf.groupby(pd.to_datetime(scored_pdf.cutoff_date)):
        is_known_fraud = payments_pdf.transaction_id.isin(
            reports_pdf[reports_pdf.reported_at < cutoff].transaction_id
        )
        train_pdf = payments_pdf.assign(is_fraud=is_known_fraud)[
            payments_pdf.tx_timestamp < cutoff
        ]
        assert (week.tx_timestamp - cutoff).dt.days.between(0, 6).all()
        assert {*zip(week.training_rows, week.known_frauds)} == {
            (len(train_pdf), train_pdf.is_fraud.sum())
        }
        assert (
            np.abs(
                week.score - ReferenceLogisticRegression(train_pdf).scores(week)
            ).mean()
            < 0.001
        )


def test_fit_converges_quickly_and_warm_start_reduces_passes(history, monkeypatch):
    passes, original_log_loss = [], newton._log_loss
    monkeypatch.setattr(
        newton, "_log_loss", lambda *args: passes.append(1) or original_log_loss(*args)
    )
    training_set = classifiers.TrainingSet.of(select_model_input(history))
    cold_model = classifiers.logistic_regression(training_set)
    cold_start_passes = len(passes)
    warm_model = classifiers.logistic_regression(
        training_set, 2.0, near=cold_model
    ).stages[-1]
    assert len(passes) - cold_start_passes < cold_start_passes <= 12
    assert [*warm_model.coefficients, warm_model.intercept] == pytest.approx(
        ReferenceLogisticRegression(local(history), 2).optimum, abs=1e-4
    )


def test_fit_initialized_from_summary_converges_to_full_data_optimum(
    history, exact, monkeypatch
):
    monkeypatch.setattr(newton, "SUMMARY_FROM_ROWS", 1)
    lr_model = classifiers.logistic_regression(select_model_input(history)).stages[-1]
    assert [*lr_model.coefficients, lr_model.intercept] == pytest.approx(
        exact.optimum, abs=1e-4
    )


def test_collapsing_scores_between_frauds_preserves_roc_auc(spark):
    scored_df = spark.range(3000).selectExpr(
        "id % 2 AS part", "int(id % 97 = 0) AS label", "id % 701 / 700 AS score"
    )
    collapsed_df = validation._collapse_scores_between_frauds(scored_df, ["part"], 40)
    expected = {
        key: pairwise_auc(group.label, group.score)
        for key, group in local(scored_df).groupby("part")
    }
    assert dict(
        roc_auc(collapsed_df, ["part"]).select("part", "roc_auc").collect()
    ) == pytest.approx(expected, abs=1e-12)
    assert collapsed_df.distinct().count() * 2 < scored_df.distinct().count()


def test_fallback_solver_converges_above_newton_feature_limit(
    history, exact, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_FEATURES", 3)
    lr_model = classifiers.logistic_regression(select_model_input(history)).stages[-1]
    assert lr_model.hasSummary
    assert (
        exact.objective(np.append(lr_model.coefficients, lr_model.intercept))
        <= exact.objective(exact.optimum) * 1.0002
    )


def test_all_folds_train_on_same_materialized_table(history, monkeypatch):
    input_file_sets = set()
    original_fit = validation.logistic_regression

    def fit_and_record_input_files(training_set, *args, **kwargs):
        input_file_sets.add(frozenset(training_set.rows.inputFiles()))
        return original_fit(training_set, *args, **kwargs)

    monkeypatch.setattr(validation, "logistic_regression", fit_and_record_input_files)
    assert (
        validation.cross_validate(select_model_input(history), folds=2).count()
        == history.count()
    )
    assert len(input_file_sets) == 1 and all(input_file_sets)
