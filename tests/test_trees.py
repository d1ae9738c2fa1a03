"""Check tree model accuracy on holdout data and compare explanations with brute-force Shapley values."""

from __future__ import annotations

import os
from collections import defaultdict
from contextlib import suppress
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import spark_partition_id

from tests.building import transaction
from tests.comparing import (
    assert_same_rows,
    local,
    reference_average_precision,
    pairwise_auc,
    collect_sorted_records,
    values,
)
from tests.exact_models import exact_shapley_values
from tillwatch.jobs.training import train_and_compare
from tillwatch.models import classifiers, forest_shapley, validation
from tillwatch.models.features import select_model_input
from tillwatch.models.forest_shapley import PLAYERS, explain_forest
from tillwatch.models.sampling import with_class_weights
from tillwatch.models.scoring import score_transactions
from tillwatch.models.splitting import Splitter
from tillwatch.plans.models import queries
from tillwatch.sources.inputs import card_transactions

small_forest = partial(classifiers.random_forest, trees=5, depth=5)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return select_model_input(card_transactions(spark, odd_dir))


@pytest.fixture(scope="module")
def forest(rows):
    return small_forest(rows)


def _collect_scores(model, rows):
    return score_transactions(model, rows).select("transaction_id", "score").collect()


def test_both_models_reach_high_auc_on_same_holdout_set(spark, medium_dir):
    by_model = dict(
        list(
            local(queries.train_and_compare_models(spark, medium_dir)).groupby("model")
        )
    )
    assert set(by_model["logistic_regression"].transaction_id) == set(
        by_model["random_forest"].transaction_id
    )
    for scored in by_model.values():
        auc = pairwise_auc(scored.label, scored.score)
        avg_precision = reference_average_precision(scored.label, scored.score)
        assert (
            len(scored) * 5 == card_transactions(spark, medium_dir).count()
            and auc > 0.85
        )
        assert [
            *scored.roc_auc.unique(),
            *scored.average_precision.unique(),
        ] == pytest.approx([auc, avg_precision])


@pytest.mark.parametrize(
    "query", [queries.random_forest_backtest, queries.gradient_boosting_backtest]
)
def test_backtests_score_all_holdout_rows_with_high_auc(spark, medium_dir, query):
    scored = local(query(spark, medium_dir))
    holdout_df = card_transactions(spark, medium_dir).filter(
        "tx_timestamp >= '2025-04-07'"
    )
    assert sorted(scored.transaction_id) == values(holdout_df, "transaction_id")
    assert (
        scored.score.between(0, 1).all()
        and pairwise_auc(scored.label, scored.score) > 0.85
    )


def test_backtest_does_not_leak_future_data(spark, odd_dir, frame):
    history_df = card_transactions(spark, odd_dir)
    outlier_df = frame(
        [transaction(9999, "2025-04-10", "9999999999.99", country="??", is_fraud=True)]
    )
    baseline_df = validation.backtest(history_df, date(2025, 4, 7), small_forest)
    with_outlier_df = validation.backtest(
        history_df.union(outlier_df), date(2025, 4, 7), small_forest
    )
    assert_same_rows(
        with_outlier_df.filter("transaction_id != 'TX-09999'").collect(),
        baseline_df.collect(),
    )
    assert with_outlier_df.count() == baseline_df.count() + 1


def test_scores_match_forest_probabilities(forest, rows):
    expected_df = forest.transform(rows).select(
        "transaction_id", vector_to_array("probability")[1]
    )
    assert_same_rows(_collect_scores(forest, rows), expected_df.collect())


def test_tree_groups_merge_into_saveable_forest_of_distinct_trees(rows, tmp_path):
    num_trees = 2 * classifiers.TREES_PER_GROUP + 3
    model = classifiers.random_forest(rows, trees=num_trees, depth=4)
    forest = model.stages[-1]
    tree_structures = {tree.toDebugString.partition("\n")[2] for tree in forest.trees}
    assert (
        forest.getNumTrees == len(forest.trees) == num_trees
        and len(tree_structures) > 0.9 * num_trees
    )
    assert forest.featureImportances.toArray().sum() == pytest.approx(1)
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        _collect_scores(PipelineModel.load(str(tmp_path / "model")), rows),
        _collect_scores(model, rows),
    )


@pytest.mark.parametrize(
    "learner",
    [partial(classifiers.random_forest, trees=30), classifiers.gradient_boosting],
)
def test_trees_separate_adjacent_amounts_despite_outlier(frame, learner):
    amounts = [85 + n % 25 for n in range(4000)] + [0, 12_500]
    payments = [
        transaction(n, amount=str(amount), is_fraud=amount >= 108)
        for n, amount in enumerate(amounts)
    ]
    rows = select_model_input(frame(payments))
    scored = local(score_transactions(learner(rows), rows))
    assert (
        pairwise_auc(scored.label, scored.score) == 1
        and (scored.prediction == scored.label).all()
    )


def test_forest_matches_mllib_on_heavily_duplicated_features(frame):
    payments = [transaction(n, country="XA", is_fraud=n % 4 == 0) for n in range(1000)]
    payments += [transaction(n, is_fraud=n % 20 == 0) for n in range(1000, 4000)]
    rows = select_model_input(frame(payments))
    model = classifiers.random_forest(rows)
    train_df = model.stages[0].transform(with_class_weights(rows))
    mllib_forest = RandomForestClassifier(
        numTrees=200, maxDepth=30, weightCol="weight", seed=42
    ).fit(train_df)
    expected = dict(
        _collect_scores(PipelineModel([model.stages[0], mllib_forest]), rows)
    )
    assert dict(_collect_scores(model, rows)) == pytest.approx(expected, abs=0.02)


def test_forest_scores_are_unchanged_by_repartitioning_and_reload(
    forest, rows, tmp_path
):
    small_forest(rows.repartition(7)).save(str(tmp_path / "model"))
    assert_same_rows(
        _collect_scores(PipelineModel.load(str(tmp_path / "model")), rows),
        _collect_scores(forest, rows),
    )


def test_importances_sum_to_one_and_rank_predictive_feature_first(spark, frame):
    payments = [
        transaction(
            n,
            f"2025-03-03 {n % 23:02d}:00",
            country=f"Q{n % 9}" if n % 4 else "XA",
            is_fraud=n % 4 == 0,
        )
        for n in range(80)
    ]
    model = classifiers.random_forest(select_model_input(frame(payments)), trees=30)
    ranked = collect_sorted_records(
        classifiers.top_feature_importances(spark, model, n=100)
    )
    assert ranked[0]["feature"] == "country_XA" and len(ranked) == 10 + 1 + 5
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_top_features_include_time_of_day_and_amount(spark, medium_dir):
    ranked = values(queries.top_feature_importances(spark, medium_dir), "feature")
    assert (
        len(ranked) == 15
        and {"hour", "is_night"} & set(ranked[:6])
        and {"amount", "log_amount"} & set(ranked[:6])
    )


def test_contributions_match_exact_shapley_values_and_sum_to_score(
    spark, forest, rows, tmp_path
):
    encoder, classifier = forest.stages
    classifier.save(str(tmp_path / "forest"))
    trees = defaultdict(dict)
    for tree_id, node in spark.read.parquet(
        str(tmp_path / "forest" / "data")
    ).collect():
        trees[tree_id][node.id] = node
    feature_names = [
        name.replace("log_", "").replace("is_night", "hour")
        for name in encoder.feature_names()
    ]
    feature_groups = [
        next(group for group in PLAYERS if name.startswith(group))
        for name in feature_names
    ]

    shap_df = explain_forest(forest, rows, block_cells=100, chunk_leaves=30)
    assert_same_rows(
        shap_df.select("transaction_id", "score").collect(),
        _collect_scores(forest, rows),
    )
    vectors = dict(rows.select("transaction_id", encoder.feature_array()).collect())
    for row in collect_sorted_records(shap_df)[::25]:
        expected = exact_shapley_values(
            list(trees.values()), vectors[row["transaction_id"]], feature_groups
        )
        assert {group: row[f"shap_{group}"] for group in PLAYERS} == pytest.approx(
            expected, abs=1e-12
        )


def test_shap_block_size_is_bounded_for_skewed_high_cardinality_feature(
    spark, frame, monkeypatch
):
    payments = [
        transaction(
            n,
            f"2025-03-0{n % 7 + 1} {n % 23:02d}:00",
            str(n % 97),
            country="QM" if n % 3 else f"{n % 200:x}",
        )
        | {"is_fraud": n % 97 > 80 or n % 11 == 0}
        for n in range(3000)
    ]
    rows = select_model_input(frame(payments))
    model = classifiers.random_forest(rows, trees=10, depth=12)
    oversized_count = spark.sparkContext.accumulator(0)
    original_contributions = forest_shapley._contributions

    def count_oversized_blocks(cells, leaves):
        oversized_count.add(len(cells) > 300 or len(leaves) > 200)
        return original_contributions(cells, leaves)

    monkeypatch.setattr(forest_shapley, "_contributions", count_oversized_blocks)
    shap_df = explain_forest(model, rows, block_cells=300, chunk_leaves=100)
    assert_same_rows(
        shap_df.select("transaction_id", "score").collect(),
        _collect_scores(model, rows),
    )
    assert len(model.stages[0].feature_names()) > 200 and oversized_count.value == 0


def test_forest_is_independent_of_task_size(forest, rows):
    def collect_nodes(model):
        return model.stages[-1].nodes().orderBy("tree", "id").collect()

    assert collect_nodes(small_forest(rows, task_cells=60)) == collect_nodes(forest)


def test_shap_does_not_replicate_leaves_for_large_input(spark, frame, monkeypatch):
    payments = [
        transaction(
            n,
            f"2025-03-0{n % 7 + 1} {n % 23:02d}:00",
            str(n % 61),
            country=f"Q{n % 5}",
            is_fraud=n % 11 == 0,
        )
        for n in range(20_000)
    ]
    rows = select_model_input(frame(payments))
    model = classifiers.random_forest(rows, trees=3)
    call_count = spark.sparkContext.accumulator(0)
    original_contributions = forest_shapley._contributions

    def count_calls(cells, leaves):
        call_count.add(1)
        return original_contributions(cells, leaves)

    monkeypatch.setattr(forest_shapley, "_contributions", count_calls)
    shap_scores = dict(
        explain_forest(model, rows).select("transaction_id", "score").collect()
    )
    assert (
        shap_scores == pytest.approx(dict(_collect_scores(model, rows)), abs=1e-12)
        and call_count.value == 1
    )


def _fail_if_called(*_):
    raise AssertionError("this step does not scale")


def test_forest_backtest_avoids_per_row_training_vectors(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "_fit", _fail_if_called)
    monkeypatch.setattr(classifiers, "checkpoint", _fail_if_called)
    history_df = card_transactions(spark, odd_dir)
    scored_df = validation.backtest(history_df, date(2025, 4, 7), small_forest)
    assert values(scored_df, "transaction_id") == values(
        history_df.filter("tx_timestamp >= '2025-04-07'"), "transaction_id"
    )


def test_node_table_importances_match_mllib(forest, tmp_path):
    forest.save(str(tmp_path / "model"))
    trained = forest.stages[-1]
    loaded = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert trained.nodes().count() == loaded.totalNumNodes
    assert trained.featureImportances.toArray() == pytest.approx(
        loaded.featureImportances.toArray(), abs=1e-12
    )


def test_split_maximizes_weighted_impurity_decrease():
    def weighted_gini(negatives, positives):
        return (
            2 * (0.5 * negatives) * (3 * positives) / (0.5 * negatives + 3 * positives)
        )

    cells = np.array([[0] * 6, [0] * 6, [0, 0, 1, 1, 2, 2], [0, 1] * 3])
    root = (
        Splitter([1, 1, 3], [0.5, 3], depth=1, seed=42)
        .grow(0, 1, cells, np.array([9, 1, 8, 2, 1, 6]))
        .iloc[0]
    )
    assert (root["split"], root["right_others"], root["right_frauds"]) == (4, 1, 6)
    assert root["gain"] == pytest.approx(
        (weighted_gini(18, 9) - weighted_gini(17, 3) - weighted_gini(1, 6)) / 36
    )


def test_model_comparison_reuses_stored_split_without_copying(
    spark, odd_dir, tmp_path, monkeypatch
):
    for func_name in ("checkpoint", "written"):
        monkeypatch.setattr(classifiers, func_name, _fail_if_called)
    comparison = train_and_compare(
        card_transactions(spark, odd_dir), str(tmp_path / "evaluation"), forest_depth=3
    )
    assert values(comparison.metrics, "model") == [
        "logistic_regression",
        "random_forest",
    ]


def test_feature_importances_do_not_materialize_history(spark, odd_dir, monkeypatch):
    for func_name in ("checkpoint", "written"):
        monkeypatch.setattr(classifiers, func_name, _fail_if_called)
    assert values(queries.top_feature_importances(spark, odd_dir), "rank_no") == list(
        range(1, 16)
    )


def test_batched_training_bounds_shuffle_size_and_yields_same_trees(
    spark, frame, tmp_path, monkeypatch
):
    payments = [
        transaction(
            n,
            f"2025-03-0{n % 7 + 1} {n % 23:02d}:00",
            str(n % 61),
            country=f"Q{n % 5}",
            is_fraud=n % 11 == 0,
        )
        for n in range(20_000)
    ]
    training_set = classifiers.TrainingSet.of(select_model_input(frame(payments)))
    base_num_trees = 8 * spark.sparkContext.defaultParallelism

    def get_shuffle_file_sizes():
        sizes = {}
        for local_dir in os.environ["SPARK_LOCAL_DIRS"].split(","):
            for path in Path(local_dir).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path.name] = path.stat().st_size
        return sizes

    def train_and_measure(num_trees):
        existing_files = (
            spark.sparkContext.range(1, numSlices=1)
            .map(lambda _: get_shuffle_file_sizes())
            .first()
        )
        log_path = tmp_path / str(num_trees)

        def record_shuffle_size(splitter, *args, original_grow=Splitter.grow):
            with log_path.open("a") as log_file:
                log_file.write(
                    f"{sum(size for name, size in get_shuffle_file_sizes().items() if name not in existing_files)}\n"
                )
            return original_grow(splitter, *args)

        with monkeypatch.context() as patch:
            patch.setattr(Splitter, "grow", record_shuffle_size)
            model = classifiers.random_forest(
                training_set, trees=num_trees, depth=2, task_cells=len(payments)
            )
        return model, max(map(int, log_path.read_text().split()))

    (_, base_peak_bytes), (batched_model, batched_peak_bytes) = train_and_measure(
        base_num_trees
    ), train_and_measure(4 * base_num_trees + 1)
    assert 0 < batched_peak_bytes < 1.5 * base_peak_bytes
    unbatched_model = classifiers.random_forest(
        training_set, trees=4 * base_num_trees + 1, depth=2
    )
    assert sorted(batched_model.stages[-1].nodes().collect()) == sorted(
        unbatched_model.stages[-1].nodes().collect()
    )


def test_boosting_partition_count_scales_with_row_count(spark, frame, monkeypatch):
    partition_sizes = []
    row_count = 300 * spark.sparkContext.defaultParallelism

    def record_partition_sizes(estimator, train_df, original_fit=GBTClassifier._fit):
        partition_sizes.extend(
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "_fit", record_partition_sizes)
    monkeypatch.setattr(classifiers, "TASK_ROWS", 100)
    payments = [
        transaction(n, amount=str(n % 50), is_fraud=n % 50 > 40)
        for n in range(row_count)
    ]
    classifiers.gradient_boosting(select_model_input(frame(payments)), trees=1, depth=1)
    assert sum(partition_sizes) == row_count and max(partition_sizes) < 150
