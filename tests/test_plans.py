"""Tests that physical plans avoid unnecessary reads and shuffles."""

from __future__ import annotations

import re

import pytest
from tillwatch.plans.catalog import discover_queries

PARTIAL_GROUP_LIMIT_PATTERN = r"WindowGroupLimit\n.*\n.*, 20, Partial"


@pytest.fixture
def plan(spark_without_broadcasts, small_dir, capsys):
    def explain(name):
        discover_queries()[name](spark_without_broadcasts, small_dir).explain(
            "formatted"
        )
        return capsys.readouterr().out

    return explain


def _count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange$", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name", ["mart_top_fraud_merchants", "fraud_only", "fraud_sample"]
)
def test_fraud_filter_is_pushed_down_to_scan(plan, name):
    assert "EqualTo(is_fraud,true)" in plan(name)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("mart_fraud_by_category", ["amount", "category", "is_fraud"]),
        ("mart_fraud_by_country", ["amount", "country", "is_fraud"]),
        ("mart_fraud_by_hour", ["tx_timestamp", "is_fraud"]),
        ("mart_top_fraud_merchants", ["amount", "merchant", "category", "is_fraud"]),
    ],
)
def test_mart_prunes_columns_and_shuffles_partial_sums_once(plan, name, columns):
    plan_text = plan(name)
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan_text)[1]) == columns
    )
    assert "partial_sum" in plan_text and _count_shuffles(plan_text) == 1


@pytest.mark.parametrize(
    "name",
    [
        "engineer_features",
        "one_hot_encode",
        "standardize_features",
        "balanced_class_weights",
        "stratified_split",
    ],
)
def test_preprocessing_avoids_shuffles_and_python_udfs(plan, name):
    plan_text = plan(name)
    assert _count_shuffles(plan_text) == 0 and "Python" not in plan_text


def test_merchant_ranking_applies_partial_group_limit_before_shuffle(plan):
    assert re.search(PARTIAL_GROUP_LIMIT_PATTERN, plan("weekly_top_fraud_merchants"))


def test_window_over_large_groups_shuffles_by_block_not_group(plan):
    plan_text = plan("precision_recall_curve")
    exchange_args = re.findall(
        r"Exchange\nInput .*threshold.*\nArguments: (.*)", plan_text
    )
    assert (
        len(exchange_args) == 1
        and "_block" in exchange_args[0]
        and "scorer" not in exchange_args[0]
    )
