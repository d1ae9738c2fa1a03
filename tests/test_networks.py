"""Tests for fraud ring detection against a set-merging reference, and for risk propagation edge cases."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.building import SAMPLE_TRANSACTIONS, transaction
from tests.comparing import assert_same_rows, collect_sorted_records, values
from tillwatch.operators import networks
from tillwatch.sources.inputs import card_transactions


def _reference_fraud_rings(frauds):
    cards_by_merchant_day = defaultdict(set)
    for fraud in frauds:
        cards_by_merchant_day[fraud.merchant, fraud.tx_timestamp.date()].add(
            fraud.card_id
        )
    rings = []
    for cards in cards_by_merchant_day.values():
        rings = [ring for ring in rings if not ring & cards] + [
            cards.union(*[ring for ring in rings if ring & cards])
        ]
    for ring in rings:
        amounts = [fraud.amount for fraud in frauds if fraud.card_id in ring]
        yield from [
            (card, min(ring), len(ring), len(amounts), sum(amounts)) for card in ring
        ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_fraud_rings_match_reference_implementation(spark, request, tables):
    transactions_df = card_transactions(spark, request.getfixturevalue(tables))
    expected = _reference_fraud_rings(transactions_df.filter("is_fraud").collect())
    assert_same_rows(networks.find_fraud_rings(transactions_df).collect(), expected)


@pytest.mark.parametrize("task_edges", [networks.TASK_EDGES, 400])
def test_chain_and_star_graphs_each_form_one_component(spark, task_edges):
    chain_df = spark.range(1000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    star_df = spark.range(2000, 5000).select(lit(-1).alias("a"), col("id").alias("b"))
    hashed_edges_df = chain_df.union(star_df).select(
        xxhash64("a").alias("a"), xxhash64("b").alias("b")
    )
    component_sizes_df = (
        networks.connected_components(hashed_edges_df, task_edges)
        .groupBy("leader")
        .count()
    )
    assert values(component_sizes_df, "count", "count") == [1001, 3001]


def test_propagation_conserves_total_risk(frame):
    assert sum(
        values(networks.propagate_risk(frame(SAMPLE_TRANSACTIONS), steps=4), "risk")
    ) == pytest.approx(1)


def test_risk_is_zero_without_fraud(frame):
    assert values(
        networks.propagate_risk(frame([transaction(1)]), steps=2), "risk"
    ) == [0, 0]


def test_common_point_of_purchase_has_high_z_score(frame):
    payments = [
        transaction(card, card_id=f"C{card}", merchant="bakery") for card in range(30)
    ]
    payments += [
        transaction(100 + card, card_id=f"C{card}", merchant="leaky")
        for card in range(5)
    ]
    payments += [
        transaction(200 + card, "2025-03-05", card_id=f"C{card}", is_fraud=True)
        for card in range(5)
    ]
    baseline, compromised = collect_sorted_records(
        networks.common_points_of_purchase(frame(payments))
    )
    assert baseline["exposed_cards"] == compromised["exposed_cards"] == 5
    assert baseline["z_score"] < 0 and compromised["z_score"] > 3
