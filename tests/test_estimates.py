"""Check that every estimate is within its documented error bound of the exact value."""

from __future__ import annotations

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from tests.comparing import reference_average_precision, pairwise_auc
from tillwatch.operators import estimates
from tillwatch.operators.metrics import label_scores
from tillwatch.sources.inputs import card_transactions, risk_scores
from tillwatch.sources.synthetic import generate_transactions


@pytest.fixture(scope="module", params=["odd_dir", "empty_dir", "beyond_the_sketches"])
def transactions(spark, request):
    if request.param != "beyond_the_sketches":
        return card_transactions(spark, request.getfixturevalue(request.param))
    # Skew half of these synthetic payments onto a few cards; the cardinality of the rest far exceeds sketch capacity.
    df = generate_transactions(
        spark, date(2025, 3, 31), 120_000, cards=10**6, fraud_rate=0.5
    )
    hash_bucket = pmod(F.hash("transaction_id"), lit(2000))
    return df.withColumn(
        "card_id",
        coalesce(when(hash_bucket < 1000, F.bin(1000 / (hash_bucket + 1))), "card_id"),
    )


@pytest.fixture(scope="module")
def local(transactions):
    return transactions.toArrow().to_pandas()


def test_quantiles_are_observed_amounts_within_rank_error(transactions, local):
    groups = {
        key: np.sort(group.amount.astype(float))
        for key, group in local.groupby(["category", "is_fraud"])
    }
    actual = estimates.amount_quantiles(transactions).collect()
    assert len(actual) == len(groups) * len(estimates.QUANTILE_PERCENTAGES)
    for row in actual:
        amounts = groups[row.category, row.is_fraud]
        estimate = float(row.amount_estimate)
        rank = len(amounts) * row.pct / 100
        tolerance = len(amounts) * 0.001 + 1
        assert row.tx_count == len(amounts) and estimate in amounts
        assert (amounts < estimate).sum() <= rank + tolerance and (
            amounts <= estimate
        ).sum() >= rank - tolerance


def test_distinct_card_counts_are_within_five_percent(transactions):
    fraud_card_id = when(col("is_fraud"), col("card_id"))
    cube = transactions.cube(to_date("tx_timestamp"), "country")
    counts_df = cube.agg(
        F.count("*"), count_distinct("card_id"), count_distinct(fraud_card_id)
    )
    exact = {row[:2]: row[2:] for row in counts_df.collect()}
    actual = {
        row[:2]: row[2:] for row in estimates.distinct_cards(transactions).collect()
    }
    assert actual.keys() == exact.keys()
    for key, (row_count, *card_counts) in exact.items():
        assert actual[key][0] == row_count
        for estimate, count in zip(actual[key][1:], card_counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_finds_all_heavy_hitters_and_excludes_infrequent_entities(transactions, local):
    frauds = local[local.is_fraud.astype(bool)]
    exact = Counter(
        [("merchant", merchant) for merchant in frauds.merchant]
        + [("card", card_id) for card_id in frauds.card_id]
    )
    actual = {
        row[:2]: row for row in estimates.fraud_heavy_hitters(transactions).collect()
    }
    assert {
        entity for entity, count in exact.items() if count >= 0.005 * len(frauds)
    } <= actual.keys()
    for entity, row in actual.items():
        assert row.total_frauds == len(frauds) and exact[entity] >= 0.004 * len(frauds)
        assert abs(row.fraud_estimate - exact[entity]) <= 0.001 * len(frauds)


def _assert_ranking_estimates_hold(scored_df, by):
    groups = dict(list(scored_df.toArrow().to_pandas().groupby(by)))
    actual = estimates.estimate_ranking_metrics(scored_df, by).collect()
    assert len(actual) == len(groups)
    for row in actual:
        group = groups[row[: len(by)]]
        assert (row.scored_count, row.fraud_count) == (len(group), group.label.sum())
        assert row.auc_estimate == pytest.approx(
            pairwise_auc(group.label, group.score), abs=0.005
        )
        assert row.ap_estimate == pytest.approx(
            reference_average_precision(group.label, group.score), abs=0.02
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_ranking_estimates_are_within_tolerance_for_small_groups(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scored_df = label_scores(
        risk_scores(spark, data_dir), card_transactions(spark, data_dir)
    )
    _assert_ranking_estimates_hold(scored_df, ["scorer", "category"])


def test_ranking_estimates_are_within_tolerance_across_score_distributions(spark):
    label = (col("id") % 3 == 0).cast("int")
    base_score = (pmod(xxhash64("id"), lit(10**6)) / 10**6 + label * 0.3) / 1.3
    distributions = {
        "spread": base_score,
        "squeezed": 0.5 + base_score * 1e-9,
        "tied": F.round(base_score, 1),
    }
    df = spark.range(12_000).select(
        label.alias("label"),
        *[score.alias(name) for name, score in distributions.items()],
    )
    _assert_ranking_estimates_hold(
        df.unpivot("label", list(distributions), "shape", "score"), ["shape"]
    )
