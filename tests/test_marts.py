"""Tests for marts, overviews and model inputs on small datasets with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.building import SAMPLE_TRANSACTIONS, transaction
from tests.comparing import assert_same_rows, values
from tillwatch.models.features import select_model_input
from tillwatch.operators import marts
from tillwatch.operators.constraints import conform_to_schema
from tillwatch.operators.overview import fraud_overview
from tillwatch.runtime import session_setting
from tillwatch.schemas import CATEGORY_MART


def _to_decimals(*texts):
    return tuple(None if text is None else Decimal(text) for text in texts)


def test_category_mart_sorts_by_descending_risk_and_rounds_half_up(frame):
    mart_df = marts.sort_for_report(
        "fraud_by_category", marts.fraud_by_category(frame(SAMPLE_TRANSACTIONS))
    )
    assert mart_df.collect() == [
        ("taxi", 1, 1, *_to_decimals("300.00", "300.00", "300.00", "100.00")),
        ("tech", 3, 2, *_to_decimals("17100.01", "17000.01", "5700.00", "66.67")),
        ("groceries", 2, 0, *_to_decimals("2.01", "0.00", "1.01", "0.00")),
    ]


def test_unvalidated_rows_are_counted_but_nulls_are_not_summed(frame):
    rows = [
        transaction(1, amount=None, is_fraud=True),
        transaction(2, amount="5.00", is_fraud=None),
        transaction(3, amount=None, category=None, is_fraud=True),
    ]
    assert marts.fraud_by_category(frame(rows)).orderBy("category").collect() == [
        (None, 1, 1, *_to_decimals(None, None, None, "100.00")),
        ("groceries", 2, 1, *_to_decimals("5.00", "0.00", "5.00", "50.00")),
    ]


def test_top_risk_countries_breaks_ties_by_amount(frame):
    top_countries_df = marts.top_risk_countries(
        marts.fraud_by_country(frame(SAMPLE_TRANSACTIONS))
    )
    assert values(top_countries_df, "country") == ["XA", "XB", "QN", "QM"]


def test_top_fraud_merchants_breaks_ties_at_cutoff_by_name(frame):
    frauds = [
        transaction(number, merchant=f"shop {number:02d}", is_fraud=True)
        for number in reversed(range(21))
    ]
    assert values(marts.top_fraud_merchants(frame(frauds)), "merchant") == [
        f"shop {n:02d}" for n in range(20)
    ]


def test_single_scan_aggregates_match_individual_aggregates(frame):
    payments_df = frame(SAMPLE_TRANSACTIONS)
    for name, aggregate_df in marts.fraud_aggregates(payments_df).items():
        assert_same_rows(
            aggregate_df.collect(), getattr(marts, name)(payments_df).collect()
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_fails_job(spark, frame, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi), pytest.raises(
        Exception, match="avg_amount does not"
    ):
        conform_to_schema(
            marts.fraud_by_category(frame([transaction(1, amount="100000000.00")])),
            CATEGORY_MART,
        ).collect()


def test_fraud_rate_is_null_for_empty_table(frame):
    assert fraud_overview(frame([])).collect() == [(0, 0, None)]


def test_is_night_covers_1am_to_6am_and_week_starts_on_monday(frame):
    features_df = select_model_input(frame(SAMPLE_TRANSACTIONS))
    assert values(features_df, "is_night") == [0, 1, 1, 1, 0, 0]
    assert values(features_df, "day_of_week") == [0, 0, 0, 6, 6, 6]
