"""Check that synthetic transactions are valid, deterministic and follow the configured distributions."""

from __future__ import annotations

from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tillwatch.operators.constraints import enforce_constraints
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources import synthetic

END_DATE = date(2025, 3, 31)


@pytest.fixture(scope="module")
def payments(spark):
    return (
        enforce_constraints(
            synthetic.generate_transactions(spark, END_DATE, 50_000), TRANSACTIONS
        )
        .toArrow()
        .to_pandas()
    )


def test_generates_expected_counts_date_range_and_fraud_rate(payments):
    dates = payments.tx_timestamp.dt.date
    assert (len(payments), payments.card_id.nunique(), payments.merchant.nunique()) == (
        50_000,
        500,
        30,
    )
    assert (dates.min(), dates.max(), dates.nunique()) == (
        date(2025, 3, 1),
        END_DATE,
        31,
    )
    assert payments.is_fraud.mean() == pytest.approx(0.015, abs=0.002)


def test_frauds_are_high_value_foreign_and_at_night(payments):
    frauds = payments[payments.is_fraud]
    max_normal_amount = frauds.category.map(
        lambda category: synthetic.NORMAL_AMOUNT_RANGES[category][1]
    )
    assert (frauds.amount.astype(float) / max_normal_amount).between(3, 10).all()
    assert set(frauds.country) == set(synthetic.FRAUD_COUNTRIES)
    assert set(frauds.tx_timestamp.dt.hour) == {1, 2, 3, 4, 5}


def test_legitimate_payments_follow_configured_weights_and_ranges(payments):
    legitimate = payments[~payments.is_fraud]
    hourly_shares = legitimate.tx_timestamp.dt.hour.value_counts(
        normalize=True
    ).sort_index()
    weights = synthetic.NORMAL_HOUR_WEIGHTS
    assert list(hourly_shares) == pytest.approx(
        [weight / sum(weights) for weight in weights], abs=0.005
    )
    assert (legitimate.country == "FR").mean() == pytest.approx(5 / 9, abs=0.01)
    for category, amounts in legitimate.groupby("category").amount:
        assert amounts.between(*synthetic.NORMAL_AMOUNT_RANGES[category]).all()


def test_rows_depend_only_on_index_and_seed(spark):
    small_df, large_df = (
        synthetic.generate_transactions(spark, END_DATE, size) for size in (50, 1000)
    )
    assert_same_rows(large_df.orderBy("transaction_id").take(50), small_df.collect())
    assert (
        synthetic.generate_transactions(spark, END_DATE, 50, seed=1).collect()
        != small_df.collect()
    )
