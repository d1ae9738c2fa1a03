"""Compare amount distribution statistics against NumPy reference results."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from tests.building import transaction
from tests.comparing import collect_sorted_records
from tillwatch.operators import distributions
from tillwatch.sources.inputs import card_transactions
from tillwatch.sources.synthetic import generate_transactions


def _expected_clipping_stats(payments):
    log_amounts = np.log1p(payments.amount.astype(float))
    inliers = payments
    iterations = 0
    while inliers.amount.nunique() > 1:
        inlier_log_amounts = log_amounts[inliers.index]
        is_outlier = (
            inlier_log_amounts - inlier_log_amounts.mean()
        ).abs() > 3 * inlier_log_amounts.std(ddof=0)
        if not is_outlier.any():
            break
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    outliers = payments.drop(inliers.index)
    return (
        iterations,
        len(inliers),
        len(outliers),
        outliers.is_fraud.sum(),
        inliers.amount.min(),
        inliers.amount.max(),
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_sigma_clipped_ranges_match_row_level_reference(spark, request, tables):
    transactions = card_transactions(spark, request.getfixturevalue(tables))
    expected = {
        category: _expected_clipping_stats(group)
        for category, group in transactions.toArrow().to_pandas().groupby("category")
    }
    assert {
        row[0]: row[1:]
        for row in distributions.sigma_clipped_amount_ranges(transactions).collect()
    } == expected


def test_amount_at_exactly_three_sigma_is_not_clipped(frame):
    rows = [transaction(i, amount="500.00" if i == 0 else "1.00") for i in range(10)]
    assert (
        distributions.sigma_clipped_amount_ranges(frame(rows)).first().removed_count
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 5, 200_002])
def test_quartiles_are_exact_at_any_size(spark, size):
    transactions = generate_transactions(spark, date(2025, 3, 31), size)
    pandas_df = transactions.select("amount", "tx_timestamp").toArrow().to_pandas()
    columns = {
        "amount": pandas_df.amount.astype(float),
        "tx_seconds": pandas_df.tx_timestamp.astype("int64") / 1e6,
    }
    summary = {
        row["statistic"]: row
        for row in collect_sorted_records(distributions.describe_columns(transactions))
    }
    for name, column in columns.items():
        quartiles = [
            summary[statistic][name]
            for statistic in ("min", "25%", "50%", "75%", "max")
        ]
        assert quartiles == pytest.approx(
            np.quantile(column, [0, 0.25, 0.5, 0.75, 1]), rel=1e-14
        )


def test_histogram_of_constant_amounts_widens_range_and_fills_one_bin(frame):
    bins = collect_sorted_records(
        distributions.amount_histogram(frame([transaction(1), transaction(2)])),
        "bin_no",
    )
    assert (bins[0]["bin_low"], bins[-1]["bin_high"]) == (9.5, 10.5)
    assert [row["tx_count"] for row in bins] == [0] * 25 + [2] + [0] * 24


def test_amount_equal_to_iqr_fence_is_not_an_outlier(frame):
    amounts = ["1.00", "1.00", "1.00", "2.00", "3.00", "3.00", "3.00", "6.00", "6.01"]
    df = frame([transaction(i, amount=amount) for i, amount in enumerate(amounts)])
    assert distributions.amount_box_stats(df).collect() == [
        ("groceries", False, 9, 1.0, 3.0, 3.0, 1.0, 6.0, 1)
    ]
    assert [
        row.transaction_id for row in distributions.find_amount_outliers(df).collect()
    ] == ["TX-00008"]
