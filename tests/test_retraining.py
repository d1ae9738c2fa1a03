"""Tests that feature drift triggers retraining and that only a better challenger replaces the champion."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from tests.building import make_feed_message, transaction
from tests.comparing import values
from tillwatch.jobs.retraining import (
    RetrainingPolicy,
    get_champion_path,
    retrain_on_drift,
)


def _make_daily_payments(day, countries, fraud_country):
    """Generate one day of synthetic payments, labelling only those from ``fraud_country`` as fraud."""
    return [
        transaction(
            day * 1000 + n,
            f"2025-04-{day:02d} {n % 23:02d}:00",
            country=code,
            is_fraud=code == fraud_country,
        )
        for n, code in enumerate(countries * 46)
    ]


@pytest.mark.parametrize(
    "trial_fraud_country, verdict, champion",
    [("XZ", "promote", 2), ("XA", "reject", 1)],
)
def test_challenger_is_promoted_only_if_it_beats_champion_on_holdout_day(
    spark, frame, tmp_path, trial_fraud_country, verdict, champion
):
    baseline = ["QM", "QN", "XA"]
    drifted = ["QM", "XA", "XZ"]
    day_specs = [
        (2, baseline, "XA"),
        (3, drifted, "XZ"),
        (4, drifted, None),
        (5, drifted, trial_fraud_country),
    ]
    payments = [
        payment
        for spec in [*day_specs, (6, drifted, "XZ")]
        for payment in _make_daily_payments(*spec)
    ]
    feed_df = frame(
        [make_feed_message(number, payment) for number, payment in enumerate(payments)],
        "transaction_feed",
    )
    policy = RetrainingPolicy(training_window=timedelta(days=1))

    decisions_df = retrain_on_drift(
        frame(_make_daily_payments(1, baseline, "XA")), feed_df, str(tmp_path), policy
    )

    assert values(decisions_df, "action") == [
        "keep",
        "retrain",
        "wait",
        verdict,
        "keep",
    ]
    assert values(decisions_df, "champion_version") == [1, 1, 1, 1, champion]
    assert values(decisions_df, "most_drifted_feature")[1] == "country"
    assert [Path(get_champion_path(spark, str(tmp_path)))] == list(
        tmp_path.glob(f"models/v{champion}-*")
    )


def test_late_payments_and_corrections_are_monitored_by_received_date(frame, tmp_path):
    before_midnight = transaction(1, "2025-04-02 23:59")
    noon = transaction(2, "2025-04-02 12:00")
    messages = [
        make_feed_message(1, noon),
        make_feed_message(2, before_midnight, timedelta(minutes=2)),
    ]
    messages.append(make_feed_message(3, noon, timedelta(days=3), is_fraud=True))
    history_df = frame(_make_daily_payments(1, ["QM", "XA"], "XA"))
    decisions_df = retrain_on_drift(
        history_df, frame(messages, "transaction_feed"), str(tmp_path)
    )
    assert [day.day for day in values(decisions_df, "day")] == [2, 3, 5]
    assert (values(decisions_df, "tx_count"), values(decisions_df, "fraud_count")) == (
        [1, 1, 1],
        [0, 0, 1],
    )
