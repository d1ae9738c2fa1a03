"""Check query boundary conditions on small inputs against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from math import log

import pytest

from tests.building import alert, make_feed_message, transaction, write_tables
from tests.comparing import assert_same_rows
from tillwatch.plans.catalog import discover_queries


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a named query on the given tables and collects selected columns, with decimals as strings."""

    def run_query(name, columns, **tables):
        result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        string_casts = {
            column: result_df[column].cast("string")
            for column, dtype in result_df.dtypes
            if "decimal" in dtype
        }
        return result_df.withColumns(string_casts).select(*columns.split()).collect()

    return run_query


def _make_score(tx_number, day, score):
    return {
        "transaction_id": f"TX-{tx_number:05d}",
        "scorer": "s",
        "scored_at": datetime(2025, 3, day),
        "score": score,
    }


def _make_report(tx_number, reported_at):
    return {
        "report_id": hash(reported_at),
        "reported_at": datetime.fromisoformat(reported_at),
        "transaction_id": f"TX-{tx_number:05d}",
    }


def test_double_charge_requires_same_nonzero_amount_within_two_minutes(answer):
    times = ["12:00:00", "12:02:00", "12:04:01"]
    payments = [transaction(n, f"2025-03-03 {time}") for n, time in enumerate(times)]
    payments += [
        transaction(3, amount="10.01"),
        transaction(4, amount="0"),
        transaction(5, amount="0"),
    ]
    assert_same_rows(
        answer("double_charges", "transaction_id", card_transactions=payments),
        [("TX-00001",)],
    )


def test_score_of_one_falls_in_last_calibration_band(answer):
    payments = [transaction(n, is_fraud=n == 0) for n in range(4)]
    scores = [_make_score(n, 3, score) for n, score in enumerate([1.0, 0.9, 0.1, -1.0])]
    columns = "band_no scored_count mean_score fraud_share brier_score"
    actual = answer(
        "score_calibration", columns, card_transactions=payments, risk_scores=scores * 2
    )
    assert_same_rows(actual, [(2, 1, 0.1, 0.0, 0.01), (10, 2, 0.95, 0.5, 0.405)])


def test_unseen_country_contributes_to_feature_drift(answer):
    payments = [
        transaction(1, "2025-03-24 12:00", "7.00"),
        transaction(2, "2025-03-31 12:00", "14.99", country="XZ"),
    ]
    actual = answer(
        "feature_drift", "feature bin_count psi", card_transactions=payments
    )
    # The bin proportions shift from (3/4, 1/4) to (1/4, 3/4).
    stable_features = [
        (name, 1, 0.0) for name in ("category", "hour", "day_of_week", "amount")
    ]
    assert_same_rows(actual, [("country", 2, log(3)), *stable_features])


def test_score_drift_compares_only_with_previous_calendar_week(answer):
    day_score_pairs = [
        (9, 0.2),
        (9, 0.5),
        (10, 0.5),
        (10, 0.5),
        (16, 0.5),
        (16, 0.9),
        (24, 0.1),
    ]
    scores = [
        _make_score(n, day, score) for n, (day, score) in enumerate(day_score_pairs)
    ]
    actual = answer(
        "score_drift",
        "week_start score_count previous_mean ks_distance",
        risk_scores=scores,
    )
    assert_same_rows(actual, [(date(2025, 3, 10), 4, 0.35, 0.5)])


def test_single_nonconforming_value_changes_inferred_type(answer):
    raw_lines = [
        "header",
        "1,2025-03-03T10:00:00,1,1,1,,a,TRUE,2025-03-03 10:00:00,true",
    ]
    raw_lines += [
        '-2,2025-03-03 10:00:00, 1,1.5,"7","",b,false,2025-02-30 10:00:00,t',
        "too,few",
    ]
    lines = [
        {
            "line_id": n,
            "delivered_on": date(2025, 3, 3),
            "file_name": "a",
            "line_no": n,
            "line_text": text,
        }
        for n, text in enumerate(raw_lines, 1)
    ]
    expected_types = "integer timestamp string number integer string string boolean string string".split()
    assert_same_rows(
        answer("infer_csv_schema", "field_no inferred_type", csv_lines=lines),
        enumerate(expected_types, 1),
    )


def test_table_profile_counts_empty_strings_but_not_nulls(answer):
    feed = [
        make_feed_message(n // 2, transaction(1, city=city))
        for n, city in enumerate([None, None, "", "", "a", "a "])
    ]
    actual = answer(
        "table_profile",
        "column_name row_count non_null_count distinct_count",
        transaction_feed=feed,
    )
    assert {("city", 6, 4, 3), ("message_id", 6, 6, 3), ("amount", 6, 6, 1)} < set(
        actual
    ) and len(actual) == 12


def test_high_amount_excludes_exactly_three_times_mean(answer):
    payments = [
        transaction(1),
        transaction(2, amount="900", is_fraud=True),
        transaction(3, "2025-04-07 00:59", "30"),
    ]
    payments += [transaction(4, "2025-04-07 05:59", "30.01", is_fraud=True)]
    payments += [
        transaction(
            5, "2025-04-07 06:00", "99", country="XZ", category="new", is_fraud=True
        )
    ]
    columns = "is_night risky_country high_amount tx_count share_of_frauds"
    actual = answer("fraud_pattern_backtest", columns, card_transactions=payments)
    assert_same_rows(
        actual,
        [
            (False, True, False, 1, 0.0),
            (True, True, True, 1, 0.5),
            (False, False, False, 1, 0.5),
        ],
    )


def test_perfect_predictor_has_maximum_mutual_information(answer):
    payments = [
        transaction(n, country=f"X{n % 2}", merchant=str(n), is_fraud=n % 2 == 1)
        for n in range(4)
    ]
    actual = answer(
        "feature_signal_ranking",
        "feature mutual_information gain_ratio",
        card_transactions=payments,
    )
    constant_features = [(name, 0.0, None) for name in ("category", "hour", "amount")]
    assert_same_rows(
        actual,
        [("country", log(2), 1.0), ("merchant", log(2), 0.5), *constant_features],
    )


def test_fraud_cube_totals_count_distinct_cards_across_countries(answer):
    payments = [
        transaction(1, is_fraud=True),
        transaction(2, country="XA", is_fraud=True),
        transaction(3),
    ]
    columns = (
        "category hour_of_day country total_transactions fraud_cards fraud_rate_pct"
    )
    by_country = [("QM", 2, 1, "50.00"), ("XA", 1, 1, "100.00"), (None, 3, 1, "66.67")]
    expected = [
        (category, hour, *row)
        for category in ("groceries", None)
        for hour in (12, None)
        for row in by_country
    ]
    assert_same_rows(
        answer("fraud_cube", columns, card_transactions=payments), expected
    )


def test_daily_trend_fills_missing_dates_and_uses_seven_day_lookback(answer):
    payments = [
        transaction(1, "2025-03-01 23:59", is_fraud=True),
        transaction(2, "2025-03-09"),
    ]
    columns = "tx_date rate_pct prior_transactions prior_rate_pct"
    actual = answer("daily_fraud_trend", columns, card_transactions=payments)
    gap_rows = [(date(2025, 3, day), None, 1, 100.0) for day in range(2, 9)]
    assert_same_rows(
        actual,
        [
            (date(2025, 3, 1), 100.0, 0, None),
            *gap_rows,
            (date(2025, 3, 9), 0.0, 0, None),
        ],
    )


def test_merchant_previous_fraud_count_uses_previous_calendar_week(answer):
    frauds = [
        ("09 23:59", "b"),
        ("10 00:00", "b"),
        ("10 00:00", "B"),
        ("24 00:00", "b"),
    ]
    payments = [
        transaction(n, f"2025-03-{time}", merchant=name, is_fraud=True)
        for n, (time, name) in enumerate(frauds)
    ]
    columns = "week_start merchant rank_no previous_fraud_count"
    expected = [(3, "b", 1, 0), (10, "B", 1, 0), (10, "b", 2, 1), (24, "b", 1, 0)]
    actual = answer("weekly_top_fraud_merchants", columns, card_transactions=payments)
    assert_same_rows(actual, [(date(2025, 3, day), *rest) for day, *rest in expected])


def test_card_summary_excludes_fraud_from_usual_country_and_keeps_alert_only_cards(
    answer,
):
    payments = [
        transaction(n, country=code, is_fraud=code == "AA")
        for n, code in enumerate(["QN", "QM", "AA", "AA"])
    ]
    alerts = [alert(transaction(9, card_id="OLD"))]
    columns = "card_id total_amount fraud_count usual_country alert_count"
    actual = answer(
        "card_fraud_summary", columns, card_transactions=payments, stored_alerts=alerts
    )
    assert_same_rows(
        actual, [("CARD-1", "40.00", 2, "QM", 0), ("OLD", "0.00", 0, None, 1)]
    )


def test_rolling_window_includes_24h_boundary_and_excludes_current_timestamp(answer):
    times = ["03 12:00", "04 12:00", "04 12:00", "04 12:00:00.000001"]
    payments = [
        transaction(n, f"2025-03-{time}", str(2**n)) for n, time in enumerate(times)
    ]
    actual = answer(
        "card_rolling_features",
        "count_1h amount_24h max_amount_24h count_7d",
        card_transactions=payments,
    )
    assert_same_rows(
        actual,
        [(0, "0.00", None, 0), *[(0, "1.00", "1.00", 1)] * 2, (2, "6.00", "4.00", 3)],
    )


def test_card_history_breaks_ties_by_id_and_rounds_gaps_down(answer):
    payments = [
        transaction(1, amount="0"),
        transaction(2, amount="8", country="XA", merchant="new"),
    ]
    payments.append(transaction(3, "2025-03-03 12:00:01.999999", "6", country="XA"))
    columns = "sequence_no seconds_since_previous country_changed new_merchant prior_mean_amount amount_ratio"
    expected = [
        (1, None, None, True, None, None),
        (2, 0, True, True, 0.0, None),
        (3, 1, False, False, 4.0, 1.5),
    ]
    assert_same_rows(
        answer("card_history_features", columns, card_transactions=payments), expected
    )


def test_fraud_counts_only_after_both_transaction_and_report_time(answer):
    payments = [transaction(n, f"2025-03-03 1{n}:00") for n in range(5)]
    reports = [
        _make_report(0, "2025-03-03 11:00"),
        _make_report(0, "2025-03-03 12:30"),
        _make_report(3, "2025-03-03 09:00"),
    ]
    columns = "merchant_payments merchant_frauds merchant_fraud_rate last_card_report"
    actual = answer(
        "reported_fraud_features",
        columns,
        card_transactions=payments,
        fraud_reports=reports,
    )
    first_reported_at = datetime(2025, 3, 3, 11)
    rows_after_report = [
        (2, 1, 0.5, first_reported_at),
        (3, 1, 1 / 3, first_reported_at),
        (4, 2, 0.5, first_reported_at),
    ]
    assert_same_rows(
        actual, [(0, 0, None, None), (1, 0, 0.0, None), *rows_after_report]
    )


def test_report_at_cutoff_is_visible_only_to_next_model(answer):
    payments = [
        transaction(n, f"2025-03-{day}", is_fraud=n == 1)
        for n, day in enumerate(["10", "10", "17", "24"])
    ]
    columns = "cutoff_date training_rows known_frauds score"
    reports = [_make_report(0, "2025-03-17")]
    actual = answer(
        "walk_forward_backtest",
        columns,
        card_transactions=payments,
        fraud_reports=reports,
    )
    assert_same_rows(
        actual, [(date(2025, 3, 17), 2, 0, None), (date(2025, 3, 24), 3, 1, 0.5)]
    )
