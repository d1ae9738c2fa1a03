"""Tests for column expressions: decimal arithmetic, wall-clock timestamps and CSV parsing."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform

from tillwatch.functions import clock, csv_dialect, money
from tillwatch.runtime import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x`` for each input value."""

    def evaluate_expression(expression, sql_type, inputs):
        df = create_small_dataframe(
            spark, [(value,) for value in inputs], f"x {sql_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_ratio_is_rounded_half_up_without_double_rounding(spark):
    totals = [
        "0.00",
        "2.01",
        "-2.01",
        "100.00",
        "0.01",
        "-0.01",
        "1.00",
        "9999999999999999.99",
    ]
    pairs = [
        (Decimal(total), count)
        for total in totals
        for count in (1, 2, 3, 200, 20001, 10**13)
    ]
    df = create_small_dataframe(spark, pairs, "total decimal(22,2), n bigint")
    actual = df.select(money.rounded_ratio(df.total, df.n, "decimal(22,2)")).collect()
    assert [row[0] for row in actual] == [
        (total / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for total, n in pairs
    ]


def test_percentage_is_null_for_zero_denominator(evaluate):
    assert evaluate(money.rounded_percentage("x", "x"), "bigint", [0, 7]) == [
        None,
        Decimal("100.00"),
    ]


def test_amount_bands_have_exact_log2_boundaries(evaluate):
    bands = {
        "0.00": 0,
        "0.99": 0,
        "1.00": 1,
        "2.99": 1,
        "3.00": 2,
        "536870910.99": 28,
        "536870911.00": 29,
    }
    assert evaluate(
        money.amount_band("x"), "decimal(12,2)", map(Decimal, bands)
    ) == list(bands.values())


# In the test session's time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2025, 3, 30, 2, 30, 0, 999999),
    datetime(2025, 10, 26, 2, 30),
    datetime(1969, 12, 31, 23, 59),
]


def test_timestamp_functions_preserve_wall_clock_time(evaluate):
    def evaluate_edge_cases(expression):
        return evaluate(expression, "timestamp_ntz", EDGE_CASE_TIMESTAMPS)

    since_epoch = [ts - datetime(1970, 1, 1) for ts in EDGE_CASE_TIMESTAMPS]
    hour = timedelta(hours=1)
    assert evaluate_edge_cases(clock.epoch_micros("x")) == [
        clock.duration_micros(delta) for delta in since_epoch
    ]
    assert evaluate_edge_cases(
        clock.time_bucket_index(clock.epoch_micros("x"), hour)
    ) == [delta // hour for delta in since_epoch]
    assert evaluate_edge_cases(clock.format_iso_seconds("x")) == [
        ts.isoformat(timespec="seconds") for ts in EDGE_CASE_TIMESTAMPS
    ]
    assert evaluate_edge_cases(clock.week_start("x")) == [
        date(2025, 3, 24),
        date(2025, 10, 20),
        date(1969, 12, 29),
    ]


def test_ntz_to_utc_round_trip_preserves_timestamps(spark):
    df = create_small_dataframe(
        spark, [(ts,) for ts in EDGE_CASE_TIMESTAMPS], "x timestamp_ntz"
    )
    round_trip_df = df.select(clock.ntz_to_utc("x").alias("x")).select(
        clock.utc_to_ntz("x")
    )
    assert [row[0] for row in round_trip_df.collect()] == EDGE_CASE_TIMESTAMPS


def test_split_fields_requires_valid_quoting(evaluate):
    # Synthetic test data; some lines are intentionally malformed.
    expected_by_line = {
        "a,,b": ["a", None, "b"],
        '"a,b","","c""d"': ["a,b", None, 'c"d'],
        " a ,b\\,": [" a ", "b\\", None],
        '""""': ['"'],
        '"open,b': None,
        'a"b,c': None,
        '"a"b,c': None,
        ' "a",c': None,
    }
    fields = transform(csv_dialect.split_fields(col("x")), csv_dialect.unquote)
    assert evaluate(fields, "string", expected_by_line) == list(
        expected_by_line.values()
    )


@pytest.mark.parametrize(
    "sql_type, readable, unreadable",
    [
        (
            "boolean",
            {"T": True, "yes": True, "0": False, "False": False},
            ["on", " true", "true\n", "2"],
        ),
        (
            "decimal(12,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "007": Decimal(7),
                "0.004" + "9" * 50: Decimal(0),
            },
            ["1e3", "+1", ".5", "1.", "9999999999.995", "1" * 50],
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2025-03-30 02:00:00": datetime(2025, 3, 30, 2),
            },
            [
                "2025-02-29T00:00:00",
                "2025-03-03",
                "2025-03-03T24:00:00",
                "2025-03-03T10:00:00Z",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_parse_value_accepts_only_valid_values(
    evaluate, sql_type, readable, unreadable
):
    parsed = evaluate(
        csv_dialect.parse_value(col("x"), sql_type), "string", [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]
