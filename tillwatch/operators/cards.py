"""Per-card summaries and features that compare each payment with the card's history.

Most cards have few payments and use standard window functions with a single shuffle. A *hot* card, such as a
fleet card, may hold a third of the table; its payments are distributed across tasks, and none are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.functions.clock import (
    epoch_micros,
    interval_literal,
    duration_micros,
    time_bucket_index,
)
from tillwatch.functions.money import cents, from_cents, zero_if_null
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.marts import measure_sums, with_measures
from tillwatch.operators.ordered import (
    over_large_groups,
    over_small_groups,
    lag,
    reverse_running_max,
    running_max,
    running_sum,
)
from tillwatch.schemas import AMOUNT

HOT_CARD_THRESHOLD = 1_000
HOP_WINDOW = timedelta(minutes=60)
DOUBLE_CHARGE_WINDOW = timedelta(minutes=2)

_DAY = timedelta(hours=24)
_ROLLING_WINDOWS = {"1h": timedelta(hours=1), "24h": _DAY, "7d": timedelta(days=7)}
_CENTS_UPPER_BOUND = 10**12


def card_fraud_summary(transactions: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize spending, fraud, most frequent non-fraud country and alert count for each card in either table."""
    fraud_time = when(col("is_fraud"), col("tx_timestamp"))
    by_country = (
        with_measures(transactions)
        .groupBy("card_id", "country")
        .agg(
            *measure_sums(),
            F.min(fraud_time).alias("first_fraud"),
            F.max(fraud_time).alias("last_fraud"),
        )
    )
    non_fraud_count = col("total_transactions") - col("fraud_count")
    top_country = F.min(
        when(non_fraud_count > 0, struct((-non_fraud_count).alias("rank"), "country"))
    )
    spending = by_country.groupBy("card_id").agg(
        *measure_sums(),
        F.min("first_fraud").alias("first_fraud"),
        F.max("last_fraud").alias("last_fraud"),
        top_country["country"].alias("usual_country"),
    )
    cards = spending.join(
        alerts.groupBy("card_id").agg(count("*").alias("alert_count")),
        "card_id",
        "full",
    )
    return cards.select(
        "card_id",
        *[
            zero_if_null(name).alias(name)
            for name in (
                "total_transactions",
                "total_amount",
                "fraud_count",
                "fraud_amount",
            )
        ],
        "first_fraud",
        "last_fraud",
        "usual_country",
        zero_if_null("alert_count").alias("alert_count"),
    )


def _split_by_card_volume(
    transactions: DataFrame, busy_above: int, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split payments into those of regular cards (at most ``busy_above`` payments) and those of hot cards."""
    payments = transactions.select(
        "transaction_id",
        "card_id",
        epoch_micros("tx_timestamp").alias("at"),
        cents("amount").alias("cents"),
        *columns,
    )
    card_counts = transactions.groupBy("card_id").count()
    marked = lookup_join(
        payments, card_counts.filter(col("count") > busy_above), ["card_id"], "left"
    )
    is_hot = col("count").isNotNull()
    return marked.filter(~is_hot).drop("count"), marked.filter(is_hot).drop("count")


def _history(payments: DataFrame, over_groups: Callable[..., DataFrame]) -> DataFrame:
    order_by = ["at", "transaction_id"]
    by_card = over_groups(
        payments,
        ["card_id"],
        order_by,
        sequence_no=running_sum(lit(1)),
        spent=running_sum(col("cents")),
        before=lag(struct("at", "country")),
    )
    return over_groups(
        by_card, ["card_id", "merchant"], order_by, visit_no=running_sum(lit(1))
    )


def card_history_features(
    transactions: DataFrame, busy_above: int = HOT_CARD_THRESHOLD
) -> DataFrame:
    """Compute card history features per payment: time gap, country change, new merchant and prior mean amount."""
    regular_df, hot_df = _split_by_card_volume(
        transactions, busy_above, "country", "merchant"
    )
    history = _history(regular_df, over_small_groups).unionByName(
        _history(hot_df, over_large_groups)
    )
    prior_mean_cents = try_divide(col("spent") - col("cents"), col("sequence_no") - 1)
    return history.select(
        "transaction_id",
        "card_id",
        "sequence_no",
        time_bucket_index(col("at") - col("before.at"), timedelta(seconds=1)).alias(
            "seconds_since_previous"
        ),
        (col("country") != col("before.country")).alias("country_changed"),
        (col("visit_no") == 1).alias("new_merchant"),
        (prior_mean_cents / 100).alias("prior_mean_amount"),
        try_divide("cents", prior_mean_cents).alias("amount_ratio"),
    )


def _rolling_by_frames(payments: DataFrame) -> DataFrame:
    """Compute rolling aggregates over sliding frames. Spark recomputes the frame per row, so it must be small."""
    card_window = Window.partitionBy("card_id").orderBy("at")
    frames = {
        name: card_window.rangeBetween(-duration_micros(length), -1)
        for name, length in _ROLLING_WINDOWS.items()
    }
    return payments.select(
        "transaction_id",
        "card_id",
        *[
            count("*").over(frame).alias(f"count_{name}")
            for name, frame in frames.items()
        ],
        *[
            zero_if_null(F.sum("cents").over(frame)).alias(f"cents_{name}")
            for name, frame in frames.items()
        ],
        size(collect_set("country").over(frames["24h"]))
        .cast("long")
        .alias("countries_24h"),
        F.max("cents").over(frames["24h"]).alias("max_cents_24h"),
    )


def _country_changes(payments: DataFrame) -> DataFrame:
    """Return the times after which a country enters (+1) or leaves (-1) a card's trailing 24-hour window.

    Each date's payments in a country form an interval from the first payment until 24 hours after the last.
    If it overlaps the previous date's interval, it is trimmed to start where that one ends.
    """
    by_day = payments.groupBy(
        "card_id", "country", time_bucket_index(col("at"), _DAY).alias("day")
    )
    intervals = by_day.agg(
        F.min("at").alias("first"), (F.max("at") + duration_micros(_DAY)).alias("until")
    )
    start = greatest(
        "first",
        F.lag("until").over(Window.partitionBy("card_id", "country").orderBy("day")),
    )
    changes = array(
        struct(col("since").alias("at"), lit(1).alias("countries")),
        struct(col("until").alias("at"), lit(-1).alias("countries")),
    )
    return intervals.withColumn("since", start).select(
        "card_id", lit("country").alias("step"), inline(changes)
    )


def _rolling_by_sweep(payments: DataFrame) -> DataFrame:
    """Compute rolling aggregates with a sweep line over each card's timeline, at constant cost per payment.

    Each payment emits a *read* event that captures the running totals, an *enter* event that adds to them, and
    an expiry event per window. Reads sort first on ties, so a window includes its start but not its end. A maximum
    cannot be subtracted, so it is taken over the amounts that have entered today and those yet to expire today.
    """
    delays = {"read": 0, "enter": 0} | {
        name: duration_micros(length) for name, length in _ROLLING_WINDOWS.items()
    }
    events = [
        struct(lit(step).alias("step"), (col("at") + delay).alias("at"))
        for step, delay in delays.items()
    ]
    step = col("step")
    day = time_bucket_index(col("at"), _DAY)
    timeline = (
        payments.select("card_id", "transaction_id", "cents", inline(array(*events)))
        .unionByName(_country_changes(payments), allowMissingColumns=True)
        .fillna(0, ["cents", "countries"])
        .withColumn("is_change", step != "read")
    )

    def sign(window: str) -> Column:
        return when(step == "enter", 1).when(step == window, -1).otherwise(0)

    def encode_day_and_cents(step_name: str, day_rank: Column) -> Column:
        return when(step == step_name, day_rank * _CENTS_UPPER_BOUND + col("cents"))

    totals = {
        **{f"count_{window}": running_sum(sign(window)) for window in _ROLLING_WINDOWS},
        **{
            f"cents_{window}": running_sum(sign(window) * col("cents"))
            for window in _ROLLING_WINDOWS
        },
        "countries_24h": running_sum(col("countries")),
    }
    cumulative = over_large_groups(
        timeline,
        ["card_id"],
        ["at", "is_change", "transaction_id"],
        entered=running_max(encode_day_and_cents("enter", day)),
        leaving=reverse_running_max(encode_day_and_cents("24h", -day)),
        **totals,
    )
    # Removing the current day's offset recovers the cents for that day and is negative for any other day.
    max_cents = greatest(
        col("entered") - day * _CENTS_UPPER_BOUND,
        col("leaving") + day * _CENTS_UPPER_BOUND,
    )
    max_cents_24h = when(max_cents >= 0, max_cents).alias("max_cents_24h")
    return cumulative.filter(step == "read").select(
        "transaction_id", "card_id", *totals, max_cents_24h
    )


def card_rolling_features(
    transactions: DataFrame, busy_above: int = HOT_CARD_THRESHOLD
) -> DataFrame:
    """Compute the card's activity over the hour, day and week before each payment.

    Each window covers ``[payment time - window length, payment time)``.
    """
    regular_df, hot_df = _split_by_card_volume(transactions, busy_above, "country")
    rolling = _rolling_by_frames(regular_df).unionByName(_rolling_by_sweep(hot_df))
    return rolling.select(
        "transaction_id",
        "card_id",
        *[f"count_{window}" for window in _ROLLING_WINDOWS],
        *[
            from_cents(col(f"cents_{window}")).alias(f"amount_{window}")
            for window in _ROLLING_WINDOWS
        ],
        "countries_24h",
        from_cents(col("max_cents_24h"), AMOUNT).alias("max_amount_24h"),
    )


def _filter_within_gap(
    payments: DataFrame, keys: Sequence[str], max_gap: timedelta, *lag_columns: str
) -> DataFrame:
    """Keep payments at most ``max_gap`` after the previous one in their group, adding its values as ``previous_*``."""
    suffixes = {"transaction_id": "transaction_id", "tx_timestamp": "timestamp"} | {
        name: name for name in lag_columns
    }
    lag_struct = struct(
        *[col(column).alias(f"previous_{name}") for column, name in suffixes.items()]
    )
    with_previous = over_large_groups(
        payments, keys, ["tx_timestamp", "transaction_id"], before=lag(lag_struct)
    )
    is_within_gap = col("tx_timestamp") <= col(
        "before.previous_timestamp"
    ) + interval_literal(max_gap)
    return with_previous.filter(is_within_gap).select(*payments.columns, "before.*")


def country_hops(payments: DataFrame, max_gap: timedelta = HOP_WINDOW) -> DataFrame:
    """Find payments made at most ``max_gap`` after the card's previous payment and in a different country."""
    locations = payments.select("card_id", "tx_timestamp", "transaction_id", "country")
    with_previous = _filter_within_gap(locations, ["card_id"], max_gap, "country")
    return with_previous.filter(col("country") != col("previous_country"))


def double_charges(
    transactions: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find payments that repeat an earlier charge's card, merchant and amount at most ``max_gap`` later.

    These have distinct ids, so key checks miss them. Zero amounts are card verifications and are excluded.
    """
    keys = ["card_id", "merchant", "amount"]
    charges = transactions.filter(col("amount") > 0).select(
        "transaction_id", "tx_timestamp", *keys, "is_fraud"
    )
    # Repeated charges are rare, so prefilter on duplicate key hashes and sort only those candidates.
    hashed = charges.withColumn("charge", xxhash64(*keys))
    duplicates = (
        hashed.groupBy("charge").count().filter(col("count") > 1).select("charge")
    )
    return _filter_within_gap(
        lookup_join(hashed, duplicates, ["charge"], "left_semi").drop("charge"),
        keys,
        max_gap,
    )
