"""Synthetic labelled transactions at any scale, for demos and load tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    date_sub,
    format_string,
    get,
    lit,
    pmod,
    timestamp_add,
    when,
    xxhash64,
)

from tillwatch.functions.clock import NIGHT_HOURS
from tillwatch.functions.money import from_cents
from tillwatch.schemas import AMOUNT, TRANSACTIONS

# Minimum and maximum amount of a normal transaction in each category.
NORMAL_AMOUNT_RANGES = {
    "groceries": (10, 200),
    "transport": (5, 80),
    "entertainment": (5, 60),
    "shopping": (15, 800),
    "restaurant": (8, 120),
    "tech": (20, 2500),
}
# Sampling weights for normal transactions, by country and by hour (0-23).
NORMAL_COUNTRY_WEIGHTS = {"FR": 5, "BE": 1, "ES": 1, "DE": 1, "IT": 1}
NORMAL_HOUR_WEIGHTS = (
    1,
    1,
    1,
    1,
    1,
    2,
    4,
    6,
    8,
    8,
    8,
    9,
    10,
    9,
    8,
    8,
    9,
    10,
    9,
    8,
    6,
    4,
    3,
    2,
)
# Fraud occurs at night in these countries, with amounts between these multiples of the category's normal maximum.
FRAUD_COUNTRIES = ("RU", "NG", "CN", "BR", "RO")
FRAUD_AMOUNT_FACTORS = (3, 10)

MERCHANTS_PER_CATEGORY = 5
NUM_CITIES = 200
LOOKBACK_DAYS = 30


def generate_transactions(
    spark: SparkSession,
    end_date: date,
    n: int = 10_000,
    cards: int = 500,
    fraud_rate: float = 0.015,
    seed: int = 42,
) -> DataFrame:
    """Generate ``n`` transactions over the 31 days ending on ``end_date``.

    Random values are derived from a hash of the row ID, so the output is independent of partitioning and task retries.
    """

    def random_int(salt: str, low: Column | int, high: Column | int) -> Column:
        return low + pmod(xxhash64(lit(seed), lit(salt), "id"), lit(high - low + 1))

    def random_choice(salt: str, options: Sequence) -> Column:
        return get(
            lit(list(options)), random_int(salt, 0, len(options) - 1).cast("int")
        )

    def weighted_choice(salt: str, weights: Mapping) -> Column:
        return random_choice(
            salt, [option for option, weight in weights.items() for _ in range(weight)]
        )

    is_fraud = col("is_fraud")
    amount_ranges = create_map(
        *[
            lit(item)
            for category, bounds in NORMAL_AMOUNT_RANGES.items()
            for item in (category, list(bounds))
        ]
    )
    min_cents, max_cents = (amount_ranges[col("category")][i] * 100 for i in (0, 1))
    fraud_cents = random_int(
        "amount", *[max_cents * factor for factor in FRAUD_AMOUNT_FACTORS]
    )
    normal_hour = weighted_choice("hour", dict(enumerate(NORMAL_HOUR_WEIGHTS)))
    hour = when(is_fraud, random_int("hour", *NIGHT_HOURS)).otherwise(normal_hour)
    midnight = date_sub(
        lit(end_date), random_int("day", 0, LOOKBACK_DAYS).cast("int")
    ).cast("timestamp_ntz")
    normal_country = weighted_choice("country", NORMAL_COUNTRY_WEIGHTS)
    return (
        spark.range(1, n + 1)
        .withColumn("is_fraud", random_int("label", 1, 10**9) <= fraud_rate * 10**9)
        .withColumn("category", random_choice("category", list(NORMAL_AMOUNT_RANGES)))
        .withColumns(
            {
                "transaction_id": format_string("TXN-%08d", "id"),
                "tx_timestamp": timestamp_add(
                    "SECOND", hour * 3600 + random_int("second", 0, 3599), midnight
                ),
                "card_id": format_string("CARD-%06d", random_int("card", 1, cards)),
                "amount": from_cents(
                    when(is_fraud, fraud_cents).otherwise(
                        random_int("amount", min_cents, max_cents)
                    ),
                    AMOUNT,
                ),
                "currency": lit("EUR"),
                "merchant": format_string(
                    "%s-%d",
                    "category",
                    random_int("merchant", 1, MERCHANTS_PER_CATEGORY),
                ),
                "country": when(
                    is_fraud, random_choice("country", FRAUD_COUNTRIES)
                ).otherwise(normal_country),
                "city": format_string("city-%d", random_int("city", 1, NUM_CITIES)),
            }
        )
        .select(*TRANSACTIONS.columns)
    )
