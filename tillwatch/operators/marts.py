"""Fraud counts, amounts and rates by category, country, hour and merchant.

Every metric is a sum or a ratio of two sums, so it can be partially aggregated before the shuffle and
rolled up from a finer grain to a coarser one. The input need not be validated: null keys form their own
group, a null label counts as non-fraud, and sums and means ignore null amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, hour, lit, when

from tillwatch.functions.money import rounded_percentage, rounded_ratio
from tillwatch.operators.ordered import top_rows
from tillwatch.runtime import checkpoint
from tillwatch.schemas import AMOUNT, AMOUNT_SUM

TOP_MERCHANTS = 20

# The additive measures and their SQL types.
MEASURES = {
    "total_transactions": "bigint",
    "fraud_count": "bigint",
    "total_amount": AMOUNT_SUM,
    "fraud_amount": AMOUNT_SUM,
}


def with_measures(transactions: DataFrame) -> DataFrame:
    """Add a column with each transaction's contribution to each of the :data:`MEASURES`."""
    is_fraud = col("is_fraud")
    return transactions.withColumns(
        {
            "total_transactions": lit(1),
            "fraud_count": when(is_fraud, 1).otherwise(0),
            "total_amount": col("amount"),
            "fraud_amount": when(is_fraud, col("amount")).otherwise(0),
        }
    )


def measure_sums() -> list[Column]:
    """Return a sum expression for each of the :data:`MEASURES`, aliased to the measure name."""
    return [
        F.sum(name).cast(sql_type).alias(name) for name, sql_type in MEASURES.items()
    ]


def fraud_rate() -> Column:
    """Return the rounded fraud percentage, computed from aggregated measures."""
    return rounded_percentage("fraud_count", "total_transactions").alias(
        "fraud_rate_pct"
    )


def _facts(transactions: DataFrame) -> DataFrame:
    return with_measures(transactions).withColumns(
        {
            "hour_of_day": hour("tx_timestamp"),
            "amount_count": col("amount").isNotNull().cast("int"),
        }
    )


def _roll_up(facts: DataFrame, *dimensions: Column | str) -> DataFrame:
    return facts.groupBy(*dimensions).agg(
        *measure_sums(), F.sum("amount_count").alias("amount_count")
    )


def _mean_amount() -> Column:
    return rounded_ratio(col("total_amount"), col("amount_count"), AMOUNT)


def _aggregate_by_category(facts: DataFrame) -> DataFrame:
    totals = _roll_up(facts, "category")
    return totals.select(
        "category", *MEASURES, _mean_amount().alias("avg_amount"), fraud_rate()
    )


def _aggregate_by_country(facts: DataFrame) -> DataFrame:
    totals = _roll_up(facts, "country")
    return totals.select(
        "country", "total_transactions", "fraud_count", "total_amount", fraud_rate()
    )


def _aggregate_by_hour(facts: DataFrame) -> DataFrame:
    return _roll_up(facts, "hour_of_day").select(
        "hour_of_day", "total_transactions", "fraud_count", fraud_rate()
    )


def _top_merchants(facts: DataFrame, n: int) -> DataFrame:
    totals = _roll_up(facts.filter("is_fraud"), "merchant", "category").select(
        "merchant",
        "category",
        "fraud_count",
        "fraud_amount",
        _mean_amount().alias("avg_fraud_amount"),
    )
    return sort_for_report("top_fraud_merchants", totals).limit(n)


def sort_for_report(name: str, aggregate: DataFrame) -> DataFrame:
    """Sort the named aggregate by descending fraud rate or count, or by hour. Ties are broken by the grouping key."""
    sort_orders = {
        "fraud_by_category": [desc("fraud_rate_pct"), "category"],
        "fraud_by_country": [desc("fraud_rate_pct"), "country"],
        "fraud_by_hour": ["hour_of_day"],
        "top_fraud_merchants": [desc("fraud_count"), "merchant", "category"],
    }
    return aggregate.orderBy(*sort_orders[name])


def fraud_by_category(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, amounts, mean amount and fraud rate by merchant category."""
    return _aggregate_by_category(_facts(transactions))


def fraud_by_country(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, amount and fraud rate by country."""
    return _aggregate_by_country(_facts(transactions))


def fraud_by_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate volume and fraud rate by hour of day. Hours without transactions are omitted."""
    return _aggregate_by_hour(_facts(transactions))


def top_fraud_merchants(transactions: DataFrame, n: int = TOP_MERCHANTS) -> DataFrame:
    """Return the top ``n`` (merchant, category) pairs by fraud count, with their total and mean fraud amount."""
    return _top_merchants(_facts(transactions), n)


def fraud_aggregates(transactions: DataFrame) -> dict[str, DataFrame]:
    """Compute all four aggregates, keyed by name, in a single scan of ``transactions``."""
    fraud_merchant = when(col("is_fraud"), col("merchant")).alias("merchant")
    pre_aggregated = checkpoint(
        _roll_up(
            _facts(transactions),
            "category",
            "country",
            "hour_of_day",
            "is_fraud",
            fraud_merchant,
        )
    )
    return {
        "fraud_by_category": _aggregate_by_category(pre_aggregated),
        "fraud_by_country": _aggregate_by_country(pre_aggregated),
        "fraud_by_hour": _aggregate_by_hour(pre_aggregated),
        "top_fraud_merchants": _top_merchants(pre_aggregated, TOP_MERCHANTS),
    }


def top_risk_countries(by_country: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` countries in the country mart by rounded fraud rate, then by descending total amount."""
    order = [desc("fraud_rate_pct"), desc("total_amount"), "country"]
    ranked = top_rows(by_country, order, n, "risk_rank")
    return ranked.select(
        "risk_rank", "country", "fraud_count", "total_transactions", "fraud_rate_pct"
    )


def fraud_cube(transactions: DataFrame) -> DataFrame:
    """Compute the measures and the distinct count of defrauded cards over a cube of category, country and hour.

    The cube expands its input eightfold, so it runs on pre-aggregated totals instead of raw transactions.
    """
    dimensions = ["category", "country", "hour_of_day"]
    fraud_card = when(col("is_fraud"), col("card_id")).alias("card_id")
    pre_aggregated = _roll_up(_facts(transactions), *dimensions, fraud_card)
    totals = pre_aggregated.cube(*dimensions).agg(
        *measure_sums(), count_distinct("card_id").alias("fraud_cards")
    )
    return totals.select("*", fraud_rate())
