"""Point-in-time fraud features. A payment counts as known fraud from the time of its first report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide

from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import (
    BlockFunction,
    over_large_groups,
    running_max,
    running_sum,
)
from tillwatch.runtime import checkpoint

# Timeline row types. Lookup rows (_QUESTION) sort first, so their aggregates exclude events with the same timestamp.
_QUESTION, _PAYMENT, _FRAUD = 0, 1, 2


def with_known_at(
    transactions: DataFrame, reports: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the timestamp of each transaction's earliest fraud report as ``known_at``."""
    first_reports = reports.groupBy("transaction_id").agg(
        F.min("reported_at").alias("known_at")
    )
    return lookup_join(transactions, first_reports, ["transaction_id"], how)


def _running_count(kind: int) -> BlockFunction:
    return running_sum((col("kind") == kind).cast("int"))


def _aggregate_prior_events(
    lookups: DataFrame, events: DataFrame, key: str, **aggs: BlockFunction
) -> DataFrame:
    """Add ``aggs`` to each lookup row, computed over strictly earlier events with the same ``key``."""
    timeline = lookups.withColumn("kind", lit(_QUESTION)).unionByName(
        events, allowMissingColumns=True
    )
    aggregated = over_large_groups(
        timeline, [key], ["moment", "kind", "transaction_id"], **aggs
    )
    return aggregated.filter(col("kind") == _QUESTION).select(*lookups.columns, *aggs)


def reported_fraud_features(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute prior merchant payment counts and known merchant and card fraud history as of each transaction.

    A fraud counts only once it has both occurred and been reported, so later reports never change a row.
    """
    payments = transactions.select(
        "transaction_id", "card_id", "merchant", col("tx_timestamp").alias("moment")
    )
    fraud_event_cols = {"moment": greatest("moment", "known_at"), "kind": lit(_FRAUD)}
    fraud_events = checkpoint(
        with_known_at(payments, reports, "inner").withColumns(fraud_event_cols)
    )
    payment_events = payments.drop("card_id").withColumn("kind", lit(_PAYMENT))

    merchant_events = payment_events.unionByName(
        fraud_events.select(*payment_events.columns)
    )
    merchant_aggs = {
        "merchant_payments": _running_count(_PAYMENT),
        "merchant_frauds": _running_count(_FRAUD),
    }
    merchant_features = checkpoint(
        _aggregate_prior_events(payments, merchant_events, "merchant", **merchant_aggs)
    )
    card_aggs = {
        "card_frauds": _running_count(_FRAUD),
        "last_card_report": running_max(col("known_at")),
    }
    merchant_fraud_rate = try_divide("merchant_frauds", "merchant_payments").alias(
        "merchant_fraud_rate"
    )
    features = _aggregate_prior_events(
        merchant_features, fraud_events.drop("merchant"), "card_id", **card_aggs
    )
    return features.select(
        "transaction_id",
        "card_id",
        "merchant",
        *merchant_aggs,
        merchant_fraud_rate,
        *card_aggs,
    )
