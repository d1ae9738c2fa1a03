"""Queries over the card-merchant network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import networks
from tillwatch.sources.inputs import card_transactions


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards linked by fraud at the same merchant on the same day."""
    return networks.find_fraud_rings(card_transactions(spark, data_dir))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how overrepresented each merchant is in the week before a card's first fraud."""
    return networks.common_points_of_purchase(card_transactions(spark, data_dir))


def card_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from defrauded cards to other cards through shared merchants."""
    return networks.propagate_risk(card_transactions(spark, data_dir))
