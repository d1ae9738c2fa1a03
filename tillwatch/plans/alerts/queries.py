"""Queries that generate, store, look up and review alerts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tillwatch.operators.versions import get_valid_messages
from tillwatch.plans.staging import create_empty_warehouse, create_warehouse_with_alerts
from tillwatch.sources.inputs import (
    alert_requests,
    card_transactions,
    risk_scores,
    stored_alerts,
    transaction_feed,
)
