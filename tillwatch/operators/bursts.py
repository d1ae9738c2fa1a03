"""Sessionize card activity into bursts: sequences of rows in which no gap exceeds a given duration.

Rows in the same time slot of that duration always belong to the same burst. They are pre-aggregated into
one *span*, so the number of rows in the window that merges spans is bounded by the time range,
regardless of the card's volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tillwatch.functions.clock import epoch_micros, interval_literal, time_bucket_index


def aggregate_spans_by_slot(
    df: DataFrame,
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Group by card, ``extra_keys`` and time slot, returning ``span_start``, ``span_end`` and the aggregates."""
    grouped = df.groupBy(
        "card_id",
        *extra_keys,
        time_bucket_index(epoch_micros(time_col), gap).alias("slot"),
    )
    return grouped.agg(
        F.min(time_col).alias("span_start"),
        F.max(time_col).alias("span_end"),
        *aggregates,
    ).drop("slot")


def assign_burst_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``burst_no``, starting at 1 per card. Spans that overlap or are at most ``gap`` apart share a number."""
    card_window = Window.partitionBy("card_id").orderBy("span_start", "span_end")
    prior_end = F.max("span_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opens",
        coalesce(col("span_start") > prior_end + interval_literal(gap), lit(True)),
    )
    return marked.withColumn("burst_no", count_if("opens").over(card_window)).drop(
        "opens"
    )
