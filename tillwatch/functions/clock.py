"""Helpers for ``timestamp_ntz`` arithmetic that are independent of the session time zone.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_timestamp`` all convert through that zone,
which shifts timestamps that fall in a daylight saving time gap. These helpers avoid the conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    to_date,
    translate,
    trunc,
    unix_micros,
)

EPOCH = date(1970, 1, 1)

# Inclusive range of hours that count as night.
NIGHT_HOURS = (1, 5)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def duration_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    seconds = (col(timestamp_col) - timestamp_ntz_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def time_bucket_index(timestamp_micros: Column, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_size`` that contains the timestamp."""
    bucket_micros = lit(duration_micros(bucket_size))
    return call_function(
        "div", timestamp_micros - pmod(timestamp_micros, bucket_micros), bucket_micros
    )


def ntz_to_utc(timestamp_col: str) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks and streaming windows require the ``timestamp`` type."""
    return F.timestamp_micros(epoch_micros(timestamp_col))


def utc_to_ntz(timestamp_col: str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC. Inverse of :func:`ntz_to_utc`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp_col), timestamp_ntz_literal(EPOCH)
    )


def week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(to_date(timestamp_col), "week")


def is_night(timestamp_col: str) -> Column:
    """Return whether the time of day is between 01:00:00 and 05:59:59, inclusive."""
    return hour(timestamp_col).between(*NIGHT_HOURS)


def format_iso_seconds(timestamp_col: str) -> Column:
    """Format a timestamp as ISO 8601 (``2025-03-03T14:05:09``), truncating fractional seconds."""
    return translate(
        substring_index(col(timestamp_col).cast("string"), ".", 1), " ", "T"
    )
