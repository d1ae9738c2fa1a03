"""Exact arithmetic on amounts and rates. The results do not depend on ``spark.sql.ansi.enabled``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    length,
    lit,
    nullif,
    try_divide,
    when,
)

from tillwatch.schemas import AMOUNT_SUM, PERCENTAGE


def cents(amount_col: str) -> Column:
    """Convert an amount to integer cents."""
    return (col(amount_col) * 100).cast("long")


def from_cents(hundredths: Column, sql_type: str = AMOUNT_SUM) -> Column:
    """Convert an integer number of hundredths, such as cents, to a decimal."""
    return (hundredths.cast("decimal(22,0)") * lit(Decimal("0.01"))).cast(sql_type)


def rounded_ratio(numerator: Column, denominator: Column, sql_type: str) -> Column:
    """Return ``numerator / denominator`` rounded half away from zero to two decimals, or null on division by zero.

    Uses integer division because rounding a decimal quotient would cause double rounding.
    """
    scaled = numerator.cast("decimal(28,2)") * 200
    rounding_offset = when(scaled < 0, -denominator).otherwise(denominator)
    hundredths = call_function(
        "div", scaled + rounding_offset, nullif(denominator, lit(0)) * 2
    )
    return from_cents(hundredths, sql_type)


def rounded_percentage(count_col: str, total_col: str) -> Column:
    """Return ``100 * count_col / total_col`` rounded once to two decimals, or null if the total is 0."""
    return rounded_ratio(col(count_col) * 100, col(total_col), PERCENTAGE)


def percentage(count_col: str, total_col: str) -> Column:
    """Return ``100 * count_col / total_col`` without rounding, or null if the total is 0."""
    return try_divide(col(count_col) * 100, col(total_col))


def amount_band(amount_col: str) -> Column:
    """Return ``floor(log2(1 + amount))``, computed from the bit length to avoid floating-point error."""
    return length(F.bin(floor(amount_col).cast("long") + 1)) - 1


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or sum with 0, preserving its data type."""
    return coalesce(value, lit(0))
