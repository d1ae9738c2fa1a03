"""Helpers for logging small result tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tillwatch")


def format_table(df: DataFrame, max_rows: int = 50) -> str:
    """Format up to ``max_rows`` rows of ``df`` as aligned text, ending with an ellipsis if truncated."""
    rows = df.take(max_rows + 1)
    cells = [df.columns] + [
        ["" if value is None else str(value) for value in row]
        for row in rows[:max_rows]
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = [
        "  ".join(cell.ljust(width) for cell, width in zip(line, widths)).rstrip()
        for line in cells
    ]
    return "\n".join(lines + ["..."] * (len(rows) > max_rows))


def report(title: str, df: DataFrame, max_rows: int = 50) -> None:
    """Log up to ``max_rows`` rows of ``df`` under a title."""
    log.info("%s\n%s", title, format_table(df, max_rows))
