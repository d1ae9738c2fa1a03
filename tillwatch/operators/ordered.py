"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in a single task, which fails when one card or one scorer accounts for a
third of the rows. :func:`over_large_groups` instead range-partitions the rows into equal-sized sorted
blocks, evaluates the window within each block, and adjusts the result with a carry from the group's other
blocks. Only groups that span a block boundary need a carry, so there are at most two carries per block,
regardless of the number of rows or groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillwatch.functions.money import zero_if_null
from tillwatch.runtime import checkpoint

_BLOCK = "_block"
_POSITION = "_position"


class BlockFunction(NamedTuple):
    """A window function split into three phases for block-wise evaluation.

    ``summary`` aggregates a group's rows within one block. ``carry`` merges the summaries across the
    group's blocks. ``finish`` combines that carry, which may be null, with the rows of the block.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]
    backwards: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> BlockFunction:
    """Compute the cumulative sum of a non-null ``value``, including the current row."""
    return BlockFunction(
        F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_preceding_frame(blocks)),
        lambda carry, rows: zero_if_null(carry)
        + F.sum(value).over(_cumulative_frame(rows)),
    )


def group_sum(value: Column) -> BlockFunction:
    """Compute the sum of ``value`` over the whole group."""
    return BlockFunction(
        F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_unbounded_frame(blocks)),
        lambda carry, rows: coalesce(carry, F.sum(value).over(_unbounded_frame(rows))),
    )


def running_max(value: Column) -> BlockFunction:
    """Compute the maximum non-null ``value`` up to and including the current row."""
    return BlockFunction(
        F.max(value),
        lambda summary, blocks: F.max(summary).over(_preceding_frame(blocks)),
        lambda carry, rows: greatest(carry, F.max(value).over(_cumulative_frame(rows))),
    )


def reverse_running_max(value: Column) -> BlockFunction:
    """Compute the maximum non-null ``value`` from the current row to the end of the group."""
    return running_max(value)._replace(backwards=True)


def lag(value: Column) -> BlockFunction:
    """Get the previous row's ``value``, or null in a group's first row. ``value`` must be non-null, e.g. a struct."""
    return BlockFunction(
        max_by(value, _POSITION),
        lambda summary, blocks: F.lag(summary).over(blocks),
        lambda carry, rows: coalesce(F.lag(value).over(rows), carry),
    )


def following(value: Column) -> BlockFunction:
    """Get the next row's ``value``, or null in a group's last row. ``value`` must be non-null, e.g. a struct."""
    return BlockFunction(
        min_by(value, _POSITION),
        lambda summary, blocks: lead(summary).over(blocks),
        lambda carry, rows: coalesce(lead(value).over(rows), carry),
    )


def _window(
    keys: Sequence[str], order: Sequence[str], function: BlockFunction
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(desc if function.backwards else asc, order)
    )


def _sort_into_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    # Range boundaries come from a random sample, so checkpoint to give every consumer the same blocks.
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpoint(
        blocks.withColumns(
            {_BLOCK: spark_partition_id(), _POSITION: monotonically_increasing_id()}
        )
    )


def _groups_at_boundaries(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter to groups that contain the first row of a block. Only these can span multiple blocks."""
    if not keys:
        return blocks
    # A position stores the partition ID in its upper bits and the row index within the partition in the lower 33.
    first_rows = blocks.filter(col(_POSITION) % 2**33 == 0).select(
        xxhash64(*keys).alias("_opening_group")
    )
    return blocks.join(
        broadcast(first_rows), xxhash64(*keys) == col("_opening_group"), "left_semi"
    )


def over_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: BlockFunction,
) -> DataFrame:
    """Evaluate ``functions`` like :func:`over_large_groups`, but in a single shuffle, for groups known to be small."""
    return rows.withColumns(
        {
            name: function.finish(lit(None), _window(keys, order, function))
            for name, function in functions.items()
        }
    )


def over_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **functions: BlockFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` and ordered by ``order``."""
    blocks = _sort_into_blocks(rows, [*keys, *order])
    block_keys = [_BLOCK, *keys]
    boundary_groups = _groups_at_boundaries(blocks, keys).groupBy(*block_keys)
    summaries = boundary_groups.agg(
        *[function.summary.alias(name) for name, function in functions.items()]
    )
    carries = (
        summaries.select(
            *[col(name).alias(f"_carry_{name}") for name in block_keys],
            *[
                function.carry(col(name), _window(keys, [_BLOCK], function)).alias(
                    f"_carry_{name}"
                )
                for name, function in functions.items()
            ],
            count("*").over(Window.partitionBy(*keys)).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
        .drop("_pieces")
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_carry_{name}")) for name in block_keys
    ]
    output_cols = {
        name: function.finish(
            col(f"_carry_{name}"), _window(block_keys, [_POSITION], function)
        )
        for name, function in functions.items()
    }
    # Partition by block ID: the window's hash partitioning would put several blocks in one task and leave others idle.
    return (
        blocks.repartitionById(blocks.rdd.getNumPartitions() or 1, _BLOCK)
        .join(broadcast(carries), join_conditions, "left")
        .withColumns(output_cols)
        .drop(_BLOCK, _POSITION, *carries.columns)
    )


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort all rows and prepend a 1-based row number column. One offset per block is broadcast."""
    blocks = _sort_into_blocks(rows, order)
    block_sizes = blocks.groupBy(_BLOCK).agg(
        count("*").alias("size"), F.min(_POSITION).alias("first")
    )
    preceding_count = zero_if_null(
        F.sum("size").over(_preceding_frame(Window.orderBy(_BLOCK)))
    )
    offsets = block_sizes.select(
        _BLOCK, (preceding_count - col("first") + 1).alias("_offset")
    )
    row_number = col(_POSITION) + col("_offset")
    return blocks.join(broadcast(offsets), _BLOCK).select(
        row_number.alias(output_col), *rows.columns
    )


def top_rows(
    rows: DataFrame, order: Sequence[Column | str], n: int, output_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank as the first column. Each task emits only its local top ``n``."""
    top_n = rows.orderBy(*order).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias(output_col), "*"
    )


def top_rows_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank.

    Spark applies the limit in each task before the shuffle, so a skewed group is reduced on the map side.
    """
    ranked = rows.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(output_col) <= n)
