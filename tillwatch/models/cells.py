"""Feature binning for random forest training and scoring.

Trees split on category values and numeric thresholds. Payments with the same categories and numeric bins follow
the same path through every tree and form one *cell*, so the forest is evaluated once per cell instead of per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, floor, lit, sequence

from tillwatch.models.features import INPUTS, NUMERIC, FeatureEncoder, required
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ordered import (
    following,
    group_sum,
    number_rows,
    over_large_groups,
    running_sum,
)
from tillwatch.runtime import written

# Sorted candidate split thresholds for each numeric input, as z-scores.
Thresholds = Mapping[str, Sequence[float]]


def fit_bin_thresholds(
    train: DataFrame, encoder: FeatureEncoder, bins: int
) -> Thresholds:
    """Compute thresholds that divide each numeric input into ``bins`` class-weighted quantile bins.

    Thresholds are midpoints between adjacent values. An input with at most ``bins`` distinct values gets one bin
    per value.
    """
    classes = ("others", "frauds")
    by_value = (
        train.unpivot("label", list(NUMERIC), "name", "value")
        .dropna()
        .groupBy("name", "value")
    )
    counts_df = by_value.agg(
        *[
            count_if(col("label") == label).alias(name)
            for label, name in enumerate(classes)
        ]
    )
    window_funcs = {"so_far": running_sum, "next": following, "all": group_sum}
    cumulative_df = over_large_groups(
        counts_df,
        ["name"],
        ["value"],
        value_count=group_sum(lit(1)),
        next_value=following(col("value")),
        **{
            f"{prefix}_{name}": func(col(name))
            for prefix, func in window_funcs.items()
            for name in classes
        },
    )

    def get_bin_index(row_offset: Callable[[str], Column]) -> Column:
        fractions = [
            (col(f"so_far_{name}") + row_offset(name)) / col(f"all_{name}")
            for name in classes
        ]
        return floor(sum(fractions) * bins / 2)

    is_bin_boundary = get_bin_index(lambda name: -col(name) / 2) < get_bin_index(
        lambda name: col(f"next_{name}") / 2
    )
    boundaries_df = cumulative_df.where(
        col("next_value").isNotNull() & (is_bin_boundary | (col("value_count") <= bins))
    )
    midpoints = boundaries_df.select(
        "name", (col("value") + col("next_value")) / 2
    ).collect()
    return {
        name: sorted(
            {
                (midpoint - stats.mean) / stats.scale
                for column, midpoint in midpoints
                if column == name
            }
        )
        for name, stats in encoder.scaling().items()
    }


def with_cell(
    df: DataFrame, encoder: FeatureEncoder, thresholds: Thresholds
) -> DataFrame:
    """Add ``_cell``: category indexes, then numeric bin indexes (the number of thresholds below each value)."""
    binned_df = df
    for name, value in encoder.z_scores().items():
        # Bucketizer includes the lower bound, but these bins exclude it. It needs a bound even with no thresholds.
        bounds = [
            math.nextafter(threshold, math.inf) for threshold in thresholds[name]
        ] or [math.nextafter(math.inf, 0)]
        bucketizer = Bucketizer(
            splits=[-math.inf, *bounds, math.inf],
            inputCol=f"_{name}_z",
            outputCol=f"_{name}_rank",
        )
        binned_df = bucketizer.transform(
            binned_df.withColumn(f"_{name}_z", required(value, name))
        )
    bin_indexes = [col(f"_{name}_rank").cast("int") for name in NUMERIC]
    return binned_df.select(
        *df.columns, array(*encoder.places().values(), *bin_indexes).alias("_cell")
    )


def assign_blocks(cells_df: DataFrame, cells_per_block: int) -> DataFrame:
    """Materialize distinct ``_cell`` rows in sorted order, adding ``row_no``, ``block`` and one column per input."""
    numbered_df = written(number_rows(cells_df, cells_df.columns))
    input_cols = {name: col("_cell")[index] for index, name in enumerate(INPUTS)}
    return numbered_df.withColumns(
        {**input_cols, "block": ((col("row_no") - 1) / cells_per_block).cast("int")}
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def sum_over_chunks(
    binned_df: DataFrame,
    forest_df: DataFrame,
    num_chunks: int,
    score_chunk: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    output_cols: Sequence[str],
    cells_per_block: int,
) -> DataFrame:
    """Sum ``output_cols`` across the chunks of a forest and join the totals to rows from :func:`with_cell`.

    Each row of ``forest_df`` has a ``chunk`` index below ``num_chunks``. ``score_chunk`` is called for every
    (cell block, chunk) pair and returns each cell's ``row_no`` and partial outputs. Neither the table nor the
    forest has to fit in a single task.
    """
    cells_df = assign_blocks(binned_df.select("_cell").distinct(), cells_per_block)
    num_blocks = max(math.ceil(cells_df.count() / cells_per_block), 1)
    replicated_dfs = cells_df.drop("_cell").withColumn(
        "chunk", _explode_range(num_chunks)
    ), forest_df.withColumn("block", _explode_range(num_blocks))
    cell_groups, forest_groups = (
        df.repartition(num_blocks * num_chunks, "block", "chunk").groupBy(
            "block", "chunk"
        )
        for df in replicated_dfs
    )
    schema = ", ".join(["row_no bigint", *(f"{name} double" for name in output_cols)])
    partials_df = cell_groups.cogroup(forest_groups).applyInPandas(score_chunk, schema)
    totals_df = partials_df.groupBy("row_no").agg(
        *[F.sum(name).alias(name) for name in output_cols]
    )
    return lookup_join(
        binned_df,
        cells_df.join(totals_df.hint("merge"), "row_no").select("_cell", *output_cols),
        ["_cell"],
    )
