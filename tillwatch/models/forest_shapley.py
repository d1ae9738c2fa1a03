"""Exact Shapley values for random forest scores.

The players are the five raw inputs of a transaction. Features derived from the same input, such as the
amount and its logarithm, are grouped into one player. The value of a coalition is the expected score when
each split on a player outside it follows both branches, in proportion to the weighted training rows
(path-dependent TreeSHAP; Lundberg et al., 2020).

A *cell* is a group of transactions that no split in the forest distinguishes. Shapley values are additive over
trees, so Spark partitions the cells into blocks and the leaves into chunks, both of even and bounded size, evaluates
every block-chunk pair, and sums the results. Neither the table nor the forest has to fit in a single task.

A leaf matches numeric ranges and treats all but a few categories alike. A task therefore records only the range
boundaries and the category exceptions, and computes the coalition values of all cells with cumulative sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import product
from math import ceil, comb, prod
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
)

from tillwatch.models.cells import sum_over_chunks, with_cell
from tillwatch.models.features import CATEGORICAL, NUMERIC, FeatureEncoder
from tillwatch.runtime import scratch_folder, written

PLAYERS = ("country", "category", "amount", "hour", "day_of_week")

BLOCK_CELLS = 2**19
CHUNK_LEAVES = 2**17

_LEAF_BATCH_SIZE = 2**12
_GRID_CACHE_SIZE = 2**9
# Sentinel category indices: the player is absent from the coalition, or its category appears in no split.
_ABSENT, _USUAL = -2, -1

_FEATURES_BY_PLAYER = {
    "amount": ["amount", "log_amount"],
    "hour": ["hour", "is_night"],
    "day_of_week": ["day_of_week"],
}
_PLAYER_BY_FEATURE = {
    feature: player
    for player, features in _FEATURES_BY_PLAYER.items()
    for feature in features
}
_SHAP_COLUMNS = [f"shap_{player}" for player in PLAYERS]

# A leaf stores its score contribution and, per player, its cover: the fraction of training weight passing that player's
# splits. It matches the ranks in ``(above, up_to]``, and either ``only`` one category or all but the ``excluded``.
_ROOT_STATE = {
    **{f"cover_{player}": 1.0 for player in PLAYERS},
    **{
        f"{side}_{name}": bound
        for name in NUMERIC
        for side, bound in (("above", -np.inf), ("up_to", np.inf))
    },
    **{
        f"{rule}_{name}": default
        for name in CATEGORICAL
        for rule, default in (("only", -1), ("excluded", []))
    },
}
_SQL_TYPES = {float: "double", int: "int", list: "array<int>"}

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read_nodes(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Read the nodes of all trees. MLlib exposes them to Python only through a saved model."""
    model_path = scratch_folder(spark, "forest")
    model.stages[-1].write().save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    return nodes.select(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        (get("impurityStats", 0) + get("impurityStats", 1)).alias("weight"),
        get("impurityStats", 1).alias("fraud_weight"),
        col("split.featureIndex").alias("feature"),
        get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )


def _thresholds(nodes: DataFrame, encoder: FeatureEncoder) -> dict[str, list[float]]:
    """Collect the sorted split thresholds of each numeric feature. Their count is bounded by the number of bins."""
    offset = sum(map(len, encoder.vocabularies().values()))
    by_feature = dict(
        nodes.where(col("feature") >= offset)
        .groupBy("feature")
        .agg(collect_set("threshold"))
        .collect()
    )
    return {
        name: sorted(by_feature.get(feature, []))
        for feature, name in enumerate(NUMERIC, offset)
    }


def _leaves(
    nodes: DataFrame,
    encoder: FeatureEncoder,
    thresholds: dict[str, list[float]],
    trees: int,
) -> DataFrame:
    """Traverse each tree and return the leaves with a non-zero score."""
    features = [
        (name, index + 1)
        for name, values in encoder.vocabularies().items()
        for index in range(len(values))
    ]
    features += [(name, None) for name in NUMERIC]

    def extract_leaves(tree: pd.DataFrame) -> pd.DataFrame:
        by_id = {node.id: node for node in tree.itertuples()}
        leaves, stack = [], [(by_id[0], _ROOT_STATE)]
        while stack:
            node, state = stack.pop()
            if node.leftChild < 0:
                if node.fraud_weight:
                    leaves.append(
                        {"score": node.fraud_weight / node.weight / trees, **state}
                    )
                continue
            name, category = features[node.feature]
            if category is None:
                rank = float(thresholds[name].index(node.threshold))
                constraints = {f"up_to_{name}": rank}, {f"above_{name}": rank}
            else:
                constraints = {
                    f"excluded_{name}": [*state[f"excluded_{name}"], category]
                }, {f"only_{name}": category}
            children = (by_id[node.leftChild], by_id[node.rightChild])
            cover_key = f"cover_{_PLAYER_BY_FEATURE.get(name, name)}"
            for child, constraint in zip(children, constraints):
                fraction = child.weight / (children[0].weight + children[1].weight)
                stack.append(
                    (
                        child,
                        {**state, **constraint, cover_key: state[cover_key] * fraction},
                    )
                )
        return pd.DataFrame(leaves)

    schema = ", ".join(
        [
            "score double",
            *(
                f"{name} {_SQL_TYPES[type(value)]}"
                for name, value in _ROOT_STATE.items()
            ),
        ]
    )
    leaves = nodes.groupBy("treeID").applyInPandas(extract_leaves, schema)
    return written(leaves.withColumn("leaf_no", monotonically_increasing_id()))


class _Axis(NamedTuple):
    """The grid axis of a numeric player. Position 0 means the player is absent; the others index its values.

    Leaf weights are delta-encoded: they change by ``steps`` at the positions ``at``, with one column per leaf.
    """

    size: int
    of_cell: np.ndarray
    at: np.ndarray
    steps: np.ndarray


def _build_axis(leaves: pd.DataFrame, player: str, cells: pd.DataFrame) -> _Axis:
    by_value = cells.groupby(_FEATURES_BY_PLAYER[player])
    values = by_value.size().index.to_frame()
    in_range = np.ones((len(leaves), len(values)), bool)
    for name, value in zip(_FEATURES_BY_PLAYER[player], values.to_numpy().T):
        in_range &= (leaves[[f"above_{name}"]].to_numpy() < value) & (
            value <= leaves[[f"up_to_{name}"]].to_numpy()
        )
    leaf, position = np.nonzero(np.diff(in_range, prepend=False))
    step_no = np.arange(len(leaf)) - np.searchsorted(leaf, leaf) + 1
    step_positions, steps = (
        np.zeros((step_no.max(initial=0) + 1, len(leaves)), dtype)
        for dtype in (int, float)
    )
    step_positions[step_no, leaf], steps[step_no, leaf] = position + 1, np.where(
        in_range[leaf, position], 1, -1
    )
    steps[0] = leaves[f"cover_{player}"]
    return _Axis(
        len(values) + 1, by_value.ngroup().to_numpy() + 1, step_positions, steps
    )


def _categorical_leaf_weights(leaves: pd.DataFrame, name: str) -> dict[int, pd.Series]:
    """Return a categorical player's leaf weights. Those of a specific category are deltas from ``_USUAL``."""
    only = leaves[f"only_{name}"]
    excluded = leaves[f"excluded_{name}"]
    exclusions = excluded[only < 0].explode().dropna().astype(int)
    deltas = pd.concat(
        [
            only[only >= 0].to_frame("place").assign(by=1.0),
            exclusions.to_frame("place").assign(by=-1.0),
        ]
    )
    by_category = {
        category: group["by"].sort_index()
        for category, group in deltas.groupby("place")
    }
    return {
        _ABSENT: leaves[f"cover_{name}"],
        _USUAL: pd.Series(1.0, leaves.index[only < 0]),
        **by_category,
    }


def _build_grid(
    axes: Sequence[_Axis], leaf_indices: np.ndarray, leaf_scores: np.ndarray
) -> np.ndarray:
    """Sum the weighted ``leaf_scores`` of the given leaves at each combination of positions on the ``axes``."""
    shape = [axis.size for axis in axes]
    grid = np.zeros(shape)
    for offset in range(0, len(leaf_scores), _LEAF_BATCH_SIZE):
        batch, steps = (
            values[offset : offset + _LEAF_BATCH_SIZE]
            for values in (leaf_indices, leaf_scores)
        )
        flat_indices = np.zeros(len(batch), int)
        for axis in axes:
            flat_indices = flat_indices[..., None, :] * axis.size + axis.at.take(
                batch, 1
            )
            steps = steps[..., None, :] * axis.steps.take(batch, 1)
        grid += np.bincount(flat_indices.ravel(), steps.ravel(), prod(shape)).reshape(
            shape
        )
    for axis_index in range(len(axes)):
        present = np.moveaxis(grid, axis_index, 0)[1:]
        present[:] = present.cumsum(0)
    return grid


def _compute_coalition_values(
    cells: pd.DataFrame, leaves: pd.DataFrame
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pair of categories, yield the indices of its cells and every coalition's value in each cell."""
    axes = [_build_axis(leaves, player, cells) for player in _FEATURES_BY_PLAYER]
    scores = leaves["score"].to_numpy()
    leaf_weights = [_categorical_leaf_weights(leaves, name) for name in CATEGORICAL]

    @lru_cache(_GRID_CACHE_SIZE)
    def get_grid(*categories: int) -> np.ndarray | float:
        if any(
            category not in weights
            for category, weights in zip(categories, leaf_weights)
        ):
            return 0.0
        first, second = leaf_weights[0][categories[0]].align(
            leaf_weights[1][categories[1]], "inner"
        )
        leaf_indices = first.index.to_numpy()
        return _build_grid(
            axes,
            leaf_indices,
            scores[leaf_indices] * first.to_numpy() * second.to_numpy(),
        )

    for categories, rows in cells.groupby(list(CATEGORICAL)).indices.items():
        positions, coalition_values = [
            (np.zeros_like(rows), axis.of_cell[rows]) for axis in axes
        ], []
        for terms in product(
            *[([_ABSENT], [_USUAL, category]) for category in categories]
        ):
            total = sum(get_grid(*pair) for pair in product(*terms))
            coalition_values += [total[position] for position in product(*positions)]
        yield rows, np.array(coalition_values)


def _contributions(cells: pd.DataFrame, leaves: pd.DataFrame) -> pd.DataFrame:
    """Compute each player's partial Shapley value for one block of cells and one chunk of leaves."""
    n_players = len(PLAYERS)
    shapley_weights = [
        [
            (1 if is_present else -1)
            / (n_players * comb(n_players - 1, sum(mask) - is_present))
            for is_present in mask
        ]
        for mask in product((0, 1), repeat=n_players)
    ]
    shap_values = np.zeros((len(cells), n_players))
    for rows, coalition_values in (
        _compute_coalition_values(cells, leaves) if len(cells) and len(leaves) else ()
    ):
        shap_values[rows] = coalition_values.T @ shapley_weights
    return cells[["row_no"]].assign(**dict(zip(_SHAP_COLUMNS, shap_values.T)))


def explain_forest(
    model: PipelineModel,
    rows: DataFrame,
    block_cells: int = BLOCK_CELLS,
    chunk_leaves: int = CHUNK_LEAVES,
) -> DataFrame:
    """Decompose each row's ``score`` into a ``base_value`` and one ``shap_<player>`` per player.

    All values are on the probability scale. The base value is the mean score of the class-weighted training rows.
    """
    encoder, forest = model.stages
    nodes = _read_nodes(rows.sparkSession, model)
    thresholds = _thresholds(nodes, encoder)
    leaves = _leaves(nodes, encoder, thresholds, forest.getNumTrees)
    weighted_score = expr(
        " * ".join(["score", *(f"cover_{player}" for player in PLAYERS)])
    )
    leaf_count, base_value = leaves.agg(
        count("*"), coalesce(F.sum(weighted_score), lit(0.0))
    ).first()

    n_chunks = max(ceil(leaf_count / chunk_leaves), 1)
    chunked_leaves = leaves.withColumn("chunk", pmod(F.hash("leaf_no"), lit(n_chunks)))
    binned_rows = with_cell(rows, encoder, thresholds)
    explained = sum_over_chunks(
        binned_rows,
        chunked_leaves,
        n_chunks,
        _contributions,
        _SHAP_COLUMNS,
        block_cells,
    )

    score = least(
        greatest(sum(map(col, _SHAP_COLUMNS), base_value), lit(0.0)), lit(1.0)
    )
    return explained.select(
        "transaction_id",
        score.alias("score"),
        lit(base_value).alias("base_value"),
        *_SHAP_COLUMNS,
    )
