"""NumPy routines for growing and traversing decision trees on the cells within a single task.

``cells`` is an array with one column per cell: the code of each input, followed by the label if known. The root of a
tree is node 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from tillwatch.models.features import CATEGORICAL

LEAF = -1

# The nodes of a level are evaluated in batches of up to this many candidate splits.
_SPLIT_BATCH_SIZE = 2**19

_Nodes = dict[str, np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Splitter:
    """Splits nodes by weighted Gini impurity, considering a random subset of sqrt(n) of the n features per node.

    ``sizes`` is the number of codes of each input. Each code has one candidate split, indexed in that order. A
    categorical split sends its category to the right; a numeric split sends its rank and all higher ones.
    """

    def __init__(
        self,
        sizes: Sequence[int],
        class_weights: Sequence[float],
        depth: int,
        seed: int,
    ):
        self.sizes = sizes
        self.class_weights = class_weights
        self.depth = depth
        self.seed = seed % 2**64
        self.input = np.repeat(np.arange(len(sizes)), sizes)
        self.lowest = np.concatenate([np.arange(size) for size in sizes])
        is_categorical = self.input < len(CATEGORICAL)
        self.highest = np.where(is_categorical, self.lowest, max(sizes))
        self.feature = (
            np.cumsum(np.where(is_categorical, self.lowest > 0, self.lowest == 0)) - 1
        )
        self.feature_count = int(self.feature[-1]) + 1

    def bootstrap(self, tree: int, block: int, row_counts: np.ndarray) -> np.ndarray:
        """Sample a tree's bootstrap count per cell. Each row is Poisson(1), so a cell of n rows is Poisson(n)."""
        return np.random.default_rng([tree, block, self.seed]).poisson(row_counts)

    def right_sums(
        self,
        cells: np.ndarray,
        counts: np.ndarray | None,
        node_idx: np.ndarray,
        n_nodes: int,
    ) -> np.ndarray:
        """Sum the right child's ``counts`` by node, label and split. ``node_idx`` maps each cell to its node."""
        group_idx = node_idx * 2 + cells[-1]
        histograms = []
        for input_idx, size in enumerate(self.sizes):
            sums = np.bincount(
                group_idx * size + cells[input_idx], counts, n_nodes * 2 * size
            ).reshape(n_nodes, 2, size)
            histograms.append(
                sums
                if input_idx < len(CATEGORICAL)
                else sums[..., ::-1].cumsum(-1)[..., ::-1]
            )
        return np.concatenate(histograms, -1, dtype=float)

    def examine(self, tree: int, nodes: np.ndarray, right: np.ndarray) -> _Nodes:
        """Find each node's best split from its :meth:`right_sums`, or ``LEAF`` if no split reduces the impurity."""
        total, (other_weight, fraud_weight) = (
            right[..., -self.sizes[-1]],
            self.class_weights,
        )
        left = total[..., None] - right
        left_weight, right_weight = (
            side[:, 0] * other_weight + side[:, 1] * fraud_weight
            for side in (left, right)
        )
        cross_diff = (left[:, 1] * right[:, 0] - left[:, 0] * right[:, 1]) * (
            other_weight * fraud_weight
        )
        denominator = left_weight * right_weight * (left_weight + right_weight) ** 2
        gains = np.divide(
            2 * cross_diff**2,
            denominator,
            out=np.zeros_like(denominator),
            where=cross_diff != 0,
        )
        masked_gains = gains * self._offers(tree, nodes)
        node_idx = np.arange(len(nodes))
        best_split = masked_gains.argmax(1)
        should_split = (masked_gains[node_idx, best_split] > 0) & (
            nodes < 2**self.depth
        )
        return {
            "tree": np.full(len(nodes), tree),
            "node": nodes,
            "split": np.where(should_split, best_split, LEAF),
            "gain": gains[node_idx, best_split],
            **dict(zip(("others", "frauds"), total.T.astype(int))),
            **dict(
                zip(
                    ("right_others", "right_frauds"),
                    right[node_idx, :, best_split].T.astype(int),
                )
            ),
        }

    def grow(
        self, tree: int, root: int, cells: np.ndarray, counts: np.ndarray
    ) -> pd.DataFrame:
        """Grow the subtree at ``root`` from its ``cells``, evaluating the impure descendants level by level."""
        levels = []
        stack = [
            (np.array([root]), np.zeros(len(counts), int), cells, counts.astype(float))
        ]
        batch_size = max(_SPLIT_BATCH_SIZE // len(self.input), 1)
        while stack:
            nodes, node_idx, cells, counts = stack.pop()
            levels.append(
                level := self.examine(
                    tree, nodes, self.right_sums(cells, counts, node_idx, len(nodes))
                )
            )
            children = get_child_nodes(level)
            is_impure = (
                np.repeat(level["split"] != LEAF, 2)
                & (children["others"] > 0)
                & (children["frauds"] > 0)
            )
            child_idx = 2 * node_idx + self._goes_right(
                level["split"], node_idx, cells, np.arange(len(node_idx))
            )
            nodes = children["node"][is_impure]
            node_idx = np.where(is_impure, is_impure.cumsum() - 1, -1)[child_idx]
            for offset in range(0, len(nodes), batch_size):
                cell_idx = np.flatnonzero(
                    (node_idx >= offset) & (node_idx < offset + batch_size)
                )
                stack.append(
                    (
                        nodes[offset : offset + batch_size],
                        node_idx[cell_idx] - offset,
                        cells.take(cell_idx, 1),
                        counts[cell_idx],
                    )
                )
        return pd.DataFrame(
            {
                name: np.concatenate([level[name] for level in levels])
                for name in levels[0]
            }
        )

    def finish(self, node_stats: pd.DataFrame) -> pd.DataFrame:
        """Return one tree's nodes with a level-order ``id``, pruning subtrees that predict a single class to leaves."""
        node_stats = node_stats.sort_values("node")
        root = node_stats[:1]
        internal = node_stats[node_stats["split"] != LEAF]
        children, (other_weight, fraud_weight) = (
            pd.DataFrame(get_child_nodes(internal)),
            self.class_weights,
        )
        predicts_fraud = (
            children["frauds"] * fraud_weight > children["others"] * other_weight
        ).to_numpy()
        keep_split = predicts_fraud[::2] != predicts_fraud[1::2]
        parent = internal["node"].searchsorted(internal["node"] // 2)
        for _ in range(self.depth):
            keep_split[parent[keep_split]] = True
        nodes = pd.concat([root[children.columns], children[np.repeat(keep_split, 2)]])
        nodes = nodes.merge(
            internal.loc[keep_split, ["node", "split", "gain"]], "left", "node"
        ).drop(columns="node")
        is_internal = nodes["split"].notna()
        left = np.where(is_internal, 2 * is_internal.cumsum() - 1, LEAF)
        return (
            nodes.fillna(LEAF)
            .astype({"split": int})
            .assign(tree=root["tree"].item(), id=nodes.index, left=left)
        )

    def descend(self, splits: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each cell's terminal node index. ``splits`` is the tree in level order, negative at terminal nodes."""
        left = 2 * np.cumsum(splits >= 0) - 1
        node_idx = np.zeros(cells.shape[1], int)
        active = np.flatnonzero(splits[node_idx] >= 0)
        cells = np.ascontiguousarray(cells)
        while len(active):
            current = node_idx[active]
            node_idx[active] = current = left[current] + self._goes_right(
                splits, current, cells, active
            )
            active = active[splits[current] >= 0]
        return node_idx

    def _goes_right(
        self,
        splits: np.ndarray,
        node_idx: np.ndarray,
        cells: np.ndarray,
        cell_idx: np.ndarray,
    ) -> np.ndarray:
        code = cells.take((self.input[splits] * cells.shape[1])[node_idx] + cell_idx)
        return (self.lowest[splits][node_idx] <= code) & (
            code <= self.highest[splits][node_idx]
        )

    def _offers(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of about 1 for each node's eligible splits, else 0. Ties go to the feature sampled first.

        Feature sampling depends only on the seed, tree and node, not on which task evaluates the node.
        """
        salt = np.random.SeedSequence([self.seed, tree]).generate_state(1, np.uint64)
        keys = (
            nodes[:, None] * self.feature_count + np.arange(self.feature_count)
        ).astype(np.uint64) + salt
        ranks = pd.util.hash_array(keys.ravel()).reshape(keys.shape).argsort(1)
        feature_mask = np.where(
            ranks < math.ceil(math.sqrt(self.feature_count)), 1 - 1e-12 * ranks, 0
        )
        return feature_mask[:, self.feature] * (self.lowest > 0)


def get_child_nodes(node_stats: _Nodes | pd.DataFrame) -> _Nodes:
    """Return the node number and class counts of each node's children, left then right."""
    children = {"node": (2 * node_stats["node"], 2 * node_stats["node"] + 1)}
    for name in ("others", "frauds"):
        children[name] = (
            node_stats[name] - node_stats[f"right_{name}"],
            node_stats[f"right_{name}"],
        )
    return {name: np.column_stack(pair).ravel() for name, pair in children.items()}
