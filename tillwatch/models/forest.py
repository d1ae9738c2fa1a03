"""A random forest trained on per-cell row counts and stored as a table of nodes.

It follows MLlib's splitting rules, but MLlib stores a bootstrap count and a node ID per row and tree, and holds
the whole forest in one process. Here Spark counts the rows in each cell, and each tree draws its bootstrap sample
from those counts. Nodes with many cells are split using sums aggregated over all cell blocks. The cells of every
other node are shuffled to a single task, which grows its subtree. This needs one copy of the cells per tree, so
trees are grown in batches of a few tasks per core, with only one batch's copies on disk at a time.
"""

from __future__ import annotations

import io
import json
import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector, Vectors
from pyspark.ml.util import MLWritable, MLWriter
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    rint,
    try_divide,
)

from tillwatch.models.cells import (
    Thresholds,
    fit_bin_thresholds,
    assign_blocks,
    sum_over_chunks,
    with_cell,
)
from tillwatch.models.features import INPUTS, NUMERIC, FeatureEncoder
from tillwatch.models.splitting import LEAF, Splitter
from tillwatch.runtime import (
    scratch_folder,
    eager_shuffle_cleanup,
    create_small_dataframe,
    written,
)

# Maximum number of cells a task processes at a time when growing a subtree or scoring.
TASK_CELLS = 2**19
# Maximum tree depth supported by MLlib's format.
MAX_DEPTH = 30

_BLOCK_CELLS = 2**15
_CHUNK_NODES = 2**20
_BRANCHES_PER_TASK = 4
_BATCH_TASKS_PER_CORE = 2
# Votes are rounded to multiples of this, so their sum is exact in any order and tied scores stay tied.
_VOTE_STEP = 2.0**-44

# Maps a tree's upper nodes to their splits. Frontier nodes are leaves or pending evaluation (_LARGE or _SMALL).
_UpperTree = dict[int, int]
_LARGE, _SMALL = -2, -3

_EVALUATED_NODES_SCHEMA = (
    "tree int, node bigint, split int, gain double, others bigint, frauds bigint, "
    "right_others bigint, right_frauds bigint"
)
_NODES_SCHEMA = (
    "tree int, id int, left int, split int, gain double, others bigint, frauds bigint"
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _serialize_array(numbers: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(
        buffer,
        numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))), order="C"),
    )
    return buffer.getvalue()


def _deserialize_array(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def _serialize_block(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("row_no")
    arrays = cells[[*INPUTS, "label"]].to_numpy().T, cells["count"].to_numpy()
    return pd.DataFrame([(cells["block"].iloc[0], *map(_serialize_array, arrays))])


def _replicate_per_tree_group(
    blocks_df: DataFrame, cell_count: int, trees: range, trees_per_group: int
) -> DataFrame:
    """Replicate each block per tree group (the ``grove`` column), with at least one partition per core."""
    tree_groups = [
        list(trees[start : start + trees_per_group])
        for start in range(0, len(trees), trees_per_group)
    ]
    num_partitions = max(
        blocks_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(len(tree_groups) * cell_count / TASK_CELLS),
    )
    return blocks_df.withColumn("grove", explode(lit(tree_groups))).repartition(
        num_partitions
    )


def _summarize_node_cells(
    blocks_df: DataFrame,
    splitter: Splitter,
    upper_trees: Sequence[_UpperTree],
    node_kind: int,
    summarize: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``summarize`` per block to the sampled cells and bootstrap counts at each node of ``node_kind``."""

    def route_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in batch.to_pandas().itertuples()
        ):
            cells = _deserialize_array(block.cells)
            row_counts = _deserialize_array(block.counts)
            for tree in (
                tree for tree in block.grove if node_kind in upper_trees[tree].values()
            ):
                nodes, splits = np.array(sorted(upper_trees[tree].items())).T
                counts = splitter.bootstrap(tree, block.block, row_counts)
                cell_node_idx = splitter.descend(splits, cells)
                for node_idx in np.flatnonzero(
                    (splits == node_kind)
                    & (np.bincount(cell_node_idx, minlength=len(nodes)) > 0)
                ):
                    sampled_idx = np.flatnonzero(
                        (cell_node_idx == node_idx) & (counts > 0)
                    )
                    values = (
                        np.int32(tree),
                        nodes[node_idx],
                        *map(
                            _serialize_array,
                            summarize(cells.take(sampled_idx, 1), counts[sampled_idx]),
                        ),
                    )
                    yield pa.record_batch(
                        [[value] for value in values],
                        ["tree", "node", "cells", "counts"],
                    )

    return blocks_df.mapInArrow(
        route_cells, "tree int, node bigint, cells binary, counts binary"
    )


def _split_large_nodes(
    blocks_df: DataFrame,
    splitter: Splitter,
    upper_trees: Sequence[_UpperTree],
    task_cells: int,
) -> DataFrame:
    """Extend ``upper_trees`` one level per pass until each pending node fits in a task; return the evaluated nodes."""

    def compute_split_sums(cells: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return [
            splitter.right_sums(cells, weights, np.zeros(len(counts), int), 1)
            for weights in (None, counts)
        ]

    def evaluate_node(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        cell_sums, row_sums = (
            sum(_deserialize_array(data).astype(float) for data in pdf[name])
            for name in ("cells", "counts")
        )
        node = splitter.examine(key[0], np.array([key[1]]), row_sums)
        cell_counts = cell_sums.sum((0, 1)).astype(int)
        right_cells = cell_counts[node["split"]]
        return pd.DataFrame(node).assign(
            left_cells=cell_counts.max() - right_cells, right_cells=right_cells
        )

    evaluated_nodes = []
    schema = f"{_EVALUATED_NODES_SCHEMA}, left_cells bigint, right_cells bigint"
    while any(_LARGE in upper_tree.values() for upper_tree in upper_trees):
        by_node = _summarize_node_cells(
            blocks_df, splitter, upper_trees, _LARGE, compute_split_sums
        ).groupBy("tree", "node")
        for row in by_node.applyInPandas(evaluate_node, schema).collect():
            evaluated_nodes.append(row[:-2])
            upper_trees[row.tree][row.node] = row.split
            if row.split != LEAF:
                for child, size in enumerate(
                    (row.left_cells, row.right_cells), 2 * row.node
                ):
                    upper_trees[row.tree][child] = (
                        _LARGE if size > task_cells else _SMALL
                    )
    return create_small_dataframe(
        blocks_df.sparkSession, evaluated_nodes, _EVALUATED_NODES_SCHEMA
    )


def _grow_in_batches(
    blocks_df: DataFrame,
    cell_count: int,
    splitter: Splitter,
    trees: range,
    trees_per_group: int,
    task_cells: int,
) -> DataFrame:
    """Grow the upper levels of all ``trees`` together, then their subtrees in batches; return the stored nodes."""
    spark = blocks_df.sparkSession
    upper_trees = [{1: _LARGE if cell_count > task_cells else _SMALL} for _ in trees]
    upper_nodes_df = _split_large_nodes(
        _replicate_per_tree_group(blocks_df, cell_count, trees, trees_per_group),
        splitter,
        upper_trees,
        task_cells,
    )

    def grow_subtree(key: tuple[int, int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        arrays = (
            np.concatenate([_deserialize_array(data) for data in pdf[name]], -1)
            for name in ("cells", "counts")
        )
        return splitter.grow(*key[1:], *arrays)

    load_per_tree = cell_count / (task_cells * _BRANCHES_PER_TASK)
    trees_per_task = max(math.floor(1 / load_per_tree), 1)
    tasks_per_tree = math.ceil(load_per_tree)
    tasks_per_batch = _BATCH_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    trees_per_batch = math.ceil(tasks_per_batch * trees_per_task / tasks_per_tree)
    # Assign partitions explicitly: hash partitioning by tree would be skewed, and a batch waits for its slowest task.
    task_id = col("tree") * tasks_per_tree + pmod(F.hash("node"), lit(tasks_per_tree))
    nodes_path = scratch_folder(spark, "nodes")
    for start in range(0, len(trees), trees_per_batch):
        tree_batch = trees[start : start + trees_per_batch]
        replicated_df = _replicate_per_tree_group(
            blocks_df, cell_count, tree_batch, trees_per_group
        )
        num_partitions = min(len(tree_batch), tasks_per_batch) * tasks_per_tree
        subtree_cells_df = _summarize_node_cells(
            replicated_df, splitter, upper_trees, _SMALL, lambda *arrays: arrays
        ).withColumn("task", task_id)
        lower_nodes_df = (
            subtree_cells_df.repartitionById(num_partitions, "task")
            .groupBy("task", "tree", "node")
            .applyInPandas(grow_subtree, _EVALUATED_NODES_SCHEMA)
        )
        by_tree = lower_nodes_df.union(
            upper_nodes_df.where(col("tree").between(tree_batch[0], tree_batch[-1]))
        ).groupBy("tree")
        by_tree.applyInPandas(
            lambda tree: splitter.finish(tree), _NODES_SCHEMA
        ).write.parquet(nodes_path, "append")
    return spark.read.schema(_NODES_SCHEMA).parquet(nodes_path)


def fit_forest(
    train: DataFrame,
    encoder: FeatureEncoder,
    trees: int,
    depth: int,
    bins: int,
    seed: int,
    trees_per_group: int,
    task_cells: int,
) -> Forest:
    """Fit a forest with balanced class weights. ``train`` must be materialized and contain both classes."""
    if not 0 <= depth <= MAX_DEPTH or bins < 2:
        raise ValueError(
            f"a tree needs a depth from 0 to {MAX_DEPTH}, and at least two bins"
        )
    with eager_shuffle_cleanup(train.sparkSession):
        thresholds = fit_bin_thresholds(train, encoder, bins)
        cells_df = assign_blocks(
            with_cell(train, encoder, thresholds).groupBy("_cell", "label").count(),
            _BLOCK_CELLS,
        )
        totals_df = cells_df.agg(
            count("*"), F.sum("count"), F.sum(col("count") * col("label"))
        )
        cell_count, row_count, fraud_count = totals_df.first()
        by_block = cells_df.drop("_cell").groupBy("block")
        blocks_df = written(
            by_block.applyInPandas(
                _serialize_block, "block int, cells binary, counts binary"
            )
        )

        cardinalities = [
            len(values) + 1
            for values in (
                *encoder.vocabularies().values(),
                *map(thresholds.get, NUMERIC),
            )
        ]
        splitter = Splitter(
            cardinalities,
            [row_count / 2 / (row_count - fraud_count), row_count / 2 / fraud_count],
            depth,
            seed,
        )
        nodes_df = _grow_in_batches(
            blocks_df, cell_count, splitter, range(trees), trees_per_group, task_cells
        )
    return Forest(nodes_df, trees, encoder, thresholds, splitter)


class Forest(Transformer, MLWritable):
    """Pipeline stage for a fitted forest. It is saved in MLlib's format and loads as a native MLlib model."""

    def __init__(
        self,
        nodes_df: DataFrame,
        trees: int,
        encoder: FeatureEncoder,
        thresholds: Thresholds,
        splitter: Splitter,
    ):
        super().__init__()
        self.getNumTrees = trees
        self.numFeatures = splitter.feature_count
        self._encoder = encoder
        self._thresholds = thresholds
        self._splitter = splitter
        other_weight, fraud_weight = (
            col(name) * weight
            for name, weight in zip(("others", "frauds"), splitter.class_weights)
        )
        split_thresholds = [0.5] * sum(
            len(values) + 1 for values in encoder.vocabularies().values()
        )
        split_thresholds += [
            threshold for name in NUMERIC for threshold in (0.0, *thresholds[name])
        ]
        splits = zip(
            range(len(split_thresholds)), splitter.feature.tolist(), split_thresholds
        )
        self._splits = create_small_dataframe(
            nodes_df.sparkSession, splits, "split int, feature int, threshold double"
        )
        self._nodes = nodes_df.withColumns(
            {
                "other_weight": other_weight,
                "fraud_weight": fraud_weight,
                "weight": other_weight + fraud_weight,
            }
        )
        self._loaded: RandomForestClassificationModel | None = None

    def nodes(self) -> DataFrame:
        """Return one row per node. Samples go to ``left``, or to ``left + 1`` if the feature exceeds the threshold."""
        return self._nodes.join(broadcast(self._splits), "split", "left")

    @property
    def featureImportances(self) -> Vector:
        """Normalized impurity decrease per feature, averaged over trees with at least one split."""
        internal_nodes_df = self.nodes().where(col("split") != LEAF)
        decrease_df = internal_nodes_df.groupBy("tree", "feature").agg(
            F.sum(col("gain") * col("weight")).alias("decrease")
        )
        share = col("decrease") / F.sum("decrease").over(Window.partitionBy("tree"))
        importances = dict(
            decrease_df.withColumn("share", share)
            .groupBy("feature")
            .sum("share")
            .collect()
        )
        total = math.fsum(importances.values())
        return Vectors.dense(
            [
                importances[feature] / total if feature in importances else 0.0
                for feature in range(self.numFeatures)
            ]
        )

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        """The trees as MLlib models, for inspection. This loads the whole forest into driver memory."""
        return self._in_memory().trees

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    def _in_memory(self) -> RandomForestClassificationModel:
        if self._loaded is None:
            model_path = scratch_folder(self._nodes.sparkSession, "forest")
            self.save(model_path)
            self._loaded = RandomForestClassificationModel.load(model_path)
        return self._loaded

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # A streaming DataFrame cannot be grouped into cells and joined back.
        if dataset.isStreaming:
            return self._in_memory().transform(dataset)
        splitter = self._splitter

        def count_votes(cells: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
            binned_inputs = cells[list(INPUTS)].to_numpy().T
            votes = np.zeros(len(cells))
            for _, tree in nodes.sort_values("id").groupby("tree"):
                votes += tree["vote"].to_numpy()[
                    splitter.descend(tree["split"].to_numpy(), binned_inputs)
                ]
            return cells[["row_no"]].assign(_votes=votes)

        # Trees with an empty bootstrap sample do not vote.
        num_nodes, num_voting_trees = self._nodes.agg(
            count("*"), count_if((col("id") == 0) & (col("weight") > 0))
        ).first()
        num_cores = dataset.sparkSession.sparkContext.defaultParallelism
        num_chunks = min(
            max(num_cores, math.ceil(num_nodes / _CHUNK_NODES)), self.getNumTrees
        )
        vote = (
            rint(coalesce(try_divide("fraud_weight", "weight"), lit(0.0)) / _VOTE_STEP)
            * _VOTE_STEP
        )
        forest_df = self._nodes.select(
            "tree",
            "id",
            "split",
            vote.alias("vote"),
            (col("tree") % num_chunks).alias("chunk"),
        )
        binned_df = with_cell(dataset, self._encoder, self._thresholds)
        class_votes = num_voting_trees - col("_votes"), col("_votes")
        return sum_over_chunks(
            binned_df, forest_df, num_chunks, count_votes, ["_votes"], TASK_CELLS
        ).select(
            *dataset.columns,
            array_to_vector(array(*class_votes)).alias("rawPrediction"),
            array_to_vector(
                array(*[votes / max(num_voting_trees, 1) for votes in class_votes])
            ).alias("probability"),
            (class_votes[1] > class_votes[0]).cast("double").alias("prediction"),
        )


class _ForestWriter(MLWriter):
    """Writes a forest in ``RandomForestClassificationModel`` format without collecting its nodes to the driver."""

    def __init__(self, forest: Forest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        forest = self.forest
        nodes_df = self.forest.nodes()
        spark = nodes_df.sparkSession
        num_trees = forest.getNumTrees

        def build_metadata(model_type: str, uid: str, **params: int) -> str:
            return json.dumps(
                {
                    "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                    "timestamp": time.time_ns() // 10**6,
                    "sparkVersion": spark.version,
                    "uid": uid,
                    "paramMap": {"impurity": "gini", **params},
                    "defaultParamMap": {},
                    "numFeatures": forest.numFeatures,
                    "numClasses": 2,
                    "numTrees": num_trees,
                }
            )

        forest_metadata = [
            (build_metadata("RandomForest", forest.uid, numTrees=num_trees),)
        ]
        tree_metadata = [
            (tree, build_metadata("DecisionTree", f"{forest.uid}_{tree}"), 1.0)
            for tree in range(num_trees)
        ]
        create_small_dataframe(spark, forest_metadata, "value string").coalesce(
            1
        ).write.text(f"{path}/metadata")
        create_small_dataframe(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ).write.parquet(f"{path}/treesMetadata")
        node_data = f"""struct(
            id, double(fraud_weight > other_weight) AS prediction,
            coalesce(try_divide(2 * other_weight * fraud_weight, weight * weight), 0D) AS impurity,
            array(other_weight, fraud_weight) AS impurityStats, others + frauds AS rawCount, gain,
            `left` AS leftChild, if(`left` = {LEAF}, {LEAF}, `left` + 1) AS rightChild,
            struct(
                coalesce(feature, -1) AS featureIndex,
                array_compact(array(threshold)) AS leftCategoriesOrThreshold, -1 AS numCategories
            ) AS split
        )"""
        nodes_df.selectExpr("tree AS treeID", f"{node_data} AS nodeData").write.parquet(
            f"{path}/data"
        )
