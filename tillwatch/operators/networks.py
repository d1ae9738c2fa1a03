"""Card-merchant graph analytics: fraud rings, compromised merchants and risk propagation.

No job here generates all card pairs for a merchant. Neighbourhoods are only aggregated, or joined to a table
with one row per node. The next step groups by the other endpoint, so adaptive query execution can split
the edges of a high-degree node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import timedelta
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    to_date,
    try_divide,
    xxhash64,
)

from tillwatch.functions.clock import interval_literal
from tillwatch.operators.joins import choose_join_strategy, lookup_join, salted_join
from tillwatch.operators.overview import fraud_only
from tillwatch.runtime import checkpoint, written
from tillwatch.schemas import AMOUNT_SUM

# Approximate number of edges contracted per task.
TASK_EDGES = 250_000

# The fraction of a node's risk that comes from its neighbours in each step; the rest comes from its initial value.
DAMPING = 0.85
PROPAGATION_STEPS = 10

# Stolen card details are assumed to be used within this window.
EXPOSURE_WINDOW = timedelta(days=7)


def _relabel_nodes(df: DataFrame, node_col: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, if it has one."""
    leader_lookup = leaders.select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    joined = salted_join(df, leader_lookup, [node_col], "left")
    return written(
        joined.withColumn(node_col, coalesce("_leader", node_col)).drop("_leader")
    )


def _find_local_leaders(directed_edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash (``draw``) in its partition-local connected component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        src_nodes, dst_nodes, *endpoint_hashes = pa.concat_batches(batch_list).columns
        nodes = pa.concat_arrays([src_nodes, dst_nodes]).dictionary_encode()
        hashes = np.empty(len(nodes.dictionary), np.int64)
        hashes[nodes.indices] = np.concatenate(endpoint_hashes)
        hash_order = np.argsort(hashes)
        src, dst = np.argsort(hash_order)[nodes.indices].reshape(2, -1)
        root = np.arange(len(hashes))
        while (roots_differ := root[src] != root[dst]).any():
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        sorted_nodes = nodes.dictionary.take(hash_order)
        yield pa.record_batch(
            {
                "node": sorted_nodes,
                "leader": sorted_nodes.take(root),
                "draw": hashes[hash_order][root],
            }
        )

    hashed_edges = directed_edges.select(
        "node",
        "other",
        *[xxhash64(lit(seed), endpoint) for endpoint in ("node", "other")],
    )
    node_type = dict(directed_edges.dtypes)["node"]
    return hashed_edges.mapInArrow(
        contract_partition, f"node {node_type}, leader {node_type}, draw bigint"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with the ``leader`` of its connected component.

    Each iteration range-partitions the edges evenly, splitting those of high-degree nodes, and merges every node
    into the lowest-hash node it is connected to within a partition. This shrinks any graph by at least a constant
    factor (randomised contraction; Bögeholz, Brand and Todor, 2020), and reduces a star to one edge per task.
    Once at most ``edges_per_task`` edges remain, a single task contracts them.
    """
    a, b = col("a"), col("b")
    both_directions = array(
        struct(a.alias("node"), b.alias("other")),
        struct(b.alias("node"), a.alias("other")),
    )
    leader_mappings = []
    edges = written(edges)
    edge_count = edges.count()
    for seed in count():
        num_partitions = max(math.ceil(edge_count / edges_per_task), 1)
        directed_edges = edges.select(inline(both_directions))
        directed_edges = (
            directed_edges.coalesce(1)
            if num_partitions == 1
            else directed_edges.repartitionByRange(num_partitions, "node", "other")
        )
        leaders = written(
            _find_local_leaders(directed_edges, seed)
            .groupBy("node")
            .agg(min_by("leader", "draw").alias("leader"))
        )
        leader_mappings.append(leaders)
        if num_partitions == 1:
            break
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", leaders), "b", leaders
        ).filter(a != b)
        edges = written(
            contracted.select(
                least(a, b).alias("a"), greatest(a, b).alias("b")
            ).distinct()
        )
        if not (edge_count := edges.count()):
            break

    components = leader_mappings.pop()
    while leader_mappings:
        components = _relabel_nodes(leader_mappings.pop(), "leader", components)
    return components.select("node", "leader")


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Group defrauded cards that are transitively linked by fraud at the same merchant on the same day.

    Returns one row per defrauded card. A ring's ID is its lowest card ID, and an unlinked card forms its own ring.
    """
    merchant_day_keys = ["merchant", "day"]
    visits = checkpoint(
        fraud_only(transactions)
        .groupBy("card_id", "merchant", to_date("tx_timestamp").alias("day"))
        .agg(F.count("*").alias("frauds"), F.sum("amount").alias("amount"))
    )
    # Linking each card to one anchor card per merchant and day gives the same components as linking all pairs.
    anchors = visits.groupBy(*merchant_day_keys).agg(F.min("card_id").alias("b"))
    edges = (
        lookup_join(visits, anchors, merchant_day_keys)
        .select(col("card_id").alias("a"), "b")
        .distinct()
    )
    card_totals = visits.groupBy("card_id").agg(
        F.sum("frauds").alias("frauds"), F.sum("amount").alias("amount")
    )
    members = checkpoint(
        card_totals.join(
            connected_components(edges).withColumnRenamed("node", "card_id"), "card_id"
        )
    )
    rings = members.groupBy("leader").agg(
        F.min("card_id").alias("ring_id"),
        F.count("*").alias("ring_cards"),
        F.sum("frauds").alias("ring_frauds"),
        F.sum("amount").cast(AMOUNT_SUM).alias("ring_amount"),
    )
    return lookup_join(members, rings, ["leader"]).drop("leader", "frauds", "amount")


def common_points_of_purchase(
    transactions: DataFrame, window: timedelta = EXPOSURE_WINDOW
) -> DataFrame:
    """Count, per merchant, the cards that were first defrauded within ``window`` after a legitimate purchase there.

    A compromised merchant has more such ``exposed_cards`` than expected for its size. ``expected_cards`` is based
    on the exposure rate across all merchants, and ``z_score`` is the excess in binomial standard deviations.
    """
    first_frauds = (
        fraud_only(transactions)
        .groupBy("card_id")
        .agg(F.min("tx_timestamp").alias("first_fraud"))
    )
    purchase_ts = col("tx_timestamp")
    fraud_ts = col("first_fraud")
    merchants = checkpoint(
        lookup_join(
            transactions.filter(~col("is_fraud")), first_frauds, ["card_id"], "left"
        )
        .groupBy("merchant", "card_id")
        .agg(
            bool_or(
                (fraud_ts > purchase_ts)
                & (fraud_ts <= purchase_ts + interval_literal(window))
            ).alias("exposed")
        )
        .groupBy("merchant")
        .agg(
            F.count("*").alias("card_count"), count_if("exposed").alias("exposed_cards")
        )
    )
    exposure_rate = merchants.agg(
        try_divide(F.sum("exposed_cards"), F.sum("card_count"))
    ).scalar()
    expected = col("card_count") * exposure_rate
    z_score = try_divide(
        col("exposed_cards") - expected, sqrt(expected * (1 - exposure_rate))
    )
    return merchants.withColumns({"expected_cards": expected, "z_score": z_score})


def _aggregate_neighbour_risk(
    edges: DataFrame,
    nodes: DataFrame,
    source_col: str,
    target_col: str,
    strategy_cache: dict[str, str],
) -> DataFrame:
    """Compute each target node's ``degree`` and the damped even and odd risk from its neighbours in ``nodes``.

    Each side has the same nodes in every step, so its join strategy is chosen once and stored in ``strategy_cache``.
    """
    risk_per_edge = [
        (col(name) / col("degree")).alias(name) for name in ("even", "odd")
    ]
    contributions = checkpoint(nodes.select(source_col, *risk_per_edge))
    if source_col not in strategy_cache:
        strategy_cache[source_col] = choose_join_strategy(contributions)
    return (
        edges.join(contributions.hint(strategy_cache[source_col]), source_col)
        .groupBy(target_col)
        .agg(
            F.count("*").alias("degree"),
            F.sum("start").alias("start"),
            (F.sum("even") * DAMPING).alias("even"),
            (F.sum("odd") * DAMPING).alias("odd"),
        )
    )


def propagate_risk(
    transactions: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Run personalised PageRank over cards and merchants, seeded with each card's share of all frauds.

    All nodes are updated synchronously in each step. Because the graph is bipartite, card risks after even and
    odd steps form two independent sequences. Both are computed together, so each step traverses the edges in
    only one direction, at half the cost of updating both sides.
    """
    if steps < 2 or steps % 2:
        raise ValueError("the number of steps must be even and at least 2")
    pairs = checkpoint(
        transactions.groupBy("card_id", "merchant").agg(
            count_if("is_fraud").alias("frauds")
        )
    )
    total_frauds = pairs.agg(F.sum("frauds")).first()[0] or 1
    edges = pairs.select(
        "card_id", "merchant", (col("frauds") / total_frauds).alias("start")
    )

    restart = col("start") * (1 - DAMPING)
    cards = edges.groupBy("card_id").agg(
        F.count("*").alias("degree"), F.sum("start").alias("start")
    )
    cards = cards.withColumns({"even": col("start"), "odd": restart})
    strategy_cache: dict[str, str] = {}
    for _ in range(steps // 2):
        merchants = _aggregate_neighbour_risk(
            edges, cards, "card_id", "merchant", strategy_cache
        )
        cards = _aggregate_neighbour_risk(
            edges, merchants, "merchant", "card_id", strategy_cache
        )
        cards = cards.withColumns(
            {name: col(name) + restart for name in ("even", "odd")}
        )

    def select_node_risk(
        df: DataFrame, node_type: str, node_col: str, risk_col: str
    ) -> DataFrame:
        return df.select(
            lit(node_type).alias("node_type"),
            col(node_col).alias("node_id"),
            "degree",
            col(risk_col).alias("risk"),
        )

    # Final merchant risk is derived from card risk one step earlier, which is the odd sequence.
    return select_node_risk(cards, "card", "card_id", "even").unionByName(
        select_node_risk(merchants, "merchant", "merchant", "odd")
    )
