"""Near-duplicate detection with MinHash LSH, sequential Bayesian pruning, and exact Jaccard verification.

Documents with identical shingle sets form one *node*, and nodes that share a signature band fall into the same
*bucket*. Only the connected components are needed, which avoids enumerating every pair in a bucket:

1. Compare each member with its bucket's *hub*. This connects a near-duplicate cluster of any size in linear time.
2. If the other members still span several components, compare those outside the largest with all others, block
   by block. Oversized buckets are first filtered to remove members that provably have no match.

Both steps run comparisons in *tiles* of bounded size. A tile's candidate pairs are pruned by signature first. Texts
are fetched only for the remaining pairs, and every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
    slice_batches,
    to_binary,
    to_lists,
    slice_batches_by_key,
)
from tillwatch.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    materialize,
    join_decisions,
    without,
)
from tillwatch.llm.minhash import (
    BAND_HASHES,
    SIGNATURE_TYPE,
    SequentialTest,
    num_required_bands,
    shingle_sets,
    compute_signatures,
)
from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.operators.networks import connected_components

# Target number of shingles per block. Each node is weighted as at least 1/256 of this.
BLOCK_SHINGLES = 2**18
_MIN_WEIGHT = 2**10

# Within a tile, each _LEFT member is compared with every _RIGHT member, and _BOTH members with each other.
_LEFT, _BOTH, _RIGHT = 0, 1, 2
_SIGNATURE_BATCH_SIZE = 2**17


class SimilarityConfig(NamedTuple):
    """Match criteria: a Jaccard similarity of at least ``percent`` percent over shingles of ``shingle_words`` words.

    LSH banding misses a pair exactly at the threshold with at most ``miss_probability``, and pruning drops it with
    about the same probability. More similar pairs are missed far less often, and there are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 2e-7

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return num_required_bands(self.percent / 100, self.miss_probability)


def _compute_sketches(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_hashes = rule.bands * BAND_HASHES
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], rule.shingle_words)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *KEY_COLUMNS)},
                "n_shingles": sets.counts,
                "set_sum": reduce_lists(np.add, *sets).view(np.int64),
                "set_check": reduce_lists(np.add, mix64(sets.hashes), sets.bounds).view(
                    np.int64
                ),
                "signature": to_binary(
                    compute_signatures(sets, num_hashes).ravel(),
                    np.arange(len(batch) + 1) * num_hashes,
                ),
            }
        )


def _prune_candidates(
    test: SequentialTest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of pairs that pass ``test``, with their index in the tile (``seat``) and their partners' indices."""
    for batch in slice_batches_by_key(
        batches, "tile", _SIGNATURE_BATCH_SIZE, "signature"
    ):
        tile, side, band, component = columns_to_numpy(
            batch, "tile", "side", "band", "component"
        )
        signatures = from_binary(batch["signature"], SIGNATURE_TYPE)[0].reshape(
            len(batch), -1
        )
        tile_offsets = run_offsets(tile)
        side_offsets = run_offsets(tile, side)
        rows = np.arange(len(batch))
        local_idx = rows - tile_offsets[parent_indices(tile_offsets)]
        right_starts = np.where(
            side == _BOTH, rows + 1, side_offsets[parent_indices(side_offsets) + 1]
        )
        pair_counts = tile_offsets[parent_indices(tile_offsets) + 1] - right_starts
        left = np.repeat(rows, pair_counts)
        right = concat_ranges(right_starts, pair_counts)
        is_cross_component = component[left] != component[right]
        left, right = test.survivors(
            signatures, left[is_cross_component], right[is_cross_component]
        )
        # Deduplicate pairs that collide in several bands by keeping them only in the first.
        for earlier_band in range(band.max()):
            hashes = signatures[
                :, earlier_band * BAND_HASHES : (earlier_band + 1) * BAND_HASHES
            ]
            keep_mask = (band[left] <= earlier_band) | (
                hashes[left] != hashes[right]
            ).any(axis=1)
            left, right = left[keep_mask], right[keep_mask]
        partners = to_lists(
            local_idx[right], np.searchsorted(left, np.arange(len(batch) + 1))
        )
        members = batch.select(["tile", *KEY_COLUMNS, "component"]).append_column(
            "seat", pa.array(local_idx)
        )
        yield members.append_column("partners", partners).take(np.union1d(left, right))


def _verify_candidates(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components, verified by exact Jaccard similarity. Already connected pairs are skipped."""
    for batch in slice_batches_by_key(batches, "tile"):
        tile, local_idx, component = columns_to_numpy(
            batch, "tile", "seat", "component"
        )
        sets = shingle_sets(batch["text"], rule.shingle_words)
        shingles = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
        sizes = sets.counts
        shingle_mask = np.zeros(len(shingles), bool)
        labels = component.copy()
        row_keys = (parent_indices(run_offsets(tile)) << 32) + local_idx
        edges = []
        for row in np.flatnonzero(
            batch["partners"].value_lengths().to_numpy()
        ).tolist():
            candidates = np.searchsorted(
                row_keys,
                row_keys[row]
                - local_idx[row]
                + batch["partners"][row].values.to_numpy(),
            )
            candidates = candidates[labels[candidates] != labels[row]]
            row_shingles = shingles[sets.bounds[row] : sets.bounds[row + 1]]
            shingle_mask[row_shingles] = True
            hits = shingle_mask.take(
                shingles[concat_ranges(sets.bounds[candidates], sizes[candidates])]
            )
            shingle_mask[row_shingles] = False
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            for neighbour in candidates[
                100 * overlap
                >= rule.percent * (sizes[row] + sizes[candidates] - overlap)
            ]:
                if labels[neighbour] != labels[row]:
                    labels[labels == labels[neighbour]] = labels[row]
                    edges.append((component[row], component[neighbour]))
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_texts = lookup_join(
        texts.drop("doc_id"),
        members.select(*KEY_COLUMNS).distinct(),
        KEY_COLUMNS,
        "left_semi",
    )
    return materialize(member_texts.distinct())


def _linked_components(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame | None:
    """Compare pairs within ``tiles`` and map each matched ``component`` to its new ``leader``, or return None if none match."""
    test = SequentialTest(
        rule.percent / 100, rule.bands * BAND_HASHES, rule.miss_probability
    )
    with_signatures = salted_join(
        materialize(tiles), nodes.select("node", *KEY_COLUMNS, "signature"), ["node"]
    )
    schema = "tile long, key_id long, key_hash long, component long, seat long, partners array<long>"
    sorted_members = with_signatures.repartition("tile").sortWithinPartitions(
        "tile", "side", "node"
    )
    candidates = materialize(
        sorted_members.mapInArrow(partial(_prune_candidates, test), schema)
    )
    if candidates.isEmpty():
        return None
    with_texts = salted_join(
        candidates, _get_member_texts(candidates, texts), KEY_COLUMNS
    ).repartition("tile")
    sorted_candidates = with_texts.sortWithinPartitions("tile", "seat")
    edges = materialize(
        sorted_candidates.mapInArrow(
            partial(_verify_candidates, rule), "a long, b long"
        )
    )
    return (
        None
        if edges.isEmpty()
        else materialize(
            connected_components(edges).withColumnRenamed("node", "component")
        )
    )


def _merge_components(rows: DataFrame, leaders: DataFrame | None) -> DataFrame:
    if leaders is None:
        return rows
    with_leaders = lookup_join(rows, leaders, ["component"], "left")
    return with_leaders.withColumn("component", coalesce("leader", "component")).drop(
        "leader"
    )


def _block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node"), num_blocks)


def _get_non_hub_members(
    nodes: DataFrame, rule: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return each bucket's members except its ``hub`` (lowest id), with the number of ``blocks`` to split them into.

    A node can be the hub of a bucket in every band, so each bucket's block size is divided by the number of bands.
    """
    band_bytes = BAND_HASHES * SIGNATURE_TYPE.itemsize
    keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(rule.bands)
    ]
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = nodes.select(
        "node", "key_id", weight, posexplode(array(*keys)).alias("band", "bucket")
    )
    buckets = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            min_by("node", "key_id").alias("hub"),
            F.sum("weight").alias("weight"),
        )
        .filter(col("size") > 1)
        .select(
            "bucket",
            "hub",
            ceil(col("weight") * rule.bands / block_shingles).alias("blocks"),
        )
    )
    return materialize(
        lookup_join(members.drop("key_id"), materialize(buckets), ["bucket"]).filter(
            col("node") != col("hub")
        )
    )


def _build_hub_tiles(non_hub_members: DataFrame) -> DataFrame:
    def build_member(side: int, node_col: str) -> Column:
        return struct(lit(side).alias("side"), col(node_col).alias("node"))

    pairs = non_hub_members.groupBy("hub", "node").agg(F.max("blocks").alias("blocks"))
    tile = xxhash64("hub", _block(col("blocks"))).alias("tile")
    members = pairs.select(
        tile, inline(array(build_member(_LEFT, "hub"), build_member(_RIGHT, "node")))
    ).distinct()
    return members.withColumns({"band": lit(0), "component": col("node")})


def _get_unresolved_members(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return members of multi-component buckets, with the largest component (``main``) and block counts outside and inside it."""
    total_weight = F.sum("weight")
    max_weight = F.max("weight")
    buckets = (
        members.groupBy("bucket", "component")
        .agg(total_weight.alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("main"),
            ceil((total_weight - max_weight) / block_shingles).alias("outer_blocks"),
            ceil(max_weight / block_shingles).alias("inner_blocks"),
        )
        .filter(col("outer_blocks") > 0)
    )
    return materialize(
        lookup_join(
            members.select("bucket", "band", "node", "component", "weight"),
            buckets,
            ["bucket"],
        )
    )


def _find_isolated_nodes(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return nodes that share too few shingles with all other components of ``members`` combined to match any.

    Pages that share only boilerplate collide in the same buckets, and this check identifies nearly all of them.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = shingle_sets(batch["text"], rule.shingle_words)
            yield batch.select(["node", "component"]).append_column(
                "shingles", to_lists(hashes.view(np.int64), offsets)
            )

    member_nodes = materialize(
        members.select("node", "component")
        .distinct()
        .join(nodes.drop("signature"), "node")
    )
    with_texts = member_nodes.join(_get_member_texts(member_nodes, texts), KEY_COLUMNS)
    sets = with_texts.mapInArrow(
        compute_shingles, "node long, component long, shingles array<long>"
    )
    node_shingles = materialize(sets).select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shared = (
        node_shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("shared"))
        .filter("shared")
    )
    shared_counts = (
        lookup_join(node_shingles, shared.select("shingle"), ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    with_counts = member_nodes.join(shared_counts, "node", "left").fillna(0, "count")
    return with_counts.filter(
        100 * col("count") < rule.percent * col("n_shingles")
    ).select("node")


def _build_block_tiles(members: DataFrame) -> DataFrame:
    num_outer, num_inner, own_block, other_block = map(
        col, ("outer_blocks", "inner_blocks", "own", "other")
    )
    in_main = col("component") == col("main")
    return (
        members.withColumn(
            "own",
            when(in_main, num_outer + _block(num_inner)).otherwise(_block(num_outer)),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_main, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ),
        )
        .select(
            xxhash64(
                "bucket",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            when(own_block < other_block, _LEFT)
            .when(own_block > other_block, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "node",
            "band",
            "component",
        )
    )


def near_duplicate_groups(
    documents: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the lowest id in the component) and ``kept`` for each document row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. ``kept`` is true if the row's id equals its
    component id, and ``first`` if it also has the component's representative text. Texts that are null or have no
    words never match. Rows with the same id but different texts are separate documents, and null ids sort last.
    ``block_shingles`` limits the work per task and does not affect the result.
    """
    if (
        rule.shingle_words < 1
        or not 0 < rule.percent <= 100
        or not 0 < rule.miss_probability < 1
    ):
        raise ValueError(f"{rule} is out of range")
    texts = select_keyed_texts(documents)
    fingerprint_cols = ["n_shingles", "set_sum", "set_check"]
    schema = "doc_id long, key_id long, key_hash long, n_shingles long, set_sum long, set_check long, signature binary"
    sketches = materialize(texts.mapInArrow(partial(_compute_sketches, rule), schema))
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy(*fingerprint_cols)
        .agg(F.min(struct(*KEY_COLUMNS, "doc_id", "signature")).alias("lowest"))
        .select(
            monotonically_increasing_id().alias("node"), *fingerprint_cols, "lowest.*"
        )
    )

    non_hubs = _get_non_hub_members(nodes, rule, block_shingles)
    hub_merges = _linked_components(_build_hub_tiles(non_hubs), nodes, texts, rule)
    members = _get_unresolved_members(
        _merge_components(non_hubs.withColumn("component", col("node")), hub_merges),
        block_shingles,
    )
    if not (oversized := members.filter(col("outer_blocks") > 1)).isEmpty():
        candidates = lookup_join(
            oversized,
            _find_isolated_nodes(oversized, nodes, texts, rule),
            ["node"],
            "left_anti",
        )
        members = members.filter(col("outer_blocks") == 1).unionByName(
            _get_unresolved_members(candidates, block_shingles)
        )
    block_merges = _linked_components(_build_block_tiles(members), nodes, texts, rule)

    doc_key = struct(*KEY_COLUMNS, "doc_id")
    singletons = nodes.select(
        *fingerprint_cols, col("node").alias("component"), doc_key.alias("lowest")
    )
    assignments = _merge_components(
        _merge_components(singletons, hub_merges), block_merges
    )
    representatives = assignments.groupBy("component").agg(
        F.min("lowest").alias("head")
    )
    representative_lookup = salted_join(
        assignments, representatives, ["component"]
    ).select(*fingerprint_cols, "head")
    representative_key = coalesce("head", doc_key)
    return salted_join(
        sketches.drop("signature"), representative_lookup, fingerprint_cols, "left"
    ).select(
        "doc_id",
        *KEY_COLUMNS,
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        representative_key["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
        (representative_key == doc_key).alias("first"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    decisions = (
        near_duplicate_groups(documents, rule).groupBy(*KEY_COLUMNS, "first").count()
    )
    duplicates = materialize(decisions.filter(~col("first") | (col("count") > 1)))
    unique_docs = without(documents, duplicates)
    if (repeated_keys := duplicates.filter("first").select(*KEY_COLUMNS)).isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(documents, repeated_keys, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
