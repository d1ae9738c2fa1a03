"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

A vector is a row of ``vec_id``, distinct integer ``terms`` and their signed integer ``weights``. Candidates are
partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for one query
block, and the per-shard top-k results are merged.

Within a shard, each query term has an upper bound on its score contribution. Terms whose bounds sum to less than
the current k-th best score are *non-essential*: a candidate that matches only those cannot enter the top k. Only
the posting lists of essential terms are scanned. The others are probed in descending order of upper bound, and
only for candidates that can still reach that score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillwatch.llm.arrays import run_offsets
from tillwatch.llm.corpus import materialize
from tillwatch.operators.ordered import top_rows_per_group

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048

_SCORE_LIMIT = 2**62
_INITIAL_SEGMENT_SIZE = 512
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_row", "query_id", "vec_id", "score"], pa.int64())
)


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert ``(vec_id, embedding)`` rows to vectors with one term per dimension, weighted ``floor(scale * x)``.

    Drops rows with a null id, a null embedding, or a null, NaN or infinite component.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform(values, lambda _, dimension: dimension).alias("terms"),
        transform(values, lambda x: floor(x * scale)).alias("weights"),
    )


class InvertedIndex:
    """Maps each term to its posting list: the sorted row indices of the vectors containing it, and their weights."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["vec_id"].to_numpy()
        term_lists = vectors["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        rows = term_lists.value_parent_indices().to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self._rows = rows[term_order]
        self._weights = (
            vectors["weights"].combine_chunks().flatten().to_numpy()[term_order]
        )
        self._bounds = run_offsets(terms[term_order])
        self._terms = terms[term_order[self._bounds[:-1]]]
        self._least, self._most = (
            ufunc.reduceat(self._weights, self._bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )

    def _postings(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start = self._bounds[term_idx]
        stop = self._bounds[term_idx + 1]
        return self._rows[start:stop], self._weights[start:stop]

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of all vectors whose inner product with the query is at least ``threshold``."""
        positions = np.searchsorted(self._terms, terms)
        is_indexed = np.searchsorted(self._terms, terms, "right") > positions
        terms = positions[is_indexed]
        weights = weights[is_indexed]
        weight_ranges = np.array([self._least[terms], self._most[terms]])
        if (
            np.abs(weight_ranges * weights.astype(float)).max(axis=0).sum()
            >= _SCORE_LIMIT
        ):
            raise OverflowError(
                "the scores may not fit into 64 bits; scale the vectors down"
            )
        upper_bounds = (weight_ranges * weights).max(axis=0, initial=0)
        order = np.argsort(upper_bounds)
        query = list(zip(terms[order].tolist(), weights[order].tolist()))
        cum_bounds = np.cumsum(upper_bounds[order])
        first_essential = np.searchsorted(cum_bounds, threshold)

        # A vector with no matching term scores zero, so it still qualifies when the threshold is zero or negative.
        scores = np.zeros(len(self.ids), np.int64)
        for term_idx, weight in query[first_essential:]:
            rows, values = self._postings(term_idx)
            np.add.at(scores, rows, weight * values)
        candidates = np.arange(len(scores))
        for (term_idx, weight), max_gain in zip(
            reversed(query[:first_essential]),
            cum_bounds[:first_essential][::-1].tolist(),
        ):
            competitive = np.flatnonzero(scores >= threshold - max_gain)
            candidates = candidates[competitive]
            scores = scores[competitive]
            if not len(candidates):
                break
            rows, values = self._postings(term_idx)
            posting_idx = np.searchsorted(rows[:-1], candidates)
            scores += weight * values[posting_idx] * (rows[posting_idx] == candidates)
        return self.ids[candidates[scores >= threshold]], scores[scores >= threshold]


def _search_shard(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    # A short first segment gives each query a threshold with which to prune the rest of the shard.
    parts = candidates.slice(0, _INITIAL_SEGMENT_SIZE), candidates.slice(
        min(_INITIAL_SEGMENT_SIZE, len(candidates))
    )
    segments = [InvertedIndex(part) for part in parts if len(part)]
    hits = []
    for query in queries.to_pylist():
        terms = np.array(query["terms"], np.int64)
        weights = np.array(query["weights"], np.int64)
        top_ids = top_scores = np.empty(0, np.int64)
        for segment in segments:
            threshold = int(top_scores[-1]) if len(top_ids) == k else -_SCORE_LIMIT
            ids, scores = segment.reaching(terms, weights, threshold)
            not_self = ids != query["vec_id"]
            ids = np.append(top_ids, ids[not_self])
            scores = np.append(top_scores, scores[not_self])
            top_indices = np.lexsort((ids, -scores))[:k]
            top_ids, top_scores = ids[top_indices], scores[top_indices]
        query_columns = [
            np.full(len(top_ids), query[name]) for name in ("row_no", "vec_id")
        ]
        hits.append(
            pa.record_batch([*query_columns, top_ids, top_scores], _HITS_SCHEMA)
        )
    return pa.Table.from_batches(hits, _HITS_SCHEMA).combine_chunks()


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash vectors into groups of about ``group_size`` rows, and return them with the number of groups."""
    column_types = {"vec_id": "long", "terms": "array<long>", "weights": "array<long>"}
    columns = [col(column).cast(dtype) for column, dtype in column_types.items()]
    df = materialize(
        vectors.select(*columns)
        .dropna()
        .withColumn("row_no", monotonically_increasing_id())
    )
    num_groups = max(math.ceil(df.count() / group_size), 1)
    return (
        df.withColumn(group_col, pmod(xxhash64("row_no"), lit(num_groups)).cast("int")),
        num_groups,
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query, as ``(query_id, rank, vec_id, score)``.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all. Candidates with
    the query's own id are excluded. Inputs are not deduplicated, and rows with a null column are dropped.
    Only terms present in both vectors contribute to a score. The job fails if scores could exceed 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _assign_groups(queries, "block", block_queries)
    candidates, num_shards = _assign_groups(candidates, "shard", shard_rows)
    replicated_queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    replicated_candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    cogrouped = replicated_queries.groupBy("block", "shard").cogroup(
        replicated_candidates.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        search, "query_row long, query_id long, vec_id long, score long"
    )
    top_hits = top_rows_per_group(
        hits, ["query_row"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
