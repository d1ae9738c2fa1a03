from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import collect_row_counts, with_conflicting_columns
from tillwatch.llm.maxscore import InvertedIndex, quantise_embeddings, top_k_search
from tillwatch.runtime import create_small_dataframe


def _make_vectors_df(spark, rows):
    sparse_rows = [
        (vec_id, list(vector), list(vector.values())) for vec_id, vector in rows
    ]
    return create_small_dataframe(
        spark, sparse_rows, "vec_id long, terms array<long>, weights array<long>"
    )


def _brute_force_top_k(queries, candidates, k):
    results = Counter()
    for query_id, query in queries:
        other_vectors = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scores = [
            (-sum(query[term] * vector.get(term, 0) for term in query), vec_id)
            for vec_id, vector in other_vectors
        ]
        results.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("terms", "per_vector", "weights"),
    [(16, 16, range(-500, 500)), (900, 4, range(-2, 4)), (3, 3, [0, 1])],
)
def test_top_k_matches_brute_force(spark, terms, per_vector, weights):
    rng = random.Random(terms)
    rows = [
        (
            n,
            {
                term: rng.choice(weights)
                for term in rng.sample(range(terms), per_vector)
            },
        )
        for n in range(3000)
    ]
    rows += [rows[0], (3001, {}), (-100, {0: -7})]
    queries = rows[::100] + rows[-2:]
    result_df = top_k_search(
        _make_vectors_df(spark, queries),
        _make_vectors_df(spark, rows),
        shard_rows=1500,
        block_queries=12,
    )
    assert collect_row_counts(result_df) == _brute_force_top_k(queries, rows, 10)


def test_skips_non_essential_postings_when_no_candidates_remain(monkeypatch):
    vectors = pa.table(
        {
            "vec_id": [1, 2, 3],
            "terms": [[0, 1], [0, 1], [0, 2]],
            "weights": [[1, 1], [2, 1], [1, 50]],
        }
    )
    index = InvertedIndex(vectors)
    terms_read = []
    original_postings = InvertedIndex._postings
    monkeypatch.setattr(
        InvertedIndex,
        "_postings",
        lambda self, term: terms_read.append(term) or original_postings(self, term),
    )
    query = np.array([0, 1, 2]), np.array([1, 1, 1])
    assert [result.tolist() for result in index.reaching(*query, threshold=53)] == [
        [],
        [],
    ]
    assert terms_read == [2, 0]
    assert [result.tolist() for result in index.reaching(*query, threshold=51)] == [
        [3],
        [51],
    ]
    with pytest.raises(OverflowError):
        index.reaching(np.array([2]), np.array([2**60]), 0)


def test_excludes_invalid_embeddings(spark):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0, 1.0, 9.0]),
        (2, []),
        (3, [-1.0]),
        (None, [1.0, 1.0]),
        (100, None),
    ]
    rows += [
        (200 + n, [1.0, invalid_value])
        for n, invalid_value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    vectors_df = quantise_embeddings(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
        )
    )
    result_df = top_k_search(vectors_df.filter("vec_id % 100 = 0"), vectors_df)
    assert collect_row_counts(result_df) == Counter(
        [(0, 1, 1, 511 * 1024), (0, 2, 2, 0), (0, 3, 3, -512 * 1024)]
    )


def test_handles_empty_inputs(spark):
    single_row_df = _make_vectors_df(spark, [(1, {0: 1})])
    empty_df = _make_vectors_df(spark, [])
    assert (
        top_k_search(single_row_df, empty_df).isEmpty()
        and top_k_search(empty_df, single_row_df).isEmpty()
        and top_k_search(single_row_df, single_row_df).isEmpty()
    )
    assert collect_row_counts(
        top_k_search(single_row_df, _make_vectors_df(spark, [(2, {})]))
    ) == Counter([(1, 1, 2, 0)])
