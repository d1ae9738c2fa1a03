from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_near_duplicates
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm import near_duplicates as operator
from tillwatch.llm.minhash import SequentialTest, shingle_sets, compute_signatures
from tillwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def _make_signature_pairs(n_shared, n_unique, n_pairs=2000):
    """Build MinHash signatures for pairs of sets with ``n_shared`` common words and ``n_unique`` unique words each."""
    texts = [
        " ".join(
            [f"{pair}s{n}" for n in range(n_shared)]
            + [f"{pair}{side}{n}" for n in range(n_unique)]
        )
        for pair in range(n_pairs)
        for side in "lr"
    ]
    return (
        compute_signatures(shingle_sets(pa.array(texts), 1), 200),
        np.arange(0, 2 * n_pairs, 2),
        np.arange(1, 2 * n_pairs, 2),
    )


def _make_corpus():
    original = generate_text(1, 100)
    template = generate_text(2, 70)
    chain_words = generate_text(3, 300).split()
    texts = [apply_random_edits(original, seed, 1 + seed % 7) for seed in range(60)] + [
        original
    ] * 5
    texts += [
        f"{template} {generate_text(100 + seed // 2, 8 + seed % 40)}"
        for seed in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += ["a b c d e", "A\tb c\nd e f", "a b c", "c b a", "one"]
    return [
        (doc_id * 37 % 211, text) for doc_id, text in enumerate(texts)
    ] + edge_case_documents()


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (80, 10)])
def test_minhash_matches_are_independent_and_similar_pairs_are_not_pruned(shared, own):
    signatures, left, right = _make_signature_pairs(shared, own)
    match_rates = (signatures[left] == signatures[right]).mean(axis=1)
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, (0.8 * 0.2 / 200) ** 0.5), abs=0.003
    )
    assert len(
        SequentialTest(0.8, 200, 2e-7).survivors(signatures, left, right)[0]
    ) == len(left)


def test_pruning_of_dissimilar_pairs_increases_with_miss_probability():
    def count_unpruned_pairs(n_shared, n_unique, miss_probability):
        return len(
            SequentialTest(0.8, 200, miss_probability).survivors(
                *_make_signature_pairs(n_shared, n_unique)
            )[0]
        )

    assert count_unpruned_pairs(40, 30, 2e-7) == 0
    assert count_unpruned_pairs(66, 17, 0.03) < 100 < count_unpruned_pairs(66, 17, 2e-7)


@pytest.mark.parametrize(
    ("words", "block_shingles", "broadcasts"), [(2, 2**18, True), (5, 5000, False)]
)
def test_connected_components_match_brute_force(
    documents, spark, spark_without_broadcasts, words, block_shingles, broadcasts
):
    rows = _make_corpus()
    docs_df = documents(rows, spark if broadcasts else spark_without_broadcasts)
    groups_df = near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=words), block_shingles
    )
    assert collect_row_counts(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter((*row, row[0] == row[2]) for row in find_near_duplicates(rows, words))


def test_avoids_quadratic_work_on_large_groups_and_shared_templates(
    documents, monkeypatch
):
    tile_row_counts = []
    original_linked_components = operator._linked_components

    def spy_linked_components(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_linked_components(tiles_df, *args)

    monkeypatch.setattr(operator, "_linked_components", spy_linked_components)
    rows = [(n, apply_random_edits(generate_text(1, 200), n, 1)) for n in range(1000)]
    rows += [
        (n, f"{generate_text(2, 100)} {generate_text(n, 30)}")
        for n in range(1000, 2000)
    ]
    assert (
        near_duplicate_groups(documents(rows), block_shingles=2**14)
        .filter("kept")
        .count()
        == 1001
    )
    assert tile_row_counts[0] < 40 * len(rows) and tile_row_counts[1] < len(rows)


def test_keeps_one_row_per_group_and_preserves_columns(documents):
    first_text = generate_text(1, 200)
    second_text = generate_text(2, 200)
    expected_rows = [
        (1, first_text),
        (2, second_text),
        (3, None),
        (4, None),
        (None, "no id"),
        (1, "same id"),
    ]
    docs_df = with_conflicting_columns(
        documents(
            [
                *expected_rows,
                (1, first_text),
                (7, apply_random_edits(first_text, 1, 1)),
                (None, second_text),
            ]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows
    )


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()
