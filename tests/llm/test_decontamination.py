from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.brute_force import compute_contamination
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillwatch.llm.decontamination import decontaminate, find_contamination, winnow
from tillwatch.llm.words import DROP_PUNCTUATION, tokenize
from tillwatch.runtime import create_small_dataframe


def _make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def _assert_matches_brute_force(docs_df, rows, items):
    result_rows = find_contamination(
        docs_df, _make_benchmark_df(docs_df.sparkSession, items)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *compute_contamination(text, items)) for doc_id, text in rows
    )


@pytest.mark.parametrize("span", [1, 2, 4, 8, 13])
def test_every_span_shares_a_fingerprint_with_full_text(span):
    words = generate_text(1, 300).split()
    text_fingerprints = set(
        zip(*winnow(tokenize(pa.array([" ".join(words)]), DROP_PUNCTUATION), span))
    )
    for start in range(len(words) - span + 1):
        excerpt = pa.array([" ".join(words[start : start + span])])
        positions, fingerprints = winnow(tokenize(excerpt, DROP_PUNCTUATION), span)
        assert (
            len(positions)
            and set(zip(positions + start, fingerprints)) <= text_fingerprints
        )
    assert span < 13 or len(text_fingerprints) < 0.4 * len(words)


def test_matches_brute_force_on_injected_passages_and_edge_cases(documents):
    item_words = generate_text(1, 60).split()
    items = [(2, " ".join(item_words)), (10, " ".join(item_words[20:40])), (10, "ONE")]
    items += [(None, "without an id"), (4, None), (5, "...")]
    items += [(100 + size, generate_text(size, size)) for size in range(2, 14)] + [
        (6, "École İstanbul"),
        (7, "la " * 40),
    ]
    rows = [
        (
            size,
            f"{generate_text(size + 50, 30)} {', '.join(item_words[size : 2 * size])}! more",
        )
        for size in range(10, 30)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, n).replace('a', 'A')}-{generate_text(70, 20 * n - 30)}",
        )
        for n in range(2, 14)
    ]
    rows += [
        (200, "la " * 12),
        (201, "la " * 500),
        (202, " ".join(item_words[:7])),
        (203, " ".join(item_words[7:19])),
    ]
    rows += [
        (204 + extra, " ".join(item_words[:13]) + " z" * (247 + extra))
        for extra in (0, 1)
    ] + edge_case_documents()
    _assert_matches_brute_force(documents(rows), rows, items)


def test_matches_brute_force_on_two_word_vocabulary_without_broadcasts(
    documents, spark_without_broadcasts
):
    rng = random.Random(3)
    texts = list(
        enumerate(" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(180))
    )
    rows, items = texts[:150], texts[150:]
    _assert_matches_brute_force(documents(rows, spark_without_broadcasts), rows, items)


def test_drops_only_contaminated_documents_and_preserves_columns(spark, documents):
    item_text = generate_text(1, 20)
    rows = [
        (1, item_text),
        (1, "clean"),
        (None, item_text),
        (None, None),
        (2, item_text + " z" * 999),
    ]
    docs_df = with_conflicting_columns(documents(rows))
    clean_df = decontaminate(docs_df, _make_benchmark_df(spark, [(1, item_text)]))
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in [(1, "clean"), (None, None), (2, item_text + " z" * 999)]
    )


def test_handles_empty_inputs(spark, documents):
    assert decontaminate(
        documents([]), _make_benchmark_df(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        decontaminate(
            documents([(1, generate_text(1, 40))]), _make_benchmark_df(spark, [])
        ).count()
        == 1
    )
