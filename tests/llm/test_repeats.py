from __future__ import annotations

import hashlib
import random
from collections import Counter
from string import ascii_lowercase, digits

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.brute_force import remove_repeated_spans
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    collect_row_counts,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tillwatch.llm.queries import repeated_passages
from tillwatch.llm.repeats import remove_spans, remove_repeats, repeated_spans
from tillwatch.llm.suffix_array import suffix_array

_BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"a", b"ab", b"\xff", b"a" * 19, b"abaab" * 5]
)
_REPETITIVE_BYTES = st.lists(_BYTE_FRAGMENTS, max_size=40).map(b"".join)


def _assert_matches_brute_force(df, rows, min_length, crowded_segments):
    actual = remove_spans(
        df, repeated_spans(df, min_length, crowded_segments)
    ).collect()
    expected = remove_repeated_spans([text for _, text in rows], min_length)
    assert Counter(
        (row.row.doc_id, bytes(row.kept), len(row.starts)) for row in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in zip(rows, expected))


@settings(max_examples=300, deadline=None, database=None)
@given(data=_REPETITIVE_BYTES, depth=st.integers(1, 70))
def test_suffix_array_is_sorted_to_requested_depth(data, depth):
    offsets = suffix_array(data, depth).tolist()
    padded = data + bytes(depth)
    assert sorted(offsets) == list(range(len(data)))
    assert [padded[i : i + depth] for i in offsets] == sorted(
        padded[i : i + depth] for i in offsets
    )


def test_matches_brute_force_on_injected_repeats_and_edge_cases(documents):
    passage = generate_text(1, 60)
    letters = "".join(random.Random(1).choices("abcdefgh", k=1000))
    texts = [
        f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n // 2, 40)}"
        for n in range(60)
    ]
    texts += (
        [apply_random_edits(generate_text(2, 400), seed, 6) for seed in range(8)]
        + [generate_text(3, 50)] * 2
        + [generate_text(4, 9000)] * 2
    )
    texts += [
        f"<{letters[:199]}>",
        f"[{letters[:199]}]",
        f"<{letters[200:400]}>",
        letters[200:400],
    ]
    texts += [
        letters[400:550],
        letters[550:700],
        letters[400:700],
        f"{letters[700:]} twice {letters[700:]}",
    ]
    texts += [
        "y" * 200,
        "z" * 201,
        "word " * 41,
        "abcdefghijklmnopq" * 12,
        letters[:150] * 2 + letters[:50],
    ]
    rows = [*enumerate(texts), (0, texts[0]), *edge_case_documents()]
    _assert_matches_brute_force(documents(rows), rows, 200, crowded_segments=4)


@pytest.mark.parametrize(
    ("length", "letters"),
    [(2, ascii_lowercase + digits), (17, "aab"), (40, "a" * 12 + "b")],
)
def test_matches_brute_force_on_small_alphabets_without_broadcasts(
    documents, spark_without_broadcasts, length, letters
):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(letters, k=rng.randrange(10 * length))))
        for n in range(80)
    ]
    _assert_matches_brute_force(
        documents(rows, spark_without_broadcasts), rows, length, crowded_segments=20
    )


def test_removes_repeats_at_character_boundaries_and_preserves_columns(documents):
    passage = generate_text(1, 60)
    rows = [(1, f"first {passage}é one"), (2, f"second:{passage}è two"), (3, passage)]
    rows += [(4, None), (5, ""), (None, "clean")]
    input_df = with_conflicting_columns(documents(rows).withColumn("n_chars", lit(-1)))
    result_df = remove_repeats(input_df)
    assert result_df.dtypes == input_df.dtypes
    expected = [
        (1, "first  one", 10),
        (2, "second: two", 11),
        (4, None, -1),
        (5, "", -1),
        (None, "clean", -1),
    ]
    assert collect_row_counts(result_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).isEmpty()


def test_repeated_passages_reports_every_document(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, span_count) in zip(
            rows, remove_repeated_spans([text for _, text in rows], 200)
        )
    ]
    assert collect_row_counts(repeated_passages(spark, small_dir)) == Counter(expected)
