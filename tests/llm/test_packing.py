from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.texts import (
    checksum,
    edge_case_documents,
    generate_text,
    read_table_rows,
    reference_token_ids,
    with_conflicting_columns,
)
from tillwatch.llm.packing import fill_gaps, first_fit_decreasing, pack_documents
from tillwatch.llm.queries import packed_pieces


@pytest.mark.parametrize("count", [0, 1, 2, 37, 256, 257])
def test_first_fit_decreasing_matches_linear_scan(count):
    sizes = random.Random(count).choices(range(1, 51), k=count)
    expected_bins = []
    for item in sorted(range(count), key=lambda item: -sizes[item]):
        candidate_bins = [
            items
            for items in expected_bins
            if sum(sizes[other] for other in items) + sizes[item] <= 50
        ]
        if candidate_bins:
            candidate_bins[0].append(item)
        else:
            expected_bins.append([item])
    assert [
        [piece.item for piece in pieces] for pieces in first_fit_decreasing(sizes, 50)
    ] == expected_bins


def test_fill_gaps_splits_items_to_reduce_padding():
    bins = fill_gaps(first_fit_decreasing([51] * 200, 100), 100, max_padding=0.01)
    assert len(bins) == 103
    assert max(sum(piece.length for piece in pieces) for pieces in bins) == 100
    coverage = Counter(
        (item, start + offset)
        for pieces in bins
        for item, start, length in pieces
        for offset in range(length)
    )
    assert coverage == Counter(
        (item, offset) for item in range(200) for offset in range(51)
    )


def test_edge_case_documents_are_split_only_when_over_sequence_length(
    documents, encoder
):
    rows = edge_case_documents() + [
        (doc_id, generate_text(doc_id, doc_id % 45)) for doc_id in range(300)
    ]
    docs_df = with_conflicting_columns(documents(rows))
    sequences = pack_documents(
        docs_df, encoder, sequence_length=200, group_bytes=50_000, max_padding=1
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert len({row.sequence_id >> 32 for row in sequences}) > 3

    actual_pieces = Counter()
    for row in sequences:
        token_ids = np.frombuffer(row.input_ids, "<u4").tolist()
        assert [*row.offsets, row.n_tokens] == list(accumulate(row.lengths, initial=0))
        assert len(token_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 200
        ) and not any(token_ids[row.n_tokens :])
        for doc_id, start, doc_length, offset, length in zip(
            row.doc_ids, row.starts, row.doc_tokens, row.offsets, row.lengths
        ):
            actual_pieces[
                doc_id, start, doc_length, tuple(token_ids[offset : offset + length])
            ] += 1
    assert actual_pieces == Counter(
        (doc_id, start, len(token_ids), tuple(token_ids[start : start + 200]))
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
        for start in range(0, len(token_ids), 200)
    )


def test_power_of_two_length_is_not_padded_and_empty_input_returns_no_rows(
    documents, encoder
):
    (row,) = pack_documents(
        documents([(doc_id, None) for doc_id in range(4)]), encoder
    ).collect()
    assert np.frombuffer(row.input_ids, "<u4").tolist() == [2, 2, 2, 2]
    assert pack_documents(documents([]), encoder).isEmpty()


def test_query_packs_each_token_exactly_once_with_low_padding(spark, small_dir):
    doc_ids, texts = zip(*read_table_rows(small_dir, "documents", "doc_id", "text"))
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(texts)))
    pieces = packed_pieces(spark, small_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == checksum(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 4096
        and 4096 * (len(sequence_lengths) - 1) < 1.01 * sequence_lengths.total()
    )
