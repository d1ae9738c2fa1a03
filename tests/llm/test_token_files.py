from __future__ import annotations

import random
import shutil
from collections import Counter
from itertools import accumulate, chain

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.texts import (
    collect_row_counts,
    checksum,
    edge_case_documents,
    generate_text,
    read_table_rows,
    tokenizer_path,
    reference_token_ids,
    with_conflicting_columns,
)
from tillwatch.llm import token_files, tokenizing
from tillwatch.llm.queries import END_ID, token_file_index, word_encoder
from tillwatch.llm.token_files import TokenFile, index_token_files, write_token_files
from tillwatch.llm.tokenizing import TextEncoder


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(spark, name, by_words):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aB'sS \n\t\x0b\x1f.,1é\u0301\u00a0\u2028Σ字", k=60))
        for _ in range(300)
    ]
    texts = random_texts + [text for _, text in edge_case_documents()]
    encoder = TextEncoder(spark, tokenizer_path(name), END_ID)
    assert encoder.by_words == by_words
    assert _encode_texts(encoder, random_texts[:200]) == reference_token_ids(
        random_texts[:200], name
    )
    assert (
        _encode_texts(encoder, texts)
        == _encode_texts(encoder, texts)
        == reference_token_ids(texts, name)
    )


def test_word_cache_resets_when_full(spark, monkeypatch):
    for name, value in {
        "_SLOT_BITS": 8,
        "_MOST_WORDS": 150,
        "_MOST_IDS": 400,
        "_WORDS_AT_ONCE": 64,
    }.items():
        monkeypatch.setattr(tokenizing, name, value)
    texts = [generate_text(seed, 500) for seed in range(4)]
    assert _encode_texts(word_encoder(spark), texts) == reference_token_ids(texts)


def test_edge_case_documents_round_trip_in_order(spark, documents, encoder, tmp_path):
    rows = (
        edge_case_documents()
        + [(n, generate_text(n, 7 * n)) for n in range(40)]
        + [(41, generate_text(41, 1000) * 250)]
    )
    output_dir = str(tmp_path / "with space")
    manifest = write_token_files(
        with_conflicting_columns(documents(rows)),
        output_dir,
        encoder,
        sequence_length=64,
    )
    files = manifest.orderBy("first_token").collect()
    assert len(files) > 1
    # An orphan file left by a failed task attempt must be ignored.
    shutil.copy(
        f"{output_dir}/{files[0].file}", f"{output_dir}/tokens-00000000-lost.arrows"
    )

    index = index_token_files(spark, output_dir).orderBy("start").collect()
    expected = zip(rows, reference_token_ids([text for _, text in rows]))
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in index
    ) == Counter((doc_id, len(ids), checksum(ids)) for (doc_id, _), ids in expected)
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index),
    ][:-1]
    assert [row.doc_id for row in index] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]


def test_sequence_reads_are_zero_copy(documents, encoder, tmp_path):
    text = generate_text(1, 1000) * 250
    (entry,) = write_token_files(
        documents([(5, text)]), str(tmp_path), encoder, sequence_length=1000
    ).collect()
    (ids,) = reference_token_ids([text])
    allocated_before = pa.total_allocated_bytes()
    token_file = TokenFile(f"{tmp_path}/{entry.file}")
    sequences = [token_file[i] for i in range(len(token_file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(token_file.batches) > 1 and len(token_file) == entry.n_sequences

    def flatten_column(name):
        return list(
            chain.from_iterable(sequence[name].to_pylist() for sequence in sequences)
        )

    padding = -len(ids) % 1000
    assert flatten_column("input_ids") == ids + [0] * padding
    assert flatten_column("attention_mask") == [True] * len(ids) + [False] * padding
    assert flatten_column("document_starts") == [True] + [False] * (
        len(ids) + padding - 1
    )
    assert flatten_column("doc_ids") == [5]


def test_task_retries_do_not_lose_or_duplicate_documents(
    spark, documents, encoder, tmp_path, monkeypatch
):
    def fail_first_attempt(*args, original_batches=token_files._batches):
        yield from original_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_batches", fail_first_attempt)
    manifest = write_token_files(
        documents([(n, "a") for n in range(50)]), str(tmp_path), encoder
    )
    assert len(list(tmp_path.glob("*.arrows"))) == 2 * manifest.count()
    assert collect_row_counts(
        index_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == Counter((n, 2 * n) for n in range(50))


def test_empty_input_writes_no_token_files_and_existing_output_is_rejected(
    spark, documents, encoder, tmp_path
):
    assert write_token_files(documents([]), str(tmp_path), encoder).isEmpty()
    assert index_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents([]), str(tmp_path), encoder)


def test_token_file_index_covers_every_document(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    ids = reference_token_ids(texts)
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert collect_row_counts(token_file_index(spark, small_dir)) == Counter(expected)
