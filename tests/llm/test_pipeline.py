from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.texts import (
    apply_random_edits,
    generate_text,
    reference_token_ids,
    with_conflicting_columns,
)
from tillwatch.runtime import create_small_dataframe


@pytest.fixture
def corpus_dir(spark, documents, tmp_path):
    def write_corpus(rows, labels, benchmark):
        with_conflicting_columns(documents(rows)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ).write.parquet(f"{tmp_path}/labels.parquet")
        create_small_dataframe(
            spark, benchmark, "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    passage = generate_text(1000, 60)
    benchmark_item = generate_text(1001, 30)
    clean_docs = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)} | {
        60: None,
        61: "",
    }
    # Add synthetic low-quality documents, duplicates, a repeated passage and a leaked benchmark item.
    rows = [
        *clean_docs.items(),
        *[(100 + n, generate_text(100 + n, 80).replace(" ", "!! ")) for n in range(10)],
    ]
    rows += [
        (200, clean_docs[1]),
        (201, apply_random_edits(clean_docs[2], 1, 1)),
        (3, clean_docs[3]),
    ]
    rows += [
        (300, f"{generate_text(300, 150)}<{passage}>"),
        (301, f"[{passage}]{generate_text(301, 150)}"),
    ]
    rows += [(400, f"{generate_text(400, 99)} {benchmark_item}")]
    labels = [(doc_id, 1, 0) for doc_id in range(30)] + [(100, 0, 0), (31, None, None)]

    chunks_by_doc = {}
    for row in corpus_pipeline.run(
        spark, corpus_dir(rows, labels, [(1, benchmark_item)])
    ).collect():
        for doc_id, start, offset, length in zip(
            row.doc_ids, row.starts, row.offsets, row.lengths
        ):
            ids = np.frombuffer(row.input_ids, "<u4")[offset : offset + length].tolist()
            chunks_by_doc.setdefault(doc_id, []).append((start, ids))
    expected = clean_docs | {
        300: f"{generate_text(300, 150)}<>",
        301: f"[]{generate_text(301, 150)}",
    }
    actual = {
        doc_id: [token for _, ids in sorted(chunks) for token in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert actual == dict(zip(expected, reference_token_ids(list(expected.values()))))


def test_empty_input_returns_no_sequences(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([], [], [])).isEmpty()
