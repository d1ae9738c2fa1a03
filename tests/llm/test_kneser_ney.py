from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.brute_force import KneserNey
from tests.llm.texts import (
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)
from tillwatch.llm import kneser_ney
from tillwatch.llm.kneser_ney import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tillwatch.llm.queries import language_model_scores


def _generate_sentences(seed, count):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    return [
        (doc_id, " ".join(rng.choices(words, weights, k=rng.randrange(40))))
        for doc_id in range(count)
    ]


def _assert_scores(scored_rows, rows, reference_model):
    actual = [
        (row.doc_id or 0, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in scored_rows
    ]
    expected = [(doc_id or 0, *reference_model.scores(text)) for doc_id, text in rows]
    np.testing.assert_allclose(sorted(actual), sorted(expected), rtol=1e-9)


def test_reference_model_probabilities_sum_to_one_in_each_context():
    model = KneserNey([text for _, text in _generate_sentences(1, 200)], 3)
    for context in [
        ("start", "start"),
        ("start", b"w0"),
        (b"w0", b"w1"),
        (b"new", b"w2"),
        (b"new", b"new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (3, 3), (4, 256)])
def test_scores_match_reference_model(
    spark, documents, tmp_path, monkeypatch, order, fan_out
):
    monkeypatch.setattr(kneser_ney, "_TOKENS_AT_ONCE", 4000)
    train_rows = _generate_sentences(1, 200) + edge_case_documents()
    train_language_model(
        with_conflicting_columns(documents(train_rows)),
        str(tmp_path),
        order,
        8000,
        fan_out,
    )
    model = load_language_model(spark, str(tmp_path))
    assert min(model.shards) > 3
    rows = train_rows + [
        (500 + doc_id, f"{text} unseen W1")
        for doc_id, text in _generate_sentences(2, 50)
    ]
    reference_model = KneserNey([text for _, text in train_rows], order)
    _assert_scores(
        score_documents(documents(rows), model).collect(), rows, reference_model
    )


def test_executors_fetch_model_from_remote_storage(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_mounted", lambda model: False)
    rows = _generate_sentences(1, 30)
    model = train_language_model(documents(rows), str(tmp_path), order=2)
    _assert_scores(
        score_documents(documents(rows), model).collect(),
        rows,
        KneserNey([text for _, text in rows], 2),
    )


def test_task_retry_after_shard_write_does_not_double_count(
    documents, tmp_path, monkeypatch
):
    def write_then_fail_first_attempt(*args, original_write=kneser_ney.write_shard):
        original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(kneser_ney, "write_shard", write_then_fail_first_attempt)
    rows = _generate_sentences(1, 30)
    model = train_language_model(documents(rows), str(tmp_path), shard_tokens=300)
    _assert_scores(
        score_documents(documents(rows), model).collect(),
        rows,
        KneserNey([text for _, text in rows], 3),
    )


def test_model_trained_on_empty_input_has_no_known_tokens(documents, tmp_path):
    model = train_language_model(documents([]), str(tmp_path))
    assert score_documents(documents([]), model).isEmpty()
    assert tuple(score_documents(documents([(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = KneserNey(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    scored_rows = language_model_scores(spark, small_dir).collect()
    _assert_scores(scored_rows, rows, reference_model)
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {reference_model.words.total()}
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
