"""Check that streaming results are unaffected by micro-batch boundaries and mid-batch failures."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import (
    SAMPLE_TRANSACTIONS,
    make_arrow_table,
    make_feed_message,
    transaction,
    write_delivery,
)
from tests.comparing import assert_matches_sql, collect_sorted_records, values
from tests.odd_tables import generate_edge_case_tables
from tests.stopping import stopping_at
from tillwatch.jobs.training import train_and_save
from tillwatch.models.classifiers import logistic_regression, random_forest
from tillwatch.plans.catalog import discover_queries, get_reference_sql
from tillwatch.sources.csv_files import stream_raw_lines
from tillwatch.sources.inputs import card_transactions
from tillwatch.streaming import cards, ingest, scoring
from tillwatch.streaming.inbox import feed_stream, score_stream

MESSAGES = sorted(
    generate_edge_case_tables()["transaction_feed"], key=lambda row: row["received_at"]
)


def _write_to_inbox(inbox: Path, rows, table_name="transaction_feed") -> str:
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )
    return str(inbox)


def _assert_stream_matches_sql(job, data_dir):
    assert_matches_sql(
        job.result(),
        get_reference_sql(discover_queries()[f"stream_{job.name}"]),
        data_dir,
    )


def _job_factory(job_class):
    return lambda warehouse, data_dir: job_class(warehouse.spark, warehouse.root)


def _job_factory_with_history(job_class):
    return lambda warehouse, data_dir: job_class(
        card_transactions(warehouse.spark, data_dir), warehouse.root
    )


def test_micro_batch_writes_only_changed_sessions(spark, tmp_path):
    job = cards.CardSessions(spark, str(tmp_path / "root"))
    messages = [
        make_feed_message(n, transaction(n, "2025-04-14 10:00", card_id=f"CARD-{n}"))
        for n in range(100)
    ]
    job.catch_up(feed_stream(spark, _write_to_inbox(tmp_path / "inbox", messages)))
    files_before = set(job.result().inputFiles())
    job.catch_up(
        feed_stream(
            spark,
            _write_to_inbox(
                tmp_path / "inbox",
                [make_feed_message(100, transaction(100, "2025-04-14 10:05"))],
            ),
        )
    )
    assert job.result().count() == 100
    assert (
        spark.read.parquet(*set(job.result().inputFiles()) - files_before).count() == 2
    )


@pytest.mark.parametrize("scores_first", [True, False])
def test_score_join_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, scores_first
):
    job = scoring.ScoreJoin(spark, str(tmp_path / "root"), "incumbent")
    batches = [(MESSAGES, []), ([], generate_edge_case_tables()["risk_scores"])]
    for messages, scores in reversed(batches) if scores_first else batches:
        feed_dir = _write_to_inbox(tmp_path / "feed", messages)
        scores_dir = _write_to_inbox(tmp_path / "scores", scores, "risk_scores")
        job.catch_up(feed_stream(spark, feed_dir), score_stream(spark, scores_dir))
    _assert_stream_matches_sql(job, odd_dir)


def test_late_message_merges_sessions_across_midnight(spark, tmp_path):
    job = cards.CardSessions(spark, str(tmp_path / "root"))
    initial_messages = [
        make_feed_message(1, transaction(1, "2025-04-14 23:40")),
        make_feed_message(2, transaction(2, "2025-04-15 00:40")),
    ]
    job.catch_up(
        feed_stream(spark, _write_to_inbox(tmp_path / "inbox", initial_messages))
    )
    assert job.result().count() == 2

    late_message = make_feed_message(
        3,
        transaction(3, "2025-04-15 00:10", "99.00", is_fraud=True),
        timedelta(hours=24),
    )
    job.catch_up(
        feed_stream(spark, _write_to_inbox(tmp_path / "inbox", [late_message]))
    )
    merged_session = (
        "CARD-1",
        datetime(2025, 4, 14, 23, 40),
        datetime(2025, 4, 15, 0, 40),
        3,
        True,
        Decimal("99.00"),
    )
    assert job.result().collect() == [merged_session]


def test_deduplication_evicts_expired_state(spark, tmp_path):
    job = ingest.FeedDeduplication(spark, str(tmp_path / "root"))
    for day in (1, 10, 20):
        messages = [
            make_feed_message(day * 100 + n, transaction(n, f"2025-04-{day:02d}"))
            for n in range(50)
        ]
        query = job.start(
            feed_stream(spark, _write_to_inbox(tmp_path / "inbox", messages))
        )
        query.awaitTermination()
    assert job.result().count() == 150
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 100


def test_score_join_evicts_expired_state(spark, tmp_path):
    job = scoring.ScoreJoin(spark, str(tmp_path / "root"), "incumbent")
    for day in (1, 10, 20):
        payment = transaction(day, f"2025-04-{day:02d} 10:30")
        score_record = payment | {
            "scorer": "incumbent",
            "scored_at": payment["tx_timestamp"],
            "score": 0.5,
        }
        feed_dir = _write_to_inbox(tmp_path / "feed", [make_feed_message(day, payment)])
        scores_dir = _write_to_inbox(tmp_path / "scores", [score_record], "risk_scores")
        query = job.start(feed_stream(spark, feed_dir), score_stream(spark, scores_dir))
        query.awaitTermination()
    assert values(job.result(), "score") == [0.5] * 3
    assert all(
        operator["numRowsRemoved"] > 0
        for operator in query.lastProgress["stateOperators"]
    )


def test_most_duplicates_are_dropped_before_state_store(spark, tmp_path):
    job = ingest.FeedDeduplication(spark, str(tmp_path / "root"))
    query = job.start(
        feed_stream(
            spark,
            _write_to_inbox(
                tmp_path / "inbox", [make_feed_message(1, transaction(1))] * 50_000
            ),
        )
    )
    query.awaitTermination()
    assert job.result().count() == 1
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_csv_ingest_is_exactly_once_after_failure_between_table_writes(spark, tmp_path):
    job = ingest.CsvIngest(spark, str(tmp_path / "root"))
    landing_dir = tmp_path / "landing"
    # The extra line is synthetic test data and is intentionally malformed.
    write_delivery(
        landing_dir,
        "2024-01-08",
        SAMPLE_TRANSACTIONS + SAMPLE_TRANSACTIONS[:1],
        'TX-7,"open',
    )
    with stopping_at("landing_quarantine"):
        job.catch_up(stream_raw_lines(spark, str(landing_dir)))
    write_delivery(
        landing_dir,
        "2024-01-15",
        [transaction(8), transaction(9, currency="EURO")],
        name="b.csv",
    )
    job.catch_up(stream_raw_lines(spark, str(landing_dir)))

    assert values(job.result(), "file_name") == ["a.csv"] * 7 + ["b.csv"]
    quarantine_df = (
        job.table(ingest.LANDING_QUARANTINE)
        .read()
        .select("file_name", "line_no", "reason")
    )
    assert sorted(quarantine_df.collect()) == [
        ("a.csv", 9, "quoting"),
        ("b.csv", 3, "currency_length"),
    ]


@pytest.mark.parametrize("learner", [logistic_regression, random_forest])
def test_predicted_frauds_create_alerts_with_scores(
    spark, warehouse, frame, tmp_path, learner
):
    train_and_save(frame(SAMPLE_TRANSACTIONS), str(tmp_path / "model"), learner)
    job = scoring.ModelScoring(warehouse, str(tmp_path / "model"))
    unlabelled = [
        make_feed_message(n, payment, is_fraud=False)
        for n, payment in enumerate(SAMPLE_TRANSACTIONS)
    ]
    job.catch_up(
        feed_stream(spark, _write_to_inbox(tmp_path / "inbox", unlabelled * 2))
    )
    flagged = collect_sorted_records(job.result().filter("prediction = 1"))
    assert [row["transaction_id"] for row in flagged] == [
        "TX-00002",
        "TX-00003",
        "TX-00004",
    ]
    for table in warehouse.alert_tables:
        assert values(table.read(), "fraud_score", "transaction_id") == pytest.approx(
            [row["score"] for row in flagged]
        )


def test_score_join_uses_rocksdb_and_restores_session_config(spark, tmp_path):
    job = scoring.ScoreJoin(spark, str(tmp_path / "root"), "incumbent")
    feed_dir = _write_to_inbox(tmp_path / "feed", MESSAGES[:5])
    scores_dir = _write_to_inbox(tmp_path / "scores", [], "risk_scores")
    query = job.start(feed_stream(spark, feed_dir), score_stream(spark, scores_dir))
    query.awaitTermination()
    operators = query.lastProgress["stateOperators"]
    assert operators and all(
        "rocksdbSstFileSize" in operator["customMetrics"] for operator in operators
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
