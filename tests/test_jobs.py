"""Tests for batch jobs: all-or-nothing input validation, idempotency and failure recovery."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, to_date

from tests.building import (
    SAMPLE_TRANSACTIONS,
    make_feed_message,
    transaction,
    write_delivery,
)
from tests.comparing import assert_matches_sql, collect_sorted_records, values
from tests.stopping import stopping_at
from tillwatch.jobs import analysis, full_run, incremental, loading, merging, publishing
from tillwatch.operators.constraints import ConstraintError
from tillwatch.plans.catalog import get_reference_sql
from tillwatch.plans.marts.queries import daily_mart_refresh
from tillwatch.sources.csv_files import read_lines
from tillwatch.sources.inputs import card_transactions, transaction_feed
from tillwatch.sources.warehouse import Warehouse

# Synthetic CSV line, intentionally truncated.
TRUNCATED_LINE = "TX-00099,2024-01-01T00:00:00,CARD-1"


def _snapshot_warehouse(warehouse):
    return {
        table.spec.name: sorted(table.read().collect(), key=repr)
        for table in warehouse.tables
    }


class TestLoading:
    def test_failed_reload_reports_all_violations_and_keeps_existing_rows(
        self, warehouse, frame
    ):
        loading.reload_transactions(frame(SAMPLE_TRANSACTIONS), warehouse.transactions)
        invalid_records = {
            "amount_non_negative": transaction(1, amount="-0.01"),
            "currency_length": transaction(2, currency="EURO"),
            "transaction_id_length": transaction(3, transaction_id="x" * 21),
            "card_id_not_null": transaction(4, card_id=None),
            "is_fraud_not_null": transaction(5, is_fraud=None),
            "primary_key": transaction(5),
        }
        with pytest.raises(ConstraintError) as exc_info:
            loading.reload_transactions(
                frame(invalid_records.values()), warehouse.transactions
            )
        assert exc_info.value.violations == dict.fromkeys(invalid_records, 1)
        assert (
            collect_sorted_records(warehouse.transactions.read()) == SAMPLE_TRANSACTIONS
        )

    def test_missing_label_column_defaults_to_false(self, warehouse, frame):
        loading.reload_transactions(
            frame(SAMPLE_TRANSACTIONS).drop("is_fraud"), warehouse.transactions
        )
        assert values(warehouse.transactions.read(), "is_fraud") == [False] * 6

    def test_loads_and_reports_only_latest_valid_delivery(
        self, warehouse, tmp_path, caplog
    ):
        landing_dir = tmp_path / "landing"
        write_delivery(landing_dir, "2024-01-01", [transaction(50)])
        write_delivery(landing_dir, "2024-01-08", SAMPLE_TRANSACTIONS)
        write_delivery(landing_dir, "2024-01-15", [transaction(51)], TRUNCATED_LINE)
        write_delivery(landing_dir, "2024-01-22", [transaction(52, country="QMX")])
        for name in ("a.csv", "b.csv"):
            write_delivery(landing_dir, "2024-01-29", [transaction(53)], name=name)
        with caplog.at_level(logging.INFO, "tillwatch"):
            assert loading.load_deliveries(str(landing_dir), warehouse.transactions)
        assert (
            collect_sorted_records(warehouse.transactions.read()) == SAMPLE_TRANSACTIONS
        )
        assert caplog.text.count("is rejected") == 3
        assert caplog.messages[-2].split()[-3:] == ["6", "3", "50.00"]
        assert caplog.messages[-1].split()[-6:] == [
            "tech",
            "3",
            "groceries",
            "2",
            "taxi",
            "1",
        ]

    @pytest.mark.parametrize("lines, rows_left", [([TRUNCATED_LINE], 6), ([], 0)])
    def test_invalid_delivery_preserves_table_and_empty_delivery_truncates_it(
        self, warehouse, frame, tmp_path, lines, rows_left
    ):
        warehouse.transactions.replace(frame(SAMPLE_TRANSACTIONS))
        loading.load_deliveries(
            write_delivery(tmp_path / "landing", "2024-01-15", [], *lines),
            warehouse.transactions,
        )
        assert warehouse.transactions.read().count() == rows_left

    def test_quarantine_records_source_location_and_reason(
        self, spark, warehouse, tmp_path
    ):
        payments = [
            transaction(1),
            transaction(1, amount="11.00"),
            transaction(1, amount="-1", currency="EURO"),
        ]
        landing_dir = write_delivery(
            tmp_path / "landing", "2024-01-08", payments, TRUNCATED_LINE
        )
        loading.load_with_quarantine(read_lines(spark, landing_dir), warehouse)
        invalid, malformed = collect_sorted_records(
            warehouse.table(loading.CSV_QUARANTINE).read(), "line_no"
        )
        assert collect_sorted_records(warehouse.transactions.read()) == [payments[1]]
        assert (invalid["line_no"], invalid["reason"]) == (
            4,
            "amount_non_negative,currency_length",
        )
        assert list(malformed.values()) == [
            date(2024, 1, 8),
            "a.csv",
            5,
            TRUNCATED_LINE,
            "malformed",
            "field_count",
        ]


class TestPublishing:
    def test_aggregation_includes_duplicates_and_reports_skipped_lines(
        self, warehouse, tmp_path, caplog
    ):
        undated = transaction(7, tx_timestamp=None)
        payments = [*SAMPLE_TRANSACTIONS, SAMPLE_TRANSACTIONS[0], undated]
        landing_dir = write_delivery(
            tmp_path / "landing",
            "2024-01-08",
            payments,
            TRUNCATED_LINE,
            "",
            TRUNCATED_LINE,
        )
        with caplog.at_level(logging.INFO, "tillwatch"):
            publishing.aggregate_deliveries(landing_dir, warehouse)
        assert caplog.messages[-1].split()[-4:] == ["8", "3", "37.50", "2"]

    def test_constraint_violation_blocks_only_affected_mart(self, warehouse, frame):
        publishing.write_aggregates(frame(SAMPLE_TRANSACTIONS), warehouse)
        publishing.publish_marts(warehouse)
        hourly_df = warehouse.marts["fraud_by_hour"].read()
        publishing.write_aggregates(frame(SAMPLE_TRANSACTIONS[:1]), warehouse)
        shifted_df = hourly_df.withColumn("hour_of_day", col("hour_of_day") + 1)
        warehouse.write_aggregate(
            "fraud_by_hour", shifted_df.select(*reversed(hourly_df.columns))
        )
        with pytest.raises(ConstraintError, match=r"hour_of_day_range \(1\)"):
            publishing.publish_marts(warehouse)
        assert collect_sorted_records(
            warehouse.marts["fraud_by_hour"].read()
        ) == collect_sorted_records(hourly_df)
        assert values(warehouse.marts["fraud_by_country"].read(), "country") == ["QM"]

    def test_eda_writes_all_output_tables(self, spark, frame, tmp_path):
        analysis.run_eda(frame(SAMPLE_TRANSACTIONS), str(tmp_path))
        assert {
            path.name: spark.read.parquet(str(path)).count()
            for path in tmp_path.iterdir()
        } == {
            "summary_statistics": 8,
            "amount_box_stats": 4,
            "amount_histogram": 100,
            "class_balance": 2,
            "country_rates": 4,
            "hourly_rates": 5,
        }


class TestFullRun:
    def test_rerun_after_failure_at_each_stage_matches_uninterrupted_run(
        self, spark, warehouse, tmp_path
    ):
        landing_dir = write_delivery(
            tmp_path / "landing", "2024-01-08", SAMPLE_TRANSACTIONS
        )
        baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
        full_run.run_batch(landing_dir, baseline_warehouse)
        for table_name in ("transactions", "alerts_by_day", "mart_fraud_by_hour"):
            with stopping_at(table_name):
                full_run.run_batch(landing_dir, warehouse)
        full_run.run_batch(landing_dir, warehouse)
        assert _snapshot_warehouse(warehouse) == _snapshot_warehouse(baseline_warehouse)

    def test_stale_marts_fail_reconciliation(self, warehouse, frame):
        warehouse.transactions.replace(frame(SAMPLE_TRANSACTIONS))
        with pytest.raises(full_run.ReconciliationError):
            full_run.reconcile(warehouse)


class TestMerging:
    def test_merge_recovers_without_data_loss_and_is_idempotent(self, warehouse, frame):
        updated = SAMPLE_TRANSACTIONS[5] | {
            "tx_timestamp": datetime(2024, 1, 9),
            "city": None,
        }
        inserted = transaction(7)
        messages = [
            make_feed_message(3, updated),
            make_feed_message(1, SAMPLE_TRANSACTIONS[5]),
            make_feed_message(2, inserted),
            make_feed_message(4, inserted, country="???"),
        ]
        feed_df = frame(messages + messages[-1:], "transaction_feed")
        warehouse.transactions.replace(frame(SAMPLE_TRANSACTIONS))
        with stopping_at("transactions"):
            merging.merge_feed(feed_df, warehouse)
        assert (
            collect_sorted_records(warehouse.transactions.read()) == SAMPLE_TRANSACTIONS
        )

        assert values(merging.merge_feed(feed_df, warehouse), "outcome") == [
            "updated",
            "inserted",
        ]
        assert merging.merge_feed(feed_df, warehouse).isEmpty()
        assert collect_sorted_records(warehouse.transactions.read()) == [
            *SAMPLE_TRANSACTIONS[:5],
            updated,
            inserted,
        ]
        assert values(
            warehouse.table(merging.FEED_QUARANTINE).read(), "broken_rules"
        ) == ["country_length"]


class TestDailyMart:
    def test_refresh_rewrites_only_affected_partitions_and_rerun_is_noop(
        self, frame, tmp_path
    ):
        history_df = frame(SAMPLE_TRANSACTIONS)
        root = str(tmp_path)
        correction = make_feed_message(
            1,
            SAMPLE_TRANSACTIONS[3],
            timedelta(days=2),
            category="tech",
            amount=Decimal("1.00"),
        )
        feed_df = frame(
            [correction, make_feed_message(2, transaction(7, "2024-01-20"))],
            "transaction_feed",
        )
        initial_files = set(
            incremental.refresh_daily_mart(
                history_df, feed_df, root, date(2024, 1, 8)
            ).inputFiles()
        )
        corrected_df = incremental.refresh_daily_mart(
            history_df, feed_df, root, date(2024, 1, 9)
        )
        rerun_df = incremental.refresh_daily_mart(
            history_df, feed_df, root, date(2024, 1, 9)
        )
        assert [
            "2024-01-07" in path
            for path in set(corrected_df.inputFiles()) - initial_files
        ] == [True]
        assert set(rerun_df.inputFiles()) == set(corrected_df.inputFiles())
        assert corrected_df.filter("tx_date = '2024-01-07'").drop("tx_date").orderBy(
            "category"
        ).collect() == [
            ("groceries", 1, 0, Decimal("2.01"), 0, 0),
            ("tech", 2, 1, 101, 1, 50),
        ]

    def test_daily_increments_match_full_recomputation_after_failure(
        self, spark, odd_dir, tmp_path
    ):
        history_df = card_transactions(spark, odd_dir)
        feed_df = transaction_feed(spark, odd_dir)
        mart = incremental.IncrementalMart(
            history_df, str(tmp_path), incremental.DAILY_CATEGORY_MART, ledger_steps=2
        )
        daily_batches = [
            feed_df.filter(to_date("received_at") == day)
            for day in reversed(incremental.get_received_dates(feed_df))
        ]
        with stopping_at(mart.ledger.spec.name, after_write=True):
            mart.apply(daily_batches[-2])
        for batch_df in daily_batches:
            mart.apply(batch_df)
        assert len(mart.ledger.partitions()) <= 3 < len(daily_batches)
        assert_matches_sql(mart.read(), get_reference_sql(daily_mart_refresh), odd_dir)
