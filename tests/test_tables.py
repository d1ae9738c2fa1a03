"""Check that warehouse table writes are atomic and rewrite only the affected data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from tests.building import SAMPLE_TRANSACTIONS, transaction
from tests.comparing import collect_sorted_records, values
from tillwatch.sources.folders import Folder
from tillwatch.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse, frame):
    warehouse.transactions.replace(frame(SAMPLE_TRANSACTIONS))
    return warehouse.transactions


def test_ensure_tables_creates_missing_and_preserves_existing(warehouse, table):
    warehouse.ensure_tables()
    assert all(tbl.exists() for tbl in warehouse.tables)
    assert [tbl.read().count() for tbl in warehouse.tables] == [6, 0, 0, 0, 0, 0, 0]


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "city", when(col("is_fraud"), raise_error(lit("disk full")))
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, progress={"batch_id": 1})
    assert (
        collect_sorted_records(table.read()) == SAMPLE_TRANSACTIONS
        and table.progress() == {}
    )


def test_task_retries_do_not_duplicate_rows(table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table.replace(table.read().mapInArrow(fail_on_first_attempt, table.spec.ddl))
    assert collect_sorted_records(table.read()) == SAMPLE_TRANSACTIONS


def test_reads_have_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.replace(frame([]))
    assert (snapshot_df.count(), table.read().count()) == (6, 0)
    assert len(table.unused_folders()) == 2


def test_compaction_after_upsert_rewrites_only_affected_partitions(table, frame):
    first_day_files, last_day_files = (
        table.read([day]).inputFiles() for day in ("2024-01-01", "2024-01-07")
    )
    changes = [SAMPLE_TRANSACTIONS[5] | {"city": None}, transaction(7, "2024-01-08")]
    table.upsert(frame(changes), removed=frame(SAMPLE_TRANSACTIONS[4:5]))
    assert collect_sorted_records(table.read()) == SAMPLE_TRANSACTIONS[:4] + changes
    table.compact()
    assert collect_sorted_records(table.read()) == SAMPLE_TRANSACTIONS[:4] + changes
    assert set(first_day_files) <= set(table.read().inputFiles()) and not set(
        last_day_files
    ) & set(table.read().inputFiles())


def test_other_session_reads_latest_version_by_table_name(spark, tmp_path, frame):
    warehouse = Warehouse(spark, str(tmp_path), namespace="by_name")
    other_session = spark.newSession()
    warehouse.ensure_tables()
    assert other_session.table("by_name.transactions").dtypes == frame([]).dtypes
    for rows in (SAMPLE_TRANSACTIONS, SAMPLE_TRANSACTIONS[:2]):
        warehouse.transactions.replace(frame(rows))
        assert (
            collect_sorted_records(
                other_session.sql("SELECT * FROM by_name.transactions")
            )
            == rows
        )
    warehouse.transactions.upsert(frame(SAMPLE_TRANSACTIONS[1:4]))
    assert (
        collect_sorted_records(other_session.sql("SELECT * FROM by_name.transactions"))
        == SAMPLE_TRANSACTIONS[:4]
    )


def test_compaction_merges_appended_files_and_keeps_rows_and_progress(table, frame):
    table.append(frame([transaction(7, "2024-01-07")]), progress={"batch_id": 3})
    rows = collect_sorted_records(table.read())
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted_records(table.read()) == rows and table.progress() == {
        "batch_id": 3
    }


def test_publish_rejects_conflicting_write_of_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1.json", "second")
    assert folder.read("1.json") == "first"
