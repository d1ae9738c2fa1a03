"""Tests for CSV round trips and stable line numbering across input splits."""

from __future__ import annotations

import csv
from datetime import date

import pytest

from tests.building import SAMPLE_TRANSACTIONS, transaction, write_delivery
from tests.comparing import collect_sorted_records, run_sql
from tillwatch.jobs.loading import load_deliveries
from tillwatch.operators.deliveries import is_record
from tillwatch.plans.catalog import get_reference_sql
from tillwatch.plans.ingestion.queries import export_transactions_csv
from tillwatch.runtime import session_setting
from tillwatch.sources import csv_files
from tillwatch.sources.inputs import card_transactions, csv_lines


def _read_raw_records(path):
    """Return a file's unparsed CSV records, treating quoted line breaks as part of the record."""
    records, buffer = [], ""
    for line in path.read_bytes().decode().split("\n")[:-1]:
        buffer += line + "\n"
        if buffer.count('"') % 2 == 0:
            records, buffer = [*records, buffer[:-1]], ""
    return records


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_export_writes_header_and_each_record_once(spark, request, tmp_path, tables):
    transactions = card_transactions(
        spark, request.getfixturevalue(tables)
    ).repartition(3)
    csv_files.write_csv(transactions, str(tmp_path / "export"))
    files = [_read_raw_records(path) for path in tmp_path.glob("export/*.csv")]
    assert files and all(file[0] == csv_files.HEADER for file in files)
    _, reference_rows = run_sql(
        get_reference_sql(export_transactions_csv), request.getfixturevalue(tables)
    )
    expected = sorted(record for _, record in reference_rows)
    assert sorted(record for file in files for record in file[1:]) == expected


def test_export_quotes_first_field_only_when_needed(frame, tmp_path):
    ids = ["#1", " 2", "", '"4', "\t5", "6\\", "\ufeff7"]
    transactions = frame([transaction(0, transaction_id=tx_id) for tx_id in ids])
    csv_files.write_csv(transactions, str(tmp_path / "export"))
    raw_records = [
        record
        for path in tmp_path.glob("export/*.csv")
        for record in _read_raw_records(path)[1:]
    ]
    first_fields = ['"""4"' if tx_id == '"4' else tx_id for tx_id in ids]
    assert sorted(record.split(",")[0] for record in raw_records) == sorted(
        first_fields
    )
    reloaded_df = csv_files.read_exported_records(
        transactions.sparkSession, str(tmp_path / "export")
    )
    assert sorted(reloaded_df.collect()) == sorted(
        zip([fields[0] for fields in csv.reader(raw_records)], raw_records)
    )
    assert sorted(fields[0] for fields in csv.reader(raw_records)) == sorted(ids)


def test_export_overwrites_previous_export_and_round_trips(spark, frame, tmp_path):
    export_dir = str(tmp_path / "export")
    csv_files.write_csv(frame([transaction(99)]), export_dir)
    csv_files.write_csv(frame(SAMPLE_TRANSACTIONS), export_dir)
    assert (
        collect_sorted_records(csv_files.read_csv_typed(spark, export_dir))
        == SAMPLE_TRANSACTIONS
    )


def test_export_rejects_directory_with_unrelated_files(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(frame(SAMPLE_TRANSACTIONS), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_schema_inference_preserves_wall_clock_timestamps(spark, tmp_path):
    dst_gap_transaction = transaction(
        1, "2025-03-30 02:30:00", merchant='Taxi "Bleu", Nord'
    )
    landing_dir = write_delivery(tmp_path, "2025-04-01", [dst_gap_transaction])
    inferred_df = csv_files.read_csv_inferred(
        spark, f"{landing_dir}/delivered_on=2025-04-01/a.csv"
    )
    assert collect_sorted_records(inferred_df) == [dst_gap_transaction]
    assert dict(inferred_df.dtypes)["amount"] == "double"


def test_malformed_record_fails_count_and_reports_file_and_line(spark, tmp_path):
    # The last line is a synthetic, deliberately malformed record.
    landing_dir = write_delivery(
        tmp_path,
        "2025-04-01",
        SAMPLE_TRANSACTIONS,
        "TX-7,2024-01-01T00:00:00,C,abc,EUR,m,c,QM,,f",
    )
    with pytest.raises(Exception, match="a.csv, line 8: amount_unreadable"):
        csv_files.read_csv_typed(spark, landing_dir).count()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in ("a.csv", "b 1+1%.csv"):
        write_delivery(tmp_path, "2025-04-01", [], *map(str, range(2, 2001)), name=name)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        lines = csv_files.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == len({line.line_id for line in lines}) == 4000
    assert {line[:2] for line in lines} == {
        (date(2025, 4, 1), "a.csv"),
        (date(2025, 4, 1), "b 1+1%.csv"),
    }
    assert all(
        line.line_text == (str(line.line_no) if line.line_no > 1 else csv_files.HEADER)
        for line in lines
    )


def test_multipart_restore_preserves_every_line(spark, odd_dir, tmp_path):
    def collect_data_lines(lines_df):
        return sorted(
            lines_df.filter("line_no > 1")
            .select("delivered_on", "file_name", "line_text")
            .collect()
        )

    archive_df = csv_lines(spark, odd_dir)
    csv_files.restore_deliveries(archive_df, str(tmp_path), lines_per_part=25)
    assert collect_data_lines(
        csv_files.read_lines(spark, str(tmp_path))
    ) == collect_data_lines(archive_df)


def test_scan_drops_only_headers_regardless_of_split_size(spark, tmp_path):
    for name in ("a.csv", "b.csv", "c.csv"):
        write_delivery(
            tmp_path,
            "2025-04-01",
            [],
            *map(str, range(2, 25_001)),
            csv_files.HEADER,
            name=name,
        )
    for split_bytes in ("20000", "1g"):
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            lines_df = csv_files.scan_lines(spark, str(tmp_path)).filter(is_record())
            assert lines_df.count() == 75_000
            assert lines_df.filter("line_no != try_cast(line_text AS int)").isEmpty()


def test_load_does_not_open_deliveries_older_than_selected_one(warehouse, tmp_path):
    landing_dir = write_delivery(tmp_path / "landing", "2025-04-01", [transaction(9)])
    write_delivery(tmp_path / "landing", "2025-04-08", SAMPLE_TRANSACTIONS)
    # Deliberately invalid gzip file: any attempt to read it fails.
    (tmp_path / "landing" / "delivered_on=2025-04-01" / "broken.csv.gz").write_text(
        "no gzip"
    )
    assert load_deliveries(landing_dir, warehouse.transactions)
    assert collect_sorted_records(warehouse.transactions.read()) == SAMPLE_TRANSACTIONS


def test_multiline_export_round_trips(warehouse, frame, tmp_path):
    payments = [
        transaction(n, city=city)
        for n, city in enumerate(["two\nlines", 'a"\r\n"b\r', "\n", "plain"])
    ]
    csv_files.write_csv(frame(payments), str(tmp_path / "export"))
    assert csv_files.has_line_breaks(frame(payments)) and not csv_files.has_line_breaks(
        frame(SAMPLE_TRANSACTIONS)
    )
    assert load_deliveries(
        str(tmp_path / "export"), warehouse.transactions, multi_line=True
    )
    assert collect_sorted_records(warehouse.transactions.read()) == payments
