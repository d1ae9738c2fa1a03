"""Builders for small test rows and tables. All cards, merchants and payments are synthetic."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.sources.csv_files import HEADER
from tillwatch.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def transaction(
    tx_number: int,
    timestamp: str | datetime = "2025-03-03 12:00",
    amount: str | None = "10.00",
    **changes,
) -> dict:
    """Build a valid, non-fraudulent transaction, with ``changes`` overriding the default fields."""
    return {
        "transaction_id": f"TX-{tx_number:05d}",
        "tx_timestamp": (
            datetime.fromisoformat(timestamp)
            if isinstance(timestamp, str)
            else timestamp
        ),
        "card_id": "CARD-1",
        "amount": None if amount is None else Decimal(amount),
        "currency": "EUR",
        "merchant": "Corner Shop",
        "category": "groceries",
        "country": "QM",
        "city": "Exampleton",
        "is_fraud": False,
    } | changes


# Covers night-window boundaries, a zero amount, quoting, tied timestamps and a mean that falls on half a cent.
SAMPLE_TRANSACTIONS = [
    transaction(1, "2024-01-01 00:59:59", "0.00", merchant="L'Épicerie"),
    transaction(
        2,
        "2024-01-01 01:00",
        "9000.00",
        category="tech",
        country="XA",
        city=None,
        is_fraud=True,
    ),
    transaction(
        3,
        "2024-01-01 01:00",
        "8000.01",
        category="tech",
        country="XB",
        merchant="Volt, Inc",
        is_fraud=True,
    ),
    transaction(
        4,
        "2024-01-07 05:59:59",
        "300.00",
        category="taxi",
        country="XA",
        merchant='A "B"',
        is_fraud=True,
    ),
    transaction(5, "2024-01-07 06:00", "2.01", card_id="CARD-2"),
    transaction(
        6,
        "2024-01-07 23:59:59",
        "100.00",
        card_id="CARD-2",
        category="tech",
        country="QN",
    ),
]


def make_feed_message(
    message_id: int,
    payment: Mapping,
    delay: timedelta = timedelta(seconds=5),
    **changes,
) -> dict:
    """Build a feed message for ``payment``, received ``delay`` after its transaction timestamp."""
    return {
        "message_id": message_id,
        "received_at": payment["tx_timestamp"] + delay,
        **payment,
    } | changes


def alert(payment: Mapping, **changes) -> dict:
    """Build a stored alert record for ``payment``."""
    return {
        **payment,
        "alert_timestamp": payment["tx_timestamp"],
        "fraud_score": 0.75,
    } | changes


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the input table ``name``."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_delivery(
    landing_dir: Path,
    delivery_date: str,
    payments: Iterable[Mapping],
    *extra_lines: str,
    name: str = "a.csv",
) -> str:
    """Write a CSV file to the ``delivery_date`` landing partition using Python's default CSV dialect."""
    folder = landing_dir / f"delivered_on={delivery_date}"
    folder.mkdir(parents=True, exist_ok=True)
    with (folder / name).open("w", newline="", encoding="utf-8") as file:
        file.write(f"{HEADER}\r\n")
        csv.writer(file).writerows(payment.values() for payment in payments)
        file.writelines(f"{line}\r\n" for line in extra_lines)
    return str(landing_dir)
