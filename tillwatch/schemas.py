"""Schemas, constraints, keys and storage layouts of the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and constraints. ``default`` applies to a missing column, not to nulls."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    non_negative: bool = False
    between: tuple[int, int] | None = None
    default: bool | int | str | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    In the warehouse, rows are partitioned by the ``partition_by`` SQL expressions and sorted within each file by
    ``sort_by``. In a database, each ``indexed`` column gets an index instead. The ``version`` column identifies
    the latest row among those with the same key.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    indexed: tuple[str, ...] = ()
    version: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ddl(self.fields)


def ddl(columns: tuple[Field, ...]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{field.name} {field.type}" for field in columns)


def fields(**types: str) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and SQL types."""
    return tuple(Field(name, sql_type) for name, sql_type in types.items())


AMOUNT = "decimal(12,2)"
AMOUNT_SUM = "decimal(22,2)"
PERCENTAGE = "decimal(5,2)"

TRANSACTIONS = TableSpec(
    "transactions",
    (
        Field("transaction_id", "string", required=True, max_length=20),
        Field("tx_timestamp", "timestamp_ntz", required=True),
        Field("card_id", "string", required=True, max_length=20),
        Field("amount", AMOUNT, required=True, non_negative=True),
        Field("currency", "string", required=True, max_length=3),
        Field("merchant", "string", required=True, max_length=100),
        Field("category", "string", required=True, max_length=50),
        Field("country", "string", required=True, max_length=2),
        Field("city", "string", max_length=100),
        Field("is_fraud", "boolean", required=True, default=False),
    ),
    key=("transaction_id",),
    partition_by=("to_date(tx_timestamp)",),
    sort_by=("transaction_id",),
    indexed=("tx_timestamp", "card_id", "category", "country", "is_fraud"),
)

# The feed is not yet validated, so its amounts may exceed the precision of the stored column.
FEED_FIELDS = fields(
    message_id="bigint",
    received_at="timestamp_ntz",
    **{field.name: field.type for field in TRANSACTIONS.fields}
    | {"amount": "decimal(14,2)"},
)

ALERT_FIELDS = fields(
    card_id="string",
    alert_timestamp="timestamp_ntz",
    transaction_id="string",
    amount=AMOUNT,
    currency="string",
    merchant="string",
    category="string",
    country="string",
    fraud_score="float",
)
ALERT_COLUMNS = [field.name for field in ALERT_FIELDS]

# message_id identifies the feed message that last wrote the alert; it is null after a batch load.
_STORED_ALERT_FIELDS = (
    fields(alert_date="date") + ALERT_FIELDS + fields(message_id="bigint")
)

ALERTS_BY_CARD = TableSpec(
    "alerts_by_card",
    _STORED_ALERT_FIELDS,
    key=("card_id", "alert_timestamp", "transaction_id"),
    sort_by=("card_id", "alert_timestamp", "transaction_id"),
    version="message_id",
)
ALERTS_BY_DAY = TableSpec(
    "alerts_by_day",
    _STORED_ALERT_FIELDS,
    key=("alert_date", "alert_timestamp", "transaction_id"),
    partition_by=("alert_date",),
    sort_by=("alert_timestamp", "transaction_id"),
    version="message_id",
)

_CATEGORY = Field("category", "string", required=True, max_length=50)
_TOTAL_TRANSACTIONS = Field("total_transactions", "bigint", required=True)
_FRAUD_COUNT = Field("fraud_count", "bigint", required=True)
_TOTAL_AMOUNT = Field("total_amount", "decimal(14,2)")
_FRAUD_AMOUNT = Field("fraud_amount", "decimal(14,2)")
_FRAUD_RATE = Field("fraud_rate_pct", PERCENTAGE)

CATEGORY_MART = TableSpec(
    "mart_fraud_by_category",
    (
        _CATEGORY,
        _TOTAL_TRANSACTIONS,
        _FRAUD_COUNT,
        _TOTAL_AMOUNT,
        _FRAUD_AMOUNT,
        Field("avg_amount", "decimal(10,2)"),
        _FRAUD_RATE,
    ),
    key=("category",),
)
COUNTRY_MART = TableSpec(
    "mart_fraud_by_country",
    (
        Field("country", "string", required=True, max_length=2),
        _TOTAL_TRANSACTIONS,
        _FRAUD_COUNT,
        _TOTAL_AMOUNT,
        _FRAUD_RATE,
    ),
    key=("country",),
)
HOUR_MART = TableSpec(
    "mart_fraud_by_hour",
    (
        Field("hour_of_day", "int", required=True, between=(0, 23)),
        _TOTAL_TRANSACTIONS,
        _FRAUD_COUNT,
        _FRAUD_RATE,
    ),
    key=("hour_of_day",),
)
MERCHANT_MART = TableSpec(
    "mart_top_fraud_merchants",
    (
        Field("merchant", "string", required=True, max_length=100),
        _CATEGORY,
        _FRAUD_COUNT,
        _FRAUD_AMOUNT,
        Field("avg_fraud_amount", "decimal(10,2)"),
    ),
    key=("merchant", "category"),
)

# Maps each aggregate name to its target mart.
MARTS = {
    "fraud_by_category": CATEGORY_MART,
    "fraud_by_country": COUNTRY_MART,
    "fraud_by_hour": HOUR_MART,
    "top_fraud_merchants": MERCHANT_MART,
}
