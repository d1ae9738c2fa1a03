"""Parse the raw lines of CSV deliveries into typed records, validate them and quarantine bad records.

Lines have the columns ``delivered_on``, ``file_name``, ``line_no`` and ``line_text``. A delivery is all
files for one date. A *record* is a non-empty line after the header. It is *malformed* if it does not split
into the ten transaction fields or a field cannot be parsed, and *invalid* if it violates a constraint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from tillwatch.functions import csv_dialect
from tillwatch.functions.money import rounded_percentage
from tillwatch.operators.constraints import broken_rules
from tillwatch.schemas import TRANSACTIONS, fields

QUARANTINE_FIELDS = fields(
    delivered_on="date",
    file_name="string",
    line_no="bigint",
    line_text="string",
    status="string",
    reason="string",
)


def is_record() -> Column:
    """Return whether a line is neither the header nor empty. A null ``line_no`` means it is well past the header."""
    return coalesce(col("line_no") > 1, lit(True)) & (col("line_text") != "")


def _has_all_fields(field_list: Column) -> Column:
    return array_size(field_list).eqNullSafe(len(TRANSACTIONS.fields))


def _evaluate_once(*columns: Column | str) -> Column:
    # Predicate pushdown copies projected expressions into the filter, which would re-parse each line
    # for every condition. Wrapping them in a generator blocks the pushdown.
    return inline(array(struct(*columns)))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like :func:`parse_records`, but keep headers and empty lines with a null status."""
    split_df = lines.withColumn(
        "fields", when(is_record(), csv_dialect.split_fields(col("line_text")))
    )
    unquoted_df = split_df.withColumns(
        {
            f"{name}_text": csv_dialect.unquote(get("fields", i))
            for i, name in enumerate(TRANSACTIONS.columns)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            field.name: csv_dialect.parse_value(col(f"{field.name}_text"), field.type)
            for field in TRANSACTIONS.fields
        }
    )

    parse_error = when(col("fields").isNull(), "quoting").when(
        ~_has_all_fields(col("fields")), "field_count"
    )
    for name in (field.name for field in TRANSACTIONS.fields if field.type != "string"):
        parse_error = parse_error.when(
            col(f"{name}_text").isNotNull() & col(name).isNull(), f"{name}_unreadable"
        )
    validated_df = typed_df.withColumns(
        {"defect": parse_error, "broken": broken_rules()}
    )

    is_well_formed = col("defect").isNull()
    status = (
        when(~is_well_formed, "malformed")
        .when(col("broken") != "", "invalid")
        .otherwise("valid")
    )
    return validated_df.select(
        *lines.columns,
        _evaluate_once(
            when(is_record(), status).alias("status"),
            coalesce("defect", nullif(col("broken"), lit(""))).alias("reason"),
            *[
                when(is_well_formed, col(name)).alias(name)
                for name in TRANSACTIONS.columns
            ],
        ),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the records in ``lines``, adding typed transaction columns, a ``status`` and a ``reason``.

    The status is ``valid``, ``invalid`` or ``malformed``. All transaction columns of a malformed record are null.
    """
    return _parse_lines(lines.filter(is_record()))


def get_well_formed_transactions(records: DataFrame) -> DataFrame:
    """Return the transaction columns of all well-formed records, including invalid ones."""
    return records.filter(col("status") != "malformed").select(*TRANSACTIONS.columns)


def get_quarantined_records(records: DataFrame) -> DataFrame:
    """Return malformed and invalid records with their source location, raw text and rejection reason."""
    rejected = records.filter(col("status").isin("malformed", "invalid"))
    return rejected.select(*[field.name for field in QUARANTINE_FIELDS])


def mark_superseded_records(records: DataFrame) -> DataFrame:
    """Mark the latest valid record of each transaction as ``loaded`` and earlier valid ones as ``superseded``.

    The latest records are found by aggregation and joined back on the unique ``line_id``, so a heavily
    duplicated transaction id does not cause skew.
    """
    is_valid = col("status") == "valid"
    arrival_order = struct("delivered_on", "file_name", "line_no", "line_id")
    latest = (
        records.filter(is_valid)
        .groupBy("transaction_id")
        .agg(F.max(arrival_order)["line_id"].alias("line_id"))
    )
    marked = records.join(
        latest.select("line_id", lit(True).alias("is_last")), "line_id", "left"
    )
    status = (
        when(col("is_last"), "loaded")
        .when(is_valid, "superseded")
        .otherwise(col("status"))
    )
    return marked.withColumn("status", status).drop("is_last")


def delivery_report(lines: DataFrame) -> DataFrame:
    """Return one row per delivery with its error counts and whether a full refresh would accept it.

    The lines are parsed once: files and ids are counted as two grouping sets of the same aggregation.
    """
    status = col("status")
    counters = {
        "record_count": status.isNotNull(),
        "malformed_count": status == "malformed",
        "invalid_count": status == "invalid",
        "parsed_count": status != "malformed",
        "fraud_count": col("is_fraud"),
    }
    by_file = ["delivered_on", "file_name"]
    by_id = ["delivered_on", "transaction_id"]
    groups = (
        _parse_lines(lines)
        .groupingSets([by_file, by_id], "delivered_on", "file_name", "transaction_id")
        .agg(*[count_if(condition).alias(name) for name, condition in counters.items()])
    )
    is_file = col("file_name").isNotNull()
    deliveries = groups.groupBy("delivered_on").agg(
        count_if(is_file).alias("file_count"),
        count_if(col("transaction_id").isNotNull() & (col("record_count") > 1)).alias(
            "duplicate_ids"
        ),
        *[F.sum(when(is_file, col(name))).alias(name) for name in counters],
    )
    error_columns = ["malformed_count", "invalid_count", "duplicate_ids"]
    return deliveries.select(
        "delivered_on",
        "file_count",
        "record_count",
        *error_columns,
        (greatest(*error_columns) == 0).alias("accepted"),
        "fraud_count",
        rounded_percentage("fraud_count", "parsed_count").alias("fraud_pct"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value per delivery and field, using all ten-field records."""
    text = col("text")
    ordered_type_checks = {
        "integer": csv_dialect.matches_pattern(text, csv_dialect.INTEGER_PATTERN),
        "number": csv_dialect.matches_pattern(text, csv_dialect.NUMBER_PATTERN),
        "timestamp": csv_dialect.parse_value(text, "timestamp_ntz").isNotNull(),
        "boolean": csv_dialect.matches_pattern(text, "(?i)true|false"),
    }
    values = (
        lines.filter(is_record())
        .select(
            "delivered_on",
            _evaluate_once(csv_dialect.split_fields(col("line_text")).alias("fields")),
        )
        .filter(_has_all_fields(col("fields")))
        .select("delivered_on", posexplode("fields").alias("position", "field"))
        .withColumn("text", csv_dialect.unquote(col("field")))
    )
    counts = values.groupBy("delivered_on", "position").agg(
        count(text).alias("value_count"),
        count_if(text.isNull()).alias("null_count"),
        *[
            count_if(matches_type).alias(name)
            for name, matches_type in ordered_type_checks.items()
        ],
    )
    inferred_type = when(col("value_count") == 0, "string")
    for name in ordered_type_checks:
        inferred_type = inferred_type.when(col(name) == col("value_count"), name)
    return counts.select(
        "delivered_on",
        (col("position") + 1).alias("field_no"),
        get(lit(TRANSACTIONS.columns), "position").alias("column_name"),
        inferred_type.otherwise("string").alias("inferred_type"),
        "value_count",
        "null_count",
    )
