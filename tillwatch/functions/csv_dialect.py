"""Column expressions that parse and format the strict CSV dialect of transaction exports.

A field either contains no commas or double quotes, or is fully double-quoted with embedded quotes doubled.
Backslashes are literal, whitespace is not trimmed, and an empty field is null. Spark's CSV reader tolerates
malformed quoting and parses dates leniently, so it cannot detect which deliveries must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from tillwatch.functions.clock import format_iso_seconds
from tillwatch.schemas import Field

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'

# Accepted text formats for typed fields.
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
TRUE_PATTERN = r"(?i)true|t|yes|y|1"
FALSE_PATTERN = r"(?i)false|f|no|n|0"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_records(text: Column) -> Column:
    """Split file contents on line feeds outside double quotes. An unclosed quote does not escape line feeds."""
    return regexp_extract_all(text, lit(r'(?!\z)((?:[^"\n]++|"[^"]*+"|")*+)\n?'))


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    quoted_fields = when(
        matches_pattern(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)++"),
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")),
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded quotes. Return null for an empty field."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse text as ``sql_type``. Return null if the format is invalid or the value does not fit the type."""
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return when(matches_pattern(text, FALSE_PATTERN), False).when(
            matches_pattern(text, TRUE_PATTERN), True
        )
    pattern = TIMESTAMP_PATTERN if sql_type == "timestamp_ntz" else NUMBER_PATTERN
    return when(matches_pattern(text, pattern), text.try_cast(sql_type))


def format_value(field: Field) -> Column:
    """Format a column as an unquoted CSV value."""
    value = col(field.name)
    if field.type == "timestamp_ntz":
        return format_iso_seconds(field.name)
    if field.type == "boolean":
        return when(value, "True").when(~value, "False")
    return value.cast("string")
