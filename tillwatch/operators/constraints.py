"""Database-style constraint checks: nullability, length, range, precision and primary keys."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    inline,
    length,
    lit,
    raise_error,
    struct,
    when,
)

from tillwatch.schemas import TRANSACTIONS, Field, TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate table constraints. ``violations`` maps each rule to its violation count."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(f"{rule} ({count})" for rule, count in violations.items())
        super().__init__(f"rows for {table} break {summary}")


def build_violation_conditions(spec: TableSpec) -> dict[str, Column]:
    """Map each rule name to its violation condition. A null violates only ``<column>_not_null``."""
    conditions = {}
    for field in spec.fields:
        value = col(field.name)
        is_not_null = value.isNotNull()
        if field.required:
            conditions[f"{field.name}_not_null"] = value.isNull()
        if field.max_length is not None:
            conditions[f"{field.name}_length"] = is_not_null & (
                length(value) > field.max_length
            )
        if field.non_negative:
            conditions[f"{field.name}_non_negative"] = is_not_null & (value < 0)
        if field.between is not None:
            conditions[f"{field.name}_range"] = is_not_null & ~value.between(
                *field.between
            )
        if field.type.startswith("decimal"):
            conditions[f"{field.name}_precision"] = (
                is_not_null & value.try_cast(field.type).isNull()
            )
    return conditions


def is_valid(spec: TableSpec = TRANSACTIONS) -> Column:
    """Return whether a row satisfies every rule of the table. The result is never null."""
    return ~reduce(operator.or_, build_violation_conditions(spec).values(), lit(False))


def broken_rules(spec: TableSpec = TRANSACTIONS) -> Column:
    """Return the comma-separated names of the rules that a row violates."""
    return concat_ws(
        ",",
        *[
            when(condition, name)
            for name, condition in build_violation_conditions(spec).items()
        ],
    )


def constraint_violations(df: DataFrame, spec: TableSpec, id_column: str) -> DataFrame:
    """Compute the violation count and lowest violating id for each rule in a single scan."""
    rule_stats = [
        struct(
            lit(name).alias("rule_name"),
            count_if(condition).alias("violations"),
            F.min(when(condition, col(id_column))).alias(f"first_{id_column}"),
        )
        for name, condition in build_violation_conditions(spec).items()
    ]
    return df.agg(array(*rule_stats).alias("findings")).select(inline("findings"))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Keys containing a null are skipped."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def _with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(field.default).cast(field.type) for field in missing_fields}
    )


def _strict_cast(field: Field) -> Column:
    value = col(field.name)
    error_message = concat(
        lit(f"{field.name} does not fit {field.type}: "), value.cast("string")
    )
    return coalesce(
        value.try_cast(field.type), when(value.isNotNull(), raise_error(error_message))
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Match columns to the table schema by name and cast them. A value that overflows its type fails the job."""
    df = _with_defaults(df, spec)
    types = dict(df.dtypes)
    casts = {
        field.name: _strict_cast(field)
        for field in spec.fields
        if types[field.name] != field.type
    }
    return df.withColumns(casts).select(*spec.columns)


def enforce_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform ``df`` to the table schema, or raise :class:`ConstraintError` on a rule or primary key violation."""
    df = _with_defaults(df, spec)
    rule_violations = constraint_violations(df, spec, spec.key[0]).select(
        "rule_name", "violations"
    )
    key_violations = find_duplicate_keys(df, spec.key).agg(
        lit("primary_key"), F.count("*")
    )
    violations = {
        rule: count
        for rule, count in rule_violations.union(key_violations).collect()
        if count
    }
    if violations:
        raise ConstraintError(spec.name, violations)
    return conform_to_schema(df, spec)
