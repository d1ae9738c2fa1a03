"""Exploratory summaries of a transaction table: row counts, fraud counts and sample rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, lit

from tillwatch.functions.money import rounded_percentage
from tillwatch.operators.ordered import top_rows

_SAMPLE_COLUMNS = ["transaction_id", "amount", "merchant", "country"]


def union_tables(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Union tables by column name, with the table name as the first column. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(lit(name).alias(name_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def fraud_only(transactions: DataFrame) -> DataFrame:
    """Filter to rows labelled as fraud. A null label counts as non-fraud."""
    return transactions.filter(col("is_fraud") == lit(True))


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered in ``row_no``."""
    return top_rows(df, order_by, n, "row_no")


def fraud_sample(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Return the amount, merchant and country of the ``n`` fraudulent transactions with the lowest IDs."""
    return preview(
        fraud_only(transactions).select(*_SAMPLE_COLUMNS), ["transaction_id"], n
    )


def fraud_overview(transactions: DataFrame) -> DataFrame:
    """Return one row with the transaction count, fraud count and fraud percentage (null for empty input)."""
    counts = transactions.agg(
        count("*").alias("total_transactions"),
        count_if("is_fraud").alias("fraud_count"),
    )
    return counts.withColumn(
        "fraud_pct", rounded_percentage("fraud_count", "total_transactions")
    )


def category_counts(transactions: DataFrame) -> DataFrame:
    """Return the transaction count ``n`` per category, in descending order."""
    return (
        transactions.groupBy("category")
        .agg(count("*").alias("n"))
        .orderBy(desc("n"), "category")
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_tables(counts, "table_name")


def preview_with_overview(transactions: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` transactions and first ``n`` frauds, with table-level overview metrics on every row."""
    samples = {
        "all": preview(transactions.select(*_SAMPLE_COLUMNS), ["transaction_id"], n),
        "fraud": fraud_sample(transactions, n),
    }
    overview = fraud_overview(transactions)
    overview_row = overview.first()
    return union_tables(samples, "sample_name").withColumns(
        {
            field.name: lit(overview_row[field.name]).cast(field.dataType)
            for field in overview.schema
        }
    )
