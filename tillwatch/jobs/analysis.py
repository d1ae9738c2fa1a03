"""Exploratory data analysis jobs for a transaction table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.distributions import (
    amount_box_stats,
    amount_histogram,
    describe_columns,
)
from tillwatch.operators.overview import preview_with_overview
from tillwatch.operators.profile import (
    class_balance,
    country_rates,
    hourly_rates,
    count_by_rate_dimensions,
    rate_sections,
)
from tillwatch.reporting import log, report
from tillwatch.runtime import checkpoint, run_concurrently
from tillwatch.sources.relational import Database, read_table

_DISTRIBUTION_ANALYSES = {
    "summary_statistics": describe_columns,
    "amount_box_stats": amount_box_stats,
    "amount_histogram": amount_histogram,
}
_RATE_ANALYSES = {
    "class_balance": class_balance,
    "country_rates": country_rates,
    "hourly_rates": hourly_rates,
}


def write_analyses(
    df: DataFrame,
    analyses: Mapping[str, Callable[[DataFrame], DataFrame]],
    output_path: str,
) -> dict[str, DataFrame]:
    """Write each analysis of ``df`` to a new Parquet directory under ``output_path``; return the tables by name."""
    spark = df.sparkSession

    def write_analysis(name: str) -> DataFrame:
        result = analyses[name](df)
        result.write.parquet(f"{output_path}/{name}")
        return spark.read.schema(result.schema).parquet(f"{output_path}/{name}")

    return dict(zip(analyses, run_concurrently(spark, write_analysis, analyses)))


def explore_table(
    spark: SparkSession,
    table: str,
    database: Database | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Log the schema of a relational transaction table and return a row preview with table totals."""
    transactions = read_table(spark, table, database, split_by)
    log.info("Schema of %s\n%s", table, transactions.schema.treeString())
    return preview_with_overview(transactions)


def run_eda(transactions: DataFrame, output_path: str) -> DataFrame:
    """Write the EDA tables under ``output_path`` and return the rates by label, country and hour."""
    schema = transactions.schema
    counts = checkpoint(count_by_rate_dimensions(transactions).coalesce(1))
    total_rows = counts.agg(F.sum("row_count")).first()[0] or 0
    log.info("%d rows, %d columns\n%s", total_rows, len(schema), schema.treeString())
    rate_analyses = {
        name: lambda _, rate_fn=rate_fn: rate_fn(counts, counts.row_count)
        for name, rate_fn in _RATE_ANALYSES.items()
    }
    tables = write_analyses(
        transactions, _DISTRIBUTION_ANALYSES | rate_analyses, output_path
    )
    report("Summary statistics", tables["summary_statistics"])
    return rate_sections(
        tables["class_balance"], tables["country_rates"], tables["hourly_rates"]
    )
