"""Readers and writers for transaction CSV files with a header row.

Deliveries arrive in a landing folder as ``delivered_on=<date>/<file>``. Files outside a date partition form one
undated delivery. A large file may arrive as a folder of part files, each with its own header.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tillwatch.functions import csv_dialect
from tillwatch.operators.deliveries import is_record, parse_records
from tillwatch.operators.joins import broadcast_if_small
from tillwatch.runtime import written
from tillwatch.schemas import TRANSACTIONS
from tillwatch.sources.folders import create_file_stream_reader, create_overwrite_writer

HEADER = ",".join(TRANSACTIONS.columns)
LINES_PER_PART = 100_000

# Prefix of the error message raised by read_csv_typed.
MALFORMED_ERROR_PREFIX = "malformed record in "

# Each file is restored to a ``file=restored-<name>`` folder. The name is URL-encoded to allow any characters.
_RESTORED_PREFIX = "restored-"

# Split on line feeds only, so that a stray carriage return inside a field is preserved.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_EXPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes records that start with the comment character, so use one that needs quoting anyway.
    "comment": '"',
}


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )


def _percent_decode(name: Column) -> Column:
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _file_name(path: Column) -> Column:
    name_in_partition = nullif(
        regexp_extract(path, r"/delivered_on=[^/]+/([^/]+)", 1), lit("")
    )
    name = _percent_decode(coalesce(name_in_partition, substring_index(path, "/", -1)))
    original_name = url_decode(
        _percent_decode(regexp_extract(name, f"^file={_RESTORED_PREFIX}(.*)", 1))
    )
    return when(name.startswith(f"file={_RESTORED_PREFIX}"), original_name).otherwise(
        name
    )


def _delivery_date(path: Column) -> Column:
    return (
        regexp_extract(path, r"/delivered_on=([^/]+)/", 1)
        .try_cast("date")
        .alias("delivered_on")
    )


def _strip_carriage_return(text: Column) -> Column:
    return (
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("line_text")
    )


def _line_number_in_split(split_key: Column) -> Column:
    """Number a task's lines from 1, restarting when ``split_key`` changes. Only the key is serialized to Python."""

    @arrow_udf("bigint")
    def compute_line_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_line_number = None, 0
        for keys in map(np.asarray, batches):
            indices = np.arange(len(keys))
            is_split_start = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
            line_numbers = (
                indices
                + 1
                - np.maximum.accumulate(
                    np.where(is_split_start, indices, -last_line_number)
                )
            )
            last_key = keys[-1]
            last_line_number = line_numbers[-1]
            yield pa.array(line_numbers)

    return compute_line_numbers.asNondeterministic()(split_key)


def _with_line_position(raw_lines: DataFrame) -> DataFrame:
    return raw_lines.withColumn("place", monotonically_increasing_id())


def _assign_line_numbers(indexed_lines: DataFrame) -> DataFrame:
    """Add ``delivered_on``, ``file_name`` and ``line_no`` to ``indexed_lines`` without shuffling the lines.

    Large files are read in splits by multiple tasks. A line's number is its position within its split plus the
    line count of all preceding splits.
    """
    split_stats = indexed_lines.groupBy("path", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last")
    )
    offsets = split_stats.select(
        "path",
        "split",
        _delivery_date(col("path")),
        _file_name(col("path")).alias("file_name"),
        (
            F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
            - col("last")
        ).alias("offset"),
    )
    return indexed_lines.join(broadcast_if_small(offsets), ["path", "split"]).select(
        "delivered_on",
        "file_name",
        (col("place") + col("offset")).alias("line_no"),
        _strip_carriage_return(col("line_text")),
        col("place").alias("line_id"),
    )


def list_delivery_dates(spark: SparkSession, landing_dir: str) -> list[date | None]:
    """List the delivery dates under ``landing_dir``, newest first, without opening any files."""
    files = spark.read.format("binaryFile").load(landing_dir, recursiveFileLookup=True)
    dates = files.select(_delivery_date(col("path"))).distinct().collect()
    return sorted(
        (row.delivered_on for row in dates),
        key=lambda day: day or date.min,
        reverse=True,
    )


def scan_lines(
    spark: SparkSession,
    landing_dir: str,
    deliveries: Collection[date | None] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read the lines under ``landing_dir`` without staging. If ``deliveries`` is given, other files are pruned.

    Large files are read in splits by multiple tasks, and ``line_no`` is null after the first split. With
    ``multi_line``, quoted fields may contain line breaks, and each file is loaded whole by a single task.
    """
    text_df = spark.read.options(**_TEXT_OPTIONS).text(
        landing_dir, wholetext=multi_line
    )
    if deliveries is not None:
        delivered_on = _delivery_date(col("_metadata.file_path"))
        text_df = text_df.filter(
            delivered_on.isin(*deliveries)
            | (delivered_on.isNull() & lit(None in deliveries))
        )
    if multi_line:
        records = posexplode(csv_dialect.split_records(col("line_text"))).alias(
            "place", "line_text"
        )
        lines = (
            _with_file_metadata(text_df)
            .select("path", records)
            .withColumn("line_no", col("place") + 1)
        )
    else:
        indexed_lines = _with_file_metadata(text_df).withColumn(
            "place", _line_number_in_split(xxhash64("path", "split"))
        )
        lines = indexed_lines.withColumn(
            "line_no", when(col("split") == 0, col("place"))
        )
    path = col("path")
    metadata_cols = [
        _delivery_date(path),
        _file_name(path).alias("file_name"),
        "line_no",
    ]
    return lines.select(*metadata_cols, _strip_carriage_return(lines.line_text))


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read lines like :func:`scan_lines`, but stage them so each gets a number and a ``line_id`` for quarantining."""
    return _assign_line_numbers(
        written(
            _with_line_position(
                _with_file_metadata(
                    spark.read.options(**_TEXT_OPTIONS).text(landing_dir)
                )
            )
        )
    )


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Number the lines of a :func:`stream_raw_lines` micro-batch. Its splits are fixed, so it needs no staging."""
    return _assign_line_numbers(_with_line_position(batch_df))


def stream_raw_lines(
    spark: SparkSession, landing_dir: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream raw lines from files as they arrive under ``landing_dir``."""
    return _with_file_metadata(
        create_file_stream_reader(spark, "value string", batch_bytes)
        .options(**_TEXT_OPTIONS)
        .text(landing_dir)
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    deliveries: Collection[date | None] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Parse CSV fields by position into the transaction schema. A malformed record fails any action on the result."""
    location = coalesce(concat(lit("line "), "line_no"), left("line_text", lit(80)))
    error_message = format_string(
        f"{MALFORMED_ERROR_PREFIX}%s, %s: %s", "file_name", location, "reason"
    )
    parse_check = when(
        col("status") == "malformed", raise_error(error_message)
    ).otherwise(True)
    return (
        parse_records(scan_lines(spark, path, deliveries, multi_line))
        .filter(parse_check)
        .select(*TRANSACTIONS.columns)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read any CSV files with a header row, using schema inference and no validation.

    Timestamps are read as ``timestamp_ntz``, and a ``timestamp`` column is renamed to ``tx_timestamp``.
    ``multi_line`` allows line breaks in quoted fields; each file is then read by a single task.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    schema = spark.read.csv(path, inferSchema=True, **options).schema
    types = [
        TimestampNTZType() if field.dataType == TimestampType() else field.dataType
        for field in schema
    ]
    df = spark.read.csv(
        path, StructType(list(map(StructField, schema.names, types))), **options
    )
    return df.withColumnRenamed("timestamp", "tx_timestamp")


def restore_deliveries(
    lines: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild source files from archived lines and append them to ``landing_dir`` as parts written in parallel."""
    partition_cols = {
        "delivered_on": col("delivered_on"),
        "file": concat(lit(_RESTORED_PREFIX), url_encode("file_name")),
        "part": floor(col("line_no") / lines_per_part),
    }
    is_part_start = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("line_no")) == 1
    )
    parts_df = lines.withColumns(partition_cols).withColumn("opens", is_part_start)
    is_data_row = col("line_no") > 1
    text = concat_ws(
        "\r\n", when(col("opens"), HEADER), when(is_data_row, col("line_text"))
    )
    output_df = (
        parts_df.filter(is_data_row | col("opens"))
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, text)
    )
    output_df.write.mode("append").partitionBy(*partition_cols).text(
        landing_dir, lineSep="\r\n"
    )


def write_csv(
    transactions: DataFrame, path: str, time_name: str = "tx_timestamp"
) -> None:
    """Overwrite ``path`` with UTF-8 CSV files, including headers, in the dialect that the loaders expect.

    Files are kept small so that they can be read in parallel even if they contain multi-line records.
    """
    formatted_df = transactions.select(
        *[
            csv_dialect.format_value(field).alias(field.name)
            for field in TRANSACTIONS.fields
        ]
    )
    writer = create_overwrite_writer(
        formatted_df.withColumnRenamed("tx_timestamp", time_name), path
    )
    writer.format("csv").options(
        **_EXPORT_OPTIONS, maxRecordsPerFile=LINES_PER_PART
    ).save()


def has_line_breaks(transactions: DataFrame) -> bool:
    """Return whether any string column contains a line break, so that reading an export requires ``multi_line``."""
    combined_text = concat_ws(
        "", *[field.name for field in TRANSACTIONS.fields if field.type == "string"]
    )
    return not transactions.filter(
        combined_text.contains("\n") | combined_text.contains("\r")
    ).isEmpty()


def read_exported_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``transaction_id`` and raw ``record_text`` of each exported record."""
    records = scan_lines(spark, path, multi_line=True).filter(is_record())
    first_field = csv_dialect.unquote(
        get(csv_dialect.split_fields(records.line_text), 0)
    )
    return records.select(coalesce(first_field, lit("")), "line_text").toDF(
        "transaction_id", "record_text"
    )
