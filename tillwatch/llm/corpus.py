"""Helpers for keying the documents table and joining per-document decisions back to it.

Operators read ``doc_id`` and ``text`` and pass all other columns through unchanged. Both columns may contain nulls
and duplicates: a row is keyed by its id and a hash of its text, and rows with the same key always get the same
decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.runtime import session_setting, written

KEY_COLUMNS = ["key_id", "key_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def _build_key_columns() -> list[Column]:
    key_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [key_id.alias("key_id"), xxhash64("text").alias("key_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, :data:`KEY_COLUMNS` and ``text`` cast to binary. Null text becomes empty bytes."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return documents.select(
        col("doc_id").cast("long"), *_build_key_columns(), text.alias("text")
    )


def join_decisions(
    documents: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``decisions`` to ``documents`` on :data:`KEY_COLUMNS`.

    ``decisions`` must have one row per key. The original document columns are nested in the ``row`` struct.
    """
    return lookup_join(
        documents.select(struct("*").alias("row"), *_build_key_columns()),
        decisions,
        KEY_COLUMNS,
        how,
    )


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Remove the ``rejected`` documents with an anti join on :data:`KEY_COLUMNS`."""
    return join_decisions(
        documents, rejected.select(*KEY_COLUMNS).distinct(), "left_anti"
    ).select("row.*")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and immediately clean up its upstream shuffle files.

    Arrow batches are kept small because tasks process small slices, and large batches would tie up off-heap memory.
    """
    with (
        session_setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
        session_setting(
            df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
        ),
    ):
        return written(df)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that tasks resolve it on the same file system as Spark."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans per key into sorted ``starts`` and ``stops`` arrays."""
    # With starts and stops sorted independently, there is a gap wherever all_stops[i] < all_starts[i + 1].
    starts = F.filter(
        "all_starts",
        lambda start, i: coalesce(start > get("all_stops", i - 1), lit(True)),
    )
    stops = F.filter(
        "all_stops",
        lambda stop, i: coalesce(stop < get("all_starts", i + 1), lit(True)),
    )
    distinct_spans = collect_set(struct("start", "stop"))
    endpoints = [
        sort_array(distinct_spans[name]).alias(f"all_{name}s")
        for name in ("start", "stop")
    ]
    aggregated = spans.groupBy(*keys).agg(*endpoints, *aggregates)
    return aggregated.withColumns({"starts": starts, "stops": stops}).drop(
        "all_starts", "all_stops"
    )
