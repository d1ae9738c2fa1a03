"""Row versioning for the transaction feed: deduplication, upserts and key conflict detection.

Each feed message contains a full transaction record. For a given transaction, the message with the higher
``message_id`` is the newer version, and rows with the same ``message_id`` are duplicates.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    lit,
    max_by,
    struct,
    when,
)

from tillwatch.operators.constraints import broken_rules, find_duplicate_keys, is_valid
from tillwatch.operators.joins import lookup_join, with_join_hint
from tillwatch.runtime import checkpoint
from tillwatch.schemas import AMOUNT, TRANSACTIONS

# Maximum number of ids pushed down as IN predicates, and the longest IN list that Parquet checks value by value.
_NAMED_IDS, _IDS_PER_LIST = 250, 10


def get_valid_messages(feed: DataFrame) -> DataFrame:
    """Return the messages that satisfy all transaction constraints, with ``amount`` cast to its storage type."""
    return feed.filter(is_valid()).withColumn("amount", col("amount").try_cast(AMOUNT))


def get_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid messages, with the names of the violated constraints in ``broken_rules``."""
    return (
        feed.filter(~is_valid()).distinct().withColumn("broken_rules", broken_rules())
    )


def newest(
    df: DataFrame, key_cols: Sequence[str], version_col: str = "message_id"
) -> DataFrame:
    """Return the row with the highest version for each key. A null version is treated as the oldest.

    Partial aggregation lets each task reduce the duplicates of a hot key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(version_col)).alias("newest")
    )
    return latest.select(*key_cols, "newest.*").select(*df.columns)


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each transaction. An invalid message never supersedes a valid one."""
    return newest(get_valid_messages(feed), ["transaction_id"])


def upsert(
    existing: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Replace existing rows with matching incoming rows and insert the rest. ``incoming`` must be unique by key."""
    return existing.join(
        incoming.select(*key_cols), list(key_cols), "left_anti"
    ).unionByName(incoming)


def _filter_by_transaction_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the existing rows whose transaction id appears in ``incoming``.

    Matches are sparse and mostly recent. The lowest ids are pushed down as IN lists and the rest as a range, so the
    scan can skip files even if some old transactions are corrected. A semi join drops other rows before any shuffle.
    """
    ids = incoming.select("transaction_id")
    id_col = col("transaction_id")
    lowest_ids = [
        row.transaction_id for row in ids.orderBy("transaction_id").take(_NAMED_IDS)
    ]
    in_lists = [
        id_col.isin(lowest_ids[i : i + _IDS_PER_LIST])
        for i in range(0, len(lowest_ids), _IDS_PER_LIST)
    ]
    in_range = id_col > lowest_ids[-1] if len(lowest_ids) == _NAMED_IDS else lit(False)
    return existing.filter(reduce(operator.or_, in_lists, in_range)).join(
        with_join_hint(ids), "transaction_id", "left_semi"
    )


def get_superseding_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming version that is newer than all existing versions of its transaction, as the struct ``new``.

    ``incoming`` must have one row per transaction. The struct ``old`` is the latest existing version, or null if none.
    """
    incoming = checkpoint(incoming)
    version = struct(
        "message_id", *incoming.drop("transaction_id", "message_id").columns
    )
    latest = (
        _filter_by_transaction_ids(existing, incoming)
        .groupBy("transaction_id")
        .agg(F.max(version).alias("old"))
    )
    joined = incoming.select("transaction_id", version.alias("new")).join(
        latest, "transaction_id", "left"
    )
    return joined.filter(
        col("old.message_id").isNull() | (col("new.message_id") > col("old.message_id"))
    )


def get_transaction_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or differ from the existing transactions.

    ``outcome`` is ``inserted`` or ``updated``, and ``stored_timestamp`` is the timestamp of the replaced row.
    """
    incoming = checkpoint(incoming)
    row_struct = struct(*TRANSACTIONS.columns)
    existing_rows = _filter_by_transaction_ids(existing, incoming).select(
        "transaction_id", row_struct.alias("before")
    )
    changed = incoming.join(existing_rows, "transaction_id", "left").filter(
        ~row_struct.eqNullSafe(col("before"))
    )
    return changed.select(
        *TRANSACTIONS.columns,
        when(col("before").isNull(), "inserted").otherwise("updated").alias("outcome"),
        col("before.tx_timestamp").alias("stored_timestamp"),
    )


def find_conflicting_keys(feed: DataFrame) -> DataFrame:
    """Find the transaction keys and alert keys that appear in more than one feed row.

    A ``version_count`` of 1 indicates redeliveries or retries; a higher count indicates conflicting versions.
    """
    # Both keys include the transaction id and few ids are duplicated, so shuffle full rows only for those ids.
    duplicate_ids = find_duplicate_keys(feed, ["transaction_id"]).select(
        "transaction_id"
    )
    by_version = lookup_join(
        feed, duplicate_ids, ["transaction_id"], "left_semi"
    ).groupBy(*TRANSACTIONS.columns)
    version_counts = by_version.agg(
        count("*").alias("rows"), count_distinct("message_id").alias("messages")
    )
    alert_key = ["transaction_id", "card_id", "tx_timestamp"]
    key_counts = version_counts.groupingSets(
        [["transaction_id"], alert_key], *alert_key
    ).agg(
        when(grouping("card_id") == 1, "transaction")
        .otherwise("alert")
        .alias("key_name"),
        F.sum("rows").alias("row_count"),
        F.sum("messages").alias("message_count"),
        count("*").alias("version_count"),
    )
    has_full_key = (col("key_name") == "transaction") | (
        col("card_id").isNotNull() & col("tx_timestamp").isNotNull()
    )
    duplicates = key_counts.filter(has_full_key & (col("row_count") > 1))
    return duplicates.select(
        "key_name", *alert_key, "row_count", "message_count", "version_count"
    )
