"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In every window of ``w`` consecutive k-grams, the k-gram with the minimum hash is selected as a fingerprint. Two
texts that share ``w + k - 1`` consecutive words therefore select the same fingerprint at the same offset in that
span. Documents and benchmark items are joined on fingerprint, and each match is extended in both directions over
the surrounding words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are compared by
their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    zip_with,
)

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    slice_batches,
    sliding_minimum,
    to_lists,
)
from tillwatch.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    merge_spans,
    materialize,
    without,
)
from tillwatch.llm.words import DROP_PUNCTUATION, TokenHashes, rolling_hashes, tokenize
from tillwatch.operators.joins import lookup_join

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_FINGERPRINT_SCHEMA = (
    "fingerprint long, position long, behind array<long>, ahead array<long>"
)

# Cap the Bloom filter at 2^22 64-bit blocks (32 MB). Overfilling it only lets more false positives into the join.
_MAX_BLOOM_BLOCKS = 2**22
_BLOOM_BIT_SHIFTS = (32, 38, 44, 50)


def winnow(words: TokenHashes, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions in ``words`` and their fingerprints, at least one per ``span`` consecutive words of a text.

    All k-grams that tie for the minimum hash of a window are selected.
    """
    k = (2 * span + 1) // 3
    window_size = span - k + 1
    hashes = rolling_hashes(words.hashes, k)
    min_hashes = np.zeros(len(hashes) + window_size - 1, np.uint64)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - span + 1, 0)
    )
    min_hashes[window_starts + window_size - 1] = sliding_minimum(hashes, window_size)[
        window_starts
    ]
    positions = np.flatnonzero(hashes == ~sliding_minimum(~min_hashes, window_size))
    return positions, hashes[positions].view(np.int64)


def _with_context(
    words: TokenHashes, positions: np.ndarray, fingerprints: np.ndarray, window: int
) -> pa.Array:
    """Group fingerprints by text and attach the hashes of all words that can share a window with them, nearest first."""
    sort_indices = np.argsort(positions)
    positions = positions[sort_indices]
    fingerprints = fingerprints[sort_indices]
    offsets = np.searchsorted(positions, words.bounds)
    text_indices = parent_indices(offsets)
    hashes = words.hashes.view(np.int64)
    rel_pos = positions - words.bounds[text_indices]
    n_behind = np.minimum(rel_pos, window - 1)
    n_ahead = np.minimum(words.counts[text_indices] - rel_pos, window)
    fields = {
        "fingerprint": fingerprints,
        "position": rel_pos,
        "behind": to_lists(
            hashes[np.repeat(positions, n_behind) - concat_ranges(1, n_behind)],
            sizes_to_offsets(n_behind),
        ),
        "ahead": to_lists(
            hashes[concat_ranges(positions, n_ahead)], sizes_to_offsets(n_ahead)
        ),
    }
    return to_lists(pa.record_batch(fields).to_struct_array(), offsets)


def _item_fingerprints(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct fingerprints, with its minimum match length (``needed``) and winnowing ``span``.

    For an item shorter than ``window``, the span is its word count rounded down to a power of two. Documents then
    only need to be fingerprinted for a few spans, regardless of how many item lengths there are.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = tokenize(batch["text"], DROP_PUNCTUATION).counts
            spans = np.where(
                counts >= window, window, 2 ** np.frexp(counts)[1].astype(np.int64) // 2
            )
            for span in np.unique(spans[counts > 0]).tolist():
                span_items = batch.filter(spans == span)
                words = tokenize(span_items["text"], DROP_PUNCTUATION)
                yield pa.record_batch(
                    {
                        "item_id": span_items["item_id"],
                        "needed": np.minimum(words.counts, window),
                        "span": np.full(len(span_items), span),
                        "found": _with_context(words, *winnow(words, span), window),
                    }
                )

    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string").cast("binary")
    )
    schema = f"item_id string, needed long, span long, found array<struct<{_FINGERPRINT_SCHEMA}>>"
    fingerprinted = items.mapInArrow(fingerprint_batches, schema)
    return materialize(
        fingerprinted.select("item_id", "needed", "span", inline("found"))
        .drop("position")
        .distinct()
    )


def _build_bloom_filter(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter. Each fingerprint sets a few bits in the one block indexed by its low bits."""
    blocks = np.zeros(
        min(1 << (4 * num_fingerprints).bit_length(), _MAX_BLOOM_BLOCKS), np.int64
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    block_index = col("fingerprint").bitwiseAND(len(blocks) - 1).alias("cell")
    indices, values = columns_to_numpy(
        fingerprints.groupBy(block_index).agg(bit_or(mask).alias("bits")).toArrow(),
        "cell",
        "bits",
    )
    blocks[indices] = values
    return blocks


def _might_contain(bloom_filter: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (fingerprints >> shift & 63) for shift in _BLOOM_BIT_SHIFTS]
    )
    return bloom_filter[fingerprints & (len(bloom_filter) - 1)] & masks == masks


def _document_fingerprints(
    documents: DataFrame, item_fingerprints: DataFrame, window: int
) -> DataFrame:
    """Return each document's ``n_words`` and the fingerprints that pass a Bloom filter of ``item_fingerprints``."""
    num_fingerprints, spans = item_fingerprints.agg(
        count("*"), collect_set("span")
    ).first()
    bloom_filter_bc = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, num_fingerprints)
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize(batch["text"], DROP_PUNCTUATION)
            positions, fingerprints = map(
                np.concatenate,
                zip(*[winnow(words, span) for span in spans or [window]]),
            )
            is_candidate = _might_contain(bloom_filter_bc.value, fingerprints)
            candidates = _with_context(
                words, positions[is_candidate], fingerprints[is_candidate], window
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield with_counts.append_column("found", candidates)

    schema = f"doc_id long, key_id long, key_hash long, n_words long, found array<struct<{_FINGERPRINT_SCHEMA}>>"
    fingerprinted = select_keyed_texts(documents).mapInArrow(
        fingerprint_batches, schema
    )
    return materialize(
        fingerprinted.withColumn("row_no", monotonically_increasing_id())
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(is_equal, False), False) - 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Compute the overlap of each row of ``documents`` with a ``benchmark`` of ``(item_id, text)`` rows.

    A word matches if it is part of a run that equals ``window`` consecutive words of an item, or the whole of a
    shorter item. The result has ``n_words``, the matched word count ``n_hit``, the matched spans as ``starts`` and
    ``stops``, and ``item_ids`` as sorted strings. A document is ``contaminated`` if it has matches and they cover
    at least ``threshold_pct`` percent of its words.

    Null texts have no words and never match. Duplicate item ids are listed once; an item with a null id can match
    but is not listed. Duplicate documents each get an output row, and an empty benchmark flags no documents.
    """
    item_fingerprints = _item_fingerprints(benchmark, window)
    doc_fingerprints = _document_fingerprints(documents, item_fingerprints, window)
    item_lookup = item_fingerprints.withColumnsRenamed(
        {"behind": "item_behind", "ahead": "item_ahead"}
    )
    matches = (
        lookup_join(
            doc_fingerprints.select("row_no", inline("found")),
            item_lookup,
            ["fingerprint"],
        )
        .withColumn(
            "start", col("position") - _common_prefix_length("behind", "item_behind")
        )
        .withColumn(
            "stop", col("position") + _common_prefix_length("ahead", "item_ahead")
        )
        .filter(col("stop") - col("start") >= col("needed"))
    )
    merged_spans = merge_spans(
        matches, ["row_no"], sort_array(collect_set("item_id")).alias("item_ids")
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("starts", "stops", "item_ids")
    ]
    span_lengths = zip_with("starts", "stops", lambda start, stop: stop - start)
    return (
        lookup_join(doc_fingerprints.drop("found"), merged_spans, ["row_no"], "left")
        .select("doc_id", *KEY_COLUMNS, "n_words", *array_cols)
        .withColumn(
            "n_hit",
            aggregate(
                span_lengths, lit(0).cast("long"), lambda total, length: total + length
            ),
        )
        .withColumn(
            "contaminated",
            (col("n_hit") > 0) & (100 * col("n_hit") >= threshold_pct * col("n_words")),
        )
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Remove the documents that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return without(
        documents,
        find_contamination(documents, benchmark, window, threshold_pct).filter(
            "contaminated"
        ),
    )
