"""Exact substring deduplication: use suffix arrays to remove every passage that occurs more than once in a corpus.

A *window* is a substring of ``length`` bytes within one document, and its *anchor* (minimizer) is the minimum hash
of its k-grams. Identical windows have the same anchor, so the corpus suffix array can be built independently
for each anchor. Adjacent windows usually share an anchor and are shuffled together as one *segment*.

1. Shuffle the anchors without the text. Only segments whose anchor occurs more than once can contain a repeat.
2. Extract those candidate segments and deduplicate them, keeping an occurrence count.
3. In each task, sort the segments' suffixes by bucket-pointer refinement and compare adjacent suffixes.
4. Split up skewed anchors, which have too many distinct segments for one task (e.g. at the boundary of a passage
   shared by many documents). Their segments are resegmented with longer k-grams, and finally with whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    run_offsets,
    slice_batches,
    sliding_minimum,
    slice_batches_by_key,
)
from tillwatch.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    merge_spans,
    materialize,
    join_decisions,
)
from tillwatch.llm.suffix_array import find_repeated_starts
from tillwatch.operators.joins import lookup_join, salted_join
from tillwatch.runtime import session_setting

REPEAT_BYTES = 200
# This many segments take 1-2 MB, which is much cheaper to sort in one task than to resegment.
SKEW_THRESHOLD_SEGMENTS = 4096

_MAX_WINDOWS = 512
_HASH_BATCH_SIZE = 2**15
_SORT_BATCH_SIZE = 2**17
_COMPARE_BATCH_SIZE = 2**23

_RETRY_ON_MISMATCH_CONF = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch"
)

_SEGMENTS_SCHEMA = (
    "key_id long, key_hash long, start long, anchor long, copies long, text binary"
)
_SPANS_SCHEMA = "key_id long, key_hash long, start long, stop long"


class _Segments(NamedTuple):
    """Parallel arrays of each segment's text index, offset, size, anchor, and whether the anchor recurs within it."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurring: np.ndarray


class _Segmenter:
    """Splits texts into segments using a polynomial rolling hash of their k-grams."""

    def __init__(self, length: int, k: int):
        self._length, self._k = length, k
        bases = GOLDEN_GAMMA, np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        powers, self._inverse_powers = (
            np.cumprod(np.full(_HASH_BATCH_SIZE + length, base)) for base in bases
        )
        self._powers = powers * GOLDEN_GAMMA

    def _anchor_changes(
        self, data: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window offsets where the anchor changes, the new anchors, and the offsets where it recurs.

        An anchor recurs when its k-gram slides out of the window but the next window still has the same anchor.
        """
        k = self._k
        for offset in range(0, len(data) - self._length + 1, _HASH_BATCH_SIZE):
            chunk = data[offset : offset + _HASH_BATCH_SIZE + self._length]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._powers[: len(chunk)], out=sums[1:])
            hashes = (
                (sums[k:] - sums[:-k]) * self._inverse_powers[: len(sums) - k]
            ).view(np.int64)
            anchors = sliding_minimum(hashes, self._length - k + 1)
            unchanged = anchors[1:] == anchors[:-1]
            changes = np.flatnonzero(np.append(offset == 0, ~unchanged))
            yield offset + changes, anchors[changes], offset + np.flatnonzero(
                unchanged & (hashes[: len(unchanged)] == anchors[:-1])
            )

    def segments(self, texts: pa.Array) -> _Segments:
        """Split the texts into segments so that every window belongs to exactly one segment."""
        data, offsets = from_binary(texts)
        if len(data) < self._length:
            return _Segments(*np.empty((4, 0), np.int64), np.empty(0, bool))
        changes, anchors, recurrences = map(
            np.concatenate, zip(*self._anchor_changes(data))
        )
        window_ends = np.maximum(offsets[1:] - self._length + 1, offsets[:-1])
        split_points = np.sort(np.concatenate([changes, offsets, window_ends]))
        text_idx = np.searchsorted(offsets[1:-1], split_points[:-1], "right")
        segment_counts = np.where(
            split_points[:-1] < window_ends[text_idx],
            -(-np.diff(split_points) // _MAX_WINDOWS),
            0,
        )
        run_idx = parent_indices(sizes_to_offsets(segment_counts))
        starts = split_points[run_idx] + concat_ranges(0, segment_counts) * _MAX_WINDOWS
        stops = np.minimum(starts + _MAX_WINDOWS, split_points[run_idx + 1])
        return _Segments(
            text=text_idx[run_idx],
            start=starts - offsets[text_idx[run_idx]],
            size=stops - starts + self._length - 1,
            anchor=anchors[np.searchsorted(changes, starts, "right") - 1],
            recurring=np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, stops),
        )


def _find_candidate_segments(texts: DataFrame, length: int, k: int) -> DataFrame:
    """Return, per document, the locations (``places``) of segments whose anchor is repeated in the corpus."""

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(length, k)
        for batch in slice_batches(batches, _COMPARE_BATCH_SIZE):
            text_idx, starts, sizes, anchors, is_recurring = segmenter.segments(
                batch["text"]
            )
            _, first_idx, group_idx, counts = np.unique(
                anchors, return_index=True, return_inverse=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in KEY_COLUMNS},
                    "start": starts,
                    "size": sizes,
                    "anchor": anchors,
                    "settled": is_recurring | (counts[group_idx] > 1),
                    "first": first_idx[group_idx] == np.arange(len(anchors)),
                }
            )

    schema = "key_id long, key_hash long, start long, size long, anchor long, settled boolean, first boolean"
    # Avoid hot keys: only an anchor's first occurrence in each batch needs to be compared with other batches.
    shuffle_key = when(col("first"), col("anchor")).otherwise(
        xxhash64(*KEY_COLUMNS, "start", spark_partition_id())
    )
    candidates = (
        texts.mapInArrow(emit_anchors, schema)
        .withColumn("route", shuffle_key)
        .withColumn("met", count("*").over(Window.partitionBy("route")) > 1)
        .filter(col("settled") | col("met"))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("start", "size", "anchor")).alias("places"))
    )
    # A retried task may read its rows in a different order and assign different shuffle keys.
    # This setting makes Spark rerun all downstream tasks when that happens.
    with session_setting(texts.sparkSession, _RETRY_ON_MISMATCH_CONF, "true"):
        return materialize(candidates)


def _extract_segments(
    batch: pa.RecordBatch,
    text_idx: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    buffer, offsets = from_binary(batch["text"])
    data = buffer.tobytes()
    buffer_starts = offsets[text_idx] + starts
    substrings = pa.array(
        [
            data[start:stop]
            for start, stop in zip(
                buffer_starts.tolist(), (buffer_starts + sizes).tolist()
            )
        ],
        pa.binary(),
    )
    keys = {name: batch[name].take(text_idx) for name in KEY_COLUMNS}
    copies = batch["copies"].take(text_idx)
    return pa.record_batch(
        {
            **keys,
            "start": starts,
            "anchor": anchors,
            "copies": copies,
            "text": substrings,
        }
    )


def _extract_candidate_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        locations = pa.RecordBatch.from_struct_array(batch["places"].flatten())
        text_idx = batch["places"].value_parent_indices().to_numpy()
        yield _extract_segments(
            batch, text_idx, *columns_to_numpy(locations, "start", "size", "anchor")
        )


def _resegment(texts: DataFrame, length: int, k: int) -> DataFrame:
    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmenter = _Segmenter(length, k)
        for batch in slice_batches(batches, _SORT_BATCH_SIZE):
            yield _extract_segments(batch, *segmenter.segments(batch["text"])[:4])

    return materialize(texts.mapInArrow(segment_partition, _SEGMENTS_SCHEMA))


def _find_spans_by_suffix_array(segments: DataFrame, length: int) -> DataFrame:
    """Find repeated spans in deduplicated segments whose ``key_id`` is their anchor."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_key(batches, "key_id", _SORT_BATCH_SIZE):
            anchors, copies = columns_to_numpy(batch, "key_id", "copies")
            data, offsets = from_binary(batch["text"])
            sizes = np.diff(offsets)
            group_offsets = run_offsets(anchors)
            is_window_start = np.zeros(len(data), bool)
            is_window_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True
            is_repeated = is_window_start & np.repeat(copies > 1, sizes)
            # Skip anchors whose segments all have duplicates: their windows are already marked as repeated.
            needs_sort = np.repeat(
                np.minimum.reduceat(copies, group_offsets[:-1]) == 1,
                np.diff(offsets[group_offsets]),
            )
            is_repeated[needs_sort] |= find_repeated_starts(
                data[needs_sort].tobytes(), is_window_start[needs_sort], length
            )
            starts, stops = (
                np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            keys = {name: batch[name].take(text_idx) for name in KEY_COLUMNS}
            yield pa.record_batch(
                {
                    **keys,
                    "start": starts - offsets[text_idx],
                    "stop": stops - offsets[text_idx] + length - 1,
                }
            )

    return (
        segments.repartition("key_id")
        .sortWithinPartitions("key_id")
        .mapInArrow(find_spans, _SPANS_SCHEMA)
    )


def _find_spans_in_segments(
    segments: DataFrame, length: int, fallback_ks: Sequence[int], skew_threshold: int
) -> DataFrame:
    """Find repeated spans in materialized ``segments``, with offsets relative to their source texts."""
    segment_key = [col("anchor").alias("key_id"), xxhash64("text").alias("key_hash")]
    segment_counts = segments.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies")
    )
    deduplicated = materialize(segment_counts.select(*segment_key, "copies", "text"))
    skewed_keys = (
        deduplicated.groupBy("key_id")
        .count()
        .filter(col("count") > skew_threshold)
        .select("key_id")
    )
    if fallback_ks and not (skewed_keys := materialize(skewed_keys)).isEmpty():
        resegmented = _resegment(
            lookup_join(deduplicated, skewed_keys, ["key_id"], "left_semi"),
            length,
            fallback_ks[0],
        )
        spans = _find_spans_by_suffix_array(
            lookup_join(deduplicated, skewed_keys, ["key_id"], "left_anti"), length
        )
        # Merge first, or the join would replicate a segment's many small spans for each of its occurrences.
        merged_spans = merge_spans(
            _find_spans_in_segments(
                resegmented, length, fallback_ks[1:], skew_threshold
            ),
            KEY_COLUMNS,
        )
        spans = spans.union(
            merged_spans.select(*KEY_COLUMNS, inline(arrays_zip("starts", "stops")))
        )
    else:
        spans = _find_spans_by_suffix_array(deduplicated, length)

    occurrences = segments.select(
        *KEY_COLUMNS,
        col("start").alias("offset"),
        "anchor",
        xxhash64("text").alias("variant"),
    )
    matches = salted_join(
        occurrences,
        materialize(spans).toDF("anchor", "variant", "start", "stop"),
        ["anchor", "variant"],
    )
    return matches.select(
        *KEY_COLUMNS,
        *[(col("offset") + col(name)).alias(name) for name in ("start", "stop")],
    )


def repeated_spans(
    documents: DataFrame,
    length: int = REPEAT_BYTES,
    skew_threshold: int = SKEW_THRESHOLD_SEGMENTS,
) -> DataFrame:
    """Return the maximal byte ranges covered by repeated windows, as ``starts`` and ``stops`` per affected document.

    A window is repeated if it also occurs at any other position, including an overlapping one in the same document.
    Every occurrence counts, including the first. ``skew_threshold`` limits work per task without affecting the result.
    """
    if length < 2:
        raise ValueError("a window must have at least two bytes")
    texts = select_keyed_texts(documents).drop("doc_id")
    k, *fallback_ks = sorted({-(-length // 3), length - length // 16, length})
    candidates = salted_join(
        texts, _find_candidate_segments(texts, length, k), KEY_COLUMNS
    ).withColumn("copies", lit(1).cast("long"))
    segments = materialize(
        candidates.mapInArrow(_extract_candidate_segments, _SEGMENTS_SCHEMA)
    )
    return materialize(
        merge_spans(
            _find_spans_in_segments(segments, length, fallback_ks, skew_threshold),
            KEY_COLUMNS,
        )
    )


def _remove_span_bytes(
    texts: pa.Array, starts: pa.Array, stops: pa.Array, whole_characters: bool
) -> pa.Array:
    cleaned_texts = []
    for text, span_starts, span_stops in zip(
        texts, starts.to_pylist(), stops.to_pylist()
    ):
        data = text.as_py() or b""
        fragments = [
            data[begin:end]
            for begin, end in zip([0, *span_stops], [*span_starts, len(data)])
        ]
        if whole_characters and span_starts:
            fragments = [
                fragment.decode(errors="ignore").encode() for fragment in fragments
            ]
        cleaned_texts.append(b"".join(fragments))
    return pa.array(cleaned_texts, pa.binary())


def remove_spans(
    documents: DataFrame, spans: DataFrame, whole_characters: bool = False
) -> DataFrame:
    """Remove ``spans`` from each document's text.

    Returns the document as the struct ``row``, its span ``starts`` and ``stops``, and the remaining bytes as ``kept``.
    Null text is treated as empty. With ``whole_characters``, multi-byte characters split by a span are dropped too.
    """

    @arrow_udf("binary")
    def strip_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        return _remove_span_bytes(texts, starts, stops, whole_characters)

    span_columns = [coalesce(name, array()).alias(name) for name in ("starts", "stops")]
    with_spans = join_decisions(documents, spans).select("row", *span_columns)
    # Only send texts that have spans to remove to the Python UDF.
    text = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    has_spans = F.size("starts") > 0
    return with_spans.withColumn(
        "kept",
        when(
            has_spans, strip_spans(when(has_spans, text), "starts", "stops")
        ).otherwise(text),
    )


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove the :func:`repeated_spans` from each document's text, preserving all columns.

    Fully repeated documents are dropped, including every copy of a duplicate row unless it is shorter than a window.
    Null, empty and other unaffected texts are unchanged. The ``n_chars`` column is updated if present.
    """
    is_unchanged = F.size("starts") == 0
    cleaned_text = col("kept").cast("string")
    updated_row = col("row").withField("text", cleaned_text)
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length(cleaned_text).cast(documents.schema["n_chars"].dataType)
        )
    cleaned = remove_spans(
        documents, repeated_spans(documents, length), whole_characters=True
    )
    is_fully_repeated = (get("starts", 0) == 0) & (
        get("stops", 0) == octet_length("row.text")
    )
    row = when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    return cleaned.filter(is_unchanged | ~is_fully_repeated).select(row).select("row.*")
