"""Select documents that resemble a target distribution by importance resampling (DSIR; Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed unigrams, stems and bigrams: one on the target documents
and one on the whole raw corpus. A document's importance weight is the ratio of its probabilities under the two
models. Adding Gumbel noise to the log weights and taking the top k samples k documents without replacement, in
proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    mix64,
    parent_indices,
    reduce_lists,
    run_offsets,
    slice_batches,
)
from tillwatch.llm.corpus import KEY_COLUMNS, select_keyed_texts, materialize, without
from tillwatch.llm.words import SPLIT_PUNCTUATION, find_token_spans, hash_strings
from tillwatch.operators.ordered import number_rows

MAX_LABELS = 500_000
# Log weights of longer documents are normalized to this many words, so that length alone does not drive selection.
PASSAGE_WORDS = 128
# By default, k is the number of documents with at least this log weight.
PLAUSIBLE_LOG_WEIGHT = -15.0

# A stem is a word's prefix of this many bytes. Stems let the labels generalize across forms of the same word.
STEM_BYTES = 6

# Unigrams, stems and bigrams each have their own bucket range, in that order.
_BUCKET_BITS = 20
_NUM_BUCKETS = 3 << _BUCKET_BITS
_NUM_SECTIONS = 128
_COUNTS_SCHEMA = "section int, counts binary"

# Pseudocount per bucket that smooths the target model toward the raw model.
_PRIOR_COUNT = 20.0
# A unigram or stem is out-of-domain if nearly all labelled documents containing it are rejected. These are the prior
# odds of that, the tolerated exception rate (e.g. from hash collisions), and the lower bound on the log ratio.
_OUT_OF_DOMAIN_ODDS = 1e-4
_EXCEPTION_RATE = 0.01
_MIN_LOG_RATIO = -60.0


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ``(3, n_words)`` array of feature buckets and the word offsets of the texts.

    The rows hold each word's unigram, its stem and the bigram ending at it. All bigrams of two identical words share
    one bucket, so that repetition is detected for any word. The stems of all words no longer than ``STEM_BYTES``
    also share one bucket, since these words would otherwise be counted twice.
    """
    text_bytes, byte_offsets = from_binary(texts)
    data = text_bytes.tobytes().lower()
    starts, sizes = find_token_spans(data, byte_offsets, SPLIT_PUNCTUATION)
    offsets = np.searchsorted(starts, byte_offsets)
    unigrams = hash_strings(data, starts, sizes)
    stems = hash_strings(data, starts, np.minimum(sizes, STEM_BYTES)) * (
        sizes > STEM_BYTES
    )
    prev_unigrams = np.roll(unigrams, 1)
    prev_unigrams[offsets[:-1][np.diff(offsets) > 0]] = 0
    bigrams = mix64(prev_unigrams * GOLDEN_GAMMA + unigrams) * (
        prev_unigrams != unigrams
    )
    buckets = (
        np.stack([unigrams, stems, bigrams]) >> np.uint64(64 - _BUCKET_BITS)
    ).view(np.int64)
    return buckets + (np.arange(3)[:, None] << _BUCKET_BITS), offsets


def _counts_to_batch(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [zstandard.compress(values.tobytes(), 1) for values in counts.values()]
    return pa.record_batch(
        {
            "section": pa.array(list(counts), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _sum_section_counts(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for section, compressed in zip(
            batch["section"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[section] = totals.get(section, 0) + np.frombuffer(
                zstandard.decompress(compressed), np.int64
            )
    return totals


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bucket's occurrences in all texts and in the target texts.

    For unigram and stem buckets, also count the document frequency among the rejected texts.
    """
    counts = np.zeros((3, _NUM_BUCKETS), np.int64)
    for batch in slice_batches(batches):
        buckets, offsets = _hash_features(batch["text"])
        doc_indices = parent_indices(offsets)
        word_labels = batch["label"].to_numpy()[doc_indices]
        target_indices = np.flatnonzero(word_labels == 1)
        rejected_indices = np.flatnonzero(word_labels == 0)
        doc_buckets = np.sort(
            buckets[:2, rejected_indices]
            + doc_indices[rejected_indices] * _NUM_BUCKETS,
            axis=None,
        )
        np.add.at(counts[0], buckets.ravel(), 1)
        np.add.at(counts[1], buckets.take(target_indices, axis=1).ravel(), 1)
        np.add.at(
            counts[2], doc_buckets[run_offsets(doc_buckets)[:-1]] % _NUM_BUCKETS, 1
        )
    yield _counts_to_batch(dict(enumerate(counts.reshape(_NUM_SECTIONS, -1))))


def _compute_log_ratios(
    raw_counts: np.ndarray,
    target_counts: np.ndarray,
    rejected_counts: np.ndarray,
    rejected_share: float,
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each bucket.

    The target model is a posterior mean under a mixture prior: a word either has about its raw corpus frequency or
    is out-of-domain. With plain smoothing, a long clean text would outweigh a few abusive words.
    """
    if not target_counts.any():
        return np.zeros(_NUM_BUCKETS, np.float32)
    log_ratios = np.log(
        (target_counts + _PRIOR_COUNT)
        / (raw_counts * (target_counts.sum() / raw_counts.sum()) + _PRIOR_COUNT)
    )
    if rejected_share:
        word_buckets = slice(2 << _BUCKET_BITS)
        evidence = rejected_counts[word_buckets] * math.log(
            (1 - _EXCEPTION_RATE) / rejected_share
        )
        evidence += target_counts[word_buckets] * math.log(
            min(_EXCEPTION_RATE / (1 - rejected_share), 1)
        )
        log_ratios[word_buckets] -= np.logaddexp(
            0, math.log(_OUT_OF_DOMAIN_ODDS) + evidence
        )
    return np.maximum(log_ratios, _MIN_LOG_RATIO).astype(np.float32)


def fit_log_ratios(
    documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> np.ndarray:
    """Fit the log importance ratio of each n-gram bucket (12 MB in total) in a single pass over ``documents``.

    ``labels`` has ``doc_id`` and the boolean ``wanted``, which is true for target documents. Labelled ids are
    downsampled to at most ``max_labels``. Null labels are ignored, and an id with conflicting labels is treated as
    rejected. If the target documents contain no words, all log ratios are 0.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("wanted").cast("int")
    ).dropna()
    deduped_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.min("wanted").alias("label"))
    )
    num_labels, target_share = deduped_labels.agg(count("*"), avg("label")).first()
    sample = materialize(
        deduped_labels.filter(
            pmod(xxhash64("doc_id"), lit(max(num_labels, 1))) < max_labels
        ).limit(max_labels)
    )
    texts = (
        select_keyed_texts(documents)
        .join(broadcast(sample), "doc_id", "left")
        .select("text", "label")
    )
    partial_counts = (
        texts.fillna(-1, "label")
        .mapInArrow(_count, _COUNTS_SCHEMA)
        .repartition("section")
    )
    totals = partial_counts.mapInArrow(
        lambda batches: iter([_counts_to_batch(_sum_section_counts(batches))]),
        _COUNTS_SCHEMA,
    )

    counts = np.zeros((3, _NUM_BUCKETS), np.int64)
    for section, values in _sum_section_counts(totals.toArrow().to_batches()).items():
        counts.reshape(_NUM_SECTIONS, -1)[section] = values
    return _compute_log_ratios(
        *counts, rejected_share=1 - target_share if num_labels else 0
    )


def importance_weights(
    documents: DataFrame, log_ratios: np.ndarray, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Compute ``n_words`` and ``log_weight`` for each row.

    Punctuation tokens count as words. A text with no words has a log weight of 0.
    """
    log_ratios_bc = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            buckets, offsets = _hash_features(batch["text"])
            sums = reduce_lists(
                np.add, log_ratios_bc.value[buckets].sum(axis=0, dtype=float), offsets
            )
            counts = np.diff(offsets)
            log_weights = pa.array(
                sums * passage_words / np.maximum(counts, passage_words)
            )
            keys = batch.drop_columns("text")
            yield keys.append_column("n_words", pa.array(counts)).append_column(
                "log_weight", log_weights
            )

    schema = "doc_id long, key_id long, key_hash long, n_words long, log_weight double"
    return select_keyed_texts(documents).mapInArrow(compute_weights, schema)


def gumbel_top_k(weights: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Add a Gumbel-perturbed ``priority`` to the :func:`importance_weights` output and mark the top ``k`` ``selected``.

    The noise is derived from a hash of the row key, so it is deterministic across task retries. Duplicate rows tie
    and are selected together, even if that selects more than ``k`` rows.
    """
    uniform = (shiftrightunsigned(xxhash64(*KEY_COLUMNS, lit(seed)), 12) + 0.5) / 2**52
    perturbed = materialize(
        weights.withColumn("priority", col("log_weight") - log(-log(uniform)))
    )
    if k is None:
        k = perturbed.filter(col("log_weight") >= PLAUSIBLE_LOG_WEIGHT).count()
    priorities = perturbed.select("priority", spark_partition_id().alias("origin"))
    ranked = number_rows(priorities, [desc("priority"), "origin"])
    cutoff = ranked.filter(col("row_no") <= k).agg(F.min("priority")).first()[0]
    return perturbed.withColumn(
        "selected", col("priority") >= (math.inf if cutoff is None else cutoff)
    )


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Run importance resampling and return ``log_weight``, ``priority`` and ``selected`` per row of ``documents``.

    Null and empty texts have a log weight of 0, as do all texts if no label is ``wanted``. Empty input returns no rows.
    """
    return gumbel_top_k(
        importance_weights(documents, fit_log_ratios(documents, labels, max_labels)),
        k,
        seed,
    )


def select_documents(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the documents selected by :func:`resample`, preserving all columns."""
    return without(
        documents,
        resample(documents, labels, k, seed, max_labels).filter(~col("selected")),
    )
