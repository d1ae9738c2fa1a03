"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end token appended. The context of the first
words is padded with start tokens. The model is not pruned: it contains every n-gram in the training texts.

The model is stored as a folder of :mod:`~tillwatch.llm.hash_arrays` tables. The vocabulary maps each word to its
token id and count. The table for each order maps an n-gram to its count. Below the highest order, this is the
continuation count: the number of distinct words that precede it. Those tables also store statistics for the n-gram
as a context: the total count of its extensions, and how many of them have a count of 1, 2 and 3+. Spark counts the
highest order from the texts and derives each lower order from the one above.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, octet_length

from tillwatch.llm.arrays import reduce_lists, run_offsets, slice_batches
from tillwatch.llm.corpus import qualify_path, select_keyed_texts, materialize
from tillwatch.llm.hash_arrays import HashTable, compute_hash_keys, write_shard
from tillwatch.llm.ngram_counts import BLOCKS_SCHEMA, FAN_OUT, NgramShuffle, NgramCounts
from tillwatch.llm.words import SPLIT_ON_WHITESPACE, TokenHashes, tokenize
from tillwatch.sources.folders import Folder

ORDER = 3
SHARD_TOKENS = 1_500_000

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_HASH = 0
# Token id 0 is reserved for out-of-vocabulary words.
_START, _FIRST_WORD = 1, 2
_TOKENS_AT_ONCE = 2**19
_METADATA_FILE = "model.json"


class LanguageModel(NamedTuple):
    """The location and metadata of a model's tables.

    ``shards`` holds the shard count of the vocabulary, followed by that of each order. ``statistics`` holds, for
    each order, the total count and the number of n-grams with a count of 1, 2, 3, 4 and 5+.
    """

    uri: str
    name: str
    shards: list[int]
    tokens: int
    vocabulary: int
    statistics: list[list[int]]

    def file(self, table: int, shard: int) -> str:
        """Return the file name of a shard. Table 0 is the vocabulary, and table ``n`` holds the n-grams."""
        return f"{self.name}-{table}-{shard:06d}.arrow"

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+ at the given order."""
        _, *n, _ = self.statistics[order - 1]
        if all(n):
            scale = n[0] / (n[0] + 2 * n[1])
            estimates = [
                count - (count + 1) * scale * n[count] / n[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that :func:`train_language_model` wrote to ``folder``."""
    return LanguageModel(
        qualify_path(spark, folder),
        **json.loads(Folder(spark, folder).read(_METADATA_FILE)),
    )


def _mounted(model: LanguageModel) -> bool:
    return model.uri.startswith("file:")


def _distribute_shards(
    spark: SparkSession, model: LanguageModel, tables: Iterable[int]
) -> None:
    """Have Spark download remote shard files once per executor, since only local files can be memory-mapped."""
    if not _mounted(model):
        for table in tables:
            for shard in range(model.shards[table]):
                spark.sparkContext.addFile(f"{model.uri}/{model.file(table, shard)}")


def _open_hash_table(model: LanguageModel, table: int) -> HashTable:
    def get_shard_path(shard: int) -> str:
        name = model.file(table, shard)
        return (
            FileSystem.from_uri(f"{model.uri}/{name}")[1]
            if _mounted(model)
            else SparkFiles.get(name)
        )

    return HashTable(
        get_shard_path,
        model.shards[table],
        2 if table == 0 else 1 if table == len(model.statistics) else 5,
    )


def _tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, TokenHashes]]:
    """Yield document ids and tokens in chunks of about ``_TOKENS_AT_ONCE`` tokens, without splitting documents."""
    buffer: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def flush_buffer() -> tuple[pa.Array, TokenHashes]:
        doc_ids, hashes, counts = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), TokenHashes(
            np.concatenate(hashes), np.cumsum(np.concatenate([[0], *counts]))
        )

    for batch in slice_batches(batches):
        words = tokenize(batch["text"], SPLIT_ON_WHITESPACE)
        buffer.append(
            (
                batch["doc_id"],
                np.insert(words.hashes, words.bounds[1:], _END_HASH),
                words.counts + 1,
            )
        )
        if sum(len(hashes) for _, hashes, _ in buffer) >= _TOKENS_AT_ONCE:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _to_token_ids(
    tokens: TokenHashes, vocabulary: HashTable, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids, with each text left-padded with start tokens, and the tokens' training counts."""
    encoded = pa.array(tokens.hashes).dictionary_encode()
    token_ids, counts = (
        vocabulary.look_up([encoded.dictionary.to_numpy()])
        .take(encoded.indices.to_numpy(), axis=0)
        .T
    )
    return (
        np.insert(token_ids, np.repeat(tokens.bounds[:-1], order - 1), _START),
        counts,
    )


def _iter_overlapping_chunks(token_ids: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield bounded-size chunks of ``token_ids`` that overlap so that each n-gram is in exactly one chunk."""
    for start in range(0, len(token_ids) - order + 1, 2 * _TOKENS_AT_ONCE):
        yield token_ids[start : start + 2 * _TOKENS_AT_ONCE + order - 1]


def _ngram_columns(token_ids: np.ndarray, n: int) -> list[np.ndarray]:
    return [token_ids[offset : len(token_ids) - n + 1 + offset] for offset in range(n)]


def _unit_counts(words: list[np.ndarray], tag: np.ndarray | None = None) -> NgramCounts:
    return NgramCounts(
        words,
        np.zeros(len(words[0]), np.uint8) if tag is None else tag,
        np.ones(len(words[0]), np.uint8),
    )


def _group_by_key(
    ngram_counts: NgramCounts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram keys, the indices that sort the rows by key, and each group's start offset."""
    keys = compute_hash_keys(ngram_counts.words)
    sort_indices = np.argsort(keys)
    keys = keys.take(sort_indices)
    group_starts = run_offsets(keys)[:-1]
    return keys.take(group_starts), sort_indices, group_starts


def _sum_statistics(shard_stats: DataFrame, size: int) -> list[int]:
    totals = (
        materialize(shard_stats)
        .agg(*[F.sum(get("statistics", i)) for i in range(size)])
        .first()
    )
    return [total or 0 for total in totals]


def _build_vocabulary(
    texts: DataFrame, model: LanguageModel, exchange: NgramShuffle
) -> list[int]:
    """Write the vocabulary and return the token count, the vocabulary size and the number of ids exceeding 32 bits."""

    def emit_token_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens in _tokens(batches):
            hashes, counts = np.unique(tokens.hashes, return_counts=True)
            yield from exchange.send(_unit_counts([hashes])._replace(times=counts))

    def write_vocab_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        partial_counts, _ = exchange.receive(batches, 1)
        keys, sort_indices, group_starts = _group_by_key(partial_counts)
        counts = np.add.reduceat(
            partial_counts.times.take(sort_indices), group_starts, dtype=np.int64
        )
        # Assign small ids, which compress well, to frequent words without any coordination between shards.
        token_ids = (
            np.argsort(np.argsort(-counts, kind="stable")) * exchange.shards
            + shard
            + _FIRST_WORD
        )
        write_shard(f"{model.uri}/{model.file(0, shard)}", keys, [token_ids, counts])
        yield exchange.report(
            shard,
            np.array([counts.sum(), len(counts), np.count_nonzero(token_ids >> 32)]),
        )

    return _sum_statistics(
        exchange.deliver(
            texts.mapInArrow(emit_token_counts, BLOCKS_SCHEMA), 1
        ).mapInArrow(write_vocab_shard, BLOCKS_SCHEMA),
        3,
    )


def _write_ngram_shard(
    model: LanguageModel, n: int, shard: int, ngram_counts: NgramCounts
) -> tuple[list[np.ndarray], np.ndarray]:
    """Write one shard of the n-gram table and return the n-grams with a nonzero count, along with their counts.

    Rows with tag 0 add to the n-gram's own count. A nonzero tag is the count of an (n+1)-gram with it as context.
    """
    keys, sort_indices, group_starts = _group_by_key(ngram_counts)
    tag = ngram_counts.tag.take(sort_indices)
    counts = ngram_counts.times.take(sort_indices)
    context_weights = (
        []
        if n == len(model.statistics)
        else [tag.astype(np.int64), tag == 1, tag == 2, tag > 2]
    )
    weights = [tag == 0, *context_weights]
    values = [
        np.add.reduceat(counts.astype(np.int64) * weight, group_starts)
        for weight in weights
    ]
    write_shard(f"{model.uri}/{model.file(n, shard)}", keys, values)
    nonzero_groups = np.flatnonzero(values[0])
    row_indices = sort_indices.take(group_starts.take(nonzero_groups))
    return [column.take(row_indices) for column in ngram_counts.words], values[0].take(
        nonzero_groups
    )


def _count_ngrams(
    model: LanguageModel,
    exchange: NgramShuffle,
    n: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    partial_counts, upstream_stats = exchange.receive(batches, n)
    words, counts = _write_ngram_shard(model, n, shard, partial_counts)
    statistics = np.zeros((len(model.shards) - 1, 6), np.int64)
    statistics[n - 1] = (
        counts.sum(),
        *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
    )
    yield exchange.report(shard, statistics.ravel() + upstream_stats)
    if n > 1:
        yield from exchange.send(_unit_counts(words[1:]))
        yield from exchange.send(_unit_counts(words[:-1], tag=counts))


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count all n-grams up to ``order`` in ``documents`` and write the model to ``folder``, which must be new or empty.

    A null or empty text contributes only an end token, and rows are not deduplicated. Empty input produces an empty
    vocabulary. ``shard_tokens`` limits the data held by each task; neither it nor ``fan_out`` affects scores.
    """
    if order < 1 or not 2 <= fan_out <= 4096:
        raise ValueError("order must be at least 1, and fan_out between 2 and 4096")
    spark = documents.sparkSession
    texts = select_keyed_texts(documents).select("doc_id", "text")
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    model = LanguageModel(
        qualify_path(spark, folder),
        uuid.uuid4().hex,
        [0] * (order + 1),
        0,
        0,
        [[0] * 6] * order,
    )
    if total_bytes := texts.agg(F.sum(octet_length("text") + 1)).first()[0]:
        # Word counts are pre-aggregated map-side, so the shuffle has far fewer than one row per eight bytes of text.
        vocab_shuffle = NgramShuffle(
            math.ceil(total_bytes / 8 / shard_tokens), np.dtype(np.uint64), fan_out
        )
        num_tokens, vocab_size, num_64bit_ids = _build_vocabulary(
            texts, model, vocab_shuffle
        )
        id_dtype = np.dtype(np.uint64 if num_64bit_ids else np.uint32)
        ngram_shuffle = NgramShuffle(
            math.ceil(num_tokens / shard_tokens), id_dtype, fan_out
        )
        model = model._replace(
            shards=[vocab_shuffle.shards, *[ngram_shuffle.shards] * order],
            tokens=num_tokens,
            vocabulary=vocab_size,
        )

        _distribute_shards(spark, model, [0])
        blocks = texts.mapInArrow(
            partial(_emit_highest_order_ngrams, model, ngram_shuffle), BLOCKS_SCHEMA
        )
        for n in range(order, 0, -1):
            blocks = ngram_shuffle.deliver(blocks, n).mapInArrow(
                partial(_count_ngrams, model, ngram_shuffle, n), BLOCKS_SCHEMA
            )
        model = model._replace(
            statistics=np.reshape(
                _sum_statistics(blocks, 6 * order), (order, 6)
            ).tolist()
        )
    Folder(spark, folder).publish(
        _METADATA_FILE, json.dumps(dict(zip(model._fields[1:], model[1:])))
    )
    return model


def _emit_highest_order_ngrams(
    model: LanguageModel, exchange: NgramShuffle, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _open_hash_table(model, 0)
    order = len(model.statistics)
    for _, tokens in _tokens(batches):
        for token_ids in _iter_overlapping_chunks(
            _to_token_ids(tokens, vocabulary, order)[0].astype(exchange.dtype), order
        ):
            not_padding = token_ids[order - 1 :] != _START
            yield from exchange.send(
                _unit_counts(
                    [column[not_padding] for column in _ngram_columns(token_ids, order)]
                )
            )


def _log_probabilities(
    model: LanguageModel, tables: list[HashTable], token_ids: np.ndarray
) -> np.ndarray:
    """Return the log10 probability of each token with a full context in ``token_ids``, excluding start tokens."""
    order = len(model.statistics)
    num_ngrams = len(token_ids) - order + 1
    total, singletons, doubletons, *higher_counts = model.statistics[0]
    context = np.array([[0, total, singletons, doubletons, sum(higher_counts)]])
    probability = np.full(num_ngrams, 1 / (model.vocabulary + 1))
    for n, table in enumerate(tables, 1):
        entries, discounts = table.look_up(
            _ngram_columns(token_ids, n)
        ), model.discounts(n)
        count = entries[-num_ngrams:, 0]
        total = context[:, 1]
        backoff_mass = sum(
            discounts[count_bin] * context[:, count_bin + 1] for count_bin in (1, 2, 3)
        )
        smoothed_count = (
            count - discounts.take(count, mode="clip") + backoff_mass * probability
        )
        np.divide(smoothed_count, total, out=probability, where=total > 0)
        context = entries[-num_ngrams - 1 : -1]
    return np.log10(probability[token_ids[order - 1 :] != _START])


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's ``score`` (log10 probability), ``perplexity``, ``n_tokens`` and in-vocabulary ``n_known``.

    ``base_score`` is a baseline log10 probability under a unigram model with add-one smoothing. A null or empty text
    is scored as a single end token. All out-of-vocabulary words are treated as one extra vocabulary entry.
    """
    _distribute_shards(documents.sparkSession, model, range(len(model.shards)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, *tables = [
            _open_hash_table(model, table) for table in range(len(model.shards))
        ]
        for doc_ids, tokens in _tokens(batches):
            token_ids, counts = _to_token_ids(tokens, vocabulary, len(tables))
            chunks = _iter_overlapping_chunks(token_ids, len(tables))
            per_token = {
                "n_known": (counts > 0).astype(np.int64),
                "base_score": np.log10(
                    (counts + 1) / (model.tokens + model.vocabulary + 1)
                ),
                "score": np.concatenate(
                    [_log_probabilities(model, tables, chunk) for chunk in chunks]
                ),
            }
            sums = {
                name: reduce_lists(np.add, values, tokens.bounds)
                for name, values in per_token.items()
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": tokens.counts, **sums}
            )

    texts = select_keyed_texts(documents).select("doc_id", "text")
    scored = texts.mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
