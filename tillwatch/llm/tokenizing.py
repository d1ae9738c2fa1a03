"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer encodes whitespace-separated words independently, each worker
encodes a word once and caches the result. Otherwise, the full texts are passed to the tokenizer.
"""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.llm.arrays import sizes_to_offsets, from_binary, concat_ranges
from tillwatch.llm.words import SPLIT_ON_WHITESPACE, find_token_spans, hash_strings

# Synthetic text with every kind of ASCII whitespace between letters, digits, combining marks and punctuation.
_PROBE_TEXT = (
    " It 's  a\tTest ,\n\n12 3 . . \r\nΟΔΟΣ \u0301e\x0bof\x0cthe 字 字 New York "
)

_SLOT_BITS = 22
_MOST_WORDS = 2**_SLOT_BITS * 5 // 8
_MOST_IDS = 2**24
_WORDS_AT_ONCE = 2**18
_WORDS_PER_CALL = 64
_WORD_SEPARATOR = b" \x00 "


def _encode_all(
    tokenizer: Tokenizer, texts: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    decoded = [text.decode(errors="replace") for text in texts]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), dtype), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words like :func:`_encode_all`, but batch them into separator-delimited texts.

    Falls back to encoding each word separately if the separator is not a single token or a word contains that token.
    """
    chunks = [
        _WORD_SEPARATOR.join(words[i : i + _WORDS_PER_CALL]) + _WORD_SEPARATOR
        for i in range(0, len(words), _WORDS_PER_CALL)
    ]
    ids, counts = _encode_all(tokenizer, [_WORD_SEPARATOR, *chunks], dtype)
    if (
        counts[0] != 1
        or len(separator_idx := np.flatnonzero(ids == ids[0])) != len(words) + 1
    ):
        return _encode_all(tokenizer, words, dtype)
    return np.delete(ids, separator_idx), np.diff(separator_idx) - 1


class _WordCache:
    """Caches each word's token ids in a linear-probing hash table that is cleared when full."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer = tokenizer
        self._ids = np.empty(_MOST_IDS, dtype)
        self._clear()

    def _clear(self) -> None:
        self._hashes = np.zeros(2**_SLOT_BITS, np.uint64)
        self._places = np.full((2**_SLOT_BITS, 2), -1, np.int32)
        self._words = self._filled = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending):
            insert_idx = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[insert_idx]] = hashes[insert_idx]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        return slots

    def encode(
        self, data: bytes, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts for the given word spans in ``data``."""
        if self._words > _MOST_WORDS or self._filled > _MOST_IDS:
            self._clear()
        slots = self._slots(hash_strings(data, starts, sizes) | np.uint64(1))
        id_spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(id_spans[:, 0] < 0)
        new_slots, first_idx = np.unique(slots[misses], return_index=True)
        new_idx = misses[first_idx]
        words = [
            data[start : start + size]
            for start, size in zip(starts[new_idx].tolist(), sizes[new_idx].tolist())
        ]
        ids, counts = _encode_words(self._tokenizer, words, self._ids.dtype)
        offsets = self._filled + sizes_to_offsets(counts)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[offsets[0] : offsets[-1]] = ids
        self._words, self._filled = self._words + len(new_idx), offsets[-1]
        self._places[new_slots] = np.column_stack([offsets[:-1], counts])
        id_spans[misses] = self._places[slots[misses]]
        return self._ids[concat_ranges(id_spans[:, 0], id_spans[:, 1])], id_spans[:, 1]


class TextEncoder:
    """Encodes texts in Spark tasks, appending ``end_id`` to each text and adding no other special tokens.

    The tokenizer file is read on the driver and broadcast to the executors. Truncation and padding
    are disabled. Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        full_text_ids, per_word_ids = (
            _encode_all(tokenizer, texts, self.dtype)[0]
            for texts in ([probe], probe.split())
        )
        self.by_words = np.array_equal(full_text_ids, per_word_ids)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def _loaded(self) -> tuple[Tokenizer, _WordCache]:
        # Cache on the broadcast value: a worker reuses it across tasks and releases it when no longer needed.
        state = self._shared.value
        if "loaded" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(state["definition"])
            state["loaded"] = tokenizer, _WordCache(tokenizer, self.dtype)
        return state["loaded"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary text column, returning the concatenated token ids and the offsets that delimit each text."""
        tokenizer, cache = self._loaded()
        if self.by_words:
            buffer, text_offsets = from_binary(texts)
            data = buffer.tobytes()
            starts, sizes = find_token_spans(data, text_offsets, SPLIT_ON_WHITESPACE)
            chunks = [
                slice(i, i + _WORDS_AT_ONCE)
                for i in range(0, len(starts) + 1, _WORDS_AT_ONCE)
            ]
            ids, counts = map(
                np.concatenate,
                zip(
                    *[
                        cache.encode(data, starts[chunk], sizes[chunk])
                        for chunk in chunks
                    ]
                ),
            )
            offsets = sizes_to_offsets(counts)[np.searchsorted(starts, text_offsets)]
        else:
            ids, counts = _encode_all(
                tokenizer, texts.fill_null(b"").to_pylist(), self.dtype
            )
            offsets = sizes_to_offsets(counts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
