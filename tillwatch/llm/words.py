"""Vectorized tokenization and 64-bit hashing of tokens and n-grams for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    reduce_lists,
)


def _build_byte_classes(punctuation: int) -> bytes:
    """Build a byte class table: 0 for ASCII whitespace, 1 for alphanumeric or non-ASCII, else ``punctuation``."""
    characters = [bytes([code]) for code in range(256)]
    return bytes(
        0 if c.isspace() else 1 if c.isalnum() or not c.isascii() else punctuation
        for c in characters
    )


# A token is a maximal run of bytes with the same nonzero class.
DROP_PUNCTUATION = _build_byte_classes(punctuation=0)
SPLIT_ON_WHITESPACE = _build_byte_classes(punctuation=1)
SPLIT_PUNCTUATION = _build_byte_classes(punctuation=2)

_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class TokenHashes(NamedTuple):
    """Flattened token hashes for a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)


def sliding_byte_windows(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each offset as an integer, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def hash_strings(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash the full contents of each non-empty string ``data[start:start + size]``."""
    windows = sliding_byte_windows(data)
    hashes = mix64(
        mix64(windows[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64)
    )
    long_idx = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_idx] - 1) // 8
    string_idx = np.repeat(long_idx, extra_chunk_counts)
    offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[string_idx] + offsets]
        & _PREFIX_MASKS[np.minimum(sizes[string_idx] - offsets, 8)]
    )
    hashes[long_idx] += reduce_lists(
        np.add,
        mix64(mix64(chunks) + offsets.astype(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(extra_chunk_counts),
    )
    return hashes


def find_token_spans(
    data: bytes, text_offsets: np.ndarray, byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and byte length of each token in the concatenated texts ``data``."""
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]] != 0)
    starts = boundaries[token_runs]
    return starts, boundaries[token_runs + 1] - starts


def tokenize(texts: pa.Array, byte_classes: bytes) -> TokenHashes:
    """Return the token hashes of each text after ASCII lowercasing. Null texts produce no tokens."""
    flat_bytes, text_offsets = from_binary(texts)
    data = flat_bytes.tobytes().lower()
    starts, sizes = find_token_spans(data, text_offsets, byte_classes)
    return TokenHashes(
        hash_strings(data, starts, sizes), np.searchsorted(starts, text_offsets)
    )


def rolling_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive tokens, including windows that cross text boundaries."""
    num_windows = max(len(hashes) - n + 1, 0)
    window_hashes = hashes[:num_windows] + np.uint64(n)
    for offset in range(1, n):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def ngrams(tokens: TokenHashes, n: int) -> TokenHashes:
    """Return the n-gram hashes of each text, in order."""
    counts = np.maximum(tokens.counts - n + 1, 0)
    return TokenHashes(
        rolling_hashes(tokens.hashes, n)[concat_ranges(tokens.bounds[:-1], counts)],
        sizes_to_offsets(counts),
    )
