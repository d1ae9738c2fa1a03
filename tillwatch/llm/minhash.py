"""Word shingling, MinHash signatures, and a Bayesian test for pruning candidate pairs."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    reduce_lists,
    run_offsets,
)
from tillwatch.llm.words import SPLIT_ON_WHITESPACE, TokenHashes, ngrams, tokenize

BAND_HASHES = 5
BATCH_HASHES = 8 * BAND_HASHES
SIGNATURE_TYPE = np.dtype("<u2")

_GRID_POINTS = 2000


def shingle_sets(texts: pa.Array, shingle_size: int) -> TokenHashes:
    """Return each text's sorted, distinct 64-bit word shingle hashes. A text shorter than a shingle counts as one."""
    words = tokenize(texts, SPLIT_ON_WHITESPACE)
    hashes, offsets = ngrams(words, shingle_size)
    is_short = (words.counts > 0) & (words.counts < shingle_size)
    counts = words.counts[is_short]
    positional_hashes = mix64(
        words.hashes[concat_ranges(words.bounds[:-1][is_short], counts)]
        + GOLDEN_GAMMA * concat_ranges(0, counts).view(np.uint64)
    )
    hashes = np.insert(
        hashes,
        offsets[:-1][is_short],
        reduce_lists(np.add, positional_hashes, sizes_to_offsets(counts)),
    )
    offsets = offsets + sizes_to_offsets(is_short)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_idx = run_offsets(hashes, parent_indices(offsets))[:-1]
    return TokenHashes(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


def num_required_bands(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands that limits the false negative rate at ``similarity`` to ``miss_probability``."""
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**BAND_HASHES))
    )


def compute_signatures(sets: TokenHashes, length: int) -> np.ndarray:
    """Return one MinHash signature per set: a 16-bit hash of its minimum under each of ``length`` permutations."""
    multipliers = mix64(np.arange(length, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    elements = sets.hashes.astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(sets.counts)
    starts = sets.bounds[non_empty]
    permuted = np.empty_like(elements)
    min_hashes = np.empty((length, len(non_empty)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(sets.counts), length), SIGNATURE_TYPE)
    signatures[non_empty] = mix64(min_hashes.T.astype(np.uint64)).astype(SIGNATURE_TYPE)
    return signatures


class SequentialTest:
    """Prunes signature pairs one batch of hashes at a time (BayesLSH; Satuluri and Parthasarathy, 2012).

    Each MinHash of two sets matches with probability equal to their Jaccard similarity. With a uniform prior, the
    matches so far give a posterior over that similarity. A pair is pruned as soon as its posterior probability of
    meeting the ``similarity`` threshold drops below ``miss_probability`` divided by the number of batches.
    """

    def __init__(self, similarity: float, length: int, miss_probability: float):
        grid = np.append((np.arange(_GRID_POINTS) + 0.5) / _GRID_POINTS, 1 - 1e-12)
        meets_threshold = grid >= min(similarity - 0.5 / _GRID_POINTS, grid[-1])
        sample_sizes = [
            min(start + BATCH_HASHES, length)
            for start in range(0, length, BATCH_HASHES)
        ]
        self.least_agreements: list[int] = []
        for sample_size in sample_sizes:
            match_counts = np.arange(sample_size + 1)[:, None]
            log_likelihood = match_counts * np.log(grid) + (
                sample_size - match_counts
            ) * np.log1p(-grid)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_probability = posterior[:, meets_threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            self.least_agreements.append(
                int(np.argmax(tail_probability >= miss_probability / len(sample_sizes)))
            )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices into ``signatures`` that may meet the similarity threshold."""
        match_counts = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.least_agreements):
            batch = np.ascontiguousarray(
                signatures[:, batch_idx * BATCH_HASHES : (batch_idx + 1) * BATCH_HASHES]
            )
            match_counts += (batch.take(left, axis=0) == batch.take(right, axis=0)).sum(
                axis=1, dtype=np.uint8
            )
            passed = match_counts >= min_matches
            left = left[passed]
            right = right[passed]
            match_counts = match_counts[passed]
        return left, right
