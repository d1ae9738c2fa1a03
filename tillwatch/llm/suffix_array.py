"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) for the bytes of a single batch.

Suffixes are first bucketed by their leading q-gram. Each suffix has a *pointer*, the position of its
bucket in the array. A bucket whose suffixes share a prefix of ``offset`` bytes is refined by sorting on the pointers
of the suffixes ``offset`` bytes later, and its sub-buckets are refined again at ``offset + q``. Pointers are updated
after every step, so earlier results act as longer sort keys for later steps.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import run_offsets
from tillwatch.llm.words import sliding_byte_windows

_Q = 8
# Refinement is vectorized over groups of buckets. Each group is fully refined before the next one starts.
_GROUPS = 6


def _refine_buckets(
    order: np.ndarray,
    pointers: np.ndarray,
    slots: np.ndarray,
    keys: np.ndarray,
    sort_kind: str,
) -> np.ndarray:
    """Sort the suffixes in ``slots`` into buckets by ``keys`` and return the slots of non-singleton buckets."""
    sort_idx = np.argsort(keys, kind=sort_kind)
    order[slots] = suffixes = order[slots[sort_idx]]
    bucket_offsets = run_offsets(keys[sort_idx])
    bucket_sizes = bucket_offsets[1:] - bucket_offsets[:-1]
    pointers[suffixes] = np.repeat(slots[bucket_offsets[:-1]] + 1, bucket_sizes)
    return slots[np.repeat(bucket_sizes > 1, bucket_sizes)]


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least their first ``depth`` bytes (zero-padded)."""
    order = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    unsorted = _refine_buckets(
        order,
        pointers,
        order.copy(),
        sliding_byte_windows(data, ">u8").astype(np.uint64),
        "quicksort",
    )
    group_starts = pointers[order[unsorted[:: len(unsorted) // _GROUPS + 1]]] - 1
    for slots in np.split(unsorted, np.searchsorted(unsorted, group_starts)):
        for offset in range(_Q, depth, _Q):
            if not len(slots):
                break
            suffixes = order[slots]
            slots = _refine_buckets(
                order,
                pointers,
                slots,
                pointers[suffixes] << 32 | pointers[offset:][suffixes],
                "stable",
            )
    return order


def find_repeated_starts(
    data: bytes, is_eligible: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of eligible positions whose ``length``-byte substring also starts at another eligible position."""
    is_repeated = np.zeros(len(data), bool)
    if len(data) >= length:
        order = suffix_array(data, length)
        order = order[is_eligible[order]]
        substrings = np.ndarray(
            len(data) - length + 1, f"S{length}", data, strides=(1,)
        )[order]
        match_idx = np.flatnonzero(substrings[1:] == substrings[:-1])
        is_repeated[order[match_idx]] = is_repeated[order[match_idx + 1]] = True
    return is_repeated
