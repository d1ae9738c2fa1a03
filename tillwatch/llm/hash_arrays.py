"""Lookup tables from n-grams to rows of integers, stored as sorted hash arrays that workers memory-map.

A table is sharded by one hash of the n-gram, and each shard is sorted by a second hash. The prefix of the sort hash
is not stored: a directory holds the start offset for each prefix. The next 32 bits are stored, which gives a false
positive rate of about 1 in 500 million lookups regardless of table size. Values are dictionary-encoded: each entry
references one of the shard's distinct value rows, which is compact because counts have low cardinality.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from tillwatch.llm.arrays import sizes_to_offsets, mix64, to_lists

_SHARD_FACTOR, _KEY_FACTOR = mix64(np.array([1, 2], np.uint64)) | np.uint64(1)
_ENTRIES_PER_PREFIX = 8


def _hash_rows(columns: Sequence[np.ndarray], multiplier: np.uint64) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
        hashes *= multiplier
    return hashes


def compute_hash_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the hash of each row of ``columns``, used as the sort key within a shard."""
    return mix64(_hash_rows(columns, _KEY_FACTOR))


def compute_shard_ids(columns: Sequence[np.ndarray], shards: int) -> np.ndarray:
    """Return the shard id of each row of ``columns``."""
    return (
        (_hash_rows(columns, _SHARD_FACTOR) >> np.uint64(32)) * np.uint64(shards)
        >> np.uint64(32)
    ).view(np.int64)


def _split_keys(keys: np.ndarray, num_prefixes: int) -> tuple[np.ndarray, np.ndarray]:
    high_bits = keys >> np.uint64(33 - num_prefixes.bit_length())
    return (high_bits >> np.uint64(32)).view(np.int64), high_bits.astype(np.uint32)


def write_shard(uri: str, keys: np.ndarray, values: Sequence[np.ndarray]) -> None:
    """Atomically write a shard file from sorted ``keys`` and their ``values`` columns."""
    num_prefixes = 1 << (len(keys) // _ENTRIES_PER_PREFIX).bit_length()
    prefixes, remainders = _split_keys(keys, num_prefixes)
    codes = pa.array(compute_hash_keys(values)).dictionary_encode().indices.to_numpy()
    distinct_indices = np.zeros(codes.max(initial=-1) + 1, np.int64)
    distinct_indices[codes] = np.arange(len(codes))
    # Row 0 is an all-zero sentinel for missing keys. The padding entry after the last key also points to it.
    rows = np.pad(
        np.column_stack(
            [column[distinct_indices].astype(np.int64) for column in values]
        ),
        ((1, 0), (0, 0)),
    )
    arrays = {
        "directory": sizes_to_offsets(
            np.bincount(prefixes, minlength=num_prefixes)
        ).astype(np.uint32),
        "hashes": np.pad(remainders, (0, 1)),
        "codes": np.pad(codes + 1, (0, 1)).astype(np.min_scalar_type(len(rows))),
        "rows": rows.ravel(),
        "shape": np.array([*rows.shape, np.bincount(prefixes).max(initial=0)]),
    }
    table = pa.table(
        {
            name: to_lists(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    fs.move(temp_path, path)


class _Shard:
    def __init__(self, path: str):
        with pa.memory_map(path) as source:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            ]
        (
            self._directory,
            self._hashes,
            self._codes,
            rows,
            (num_rows, num_columns, self._longest),
        ) = arrays
        self._rows = rows.reshape(num_rows, num_columns)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        prefixes, remainders = _split_keys(keys, len(self._directory) - 1)
        pos = self._directory.take(prefixes).astype(np.int64)
        end = self._directory[1:].take(prefixes).astype(np.int64)
        for power in reversed(range(int(self._longest).bit_length())):
            probe = pos + ((1 << power) - 1)
            pos += (
                (probe < end) & (self._hashes.take(probe, mode="clip") < remainders)
            ) * (1 << power)
        found = (pos < end) & (self._hashes.take(pos) == remainders)
        return self._rows.take(self._codes.take(pos) * found, axis=0)


class HashTable:
    """Reader for a sharded table with ``width`` integers per entry.

    Shards are opened lazily. ``get_shard_path`` maps a shard id to its local file path.
    """

    def __init__(self, get_shard_path: Callable[[int], str], shards: int, width: int):
        self._path_of = get_shard_path
        self._count = shards
        self._width = width
        self._shards: dict[int, _Shard] = {}

    def look_up(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the stored values for each row of ``columns``, or zeros if the key is missing."""
        num_rows = len(columns[0])
        values = np.zeros((num_rows, self._width), np.int64)
        if not self._count:
            return values
        shard_ids = compute_shard_ids(columns, self._count)
        sort_indices = np.argsort(
            shard_ids.astype(np.min_scalar_type(self._count)), kind="stable"
        )
        keys = compute_hash_keys(columns)[sort_indices]
        for shard, (start, stop) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(shard_ids)).tolist())
        ):
            if start < stop:
                if shard not in self._shards:
                    self._shards[shard] = _Shard(self._path_of(shard))
                values[start:stop] = self._shards[shard].look_up(keys[start:stop])
        inverse_indices = np.empty(num_rows, np.int64)
        inverse_indices[sort_indices] = np.arange(num_rows)
        return values.take(inverse_indices, axis=0)
