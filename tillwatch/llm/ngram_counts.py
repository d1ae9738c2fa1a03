"""Shuffle n-gram counts to the shards that aggregate them.

A corpus has nearly as many distinct n-grams as words, so one Spark row per n-gram would take several times the
space of the text. Tasks pre-aggregate counts map-side and shuffle them as sorted, compressed blocks. N-grams are
partitioned by a hash of all their words, so frequent words or contexts do not become hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwatch.llm.arrays import run_offsets, slice_batches
from tillwatch.llm.hash_arrays import compute_hash_keys, compute_shard_ids

BLOCKS_SCHEMA = "shard int, block binary, statistics array<long>"
# Maximum number of blocks a task splits its counts into. Higher shard counts require a multi-stage shuffle.
FAN_OUT = 256

_RELAY_BATCH_SIZE = 2**22
_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "statistics": pa.list_(pa.int64())}
)


class NgramCounts(NamedTuple):
    """Columnar n-gram counts: ``times`` is the number of occurrences of each (``words``, ``tag``) row."""

    words: Sequence[np.ndarray]
    tag: np.ndarray
    times: np.ndarray


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _compress_columns(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Delta-encode the first column, then compress all byte planes separately, as their distributions differ."""
    columns = [
        _downcast(column)
        for column in [
            np.diff(columns[0], prepend=columns[0].dtype.type(0)),
            *columns[1:],
        ]
    ]
    stream = compressor.compressobj(size=sum(column.nbytes for column in columns))
    parts = [bytes([len(columns), *(column.itemsize for column in columns)])]
    for column in columns:
        for plane in (
            np.ascontiguousarray(column).view(np.uint8).reshape(len(column), -1).T
        ):
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def _decompress_columns(block: bytes, dtype: np.dtype) -> list[np.ndarray]:
    widths = list(block[1 : 1 + block[0]])
    planes = np.frombuffer(
        zstandard.decompress(block[1 + block[0] :]), np.uint8
    ).reshape(sum(widths), -1)
    parts = np.split(planes, np.cumsum(widths)[:-1])
    columns = [
        np.stack(list(part), axis=1).view(f"u{len(part)}").ravel() for part in parts
    ]
    return [np.cumsum(columns[0], dtype=dtype), *columns[1:]]


class NgramShuffle(NamedTuple):
    """Shuffles n-gram counts into ``shards`` partitions. ``dtype`` is the unsigned type of the word columns."""

    shards: int
    dtype: np.dtype
    fan_out: int = FAN_OUT

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards whose counts share a block at each shuffle stage."""
        num_stages = next(n for n in count(1) if self.fan_out**n >= self.shards)
        stage_fan_out = next(n for n in count(1) if n**num_stages >= self.shards)
        return [stage_fan_out**exponent for exponent in reversed(range(num_stages))]

    def send(self, counts: NgramCounts, stage: int = 0) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate counts by n-gram and tag, and partition them into compressed blocks."""
        if not len(counts.times):
            return
        stride = self._strides()[stage]
        target = compute_shard_ids(counts.words, self.shards) // stride
        # Sort by target, then by the low bits of the first word, then by hash to bring identical keys together.
        order = compute_hash_keys([*counts.words, counts.tag]) >> np.uint64(36)
        order |= (
            counts.words[0].astype(np.uint64) & np.uint64(2**24 - 1)
        ) << np.uint64(28)
        order |= (target - target.min()).view(np.uint64) << np.uint64(52)
        order = np.argsort(order)
        columns = [column.take(order) for column in [*counts.words, counts.tag]]
        run_starts = run_offsets(*columns)[:-1]
        totals = _downcast(
            np.add.reduceat(counts.times.take(order), run_starts, dtype=np.int64)
        )
        columns, target = [
            *(column.take(run_starts) for column in columns),
            totals,
        ], target.take(order.take(run_starts))
        columns[0] = columns[0].astype(self.dtype, copy=False)

        compressor = zstandard.ZstdCompressor(level=1)
        rows = []
        for start, stop in pairwise(run_offsets(target).tolist()):
            base_shard = int(target[start]) * stride
            # Choose the intermediate shard by partition id, so that routing is deterministic across task retries.
            shard_offset = TaskContext.get().partitionId() % min(
                stride, self.shards - base_shard
            )
            block = _compress_columns(
                [column[start:stop] for column in columns], compressor
            )
            rows.append({"shard": base_shard + shard_offset, "block": block})
        yield pa.RecordBatch.from_pylist(rows, _BLOCKS_ARROW_SCHEMA)

    def receive(
        self, batches: Iterable[pa.RecordBatch], num_words: int
    ) -> tuple[NgramCounts, np.ndarray | int]:
        """Decompress a task's input blocks, and return the concatenated counts and summed statistics."""
        parts = [[np.empty(0, np.uint8)] * (num_words + 2)]
        statistics = 0
        for batch in batches:
            parts += [
                _decompress_columns(block, self.dtype)
                for block in batch["block"].drop_null().to_pylist()
            ]
            statistics += sum(
                map(np.array, batch["statistics"].drop_null().to_pylist())
            )
        *word_columns, tag, counts = map(np.concatenate, zip(*parts))
        return NgramCounts(word_columns, tag, counts), statistics

    @staticmethod
    def report(shard: int, statistics: np.ndarray) -> pa.RecordBatch:
        """Build a single-row batch of task statistics to shuffle alongside the blocks."""
        return pa.RecordBatch.from_pylist(
            [{"shard": shard, "statistics": statistics.ravel().tolist()}],
            _BLOCKS_ARROW_SCHEMA,
        )

    def deliver(self, blocks: DataFrame, num_words: int) -> DataFrame:
        """Shuffle ``blocks`` so that partition ``i`` holds all blocks of shard ``i``."""
        for stage in range(1, len(self._strides())):

            def forward_blocks(
                batches: Iterator[pa.RecordBatch], stage: int = stage
            ) -> Iterator[pa.RecordBatch]:
                for batch in slice_batches(batches, _RELAY_BATCH_SIZE, "block"):
                    yield batch.filter(batch["block"].is_null())
                    yield from self.send(self.receive([batch], num_words)[0], stage)

            blocks = blocks.repartitionById(self.shards, "shard").mapInArrow(
                forward_blocks, BLOCKS_SCHEMA
            )
        return blocks.repartitionById(self.shards, "shard")
