"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently. A group of a few
thousand documents has enough short ones to fill nearly every gap, so this is almost as efficient as global packing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    columns_to_numpy,
    parent_indices,
    concat_ranges,
    slice_batches,
    to_binary,
    to_lists,
)
from tillwatch.llm.corpus import select_keyed_texts
from tillwatch.llm.tokenizing import TextEncoder

SEQUENCE_LENGTH = 4096
GROUP_BYTES = 8 * 2**20
MAX_PADDING = 0.01

_CHUNKS_SCHEMA = "doc_id long, key_hash long, start long, doc_tokens long, ids binary"
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, input_ids binary, "
    "doc_ids array<long>, starts array<long>, lengths array<long>, offsets array<long>, doc_tokens array<long>"
)


class Piece(NamedTuple):
    """The slice ``[start, start + length)`` of an item."""

    item: int
    start: int
    length: int


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return its index, in logarithmic time."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        remaining[node] -= size
        bin_idx = node - self._leaves
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[Piece]]:
    """Assign each item, largest first, to the first bin with enough capacity. Ties keep their input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins: list[list[Piece]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        if (bin_idx := tree.place(sizes[item])) == len(bins):
            bins.append([])
        bins[bin_idx].append(Piece(item, 0, sizes[item]))
    return bins


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def fill_gaps(
    bins: list[list[Piece]], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Split and redistribute just enough of the emptiest bins to reduce padding per token to ``max_padding``."""
    fractional_bins = sum(map(_total_length, bins)) / capacity
    max_bins = max(
        math.ceil(fractional_bins),
        math.floor(min(fractional_bins * (1 + max_padding), len(bins))),
    )
    bins = sorted(bins, key=_total_length, reverse=True)
    unassigned = [piece for pieces in bins[max_bins:] for piece in pieces]
    for pieces in reversed(bins[:max_bins]):
        remaining = capacity - _total_length(pieces)
        while unassigned and remaining:
            item, start, length = unassigned.pop()
            if length > remaining:
                unassigned.append(Piece(item, start + remaining, length - remaining))
            pieces.append(Piece(item, start, min(length, remaining)))
            remaining -= pieces[-1].length
    return bins[:max_bins]


def _pack_group(
    group_id: int, chunks: pa.Table, dtype: np.dtype, capacity: int, max_padding: float
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "key_hash", "start")]
    )
    token_ids, chunk_offsets = from_binary(chunks["ids"].combine_chunks(), dtype)
    bins = fill_gaps(
        first_fit_decreasing(np.diff(chunk_offsets).tolist(), capacity),
        capacity,
        max_padding,
    )

    token_counts = np.array([_total_length(pieces) for pieces in bins])
    sequence_offsets = sizes_to_offsets(
        np.where(token_counts & (token_counts - 1), capacity, token_counts)
    )
    piece_list_offsets = sizes_to_offsets([len(pieces) for pieces in bins])
    sequence_idx = parent_indices(piece_list_offsets)
    chunk_idx, starts, lengths = np.array(
        [piece for pieces in bins for piece in pieces]
    ).T
    offsets = (
        sizes_to_offsets(lengths)[:-1] - sizes_to_offsets(token_counts)[sequence_idx]
    )
    packed = np.zeros(sequence_offsets[-1], "<u4")
    for target, source, length in zip(
        sequence_offsets[sequence_idx] + offsets,
        chunk_offsets[chunk_idx] + starts,
        lengths,
    ):
        packed[target : target + length] = token_ids[source : source + length]

    chunk_starts, doc_tokens = columns_to_numpy(chunks, "start", "doc_tokens")
    piece_columns = {
        "doc_ids": chunks["doc_id"].take(chunk_idx).combine_chunks(),
        "starts": chunk_starts[chunk_idx] + starts,
        "lengths": lengths,
        "offsets": offsets,
        "doc_tokens": doc_tokens[chunk_idx],
    }
    return pa.table(
        {
            "sequence_id": (group_id << 32) + np.arange(len(bins)),
            "n_tokens": token_counts,
            "input_ids": to_binary(packed, sequence_offsets),
            **{
                name: to_lists(values, piece_list_offsets)
                for name, values in piece_columns.items()
            },
        }
    )


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
    group_bytes: int = GROUP_BYTES,
    max_padding: float = MAX_PADDING,
    seed: int = 0,
) -> DataFrame:
    """Return one row per packed sequence of at most ``sequence_length`` tokens. Every token is packed exactly once.

    ``input_ids`` holds ``n_tokens`` little-endian uint32 token ids, zero-padded to ``sequence_length`` unless
    ``n_tokens`` is a power of two. The arrays ``doc_ids``, ``starts`` (in the document), ``lengths``,
    ``offsets`` (in the sequence) and ``doc_tokens`` describe the sequence's pieces.

    A document is split only if it is longer than a sequence, or if its group's padding per token would otherwise
    exceed ``max_padding``. A null or empty text yields only the EOS token. Rows with null or duplicate ids
    are packed like any other, and empty input produces no sequences.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            chunk_counts = -(-np.diff(doc_offsets) // sequence_length)
            doc_idx = parent_indices(sizes_to_offsets(chunk_counts))
            starts = concat_ranges(0, chunk_counts) * sequence_length
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "key_hash": batch["key_hash"].take(doc_idx),
                    "start": starts,
                    "doc_tokens": np.diff(doc_offsets)[doc_idx],
                    "ids": to_binary(
                        token_ids,
                        np.append(doc_offsets[doc_idx] + starts, len(token_ids)),
                    ),
                }
            )

    dtype = encoder.dtype

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_group(
            chunks["group"][0].as_py(), chunks, dtype, sequence_length, max_padding
        )

    texts = select_keyed_texts(documents)
    # Add a fixed per-row overhead so that groups of empty texts are also bounded in size.
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    # Salt the hash with the input partition id to spread duplicate rows across groups.
    chunk_hash = xxhash64(
        "doc_id", "key_hash", "start", spark_partition_id(), lit(seed)
    )
    chunks = texts.mapInArrow(tokenize_and_chunk, _CHUNKS_SCHEMA).withColumn(
        "group", pmod(chunk_hash, lit(math.ceil(total_bytes / group_bytes)))
    )
    return chunks.groupBy("group").applyInArrow(pack, _SEQUENCES_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per piece, with the piece's token ids in ``ids``."""
    array_columns = {
        "doc_id": "doc_ids",
        "start": "starts",
        "length": "lengths",
        "offset": "offsets",
    }
    pieces = arrays_zip(
        *[col(source).alias(name) for name, source in array_columns.items()],
        "doc_tokens",
    )
    token_ids = substring(
        "input_ids",
        (4 * col("offset") + 1).cast("int"),
        (4 * col("length")).cast("int"),
    )
    return (
        sequences.select("sequence_id", "input_ids", inline(pieces))
        .withColumn("ids", token_ids)
        .drop("input_ids")
    )
