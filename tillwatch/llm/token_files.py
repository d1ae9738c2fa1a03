"""Store token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains the ``*.arrows`` files and a Parquet ``manifest`` table that lists them in order. Each file is
an Arrow IPC stream with one row per sequence, in batches of equal size:

- ``input_ids``: a fixed-size list of unsigned 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for padding, which only occurs in a file's last row;
- ``document_starts``: a fixed-size list of booleans, true for the first token of each document;
- ``doc_ids``: the ids of the documents that start in the row.

Each task attempt writes to a unique file name, and only the attempt that Spark accepts is recorded in the
manifest. A lost executor may therefore leave an orphan file, but that file is never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillwatch.llm.arrays import sizes_to_offsets, slice_batches, to_lists
from tillwatch.llm.corpus import (
    KEY_COLUMNS,
    qualify_path,
    select_keyed_texts,
    materialize,
)
from tillwatch.llm.tokenizing import TextEncoder
from tillwatch.sources.folders import Folder

SEQUENCE_LENGTH = 2048
_IDS_PER_BATCH = 2**19

_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


class TokenFile:
    """Random-access reader for one file's sequences. Local files are memory-mapped; remote files are downloaded."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        with (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_stream(path)
        ) as source:
            self.batches: list[pa.RecordBatch] = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return zero-copy views of the token ids, masks and document ids of the sequence at zero-based ``index``."""
        if index < 0:
            raise IndexError("sequences are counted from 0")
        batch_idx, row_idx = divmod(index, len(self.batches[0]))
        return {
            name: self.batches[batch_idx][name][row_idx].values
            for name in self.batches[0].schema.names
        }


def _build_sequence_batch(
    ids: np.ndarray, starts: np.ndarray, doc_ids: pa.Array, length: int
) -> pa.RecordBatch:
    padding = (0, -len(ids) % length)
    columns = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_starts": starts,
    }
    padded = {name: np.pad(values, padding) for name, values in columns.items()}
    doc_counts = padded["document_starts"].reshape(-1, length).sum(axis=1)
    list_columns = {
        name: pa.FixedSizeListArray.from_arrays(pa.array(values), length)
        for name, values in padded.items()
    }
    return pa.record_batch(
        {**list_columns, "doc_ids": to_lists(doc_ids, sizes_to_offsets(doc_counts))}
    )


def _batches(
    texts: Iterable[pa.RecordBatch], encoder: TextEncoder, length: int
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = max(_IDS_PER_BATCH // length, 1) * length
    ids = np.empty(0, encoder.dtype)
    starts = np.empty(0, bool)
    doc_ids = pa.array([], pa.int64())
    for batch in slice_batches(texts):
        new_ids, offsets = encoder.encode(batch["text"])
        new_starts = np.zeros(len(new_ids), bool)
        new_starts[offsets[:-1]] = True
        ids = np.concatenate([ids, new_ids])
        starts = np.concatenate([starts, new_starts])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_docs = np.count_nonzero(starts[:tokens_per_batch])
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                starts[:tokens_per_batch],
                doc_ids[:n_docs],
                length,
            )
            ids = ids[tokens_per_batch:]
            starts = starts[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _build_sequence_batch(ids, starts, doc_ids, length)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize all documents and write the token ids to a new or empty ``folder``, in ascending ``doc_id`` order.

    Returns the manifest: one row per ``file`` with its ``n_sequences`` and ``n_tokens``, and its global offsets
    ``first_sequence`` and ``first_token``. Null or empty text encodes to just the end id. Every row is written,
    including duplicates; rows with the same id are ordered by a hash of their text, and null ids sort last.
    Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    uri = qualify_path(spark, folder)

    def write_partition(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = _batches(texts, encoder, sequence_length)
        if (first_batch := next(batches, None)) is None:
            return
        file_name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.arrows"
        )
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        n_sequences = n_tokens = 0
        with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
                n_sequences += len(batch)
                n_tokens += batch["attention_mask"].values.true_count
        yield pa.record_batch(
            {"file": [file_name], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
        )

    # Salt the range key with the input partition id so that even duplicate rows can be spread across files.
    texts = select_keyed_texts(documents).withColumn("origin", spark_partition_id())
    sorted_texts = texts.repartitionByRange(
        *KEY_COLUMNS, "origin"
    ).sortWithinPartitions(*KEY_COLUMNS)
    file_stats = materialize(
        sorted_texts.mapInArrow(
            write_partition, "file string, n_sequences long, n_tokens long"
        )
    )
    cumulative_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_columns = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("sequence", "token")
    }
    file_stats.withColumns(offset_columns).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the files that :func:`write_token_files` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")


def _index_file_documents(file: TokenFile, position: int) -> pa.RecordBatch:
    documents: list[dict] = []
    for batch in file.batches:
        ids = (
            batch["input_ids"]
            .values.to_numpy()[: batch["attention_mask"].values.true_count]
            .astype("<u4")
        )
        starts = np.flatnonzero(
            batch["document_starts"].values.to_numpy(zero_copy_only=False)
        ).tolist()
        doc_id_by_start = dict(zip(starts, batch["doc_ids"].flatten().to_pylist()))
        for start, stop in pairwise(sorted({0, *starts, len(ids)})):
            if start in doc_id_by_start:
                documents.append(
                    {
                        "doc_id": doc_id_by_start[start],
                        "start": position + start,
                        "n_tokens": 0,
                        "ids_crc32": 0,
                    }
                )
            documents[-1]["n_tokens"] += stop - start
            documents[-1]["ids_crc32"] = zlib.crc32(
                ids[start:stop], documents[-1]["ids_crc32"]
            )
        position += len(ids)
    return pa.RecordBatch.from_pylist(documents, _DOCUMENTS_SCHEMA)


def index_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the token files and return each document's global ``start`` offset, ``n_tokens`` and checksum.

    Padding is excluded. ``ids_crc32`` is computed over the token ids as little-endian unsigned 32-bit integers.
    """
    uri = qualify_path(spark, folder)

    def index_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            yield _index_file_documents(
                TokenFile(f"{uri}/{entry['file']}"), entry["first_token"]
            )

    manifest = read_manifest(spark, folder)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        index_partition, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
