"""Named queries that run each operator with its standard settings on a directory of corpus tables.

``data_dir`` contains these tables as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text`` and any other columns;
- ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of the documents;
- ``benchmark``: ``item_id`` and ``text`` of the test items that must be excluded from training;
- ``pages``: ``page_id``, ``url`` and ``html``;
- ``conversations``: ``conv_id``, ``turn``, ``role`` and ``text``;
- ``embeddings``: ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tillwatch.llm.chat import audit_conversations, format_conversations
from tillwatch.llm.corpus import KEY_COLUMNS, materialize
from tillwatch.llm.decontamination import find_contamination
from tillwatch.llm.importance import resample
from tillwatch.llm.kneser_ney import score_documents, train_language_model
from tillwatch.llm.maxscore import quantise_embeddings, top_k_search
from tillwatch.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillwatch.llm.packing import pack_documents, explode_pieces
from tillwatch.llm.repeats import remove_spans, repeated_spans
from tillwatch.llm.token_files import index_token_files, write_token_files
from tillwatch.llm.tokenizing import TextEncoder
from tillwatch.llm.url_filter import judge_urls
from tillwatch.runtime import scratch_folder, create_small_dataframe

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Each rule is a (verdict, host, path) tuple.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def wanted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``wanted`` flag per labelled document: true if it is high quality and not marked toxic."""
    is_wanted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read_table(spark, data_dir, "labels").select(
        "doc_id", is_wanted.alias("wanted")
    )


def word_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the word-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return TextEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Arrow token files and read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, word_encoder(spark)
    )
    return index_token_files(spark, output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and checksum the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to its host's trust and distrust scores."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model with a seventh of the document ids ``held_out``, then score all documents."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(
        documents.filter(~is_held_out), scratch_folder(spark, "language-model")
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and materialize the conversations, then compute their counts and checksums from the stored text."""
    return audit_conversations(materialize(format_conversations(turns)))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample with the ``wanted`` documents as the target, returning importance weights and a ``kept`` flag."""
    resampled = resample(
        read_table(spark, data_dir, "documents"), wanted_labels(spark, data_dir)
    )
    return resampled.drop(*KEY_COLUMNS).withColumnRenamed("selected", "kept")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking documents that share 80% of their word bigrams."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated passages of at least 200 bytes, and checksum the remaining bytes."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return remove_spans(documents, repeated_spans(documents)).select(
        "row.doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("starts").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for each embedding whose id is divisible by 100."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return top_k_search(vectors.filter(col("vec_id") % 100 == 0), vectors)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's position and checksum."""
    pieces = explode_pieces(
        pack_documents(read_table(spark, data_dir, "documents"), word_encoder(spark))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
