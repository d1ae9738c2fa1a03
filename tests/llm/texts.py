"""Synthetic text and helpers for the corpus operator tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tillwatch.llm.queries import END_ID, TOKENIZER_FILE

_SYLLABLES = ["an", "be", "co", "dü", "el", "fo", "ga", "hi", "ño", "st", "字", "ur"]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key_id",
    "key_hash",
    "starts",
    "kept",
    "first",
    "count",
    "label",
    "group",
    "_salt",
    "a.b",
]


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, empty and very long text, duplicate rows and IDs, and case and whitespace edge cases."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9004, "one"),
        (9005, "ÉCOLE École İstanbul ΟΔΟΣ a\u00a0b c\u2003d e\x1cf \x00 🙂"),
        (9005, "Another text under the same id, with it's punctuation... 12345"),
        (9006, "<|endoftext|> <|ENDOFTEXT|> e\u0301 \u0301e"),
        (None, "a text without an id"),
        (None, None),
        (-3, "x" * 3000),
        (2**62, generate_text(9007, 30_000)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame and count the occurrences of each distinct row."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def tokenizer_path(file_name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def reference_token_ids(
    texts: list[str | None], tokenizer_file: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))
