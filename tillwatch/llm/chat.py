"""Render conversations with a chat template so that parsing the text round-trips to the original turns.

The grammar of a rendered conversation is::

    conversation = { opening field separator field closing }
    field        = { escape sequence | any character at which no special token begins }

An escape sequence is a backslash, ``u`` and a code point in braces, such as ``\\u{3c}``. Every turn is rendered,
parsed and compared with its source, with progressively stricter escaping until the two are identical. Text
without a conflict, including ordinary backslashes, therefore reaches the model unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import slice_batches

_ESCAPE_SEQUENCE = re.compile(r"\\u\{((?:10|[0-9a-f])?[0-9a-f]{1,4})\}")

_PARTS_SCHEMA = (
    "conv_id long, text string, loss_spans array<struct<start: int, stop: int>>"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class Turn(NamedTuple):
    """The role and message text of one conversation turn."""

    role: str
    text: str


class ChatSyntaxError(ValueError):
    """Raised when text cannot be parsed as a rendered conversation."""


def unescape(field: str) -> str:
    """Decode the escape sequences in a rendered field."""
    return _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1], 16)), field)


class ChatTemplate:
    """A chat format: turn delimiters, additional ``reserved`` special tokens, and the roles included in the loss."""

    def __init__(
        self,
        opening: str = "<turn>",
        separator: str = "<text>",
        closing: str = "</turn>",
        reserved: Sequence[str] = (),
        learned_roles: Sequence[str] = ("assistant",),
    ):
        self.opening = opening
        self.separator = separator
        self.closing = closing
        self.learned_roles = frozenset(learned_roles)
        special_tokens = [opening, closing, *reserved]
        if any(
            not token or token[0] in "\\u{}0123456789abcdef"
            for token in [*special_tokens, separator]
        ):
            raise ValueError(
                "a control string must begin with a character that no escape sequence holds"
            )
        # The separator terminates the role field but has no special meaning in the text field.
        self._ends = [
            re.compile("|".join(map(re.escape, tokens)))
            for tokens in ([*special_tokens, separator], special_tokens)
        ]
        conflict_patterns = [
            re.compile(f"(?s)(?={terminator.pattern}|{_ESCAPE_SEQUENCE.pattern}).")
            for terminator in self._ends
        ]
        first_char_pattern = re.compile(
            "|".join(
                re.escape(token[0]) for token in [*special_tokens, separator, "\\"]
            )
        )
        self._escalation = [
            None,
            conflict_patterns,
            [first_char_pattern, first_char_pattern],
        ]

    def _field(
        self, rendered: str, start: int, terminator: re.Pattern, expected: str
    ) -> tuple[str, int]:
        match = terminator.search(rendered, start)
        if not match or not rendered.startswith(expected, match.start()):
            raise ChatSyntaxError(
                f"the field at {start} does not end with {expected!r}"
            )
        return unescape(rendered[start : match.start()]), match.start() + len(expected)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(rendered):
            if not rendered.startswith(self.opening, pos):
                raise ChatSyntaxError(f"no turn opens at {pos}")
            role, pos = self._field(
                rendered, pos + len(self.opening), self._ends[0], self.separator
            )
            text, pos = self._field(rendered, pos, self._ends[1], self.closing)
            turns.append(Turn(role, text))
        return turns

    def _reads_as(self, rendered: str, expected_turns: list[Turn]) -> bool:
        try:
            return self.parse(rendered) == expected_turns
        except ChatSyntaxError:
            return False

    def _head_and_text(self, turn: Turn) -> tuple[str, str]:
        """Return a turn's header and text, using the lowest escaping level that round-trips.

        The levels escape nothing, then only conflicts, then every character that could start a conflict.
        """
        for patterns in self._escalation:
            role, text = turn if patterns is None else map(_escape, turn, patterns)
            header = self.opening + role + self.separator
            if self._reads_as(header + text + self.closing, [turn]):
                break
        return header, text

    def render(self, turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and its loss spans as code point offsets."""
        rendered_turns, loss_spans, pos = [], [], 0
        for turn in turns:
            header, text = self._head_and_text(turn)
            if turn.role in self.learned_roles:
                loss_spans.append((pos + len(header), pos + len(header) + len(text)))
            rendered_turns.append(header + text + self.closing)
            pos += len(rendered_turns[-1])
        if not self._reads_as(rendered := "".join(rendered_turns), turns):
            raise ChatSyntaxError("the template's control strings run into each other")
        return rendered, loss_spans


def _escape(field: str, characters: re.Pattern) -> str:
    return characters.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", field)


def format_conversations(
    turns: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Render rows of ``(conv_id, turn, role, text)`` as ``(conv_id, part, text, loss_spans)``.

    To reassemble a conversation, concatenate its texts in ``part`` order. Most have one part, but a conversation
    can span multiple rows and tasks. Each part holds whole turns, with loss spans as code point offsets into its text.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation.
    """
    template = template or ChatTemplate()
    schema = to_arrow_schema(StructType.fromDDL(_PARTS_SCHEMA))

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            parts = []
            for conv_id, rows in groupby(batch.to_pylist(), itemgetter("conv_id")):
                text, loss_spans = template.render(
                    [Turn(row["role"], row["text"]) for row in rows]
                )
                parts.append(
                    {"conv_id": conv_id, "text": text, "loss_spans": loss_spans}
                )
            yield pa.RecordBatch.from_pylist(parts, schema)

    turn_cols = [
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in Turn._fields
    ]
    sort_cols = [col("conv_id"), col("turn").asc_nulls_last(), col("role")]
    return (
        turns.select(col("conv_id").cast("long"), "turn", *turn_cols)
        .repartitionByRange(*sort_cols, left("text", lit(32)))
        .sortWithinPartitions(*sort_cols, "text")
        .mapInArrow(render_partition, _PARTS_SCHEMA)
        .select(
            "conv_id", monotonically_increasing_id().alias("part"), "text", "loss_spans"
        )
    )


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.parse(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Re-parse formatted conversations and return counts and checksums for each one.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text within the loss spans. A checksum must be computed sequentially, so
    all parts of a conversation are streamed through one task in small batches.
    """
    template = template or ChatTemplate()
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        audits = (
            _audit_conversation(conv_id, parts, template)
            for conv_id, parts in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(audits, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, _AUDIT_SCHEMA)
    )
