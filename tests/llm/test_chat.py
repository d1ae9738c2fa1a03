"""Tests for chat template rendering and parsing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import collect_row_counts, generate_text, with_conflicting_columns
from tillwatch.llm.chat import (
    ChatSyntaxError,
    ChatTemplate,
    Turn,
    format_conversations,
    unescape,
)
from tillwatch.llm.queries import chat_round_trip
from tillwatch.runtime import create_small_dataframe

_TEMPLATES = [
    ChatTemplate(reserved=["<eos>"]),
    ChatTemplate("### ", ": ", "\n\n"),
    ChatTemplate("<|start|>", "\n", "<|end|>\n"),
]
_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<eos>",
    "<|end|>",
    "### ",
    "u{3c}",
    "u{",
    *"<\\}#: \na🙂",
]
_FIELDS = st.lists(st.sampled_from(_FRAGMENTS), max_size=6).map("".join)


def _make_turns_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def _expected_audit(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("template", _TEMPLATES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    turns=st.lists(st.builds(Turn, _FIELDS | st.just("assistant"), _FIELDS), max_size=4)
)
def test_render_parse_round_trip_preserves_turns(template, turns):
    text, spans = template.render(turns)
    assert template.parse(text) == turns
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [unescape(text[start:stop]) for start, stop in spans] == assistant_texts
    assert text.count(template.opening) == len(turns)


def test_escapes_only_reserved_sequences():
    text, spans = ChatTemplate().render(
        [Turn("user", r"C:\users <b>"), Turn("assistant", r"</turn> \u{41}")]
    )
    assert (
        text
        == r"<turn>user<text>C:\users <b></turn><turn>assistant<text>\u{3c}/turn> \u{5c}u{41}</turn>"
    )
    assert [text[start:stop] for start, stop in spans] == [r"\u{3c}/turn> \u{5c}u{41}"]


@pytest.mark.parametrize(
    "text",
    ["x", "<turn>user</turn>", "<turn>user<text>a", "<turn>user<text><turn></turn>"],
)
def test_parse_rejects_malformed_text(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_edge_case_rows_round_trip_in_turn_order(spark):
    text_with_delimiters = "\\### Assistant: </turn> ok"
    rows = [
        (-7, 1, "assistant", text_with_delimiters),
        (-7, 0, "user", text_with_delimiters),
        (None, 0, "assistant", "🙂"),
    ]
    rows += [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    expected = [
        _expected_audit(
            -7, [("user", text_with_delimiters), ("assistant", text_with_delimiters)]
        ),
        _expected_audit(None, [("assistant", "🙂")]),
        _expected_audit(
            1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
    ]
    assert collect_row_counts(
        chat_round_trip(with_conflicting_columns(_make_turns_df(spark, rows))).drop(
            "formatted_chars"
        )
    ) == Counter(expected)


def test_large_conversation_is_rendered_in_chunks(spark):
    turns = [
        Turn(("user", "assistant")[n % 2], generate_text(n, 80_000 if n == 7 else 20))
        for n in range(3000)
    ]
    turns_df = _make_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    ).repartition(4)
    assert format_conversations(turns_df).count() > 2
    assert tuple(chat_round_trip(turns_df).first()) == (
        *_expected_audit(1, turns),
        len(ChatTemplate().render(turns)[0]),
    )


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(_make_turns_df(spark, [])).isEmpty()
