"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from foldwise.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    PartVisitor,
    format_turns,
    assemble_conversations,
    parse_turns,
)
from foldwise.llm.queries import chat_round_trip
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan

PART_SCHEMA = ", ".join(f"{name}: {dtype}" for name, dtype in PART_FIELDS.items())
MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "<",
    "/s>",
    "\\",
    "&",
    "\\&",
    "[INST]",
    "<|image",
    "|>",
    "<|says|>",
    "\n",
    "é",
]


def make_text_parts(*texts):
    return [{"type": "text", "text": text} for text in texts]


def format_conversations(*args):
    return assemble_conversations(format_turns(*args))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_become_ordered_placeholders_with_token_counts(table):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 2.01}
    document = {"type": "document", "uri": "c.pdf", "pages": 3}
    rows = [
        (1, 1, "assistant", [*make_text_parts("\U0001f600 See "), document]),
        (
            1,
            0,
            "user",
            [
                *make_text_parts("Look: "),
                image,
                None,
                audio,
                {"type": "image"},
                *make_text_parts("?"),
            ],
        ),
    ]
    (result,) = format_conversations(
        with_conflicting_columns(table(rows, MESSAGE_SCHEMA))
    ).collect()
    assert result.formatted == (
        "<s>user<|says|>Look: <|image|><|audio|><|image|>?</s>"
        "<s>assistant<|says|>\U0001f600 See <|document|></s>"
    )
    assert [(a.kind, a.uri, a.n_tokens) for a in result.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 51),
        ("image", None, 1),
        ("document", "c.pdf", 3072),
    ]
    assert all(
        result.formatted[a.offset :].startswith(f"<|{a.kind}|>")
        for a in result.attachments
    )
    assert result.attachment_tokens == 3127
    loss_texts = [
        result.formatted[turn.loss_start : turn.loss_end] for turn in result.loss_mask
    ]
    assert loss_texts == ["", "\U0001f600 See <|document|>"]


def test_content_cannot_inject_control_strings_even_across_parts(table):
    triples = list(itertools.product(ADVERSARIAL_FRAGMENTS, repeat=3))
    rows = [
        (n, 0, a + b, make_text_parts(a, b + c, a))
        for n, (a, b, c) in enumerate(triples)
    ]
    template = ChatTemplate()
    parsed = parse_turns(F.col("formatted"), F.col("loss_mask"), template)
    for row in (
        format_conversations(table(rows, MESSAGE_SCHEMA))
        .withColumn("turns", parsed)
        .collect()
    ):
        a, b, c = triples[row.conv_id]
        assert [(turn.role, turn.content) for turn in row.turns] == [
            (a + b, a + b + c + a)
        ]
        assert sum(map(row.formatted.count, template.control_strings)) == 3


def test_supports_custom_visitor_and_template(table):
    class FixedImageTokenVisitor(PartVisitor):
        def visit_image(self, part):
            return self._attachment("image", part, F.lit(576))

    visitor = FixedImageTokenVisitor(
        ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<{kind}>", ())
    )
    df = table(
        [(1, 0, "user", [{"type": "image"}, *make_text_parts("</s>")])], MESSAGE_SCHEMA
    )
    (result,) = format_conversations(df, visitor).collect()
    assert result.formatted == "<|im_start|>user<|im_sep|><image></s><|im_end|>"
    assert result.attachment_tokens == 576
    with pytest.raises(ValueError):
        ChatTemplate(role_end="\n")


def test_edge_case_turns_round_trip_in_deterministic_order(table):
    long_text = "</s> word " * 50_000
    ordered_turns = {
        1: [(0, "user", "a"), (0, "user", "a"), (1, None, "b"), (1, "assistant", "c")],
        2: [
            (0, "assistant", None),
            (5, "assistant", long_text),
            (None, "assistant", "z"),
        ],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    result = chat_round_trip(with_conflicting_columns(table(rows, TURN_SCHEMA)))
    assert_rows_equal(result.select(result.columns[:5]), expected)
    assert "Python" not in get_physical_plan(result)


def test_long_conversation_splits_into_sections_losslessly(table):
    rows = [
        (1, n, "assistant", [*make_text_parts(f"turn {n}"), {"type": "audio"}])
        for n in range(200)
    ]
    turns = format_turns(table(rows, MESSAGE_SCHEMA))
    sections = assemble_conversations(turns, max_chars=500).orderBy("section").collect()
    assert (
        "".join(row.formatted for row in sections)
        == assemble_conversations(turns).first().formatted
    )
    assert max(len(row.formatted) for row in sections) < 550
    loss_texts = [
        row.formatted[span.loss_start : span.loss_end]
        for row in sections
        for span in row.loss_mask
    ]
    assert loss_texts == [f"turn {n}<|audio|>" for n in range(200)]
    placeholders = [
        row.formatted[attachment.offset :][:9]
        for row in sections
        for attachment in row.attachments
    ]
    assert placeholders == ["<|audio|>"] * 200


def test_null_part_lists_and_empty_tables(table):
    (result,) = format_conversations(
        table([(1, 0, "user", None)], MESSAGE_SCHEMA)
    ).collect()
    assert (result.formatted, result.attachments) == ("<s>user<|says|></s>", [])
    assert format_conversations(table([], MESSAGE_SCHEMA)).count() == 0
