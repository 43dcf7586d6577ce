"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

import pytest

from floorwise.errors import UsageError
from floorwise.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from floorwise.llm.queries import chat_round_trip_digests
from floorwise.session import temporary_setting
from tests.llm.corpora import with_clashes
from tests.llm.plain import sha256

SCHEMA = "conv_id long, turn long, role string, text string"


def test_segments_and_loss_flags(spark):
    turns_df = spark.createDataFrame(
        [(7, 1, "assistant", "A & B"), (7, 0, "user", "Who?")], SCHEMA
    )
    (row,) = format_conversations(with_clashes(turns_df)).collect()
    assert row.text == (
        "<|im_start|>user\nWho?<|im_end|>\n<|im_start|>assistant\nA &amp; B<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["A &amp; B"]
    assert (row.conv_id, row.valid, row.rejected_turn, row.complete) == (
        7,
        True,
        None,
        True,
    )


def test_custom_template(spark):
    template = ChatTemplate(
        turn_start="[",
        role_end="] ",
        turn_end="</s>",
        separator="",
        loss_roles=("bot",),
        loss_on_turn_end=True,
        transitions=(("start", "bot", "greeted"), ("greeted", "tool", "start")),
        final_states=("start",),
    )
    turns_df = spark.createDataFrame(
        [(1, 0, "bot", "x[0]"), (1, 1, "tool", "3")], SCHEMA
    )
    formatted_df = format_conversations(turns_df, template)
    result_df = formatted_df.select(
        "text", "complete", extract_loss_text("segments", template)
    )
    assert result_df.collect() == [("[bot] x&#0;0]</s>[tool] 3</s>", True, "x[0]</s>")]


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = "<|im_start|> <|im_end|> <|endoftext|> <|im_ end|> & &amp; &#0; &#3; # ; user é".split()

    def make_adversarial_text() -> str:
        return "".join(rng.choices([*fragments, "\n", "\r"], k=rng.randrange(7)))

    messages = [
        ("assistant" if n % 2 else make_adversarial_text(), make_adversarial_text())
        for n in range(300)
    ]
    messages.append(("assistant", "very long " * 200_000))
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)], SCHEMA
    )
    row = (
        format_conversations(turns_df)
        .select(parse_turns("text"), extract_loss_text("segments"))
        .first()
    )
    assert row[0] == messages
    assert row[1] == "".join(text for role, text in messages if role == "assistant")


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_role_state_machine_matches_regex(spark, turns_per_part):
    rng = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "x": None}
    fragments = ["ua"] * 5 + list(roles)
    sequences = [
        "".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(150)
    ]
    rows = [
        (n, turn, roles[code], "t")
        for n, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    parts = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
    assert sum(len(row.segments) for row in parts) == 4 * len(rows)
    assert max(len(row.segments) for row in parts) <= 4 * turns_per_part
    for row in parts:
        sequence = sequences[row.conv_id]
        valid_prefix_len = re.match("s?(ua)*u?", sequence).end()
        assert row.n_parts == len(range(0, len(sequence), turns_per_part))
        assert row.valid == (valid_prefix_len == len(sequence))
        assert row.rejected_turn == (None if row.valid else valid_prefix_len)
        assert row.complete == bool(re.fullmatch("s?(ua)+", sequence))


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 1, None, None),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy(
        "part"
    )
    parts = formatted_df.select(
        "conv_id", "valid", "rejected_turn", parse_turns("text")
    ).collect()
    assert parts == [
        (None, False, 0, [("user", "a"), ("user", "a"), ("user", "b"), ("", "")]),
        (None, False, 0, [("assistant", "last")]),
    ]


def test_handles_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "fault",
    [
        {"turn_end": "###"},
        {"turn_start": ""},
        {"transitions": (("start", "a", "x"), ("start", "a", "y"))},
    ],
)
def test_rejects_ambiguous_templates(fault):
    with pytest.raises(UsageError):
        ChatTemplate(**fault)


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(spark):
    rows = [
        (1, turn, "user", f"{turn} {n // 2:02d}")
        for turn in (7, None)
        for n in range(50)
    ]
    turns_df = spark.createDataFrame([*reversed(rows), (2, 0, "user", "alone")], SCHEMA)
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        parts_df = format_conversations(turns_df, turns_per_part=8)
    actual = sorted(
        parts_df.select("conv_id", "part", parse_turns("text")["text"]).collect()
    )
    assert max(len(texts) for *_, texts in actual) == 8
    assert [text for *_, texts in actual for text in texts] == [
        *(row[3] for row in rows),
        "alone",
    ]


def test_round_trip_digests_match_input(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", "é & 🙂", "", "two\nlines"]
    messages = list(zip(["user", "assistant"] * 2, texts)) * 600
    conversations = {size: messages[:size] for size in (1, 4, 2400)}
    rows = [
        (size, n, *turn)
        for size, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = []
    for size, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        escaped_text = re.sub(
            r"<\|im_(start|end)\|>", "&#0;", full_text.replace("&", "&amp;")
        )
        formatted_len = len(escaped_text) + size * len("<|im_start|><|im_end|>")
        expected.append(
            (
                size,
                size,
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
                formatted_len,
                True,
            )
        )
    assert (
        sorted(chat_round_trip_digests(spark.createDataFrame(rows, SCHEMA)).collect())
        == expected
    )
