"""Exact round-trip tests for chat formatting. All conversations are synthetic."""

import random

from acerto.llm.chat import ChatTemplate, format_conversations, decode_examples
from acerto.llm.vocabulary import SPECIAL_TOKENS, END_OF_TEXT, TURN_END, TURN_START
from tests.llm.support import generate_text, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, rows, vocabulary, **template_kwargs):
    return format_conversations(
        table(spark, rows, TURNS_SCHEMA), vocabulary, ChatTemplate(**template_kwargs)
    )


def test_builds_input_ids_and_loss_mask_from_separately_encoded_segments(
    spark, vocabulary
):
    rows = [(7, 1, "assistant", "\nHi there"), (7, 0, "user", "Hello")]
    start, end = ([vocabulary.reserved_id(token)] for token in (TURN_START, TURN_END))
    user, hello, assistant, answer, newline = map(
        vocabulary.encode, ["user", "Hello", "assistant", "\nHi there", "\n"]
    )
    prompt = (
        start + user + newline + hello + end + newline + start + assistant + newline
    )
    for loss_on_turn_end in (False, True):
        (example,) = formatted(
            spark, rows, vocabulary, loss_on_turn_end=loss_on_turn_end
        ).collect()
        assert example.input_ids == prompt + answer + end + newline
        assert example.loss_mask == [0] * len(prompt) + [1] * len(answer) + [
            loss_on_turn_end,
            0,
        ]


def test_arbitrary_content_round_trips_without_special_token_injection(
    spark, vocabulary
):
    fragments = [*SPECIAL_TOKENS, *"<|\\\n +😀", "<\\|", "assistant", "%0A", "$1"]
    rng = random.Random(1)
    conversations = {
        conv_id: [
            (
                rng.choice(
                    ["user", "assistant", "assistant", f"odd\n{TURN_END} rôle+"]
                ),
                "".join(rng.choices(fragments, k=rng.randrange(9))),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(150)
    }
    conversations[150] = [
        ("assistant", generate_text(1, 40_000)),
        ("user", "y" * 20_000),
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    decoded = decode_examples(
        formatted(spark, rows[::-1], vocabulary), vocabulary
    ).collect()
    assert {
        row.conv_id: list(map(tuple, row.turns)) for row in decoded
    } == conversations
    for row in decoded:
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )
        assert (
            row.formatted.count(TURN_START)
            == row.formatted.count(TURN_END)
            == len(row.turns)
        )
        assert END_OF_TEXT not in row.formatted


def test_orders_nulls_ties_and_duplicate_rows_deterministically(spark, vocabulary):
    rows = [
        (None, None, "user", "unnumbered"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, "assistant", None),
        (None, 0, None, "first"),
    ]
    decoded = decode_examples(formatted(spark, rows, vocabulary), vocabulary).collect()
    assert {row.section: list(map(tuple, row.turns)) for row in decoded} == {
        0: [
            ("", "first"),
            ("assistant", ""),
            ("user", "a"),
            ("user", "a"),
            ("user", "b"),
        ],
        None: [("user", "unnumbered")],
    }


def test_splits_long_conversation_into_bounded_examples(spark, vocabulary):
    rows = [(1, turn, "assistant", f"turn {turn}") for turn in range(1000)]
    examples_df = formatted(spark, rows, vocabulary, section_turns=100, part_tokens=300)
    assert max(len(row.input_ids) for row in examples_df.collect()) < 320
    decoded = (
        decode_examples(examples_df, vocabulary).orderBy("section", "part").collect()
    )
    assert {row.section for row in decoded} == set(range(10))
    assert [turn.text for row in decoded for turn in row.turns] == [
        row[3] for row in rows
    ]


def test_ignores_extra_columns_and_handles_empty_input(spark, vocabulary):
    turns_df = table(
        spark,
        [(1, 0, "user", "Hi", "x", "y")],
        f"{TURNS_SCHEMA}, section string, part string",
    )
    assert [
        row.n_turns for row in format_conversations(turns_df, vocabulary).collect()
    ] == [1]
    assert decode_examples(formatted(spark, [], vocabulary), vocabulary).isEmpty()
