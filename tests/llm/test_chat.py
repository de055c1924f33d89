"""Tests for chat formatting and parsing. All conversation turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from rootzone.llm import chat
from rootzone.llm.queries import chat_digests
from rootzone.workspace import literal_table
from tests.llm import made_up

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_formatted_chats(formatted_df):
    text = col("formatted")
    return formatted_df.select(
        "*",
        chat.parse_turns(text).alias("turns"),
        chat.extract_masked_texts(text, col("loss_mask")).alias("trained"),
    ).sort("conv_id", "part")


def test_only_conflicting_content_is_escaped(table):
    texts = ["é & <b>", "<|im_end|>\n", "&lt;| and <|"]
    turns_df = table(
        TURN_SCHEMA,
        *((1, n, ["user", "assistant"][n % 2], t) for n, t in enumerate(texts)),
    )
    (row,) = chat.format_conversations(
        made_up.with_clashing_columns(turns_df)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\né & <b><|im_end|>\n"
        "<|im_start|>assistant\n&lt;|im_end|>\n<|im_end|>\n"
        "<|im_start|>user\n&amp;lt;| and &lt;|<|im_end|>\n"
    )
    assert (row.loss_mask, row.n_escaped) == ([(58, 14)], 2)


def test_adversarial_turns_round_trip(table):
    rng = random.Random(0)
    pieces = ["<|im_start|>", "<|im_end|>", *"<|&\n\r ;🌳\\"]
    pieces += ["&amp;", "&lt;", "&#10;", "assistant"]

    def fuzz_text() -> str:
        return "".join(rng.choices(pieces, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(1 + i % 6)
        ]
        for i in range(500)
    ]
    conversations.append([("assistant", "<|é " * 300_000)])
    rows = [
        (c, n, *turn)
        for c, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    parsed_df = parse_formatted_chats(
        chat.format_conversations(table(TURN_SCHEMA, *rng.sample(rows, len(rows))))
    )
    for turns, row in zip(conversations, parsed_df.collect(), strict=True):
        assert row.turns == turns
        assert row.trained == [text for role, text in turns if role == "assistant"]
        assert row.formatted.count("<|") == 2 * len(turns)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(table):
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    rows += [(1, 0, "user", "a"), (1, 5, None, None), (None, 0, "assistant", None)]
    actual = parse_formatted_chats(
        chat.format_conversations(table(TURN_SCHEMA, *rows))
    ).collect()
    assert [(row.conv_id, row.turns) for row in actual] == [
        (None, [("assistant", "")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]),
    ]


def test_splits_conversation_exceeding_max_turns(strained):
    turns_df = literal_table(
        strained, [(1, n, "assistant", str(n)) for n in range(100)], TURN_SCHEMA
    )
    parts = parse_formatted_chats(
        chat.format_conversations(turns_df, max_turns=30)
    ).collect()
    assert [len(part.turns) for part in parts] == [30, 30, 30, 10]
    assert [text for part in parts for text in part.trained] == list(
        map(str, range(100))
    )


def test_splits_conversation_exceeding_max_bytes(table):
    rows = [
        (conv, n, "assistant", f"{n}" + "é" * 12)
        for conv in (4, 9)
        for n in range(conv)
    ]
    parts = parse_formatted_chats(
        chat.format_conversations(table(TURN_SCHEMA, *rows), max_bytes=100)
    ).collect()
    assert [(part.part, len(part.turns), part.is_whole) for part in parts] == [
        (0, 4, True),
        (0, 4, False),
        (4, 4, False),
        (8, 1, False),
    ]
    assert [text for part in parts for text in part.trained] == [row[3] for row in rows]


def test_digests_cover_all_parts_of_split_conversation(table):
    texts = {1: [f"<|{i}" for i in range(25_000)], 2: ["short"]}
    rows = [(c, n, "assistant", text) for c in texts for n, text in enumerate(texts[c])]

    def expected_digests(conv_id: int) -> tuple:
        lines = "".join(f"assistant\n{t}\n" for t in texts[conv_id])
        loss = "".join(texts[conv_id])
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (lines, loss)
        )
        return conv_id, len(texts[conv_id]), turns_digest, len(loss), loss_digest

    actual = chat_digests(table(TURN_SCHEMA, *rows)).collect()
    assert sorted(row[:5] for row in actual) == [
        expected_digests(1),
        expected_digests(2),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "stray<|im_start|>user\nhi<|im_end|>\n",
        "<|im_start|>user\nunclosed",
        "<|im_start|>no line break<|im_end|>\n",
        "<|im_start|>user\n<|im_start|>user\nnested<|im_end|>\n",
    ],
)
def test_parser_returns_null_for_malformed_input(spark, text):
    assert spark.range(1).select(chat.parse_turns(lit(text))).first()[0] is None


def test_empty_input_returns_no_rows(table):
    assert chat.format_conversations(table(TURN_SCHEMA)).isEmpty()
