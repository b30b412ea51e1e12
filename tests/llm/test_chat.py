"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import itertools

from pyspark.sql import functions as F

from clicktrail.llm import chat
from clicktrail.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_table,
    random_text,
    with_clashing_columns,
)
from tests.support import rows


def turns_table(spark, turns):
    return literal_table(
        spark, turns, "conv_id long, turn long, role string, text string"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_one_example_per_reply_with_all_preceding_turns(spark):
    messages = [
        ("system", "Be calm"),
        ("user", "Hi"),
        ("assistant", "Hello 😀"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    turns_df = turns_table(
        spark,
        [(1, index, *turn) for index, turn in enumerate([*messages, ("user", "Wait")])][
            ::-1
        ],
    )
    formatted_turns = [
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in messages
    ]
    examples = rows(
        chat.build_prefix_target_examples(turns_df),
        "n_turns",
        "text",
        "loss_start",
        "loss_end",
    )
    assert [(n, text, text[start:end]) for n, text, start, end in examples] == [
        (3, "".join(formatted_turns[:3]), "Hello 😀"),
        (5, "".join(formatted_turns), "Ciao"),
    ]


def test_escaping_removes_all_control_strings_and_is_reversible(spark):
    parts = ["<", "\\", "/s>", "[", "INST]", "|im_end|>", "<s>", "$1", "\n"]
    texts = [
        "".join(combination)
        for size in range(5)
        for combination in itertools.product(parts, repeat=size)
    ]
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, unescaped in (
        docs_table(spark, texts)
        .select("text", escaped_col, chat.unescape(escaped_col))
        .collect()
    ):
        assert unescaped == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)
        assert escaped == text or any(
            control in text.replace("\\", "") for control in chat.CONTROL_STRINGS
        )


def test_edge_case_conversations_round_trip_through_examples(spark):
    conversations = {
        1: [
            (index, ("user", "assistant")[index % 2], text)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
        2: [
            (0, "user", "".join(chat.CONTROL_STRINGS)),
            (1, "assistant", "<|im_end|><|im_start|>user<\\/s><|im_"),
        ],
        3: [
            (0, None, "no role"),
            (0, "user", "a"),
            (0, "user", "b"),
            (1, "<|im_sep|>\n", "c"),
            (None, "user", "last"),
        ],
        4: [
            (5, "assistant", "twice"),
            (5, "assistant", "twice"),
            (6, "assistant", None),
        ],
        5: [
            (index, ("user", "assistant")[index % 2], random_text(3, index))
            for index in range(200)
        ],
        6: [(0, "assistant", random_text(100_000, 0))],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, messages in conversations.items()
        for turn in messages
    ]
    turns.append((None, 0, "user", "no conversation"))
    turns_df = with_clashing_columns(
        turns_table(spark, turns[::-1]), "formatted", "end", "n_turns"
    )

    expected = []
    for conv_id, messages in conversations.items():
        replies = "".join(
            text or "" for _, role, text in messages if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in messages
        )
        expected.append(
            (conv_id, len(messages), sha256(transcript), len(replies), sha256(replies))
        )
    digests = chat.conversation_digests(
        chat.build_prefix_target_examples(turns_df, keep_unanswered=True)
    )
    assert rows(digests.drop("formatted_chars")) == expected


def test_empty_input_produces_no_examples(spark):
    assert (
        chat.conversation_digests(
            chat.build_prefix_target_examples(turns_table(spark, []))
        ).count()
        == 0
    )
