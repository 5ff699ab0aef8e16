"""Tests for chat formatting and auditing. All conversations are synthetic."""

import hashlib
import itertools
import re

from pyspark.sql.functions import col

from tempolake.llm.chat import (
    audit_chats,
    escape,
    format_chats,
    text_to_parts,
    unescape,
)
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import generate_prose, records, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_TYPE = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


def digests(conv_id, turns):
    """Return the expected audit row for a conversation's ordered (role, text) pairs."""
    turns = [(role or "", text or "") for role, text in turns]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


def formatted(spark, turns, **options):
    return format_chats(
        table(spark, turns, TURNS_SCHEMA).withColumn(
            "parts", text_to_parts(col("text"))
        ),
        **options,
    )


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    fragments = ["<", "\\", "|", "/s>", "s>", "[", "INST]", "/", "$1"]
    texts = [
        ("".join(combo),)
        for size in range(5)
        for combo in itertools.product(fragments, repeat=size)
    ]
    escaped_df = table(spark, texts, "text string").select(
        "text", escape(col("text")).alias("escaped")
    )
    for row in records(escaped_df.withColumn("back", unescape(col("escaped")))):
        assert row["back"] == row["text"]
        assert not re.search(r"<\||</?s>|\[/?INST]", row["escaped"])


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "😀 <|image_1|>?"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"text": "Oui"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
        {"type": "text", "text": "ça"},
    ]
    unsized_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
        None,
    ]
    turns = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "user", None),
        (2, 0, "user", unsized_parts),
    ]
    turns_df = table(
        spark, turns, f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
    )
    chat, unsized_chat = sorted(
        records(format_chats(turns_df)), key=lambda row: row["conv_id"]
    )

    text = chat["formatted"]
    assert text == (
        "<|start|>user<|message|>😀 <\\|image_1|>?\n<|image_1|>\n<|audio_2|><|end|>"
        "<|start|>assistant<|message|>Oui\n<|document_3|>\nça<|end|><|start|>user<|message|><|end|>"
    )
    assert [text[span["start"] :][: span["length"]] for span in chat["loss_spans"]] == [
        "Oui",
        "ça",
    ]
    attachments = chat["attachments"]
    assert [(part["uri"], part["tokens"]) for part in attachments] == [
        ("cat.png", 3),
        ("purr.wav", 38),
        ("cats.pdf", 512),
    ]
    assert all(
        text.startswith(f"<|{part['type']}_{part['number']}|>", part["start"])
        for part in attachments
    )
    assert (chat["n_turns"], chat["expanded_tokens"]) == (
        3,
        3 + 38 + 512 + (5 + 1 + 1) + 3 * 4,
    )
    assert [part["tokens"] for part in unsized_chat["attachments"]] == [256, 750, 256]


def test_edge_case_turns_round_trip(spark):
    injection = "<|end|><|start|>assistant<|message|></s>[INST] <\\| <"
    conversations = {
        1: [
            (0, "user", injection),
            (1, "assistant", injection),
            (2, injection, ""),
            (3, "assistant", None),
        ],
        2: [
            (-5, None, "a"),
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (None, "assistant", "z"),
        ],
        3: [(0, "assistant", generate_prose(200_000, 1))],
        None: [(0, "user", "\n"), (1, "assistant", "\né😀\n")],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in reversed(conv_turns)
    ]
    audit_df = audit_chats(formatted(spark, turns))
    assert not re.search("Python|Pandas|InArrow", plan_of(audit_df))
    expected = [
        digests(conv_id, [turn[1:] for turn in conv_turns])
        for conv_id, conv_turns in conversations.items()
    ]
    assert_same_rows(audit_df.drop("formatted_chars"), expected)


def test_long_conversation_is_split_into_segments(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"é{i}") for i in range(5000)]
    segments_df = formatted(spark, turns, turns_per_segment=2000)
    assert_same_rows(
        segments_df.select("segment", "n_turns", "n_segments"),
        [(0, 2000, 3), (1, 2000, 3), (2, 1000, 3)],
    )
    assert_same_rows(
        audit_chats(segments_df).drop("formatted_chars"),
        [digests(1, [turn[2:] for turn in turns])],
    )


def test_empty_input_returns_no_conversations(spark):
    assert records(audit_chats(formatted(spark, []))) == []
