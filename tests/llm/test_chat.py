"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from remitlake.llm.chat import (
    CONTROL_STRINGS,
    PART_SCHEMA,
    conversation_digests,
    format_conversations,
    parse_turns,
    text_parts,
)
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string"


def create_text_turns_df(spark, rows):
    return table(spark, rows, f"{TURNS_SCHEMA}, text string").withColumn(
        "parts", text_parts("text")
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "🙂 is [IMAGE] a cat?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"text": "Yes"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    edge_case_parts = [
        None,
        {"type": "video", "uri": "v"},
        {"type": "image", "width": -4},
    ]
    edge_case_parts += [{"type": "audio", "seconds": float("nan")}]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", edge_case_parts),
        (1, 3, "system", None),
    ]
    turns_df = table(
        spark, rows, f"{TURNS_SCHEMA}, parts array<{PART_SCHEMA}>"
    ).withColumns(dict.fromkeys(("flat", "body"), F.lit(0)))
    (formatted,) = format_conversations(turns_df, learn_end=True).collect()

    assert formatted.text == (
        "[INST][IMAGE]\n🙂 is [\\IMAGE] a cat?\n[AUDIO][/INST][ANSWER]Yes\n[DOCUMENT]</s>"
        "[ROLE]tool[CONTENT]\n[ATTACHMENT]\n[IMAGE]\n[AUDIO][/ROLE][SYSTEM][/SYSTEM]"
    )
    assert [tuple(attachment)[:3] for attachment in formatted.attachments] == [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
        ("other", "v", 1),
        ("image", None, 1),
        ("audio", None, 1),
    ]
    placeholder_prefixes = [
        formatted.text[attachment.offset :][:4] for attachment in formatted.attachments
    ]
    assert placeholder_prefixes == ["[IMA", "[AUD", "[DOC", "[ATT", "[IMA", "[AUD"]
    assert (formatted.n_turns, formatted.attachment_tokens) == (4, 556)
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "Yes\n[DOCUMENT]</s>"
    ]


def test_prevents_turn_injection_and_splits_long_conversations(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, "[", "<", "\\", "INST]", "/s>", "\n", "é🙂", "$1"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def generate_role() -> str | None:
        return rng.choice(
            (
                "user",
                "assistant",
                "assistant",
                "system",
                None,
                generate_adversarial_text(),
            )
        )

    turn_counts = {None: 3, -7: 3000, **dict.fromkeys(range(100), 4)}
    conversations = {
        conv_id: [
            (generate_role(), generate_adversarial_text() or None) for _ in range(count)
        ]
        for conv_id, count in turn_counts.items()
    }
    conversations[100] = [("assistant", "long " * 600_000)]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(
        create_text_turns_df(spark, rng.sample(rows, len(rows)))
    )
    assert formatted_df.agg(F.max("n_turns")).first()[0] == 256

    expected = set()
    for conv_id, messages in conversations.items():
        serialised_turns = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in messages
        ).encode()
        loss_text = "".join(
            text or "" for role, text in messages if role == "assistant"
        )
        turns_digest = sha256(serialised_turns).hexdigest()
        loss_digest = sha256(loss_text.encode()).hexdigest()
        expected.add(
            (conv_id, len(messages), turns_digest, len(loss_text), loss_digest)
        )
    assert {
        tuple(row)[:5] for row in conversation_digests(formatted_df).collect()
    } == expected


def test_breaks_ties_by_content_and_sorts_null_turn_numbers_last(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, "system", "c"),
    ]
    segments = (
        format_conversations(create_text_turns_df(spark, rows))
        .orderBy(F.asc_nulls_last("segment"))
        .collect()
    )
    assert [text for segment in segments for _, text in parse_turns(segment.text)] == [
        "c",
        "a",
        "a",
        "b",
        "z",
    ]


def test_sections_split_duplicate_and_null_turn_numbers_without_changing_digests(spark):
    rows = [
        (None, i % 3, ("user", "assistant")[i % 2], f"said {i}") for i in range(400)
    ]
    rows += [(1, None, "assistant", "again")] * 300 + [
        (1, 0, "user", "first"),
        (2, 0, "user", "apart"),
    ]
    turns_df = create_text_turns_df(spark, rows).repartition(5)
    unsplit_df = format_conversations(turns_df)
    split_df = format_conversations(turns_df, section_rows=20)
    assert [df.agg(F.max("n_turns")).first()[0] for df in (unsplit_df, split_df)] == [
        400,
        20,
    ]
    assert split_df.filter("conv_id = 2").select("section", "n_turns").collect() == [
        (0, 1)
    ]
    assert set(conversation_digests(split_df).collect()) == set(
        conversation_digests(unsplit_df).collect()
    )


def test_typical_input_uses_single_shuffle(spark, capsys):
    format_conversations(
        create_text_turns_df(spark, [(1, 0, "user", "a"), (2, 0, "user", "b")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        conversation_digests(
            format_conversations(create_text_turns_df(spark, []))
        ).collect()
        == []
    )
