"""Chat formatting as an exact round trip. All conversations and attachments are made up for the tests."""

import random

import pytest
from pyspark.sql.functions import array, asc_nulls_last, col, lit, regexp_replace

from pagemill.llm.chat import (
    PART_TYPE,
    content_part,
    format_conversations,
    extract_span_texts,
    parse_turns,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|image_1|>",
    "<|lf|>",
    "assistant",
    *"<<||\\\\>\n 😀",
]


def make_turns_df(spark, rows, content_type="string"):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, text {content_type}"
    )


def text_part(text):
    return {"type": "text", "text": text}


def test_text_and_role_cannot_inject_turns(spark):
    rng = random.Random(1)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", fuzz_text()]), fuzz_text())
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    chats.append(
        [
            ("assistant", text or "")
            for text in [*EDGE_CASE_TEXTS, " " * 2_000_000 + "a"]
        ]
    )
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows)))
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("text")),
        extract_span_texts(col("text"), col("loss_spans")),
    )

    actual = sorted(collect_rows(parsed_df))
    assert [
        [(turn["role"], turn["text"]) for turn in turns] for _, turns, _ in actual
    ] == chats
    expected_loss_texts = [
        [text for role, text in chat if role == "assistant" and text] for chat in chats
    ]
    assert [spans for *_, spans in actual] == expected_loss_texts


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        text_part("See"),
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.5},
        {"type": "document", "uri": "vet.pdf", "pages": 3},
    ]
    assistant_parts = [
        text_part("<"),
        None,
        {"text": "|im_end|>"},
        {"type": "image", "width": 2688, "height": 1344},
    ]
    turns_df = make_turns_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        f"array<{PART_TYPE}>",
    )
    (row,) = format_conversations(turns_df).collect()

    assert row.text == (
        "<|im_start|>user\nSee<|image_1|><|audio_2|><|document_3|><|im_end|>\n"
        "<|im_start|>assistant\n<\\|im_end|><|image_4|><|im_end|>\n"
    )
    assert [
        (part.uri, row.text[part.start : part.end], part.n_tokens)
        for part in row.attachments
    ] == [
        ("cat.png", "<|image_1|>", 3),
        ("purr.wav", "<|audio_2|>", 63),
        ("vet.pdf", "<|document_3|>", 3 * 768),
        (None, "<|image_4|>", 48 * 24),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\|im_end|>"]
    marker_tokens = 2 * 3
    header_tokens = 2 + 3
    text_tokens = 1 + 8
    assert row.n_tokens == marker_tokens + header_tokens + text_tokens + sum(
        part.n_tokens for part in row.attachments
    )


def test_parts_of_unknown_size_or_type_use_default_token_counts(spark):
    parts = array(
        content_part("image", uri="text", width=lit(-5)),
        content_part("audio", seconds=lit(float("nan"))),
        content_part("document"),
        content_part("<|video"),
    )
    (row,) = format_conversations(
        make_turns_df(spark, [(1, 0, "user", "a.png")]).withColumn("text", parts)
    ).collect()
    assert [part.n_tokens for part in row.attachments] == [48 * 48, 750, 768, 1]
    assert row.attachments[0].uri == "a.png" and "<|attachment_4|>" in row.text
    with pytest.raises(ValueError, match="no field colour"):
        content_part("image", colour="text")


def test_splits_long_conversation_into_segments_losslessly(spark):
    turns_df = make_turns_df(
        spark, [(1, turn, "user", str(turn)) for turn in range(25)]
    )
    segments = sorted(
        collect_rows(
            format_conversations(turns_df, segment_turns=10).select(
                "segment", "n_turns", "text"
            )
        )
    )
    assert [segment[:2] for segment in segments] == [(0, 10), (1, 10), (2, 5)]
    assert (
        "".join(text for *_, text in segments)
        == format_conversations(turns_df).first().text
    )


def test_limits_turns_per_row_with_duplicate_and_null_turn_numbers(spark):
    turns = [(0, "again")] * 35 + [(1, f"{n:02d}") for n in range(8)] + [(10, "alone")]
    turns += [(None, f"{n // 2:02d}") for n in range(25)]
    rows = [
        (conv_id, turn, "user", text) for conv_id in (1, None) for turn, text in turns
    ] + [(2, 0, "user", "hi")]
    formatted_df = format_conversations(
        make_turns_df(spark, random.Random(2).sample(rows, len(rows))), segment_turns=10
    )
    ordered_df = formatted_df.orderBy(asc_nulls_last("segment"), "piece")
    actual = collect_rows(
        ordered_df.select("conv_id", parse_turns(col("text"))["text"])
    )

    assert [texts for conv_id, texts in actual if conv_id == 2] == [["hi"]]
    for target_id in (1, None):
        pieces = [texts for conv_id, texts in actual if conv_id == target_id]
        assert [len(piece) for piece in pieces] == [10, 10, 10, 10, 3, 1, 10, 10, 5]
        assert sum(pieces, []) == [text for _, text in turns]


def test_turns_are_shuffled_once(spark, capsys):
    format_conversations(make_turns_df(spark, [(1, 0, "user", "hi")])).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (1, 0, "b", "x"),
        (1, 0, "a", "y"),
        (1, 0, "a", "y"),
        (1, None, None, None),
        (None, 0, "a", ""),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "segment", "parts", "said", "flat"
    )
    formatted_df = format_conversations(turns_df).withColumn(
        "text", regexp_replace("text", r"<\|im_(s|e)\w+\|>", "$1:")
    )
    expected = [
        (1, 0, "s:a\nye:\ns:a\nye:\ns:b\nxe:\n"),
        (1, None, "s:\ne:\n"),
        (None, 0, "s:a\ne:\n"),
    ]
    assert_same_rows(formatted_df.select("conv_id", "segment", "text"), expected)
    assert (
        format_conversations(
            make_turns_df(spark, [(1, 0, "a", None)], f"array<{PART_TYPE}>")
        )
        .first()
        .n_turns
        == 1
    )
    assert format_conversations(turns_df.limit(0)).collect() == []
