"""Tests that BPE encoding matches tiktoken and the tokenizers library, and that decoding round-trips."""

import hashlib
import random

import pytest
from tokenizers import Tokenizer, pre_tokenizers

from pagemill.llm.bpe import bytes_to_unicode, with_decoded_text, with_tokens
from pagemill.llm.queries import token_round_trip
from pagemill.llm.vocabularies import (
    RANKS_FILE,
    TOKENIZER_FILE,
    build_tiktoken_encoding,
    read_vocabulary,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000'’.-1٣é汉😀\u0301"]
FRAGMENTS += ["  ", "'s", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoding():
    return build_tiktoken_encoding(read_vocabulary(None, RANKS_FILE))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]


def test_token_ids_match_tiktoken_and_round_trip(spark, encoding, texts):
    inputs = [*EDGE_CASE_TEXTS, generate_text(random.Random(2), 1_400_000), *texts]
    decoded_df = with_decoded_text(
        with_tokens(documents(spark, inputs), offsets=False), "tokens.ids"
    )
    actual = sorted(collect_rows(decoded_df.select("doc_id", "tokens.ids", "decoded")))
    assert actual == [
        (doc_id, encoding.encode_ordinary(text or ""), text or "")
        for doc_id, text in enumerate(inputs)
    ]


def test_offsets_match_tokenizers_library(spark, texts):
    tokenizer = Tokenizer.from_str(read_vocabulary(None, TOKENIZER_FILE))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    for text, tokens in collect_rows(
        with_tokens(documents(spark, texts)).select("text", "tokens")
    ):
        assert (
            list(zip(tokens["starts"], tokens["ends"]))
            == tokenizer.encode(text).offsets
        )


def test_byte_alphabet_matches_tokenizers_library():
    assert sorted(bytes_to_unicode().values()) == sorted(
        pre_tokenizers.ByteLevel.alphabet()
    )


@pytest.mark.parametrize(("errors", "remains"), [("replace", "\ufffd"), ("ignore", "")])
def test_decoding_handles_truncated_characters_and_unknown_ids(
    spark, encoding, errors, remains
):
    (letter_id,), emoji_ids = encoding.encode_ordinary("a"), encoding.encode_ordinary(
        "😀"
    )
    cases = [
        ([letter_id, *emoji_ids], "a😀"),
        ([letter_id, *emoji_ids[:-1]], f"a{remains}"),
        ([emoji_ids[-1], letter_id], f"{remains}a"),
        ([-1, None, 10**9, 50256], "\ufffd\ufffd\ufffd<|endoftext|>"),
        ([], ""),
        (None, ""),
    ]
    decoded_df = with_decoded_text(
        spark.createDataFrame(cases, "ids array<int>, text string"),
        "ids",
        errors=errors,
    )
    assert_same_rows(
        decoded_df.select("text", "decoded"), [(text, text) for _, text in cases]
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "a b"), (None, "a b")]), "tokens", "ids"
    )
    assert_same_rows(
        with_tokens(docs_df).selectExpr("doc_id", "ids", "size(tokens.ids)"),
        [(None, "clash", 2)] * 2,
    )
    assert (
        with_decoded_text(with_tokens(docs_df.limit(0)), "tokens.ids").collect() == []
    )


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    (tmp_path / "words.json").write_text(read_vocabulary(None, "word_bpe_49k.json"))
    with pytest.raises(ValueError, match="byte level"):
        with_tokens(documents(spark, ["a"]), tokenizer=str(tmp_path / "words.json"))


def test_query_reports_digests_of_ids_and_text(spark, encoding, datasets):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    text_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(datasets["sample"], "documents")
    }
    encoded = (
        (doc_id, text, encoding.encode_ordinary(text))
        for doc_id, text in text_by_id.items()
    )
    expected = [
        (n, len(ids), digest(" ".join(map(str, ids))), digest(text), len(text))
        for n, text, ids in encoded
    ]
    assert_same_rows(token_round_trip(spark, datasets["sample"]), expected)
