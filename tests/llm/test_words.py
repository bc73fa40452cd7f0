"""Test token hashing and shingling against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.llm.batches import slice_by_size
from pagemill.llm.words import tokenize_alphanumeric, shingles, tokenize_whitespace

TEXTS = st.lists(st.text("abAB \n\x00.é😀", max_size=60), max_size=6)


def to_sliced_arrow_array(texts):
    """Return an Arrow array with a nonzero offset, since batch slices don't start at the beginning of their buffers."""
    return pa.array(["cut off", *texts], pa.string())[1:]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts]
    hashes = tokenize_whitespace(to_sliced_arrow_array(texts)).hashes()
    assert hashes.lengths.tolist() == [len(row) for row in words]
    all_words = [word for row in words for word in row]
    assert (
        len(set(all_words))
        == len(set(hashes.values))
        == len(set(zip(all_words, hashes.values)))
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 5))
def test_distinct_shingles_are_counted_per_text(texts, size):
    words = [text.encode().lower().split() for text in texts]
    expected = [
        {
            tuple(row[start : start + size])
            for start in range(max(len(row) - size + 1, bool(row)))
        }
        for row in words
    ]
    assert shingles(
        tokenize_whitespace(to_sliced_arrow_array(texts)).hashes(), size
    ).lengths.tolist() == [len(row) for row in expected]


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(
        set(tokenize_whitespace(to_sliced_arrow_array(words)).hashes().values)
    ) == len(words)


def test_alphanumeric_tokenizer_ignores_unicode_case_and_punctuation():
    hashes = tokenize_alphanumeric(
        to_sliced_arrow_array(["ÄRA «tule» — 42,汉字!", "ära tule 42 汉 字"])
    ).hashes()
    assert len(hashes[0]) == 5 and hashes[0].tolist() == hashes[1].tolist()


def test_slice_by_size_respects_limit_and_keeps_oversized_items():
    assert list(slice_by_size(np.array([3, 4, 20, 0, 5, 6]), 10)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]
