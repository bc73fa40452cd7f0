"""Word tokenization and 64-bit word and n-gram hashing, vectorized over the bytes of a batch of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagemill.llm.batches import RaggedArray, lengths_to_offsets, concat_ranges

_BYTES = np.arange(256)
_NOT_SPACE = ~np.isin(_BYTES, list(string.whitespace.encode()))
_LETTER_OR_DIGIT = np.isin(
    _BYTES, list((string.ascii_letters + string.digits).encode())
) | (_BYTES >= 0x80)

# Matches non-ASCII punctuation, or captures a Han or kana character as its own word (these scripts have no spaces).
_UNICODE_WORD_BREAK_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x00-\x7f]"
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts. `starts` has one row per text."""

    data: np.ndarray
    starts: RaggedArray
    sizes: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> RaggedArray:
        """Return a signed 64-bit hash of each word, optionally truncated to its first `max_bytes` bytes."""
        starts = self.starts.values
        sizes = np.minimum(self.sizes, max_bytes) if max_bytes else self.sizes
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sums = _mix_bits(
            uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        extra_chunk_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunk_counts)
        chunks = (
            uint64_windows[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        sums[long_words] += np.add.reduceat(
            _mix_bits(chunks + byte_offsets.view(np.uint64) * _GAMMA),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return self.starts.holding(_mix_bits(sums).view(np.int64))

    def counted(self, max_size: int) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the hashes, counts and byte lengths of each text's distinct words, capping lengths at `max_size` (< 256)."""
        packed_hashes = self.hashes().values & ~0xFF | np.minimum(self.sizes, max_size)
        terms, counts = self.starts.holding(packed_hashes).counted()
        return (
            terms.holding(_mix_bits(terms.values.view(np.uint64)).view(np.int64)),
            counts,
            terms.values & 0xFF,
        )


def _find_word_spans(texts: pa.Array, is_word_byte: np.ndarray) -> WordSpans:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    padded = RaggedArray.of_bytes(pc.binary_join_element_wise(texts, empty, space))
    boundaries = np.flatnonzero(
        np.diff(is_word_byte.take(padded.values), prepend=False)
    )
    starts = boundaries[::2]
    return WordSpans(
        padded.values,
        RaggedArray(starts, np.searchsorted(starts, padded.offsets)),
        boundaries[1::2] - starts,
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, keeping punctuation and lowercasing ASCII letters."""
    return _find_word_spans(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split texts into lowercase runs of Unicode letters and digits."""
    return _find_word_spans(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_WORD_BREAK_PATTERN, r" \1 "
        ),
        _LETTER_OR_DIGIT,
    )


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each n-gram of `size` words, in order. Rows with fewer words yield no n-grams."""
    hashes = words.values.view(np.uint64)
    sums = hashes[: max(len(hashes) - size + 1, 0)].copy()
    for shift in range(1, size):
        sums *= _GAMMA
        sums += hashes[shift : shift + len(sums)]
    ngram_counts = np.maximum(words.lengths - size + 1, 0)
    return words.holding(_mix_bits(sums).view(np.int64)).cut(
        words.offsets[:-1], ngram_counts
    )


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Return each row's sorted, distinct n-gram hashes. Non-empty rows shorter than `size` are padded to one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(size - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return hash_ngrams(
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths)), size
    ).distinct()
