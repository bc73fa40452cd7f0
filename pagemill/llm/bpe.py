"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

A byte-level vocabulary represents each byte as one printable character. Inverting that mapping gives
each token's bytes, which are used for both offsets and decoding, even when a character's bytes are split
across several tokens.
"""

import json
import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pagemill.llm.batches import (
    DEFAULT_CHUNK_SIZE,
    RaggedArray,
    slice_by_size,
    lengths_to_offsets,
    make_chunked_udf,
    get_value_lengths,
    sanitize_text,
)
from pagemill.llm.vocabularies import TOKENIZER_FILE, read_vocabulary
from pagemill.session import ARROW_BATCH_BYTES
from pagemill.sources.tables import column_names

# Bytes that map to their own code point in a vocabulary. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Larger chunks have more repeated words to deduplicate, so this is sized to fit a whole Arrow batch.
_TEXT_BYTES_PER_BATCH = ARROW_BATCH_BYTES * 5 // 4
_BYTES_PER_CALL = 1 << 13
_TOKEN_IDS_PER_BATCH = 1 << 18

_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to the character that represents it in a byte-level vocabulary."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
        byte: chr(256 + n) for n, byte in enumerate(non_printable)
    }


def _token_bytes(tokenizer_json: str) -> pa.Array:
    """Return each token's bytes indexed by id, with a final U+FFFD entry for out-of-vocabulary ids."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
        raise ValueError(
            "the tokenizer must split at the byte level, without a normalizer or a prefix space"
        )
    byte_decoder = {
        ord(character): byte for byte, character in bytes_to_unicode().items()
    }
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [
            bytes_by_id.get(token_id, _REPLACEMENT_CHAR_BYTES)
            for token_id in range(max(bytes_by_id) + 2)
        ],
        pa.large_binary(),
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Split texts before each space that precedes a word; return the distinct segments and each text's indices.

    Tokens never cross these boundaries, so a text's tokens are the concatenated tokens of its segments.
    """
    text_bytes = RaggedArray.of_bytes(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    spaces = np.flatnonzero(text_bytes.values[:-1] == ord(" "))
    is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[text_bytes.values[spaces + 1]]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_bytes.values)
    )
    encoded = segments.dictionary_encode()
    return (
        encoded.dictionary,
        RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_bytes.offsets)
        ).to_arrow(),
    )


class _Encoder:
    """Encodes a batch of texts, passing each distinct segment through the tokenizer only once."""

    def __init__(
        self, tokenizer_json: str, token_bytes: pa.Array, fields: Sequence[str]
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pretrained = Tokenizer.from_str(tokenizer_json)
        # Rebuild the tokenizer from its model to disable special tokens, truncation and padding.
        self._tokenizer = Tokenizer(pretrained.model)
        self._tokenizer.pre_tokenizer = pretrained.pre_tokenizer
        self._token_bytes = token_bytes
        self._fields = fields
        vocab_bytes = RaggedArray.of_bytes(token_bytes)
        is_lead_byte = vocab_bytes.values & 0xC0 != 0x80
        self._sizes = vocab_bytes.lengths
        self._characters_opened = vocab_bytes.where(is_lead_byte).lengths.astype(
            np.int32
        )
        self._characters_touched = (
            self._characters_opened + ~is_lead_byte[vocab_bytes.offsets[:-1]]
        )

    def __call__(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield results in chunks, since ids and offsets use several times the memory of the input text."""
        unique_segments, segment_indices = _split_segments(texts)
        encoded = self._encode(unique_segments).to_arrow()
        for chunk in slice_by_size(get_value_lengths(texts), DEFAULT_CHUNK_SIZE):
            chunk_indices = RaggedArray.of_lists(segment_indices[chunk])
            ids_by_segment = RaggedArray.of_lists(encoded.take(chunk_indices.values))
            ids = RaggedArray(
                ids_by_segment.values, ids_by_segment.offsets[chunk_indices.offsets]
            )
            field_arrays = [ids.to_arrow()]
            if "starts" in self._fields:
                field_arrays += [
                    ids.holding(offsets).to_arrow() for offsets in self._offsets(ids)
                ]
            if "decoded" in self._fields:
                field_arrays.append(
                    _decode(self._token_bytes, "replace", field_arrays[0])
                )
            yield pa.StructArray.from_arrays(field_arrays, self._fields)

    def _encode(self, segments: pa.Array) -> RaggedArray:
        sizes = get_value_lengths(segments)
        id_chunks = [np.empty(0, np.int32)]
        for chunk in slice_by_size(sizes, _BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [segments[chunk].to_pylist()], is_pretokenized=True
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return RaggedArray(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._sizes[ids]), lengths_to_offsets(sizes)
            ),
        )

    def _offsets(self, ids: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        char_offsets = np.zeros(len(ids.values) + 1, np.int32)
        np.cumsum(self._characters_opened[ids.values], out=char_offsets[1:])
        ends = char_offsets[1:] - np.repeat(char_offsets[ids.offsets[:-1]], ids.lengths)
        return ends - self._characters_touched[ids.values], ends


def _decode(token_bytes: pa.Array, errors: str, lists: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    ids = lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_bytes.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    tokens_by_row = pa.LargeListArray.from_arrays(
        lengths_to_offsets(get_value_lengths(lists)), tokens
    )
    joined = pc.binary_join(tokens_by_row, pa.scalar(b"", tokens.type))
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [row_bytes.decode("utf-8", errors) for row_bytes in joined.to_pylist()],
            pa.string(),
        )


def with_tokens(
    df: DataFrame,
    text: str = "text",
    output: str = "tokens",
    *,
    tokenizer: str | None = None,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Add a struct column with the text's token `ids` and, if `offsets` is set, their `starts` and `ends`.

    Offsets are in code points, with exclusive ends. If a character is split across tokens, each token spans
    the whole character. Special tokens are neither added nor recognized. Null or empty text yields no tokens,
    long text is not truncated, and duplicate rows are preserved. `tokenizer` is the path to a tokenizer JSON file.

    If `decoded` is set, the struct also includes the decoded text, which is cheaper than `with_decoded_text`.
    """
    tokenizer_json = read_vocabulary(tokenizer, TOKENIZER_FILE)
    schema = (
        "ids array<int>"
        + ", starts array<int>, ends array<int>" * offsets
        + ", decoded string" * decoded
    )
    encoder_factory = partial(
        _Encoder, tokenizer_json, _token_bytes(tokenizer_json), column_names(schema)
    )
    return df.withColumn(
        output,
        make_chunked_udf(encoder_factory, schema, _TEXT_BYTES_PER_BATCH)(
            sanitize_text(text)
        ),
    )


def with_decoded_text(
    df: DataFrame,
    ids: str,
    output: str = "decoded",
    *,
    tokenizer: str | None = None,
    errors: str = "replace",
) -> DataFrame:
    """Add a column with the text decoded from an array of token ids.

    Token bytes are concatenated before decoding, which reassembles split characters. A partial character
    at either end becomes U+FFFD, or is dropped with `errors="ignore"`. A null or unknown id decodes to
    U+FFFD, and a null or empty array decodes to an empty string.
    """
    decode = partial(
        _decode, _token_bytes(read_vocabulary(tokenizer, TOKENIZER_FILE)), errors
    )
    return df.withColumn(
        output,
        make_chunked_udf(lambda: decode, "string", _TOKEN_IDS_PER_BATCH)(col(ids)),
    )
