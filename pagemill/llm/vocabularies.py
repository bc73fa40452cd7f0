"""Tokenizer vocabulary files, which are read on the driver and shipped to executors with the tasks."""

import base64
import os
import re
from pathlib import Path

import tiktoken

# The same byte-level BPE vocabulary in the tokenizers and tiktoken file formats.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"

# The vocabulary's pre-tokenization regex, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken overflows its stack on very long whitespace runs, so they are tokenized in chunks.
_LONG_WHITESPACE_PATTERN = re.compile(r"(\s{1024})")


def read_vocabulary(path: str | None, default_filename: str) -> str:
    """Read the vocabulary file at `path`, or `default_filename` in $TOKENIZER_DIR if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary file, or set TOKENIZER_DIR to a folder with {default_filename}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_filename)).read_text(
        encoding="utf-8"
    )


def build_tiktoken_encoding(ranks: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding with no special tokens from the contents of a ranks file."""
    mergeable_ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    return sum(
        len(encoding.encode_ordinary(chunk))
        for chunk in _LONG_WHITESPACE_PATTERN.split(text)
    )
