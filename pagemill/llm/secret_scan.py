"""Detect and mask secrets using known patterns and token efficiency.

A BPE vocabulary has long tokens for sequences that are common in text and code. Random strings lack
those sequences and split into tokens of one or two characters, so characters per token separates them
from long words and identifiers far better than entropy does.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from pagemill.llm.batches import make_chunked_udf, sanitize_text
from pagemill.llm.vocabularies import (
    RANKS_FILE,
    count_tokens,
    build_tiktoken_encoding,
    read_vocabulary,
)

# Maps each secret kind to a regex that captures the secret value, and the minimum length of that value.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_SECRET_KIND = "random"

# Characters used by base64, URL-safe base64 and most vendors' API keys.
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Strings that look random but are not secret: prefixed and bare digests, UUIDs, ULIDs and content IDs.
_DIGEST_AND_ID_PATTERNS = (
    r"(?i:md5|sha-?(?:1|224|256|384|512)|h1)[-:=] ?[A-Za-z0-9+/_-]+=*",
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    *(f"[0-9A-Fa-f]{{{length}}}" for length in (32, 40, 56, 64, 96, 128)),
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    r"baf[a-z2-7]{56}",
)
_ALLOWLIST_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(_DIGEST_AND_ID_PATTERNS)})(?![A-Za-z0-9])", re.ASCII
)

# Identifiers made of short single-case segments, such as paths, dates and x86_64-v2, and plain numbers.
_IDENTIFIER_PATTERN = re.compile(
    r"(?:[a-z0-9]{0,8}[/_+-])+[a-z0-9]{0,8}|(?:[A-Z0-9]{0,8}_)+[A-Z0-9]{0,8}|[0-9/_+-]+"
)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class TokenEfficiencyCheck:
    """Flags a run of at least `min_length` key characters as random if it averages below `chars_per_token`.

    With a 50,000-token vocabulary, base64 averages about 1.3 and words in any language two or more.
    `ranks` is the path to a tiktoken ranks file.
    """

    chars_per_token: float = 1.65
    min_length: int = 20
    ranks: str | None = None


class _SecretScanner:
    def __init__(self, check: TokenEfficiencyCheck, ranks: str):
        self._limit = check.chars_per_token
        self._encoding = build_tiktoken_encoding(ranks)
        self._forms = [
            (kind, re.compile(pattern, re.ASCII), min_length)
            for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        ]
        self._candidate = re.compile(
            f"({_KEY_CHAR_PATTERN}{{{check.min_length},}})={{0,2}}"
        )
        self._any_form = "|".join(
            [
                self._candidate.pattern,
                *(pattern for pattern, _ in KNOWN_SECRET_PATTERNS.values()),
            ]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        has_candidate = self._suspect(texts).to_pylist()
        return pa.array(
            [
                self._scan(text.as_py()) if needs_scan else []
                for text, needs_scan in zip(texts, has_candidate)
            ],
            _SPANS_ARROW_TYPE,
        )

    def masked(self, texts: pa.Array, mask: str) -> pa.Array:
        has_candidate = self._suspect(texts)
        masked_texts = [
            _mask_spans(text, self._scan(text), mask)
            for text in texts.filter(has_candidate).to_pylist()
        ]
        return pc.replace_with_mask(
            texts, has_candidate, pa.array(masked_texts, texts.type)
        )

    def _suspect(self, texts: pa.Array) -> pa.Array:
        """Prefilter the batch in one regex pass, flagging the few texts that need a full scan."""
        return pc.match_substring_regex(texts, self._any_form)

    def _scan(self, text: str) -> list[Span]:
        pattern_spans = [
            Span(kind, *match.span(), match.start(1))
            for kind, pattern, min_length in self._forms
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        matched_ranges = {(span.value_start, span.end) for span in pattern_spans}
        random_spans = [
            span
            for span in self._random_strings(text)
            if (span.start, span.end) not in matched_ranges
        ]
        return sorted(pattern_spans + random_spans, key=lambda span: span.start)

    def _random_strings(self, text: str) -> Iterator[Span]:
        if not self._candidate.search(text):
            return
        for match in self._candidate.finditer(
            _ALLOWLIST_PATTERN.sub(lambda allowed: " " * len(allowed[0]), text)
        ):
            candidate = match[1]
            if not _IDENTIFIER_PATTERN.fullmatch(candidate) and len(
                candidate
            ) < self._limit * count_tokens(self._encoding, candidate):
                yield Span(RANDOM_SECRET_KIND, *match.span(), match.start())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, offset = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= offset:
            parts += [text[offset:start], mask]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _make_scanner_udf(
    check: TokenEfficiencyCheck,
    method: Callable[..., pa.Array],
    return_type: str,
    **options,
) -> Callable[..., Column]:
    ranks = read_vocabulary(check.ranks, RANKS_FILE)
    return make_chunked_udf(
        lambda: partial(method, _SecretScanner(check, ranks), **options), return_type
    )


def with_secrets(
    df: DataFrame,
    text: str = "text",
    output: str = "secrets",
    *,
    check: TokenEfficiencyCheck = TokenEfficiencyCheck(),
) -> DataFrame:
    """Add detected secrets as an array of (kind, start, end, value_start), using end-exclusive code point offsets.

    A span covers the whole match, including an assignment's variable name. The secret value begins at `value_start`.
    Spans are sorted by start, then in `KNOWN_SECRET_PATTERNS` order, with `random` last. Spans of different kinds
    may overlap. Null or empty text yields no spans, long text is scanned in full, and duplicate rows are kept.
    """
    scan_udf = _make_scanner_udf(
        check,
        _SecretScanner.spans,
        "array<struct<kind: string, start: long, end: long, value_start: long>>",
    )
    return df.withColumn(output, scan_udf(sanitize_text(text)))


def mask_secrets(
    df: DataFrame,
    text: str = "text",
    *,
    mask: str = "<SECRET>",
    check: TokenEfficiencyCheck = TokenEfficiencyCheck(),
) -> DataFrame:
    """Replace each secret value detected by `with_secrets` with `mask`, merging overlapping values.

    Variable names in assignments are preserved, and null text stays null.
    """
    masked_text = _make_scanner_udf(check, _SecretScanner.masked, "string", mask=mask)(
        sanitize_text(text)
    )
    return df.withColumn(text, when(isnotnull(text), masked_text))
