"""Detect pages that decode without error under their declared charset but produce mojibake.

A single-byte charset accepts almost any bytes, so only the decoded text can show that it is wrong. Bytes
are rarely valid UTF-8 by accident, so a crawl's UTF-8 pages serve as a reference corpus. A page that
matches mojibake patterns is also decoded with each candidate charset, and is reported if a candidate
repairs those matches and yields text that is far more likely under the reference distribution. Letters
missing from the reference corpus do not count as mojibake, since they may belong to another language.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    decode,
    element_at,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
)

from pagemill.functions import charsets
from pagemill.learning.charset_guess import encode_non_ascii_features
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import drop_rejects, with_body_text, with_page_key
from pagemill.sources.framing import GZIP_MAGIC

CANDIDATE_CHARSETS = (
    "utf-8",
    "windows-1252",
    "iso-8859-15",
    "windows-1257",
    "iso-8859-4",
    "windows-1251",
    "koi8-r",
)

# Two features per BMP character (with and without an adjacent ASCII letter); non-BMP characters share the last.
_NUM_CHAR_FEATURES = 2 << 16

# Required log-likelihood gain over the declared charset, in nats. A meta tag is evidence in itself,
# so its charset needs a smaller margin.
_CLAIMED_CHARSET_MARGIN = 2.0
_OTHER_CHARSET_MARGIN = 8.0

# Patterns that are rare in correctly decoded text in any language.
_MOJIBAKE_PATTERN = "|".join(
    [
        r"[\x80-\x9F¤\uFFFD]",
        # A symbol adjacent to a letter.
        r"[\p{S}\p{No}§¶&&\P{ASCII}](?:(?=\pL)|(?<=\pL.))",
        # Non-Latin letters inside a Latin word.
        r"[\p{LC}&&\P{IsLatin}](?:(?=[A-Za-z])|(?<=[A-Za-z].))",
        # A run of accented letters, typical of other scripts decoded with a Latin charset.
        r"[\p{IsLatin}&&\P{ASCII}]{4,}+",
        # An uppercase run that starts right after a lowercase letter.
        r"[\p{Lu}&&\P{ASCII}](?<=\p{Ll}.)[\p{Lu} ,]*+",
    ]
)

# A candidate must repair mojibake in at least this fraction of the characters that it decodes differently.
_REPAIR_RATIO_THRESHOLD = 0.25

# Rule-based evidence: a byte order mark, valid multi-byte UTF-8, or markup lost in decoding.
_RULE_BASED_EVIDENCE_SQL = """
    CASE
        WHEN substring(body, 1, 2) IN (X'FFFE', X'FEFF') AND contains(body_text, '<\\u0000')
            THEN struct('utf-16' AS likely_charset, 'byte_order_mark' AS evidence)
        WHEN NOT contains(body_text, '</') AND contains(decode(body, 'utf-16le'), '</')
                AND substring(body, 1, 1) != X'00'
            THEN struct('utf-16le' AS likely_charset, 'lost_markup' AS evidence)
        WHEN NOT contains(body_text, '</') AND contains(decode(body, 'utf-16be'), '</')
            THEN struct('utf-16be' AS likely_charset, 'lost_markup' AS evidence)
        WHEN is_valid_utf8(string(body)) AND length(string(body)) < length(body) AND body_text != string(body)
                AND NOT contains(body, X'00')
            THEN struct('utf-8' AS likely_charset, 'valid_utf8' AS evidence)
        WHEN contains(body, binary('</')) AND NOT contains(body_text, '<')
            THEN struct(coalesce(claimed, 'utf-8') AS likely_charset, 'lost_markup' AS evidence)
    END
"""


def _extract_char_features(text: str) -> np.ndarray:
    return np.minimum(
        encode_non_ascii_features(np.frombuffer(text.encode("utf-32-le"), np.uint32)),
        _NUM_CHAR_FEATURES - 1,
    )


def _compute_char_surprisals(pages: DataFrame) -> np.ndarray:
    """Estimate the surprisal, in nats, of each non-ASCII character feature from the valid UTF-8 bodies."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CHAR_FEATURES, np.int64)
        for batch in batches:
            counts += np.bincount(
                _extract_char_features(" ".join(batch["text"].to_pylist())),
                minlength=_NUM_CHAR_FEATURES,
            )
        yield pa.record_batch(
            {"kind": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts = pages.selectExpr("string(body) AS text").where("is_valid_utf8(text)")
    totals = (
        texts.mapInArrow(count_features, "kind long, count long")
        .groupBy("kind")
        .sum("count")
        .toArrow()
    )
    counts = np.full(_NUM_CHAR_FEATURES, 0.01)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    surprisals = -np.log(counts / counts.sum()).astype(np.float32)
    # A decoding error can consume several bytes, so it must cost more than any single character.
    surprisals[
        _extract_char_features("\N{REPLACEMENT CHARACTER} a\N{REPLACEMENT CHARACTER}")
    ] = (3 * surprisals.max())
    return surprisals


def _count_mojibake_chars(text: Column) -> Column:
    """Count the characters in `text` that match a mojibake pattern."""
    return length(text) - length(regexp_replace(text, _MOJIBAKE_PATTERN, ""))


def _compute_decoding_costs(
    decodings: Column, mojibake_counts: Column, surprisals: np.ndarray
) -> Column:
    """Sum the non-ASCII character surprisals of each decoding: declared, meta tag, then each candidate.

    The cost is infinite for a null decoding, and for a candidate that repairs too little of the declared
    decoding's mojibake.
    """

    def score_row(texts: list[str | None], counts: list[int | None]) -> list[float]:
        features = [_extract_char_features(text or "") for text in texts]
        diff_counts = [
            np.count_nonzero(~np.isin(features[0], other)) for other in features
        ]
        is_eligible = [True, texts[1] is not None]
        is_eligible += [
            counts[0] - count >= max(1, _REPAIR_RATIO_THRESHOLD * diffs)
            for count, diffs in zip(counts[2:], diff_counts[2:])
        ]
        return [
            float(surprisals[ids].sum(dtype=np.float64)) if eligible else np.inf
            for ids, eligible in zip(features, is_eligible)
        ]

    def score_batch(texts: pa.Array, counts: pa.Array) -> pa.Array:
        scores = [
            score_row(row.as_py(), row_counts.as_py()) if row.is_valid else None
            for row, row_counts in zip(texts, counts)
        ]
        return pa.array(scores, pa.list_(pa.float64()))

    return arrow_udf(score_batch, "array<double>")(decodings, mojibake_counts)


def _statistical_evidence(candidates: Sequence[str]) -> Column:
    """Derive likely_charset and evidence from the costs column (declared, meta tag, then each candidate)."""
    declared_cost = col("costs")[0]
    meta_cost = col("costs")[1]
    candidate_costs = F.slice("costs", 3, len(candidates))
    best_cost = array_min(candidate_costs)
    best_candidate = element_at(
        lit(list(candidates)), array_position(candidate_costs, best_cost).cast("int")
    )

    def build_finding(charset: Column, evidence: str) -> Column:
        return struct(charset.alias("likely_charset"), lit(evidence).alias("evidence"))

    return coalesce(
        when(
            meta_cost + _CLAIMED_CHARSET_MARGIN < declared_cost,
            build_finding(col("claimed"), "meta_tag"),
        ),
        when(
            best_cost + _OTHER_CHARSET_MARGIN < declared_cost,
            build_finding(best_candidate, "character_use"),
        ),
    )


def find_wrong_charsets(
    records: DataFrame, candidates: Sequence[str] = CANDIDATE_CHARSETS
) -> DataFrame:
    """Return capture_id, page_key, declared_charset, likely_charset and evidence for each misdecoded capture.

    Pages without NULs that decode identically as UTF-8 are assumed correct, so most of a crawl is never scored.
    A wrong charset that maps letters to other plausible letters can only be detected through a meta tag.
    """
    pages = drop_rejects(records)
    is_text = substring("body", 1, len(GZIP_MAGIC)) != GZIP_MAGIC
    decoded = with_pushdown_barrier(
        with_body_text(pages.where(col("declared") & is_text)), "body_text"
    )
    differs_from_utf8 = "body_text != string(body) AND NOT contains(body_text, '\N{REPLACEMENT CHARACTER}')"
    pages_to_check = decoded.where(
        rf"({differs_from_utf8}) OR contains(body_text, '<\u0000')"
    )

    # Skip statistical scoring if a multi-byte charset decodes cleanly or the meta tag gives the same text.
    meta_text = charsets.decoded("body", "claimed")
    is_ambiguous = (length("body_text") == length("body")) & ~meta_text.eqNullSafe(
        col("body_text")
    )
    needs_scoring = is_ambiguous & (
        meta_text.isNotNull() | col("body_text").rlike(_MOJIBAKE_PATTERN)
    )
    decodings = when(
        needs_scoring,
        array("body_text", meta_text, *(decode("body", name) for name in candidates)),
    )
    scored = (
        pages_to_check.withColumn("claimed", lower(charsets.meta_charset("body")))
        .withColumn("readings", decodings)
        .withColumn(
            "costs",
            _compute_decoding_costs(
                col("readings"),
                transform("readings", _count_mojibake_chars),
                _compute_char_surprisals(pages),
            ),
        )
        .withColumn(
            "finding",
            coalesce(expr(_RULE_BASED_EVIDENCE_SQL), _statistical_evidence(candidates)),
        )
    )
    flagged = with_page_key(
        with_pushdown_barrier(scored, "finding").where("finding IS NOT NULL")
    )
    return flagged.selectExpr(
        "capture_id", "page_key", "charset AS declared_charset", "finding.*"
    ).distinct()
