"""Text normalization helpers, including flattening pages to a single line."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)

from pagemill.functions.base import expression

# Matches a run of two or more ASCII whitespace characters, or a single CR or TAB. The common prefix
# is factored out of the alternatives because this pattern scans every character of every page.
_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"
_COLLAPSIBLE_WHITESPACE_PATTERN = (
    rf"{_WHITESPACE_PATTERN}(?:{_WHITESPACE_PATTERN}+|(?<=[\r\t]))"
)

# Matches a line feed with no adjacent whitespace. The capture group is empty at a string or tag boundary.
_ISOLATED_NEWLINE_PATTERN = r"\n(?<!\s\n)(?!\s)(?:(?<=[^>]\n)(?=([^<])))?"


@expression
def flattened(text: Column, *, legacy: bool = True) -> Column:
    """Flatten text to a single line without TABs, so it can be written after a key in a text file.

    CRs, TABs and whitespace runs collapse to one space. An isolated line feed is removed in legacy mode,
    which merges the adjacent words, and becomes a space otherwise. The result is not trimmed.
    """
    return replace(
        regexp_replace(text, _COLLAPSIBLE_WHITESPACE_PATTERN, " "),
        lit("\n"),
        lit("" if legacy else " "),
    )


@expression
def glued(text: Column) -> Column:
    """Approximate legacy flattening at a third of the cost. The words match, but whitespace may differ."""
    return replace(replace(text, lit("\n\n"), lit(" ")), lit("\n"))


@expression
def lone_line_feeds(text: Column) -> Column:
    """Return one array element per line feed removed by legacy flattening; it is empty if removal is harmless."""
    return regexp_extract_all(text, lit(_ISOLATED_NEWLINE_PATTERN), 1)


@expression
def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. `translate` is slow, so pure ASCII text uses `lower` as a fast path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)
