"""Hash page content to reduce shuffle size, and verify the digests written by crawlers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    concat,
    conv,
    instr,
    left,
    length,
    lit,
    lpad,
    rpad,
    rtrim,
    sha1,
    sha2,
    substr,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from pagemill.functions.base import expression
from pagemill.functions.text import ascii_lower

# The base-32 alphabets used by `conv` and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "abcdefghijklmnopqrstuvwxyz234567"


@expression
def fingerprint(content: Column) -> Column:
    """Return the 32-byte SHA-256 hash of string or binary content, for equality comparisons."""
    return unhex(sha2(content, 256))


@expression
def digest_algorithm(stated: Column) -> Column:
    """Return the lowercase algorithm of an `algorithm:value` digest, or null if it has no colon."""
    return when(stated.contains(":"), ascii_lower(substring_index(stated, ":", 1)))


@expression
def hex_digest(content: Column, algorithm: Column) -> Column:
    """Return the SHA-1 or SHA-256 hex digest of the content, or null for any other algorithm."""
    return when(algorithm == "sha1", sha1(content)).when(
        algorithm == "sha256", sha2(content, 256)
    )


@expression
def hex_to_base32(digest: Column) -> Column:
    """Convert a hex digest of up to 256 bits to unpadded lowercase base32, 40 bits at a time."""
    padded = rpad(digest, 70, "0")
    groups = [
        lpad(conv(substring(padded, start, 10), 16, 32), 8, "0")
        for start in range(1, 70, 10)
    ]
    digits = left(concat(*groups), ceil(length(digest) * 4 / 5).cast("int"))
    return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


@expression
def digest_matches(stated: Column, actual_hex: Column) -> Column:
    """Check whether the hex or base32 value of an `algorithm:value` digest matches `actual_hex`."""
    expected = ascii_lower(substr(stated, instr(stated, ":") + 1))
    return (expected == actual_hex) | (
        rtrim(expected, lit("=")) == hex_to_base32(actual_hex)
    )
