"""Parse content types and charset declarations from headers and pages, and decode page bodies."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    decode,
    expr,
    lit,
    lower,
    regexp_extract,
    replace,
    substring_index,
    trim,
    when,
)

from pagemill.functions.base import empty_to_null, expression

DEFAULT_CHARSET = "UTF-8"

# Matches the last `;` segment with "charset" and a value. The value follows the first `=`, or else the first `:`.
_HEADER_CHARSET_PATTERN = r"(?s)\A(?:.*;)?(?=[^;]*charset)(?:[^;=]*=|[^;:]*:)([^;]*)"

_META_CHARSET_PATTERN = r"""(?i)<meta(?:(?!<meta)[^>])*?charset=["']?([a-z0-9_-]*)"""


def _remove_quotes(content_type: Column) -> Column:
    return replace(replace(content_type, lit('"')), lit("'"))


@expression
def media_type(content_type: Column) -> Column:
    """Return the lowercase content type without its parameters, or an empty string if it is missing."""
    return lower(trim(substring_index(coalesce(content_type, lit("")), ";", 1)))


@expression
def declared_charset(content_type: Column, *, default: str = DEFAULT_CHARSET) -> Column:
    """Extract the charset from a content type, unquoted but otherwise verbatim, even if it is empty.

    The last declaration takes precedence, so the default is prepended as a fallback.
    """
    header_with_default = concat_ws(
        ";", lit(f"charset={default}"), _remove_quotes(content_type)
    )
    return regexp_extract(header_with_default, _HEADER_CHARSET_PATTERN, 1)


@expression
def declares_charset(content_type: Column) -> Column:
    return coalesce(
        _remove_quotes(content_type).rlike(_HEADER_CHARSET_PATTERN), lit(False)
    )


@expression
def meta_charset(body: Column) -> Column:
    """Return the first charset declared in a `<meta>` tag anywhere in the body, or null."""
    return empty_to_null(
        regexp_extract(decode(body, "ISO-8859-1"), _META_CHARSET_PATTERN, 1)
    )


@cache
def known_charsets() -> tuple[str, ...]:
    """Return the lowercase names and aliases of all charsets supported by this JVM."""
    jvm = SparkSession.active()._jvm
    join = jvm.java.lang.String.join
    names = set()
    for charset in jvm.java.nio.charset.Charset.availableCharsets().values():
        names.update(f"{charset.name()} {join(' ', charset.aliases())}".lower().split())
    return tuple(sorted(names))


@cache
def is_usable_charset(charset: str) -> Column:
    """Check whether the named column contains a charset supported by the JVM.

    The Kelvin sign is masked because it lowercases to an ASCII letter but is illegal in a charset name.
    """
    quoted_names = ", ".join(f"'{name}'" for name in known_charsets())
    return expr(
        f"lower(replace(`{charset}`, '\N{KELVIN SIGN}', '?')) IN ({quoted_names})"
    )


@cache
def decoded(body: str, charset: str) -> Column:
    """Decode the named binary column using each row's charset, returning null if it is unsupported.

    Requires `enable_lenient_decoding` on the session. Most pages are valid UTF-8, Spark's internal
    string encoding, so they are only validated and not copied.
    """
    validated_utf8 = expr(
        f"if(lower(`{charset}`) = 'utf-8', try_validate_utf8(string(`{body}`)), NULL)"
    )
    supported_charset = when(is_usable_charset(charset), col(charset))
    return coalesce(
        validated_utf8, call_function("decode", col(body), supported_charset)
    )
