"""Validate and parse target URIs.

Spark's `parse_url` is not used because it rejects input that is common in crawls: underscores in
hostnames, spaces, pipe characters and unescaped non-ASCII text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from pagemill.functions.base import empty_to_null, expression, extract_leading_groups

# Protocols whose URIs are parsed into components. Any other URI is used verbatim.
PROTOCOLS = "http|https|ftp|file|mailto"

_VALID_URI_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:[^\x00-\x20\x7F]*\z"

_USERINFO_PATTERN = r"(?:[^/?#@]*+@)?+"
_HOST_PATTERN = r"(\[[^\]/?#]*+\]|[^:/?#]*+)"
_PORT_PATTERN = r"(?::[0-9]*+)?(?![^/?#])"
_URL_PATTERN = rf"((?i:{PROTOCOLS})):(?://{_USERINFO_PATTERN}{_HOST_PATTERN}{_PORT_PATTERN}|(?!//))([^?#]*)(\?[^#]*)?"

# Splits a URI reference per RFC 3986 into scheme, authority, path and query, each with its delimiter.
_URI_REFERENCE_PATTERN = r"([^:/?#]++:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?"


@expression
def is_acceptable_uri(uri: Column) -> Column:
    """Check whether a URI starts with a scheme and has no spaces or control characters."""
    return uri.rlike(_VALID_URI_PATTERN)


@expression
def url_fields(uri: Column) -> Column:
    """Extract the raw fields of a URL, to be stored in a column and passed to `url_parts`."""
    return extract_leading_groups(uri, _URL_PATTERN, 4, "#")


@expression
def url_parts(fields: Column) -> Column:
    """Return a struct of protocol, host, url_path and url_query, all null if the URI is not a URL.

    User info, port and fragment are dropped, and only the protocol is lowercased. A missing query is
    null, whereas a bare `?` yields an empty string.
    """
    is_url = fields[0] != ""
    return struct(
        when(is_url, lower(fields[0])).alias("protocol"),
        when(is_url, fields[1]).alias("host"),
        when(is_url, fields[2]).alias("url_path"),
        when(fields[3] != "", substr(fields[3], lit(2))).alias("url_query"),
    )


@expression
def host_name(host: Column) -> Column:
    """Normalize a host for use as a grouping key in reports: lowercase, or an empty string if null."""
    return lower(coalesce(host, lit("")))


@expression
def redirect_target(uri: Column, location: Column) -> Column:
    """Return a Location header's target without its fragment, resolving root-relative paths against the origin."""
    target = substring_index(location, "#", 1)
    is_root_relative = target.startswith("/") & ~target.startswith("//")
    return when(
        is_root_relative, concat(substring_index(uri, "/", 3), target)
    ).otherwise(target)


@expression
def linked_hosts(html: Column) -> Column:
    """Extract the host of every absolute `href` in a page, verbatim and including duplicates."""
    return regexp_extract_all(
        html, lit(r"""(?i)href=(?=["']?https?://([a-z0-9._-]+))"""), 1
    )


@expression
def quoted_links(html: Column) -> Column:
    """Extract the distinct quoted `href` values from a page, unescaping only `&amp;`."""
    quoted_hrefs = array_distinct(
        regexp_extract_all(html, lit(r"""(?i)href=("[^"]*+(?=")|'[^']*+(?='))."""), 1)
    )
    return transform(
        quoted_hrefs, lambda link: replace(substr(link, lit(2)), lit("&amp;"), lit("&"))
    )


@expression
def reference_fields(reference: Column) -> Column:
    """Extract the raw fields of a URI or relative link, to be stored in a column and passed to `resolved`."""
    return extract_leading_groups(reference, _URI_REFERENCE_PATTERN, 4, "#")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = regexp_replace(acc, r"(?:\A|/)[^/]*+\z", "")
        return (
            when(segment == "/..", parent_path)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    normalized_path = regexp_replace(
        regexp_replace(path, r"\G\.\.?(?:/|\z)", ""), r"/\.\.?\z", "$0/"
    )
    return aggregate(
        regexp_extract_all(normalized_path, lit("/[^/]*|[^/]+"), 0),
        lit(""),
        apply_segment,
    )


@expression
def resolved(base: Column, link: Column) -> Column:
    """Resolve a link against a base URI per RFC 3986, dropping any fragment. Both come from `reference_fields`."""
    scheme, authority, path, query = (link[index] for index in range(4))
    has_origin = concat(scheme, authority) != ""
    is_same_page = ~has_origin & (path == "")
    base_path = when((base[1] != "") & (base[2] == ""), "/").otherwise(base[2])
    merged_path = concat(regexp_extract(base_path, "(?s).*/", 0), path)
    resolved_path = _remove_dot_segments(
        when(has_origin | path.startswith("/"), path).otherwise(merged_path)
    )
    return concat(
        coalesce(empty_to_null(scheme), base[0]),
        when(has_origin, authority).otherwise(base[1]),
        when(is_same_page, base[2]).otherwise(resolved_path),
        when(is_same_page & (query == ""), base[3]).otherwise(query),
    )
