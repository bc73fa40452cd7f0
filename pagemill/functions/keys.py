"""Build and parse page keys of the form `protocol::host::path::query::stamp`.

The part before the stamp is the page address. A non-URL URI is used verbatim as the address, and undated
pages have no stamp. Nothing is escaped, so keys can collide and cannot always be parsed unambiguously.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract,
    right,
    struct,
    when,
)

from pagemill.functions.base import empty_to_null, expression, extract_leading_groups
from pagemill.functions.urls import PROTOCOLS

# The delimiter between key components, and the placeholder for a missing query string.
KEY_DELIMITER = "::"
NULL_QUERY_PLACEHOLDER = "null"

_STAMP_SUFFIX_LENGTH = len(KEY_DELIMITER) + 14
_ADDRESS_PATTERN = rf"({PROTOCOLS})::(?>(\[[^\]]*\]|(?!\[).*?)::)(.*?)::(.*)"


@expression
def address(
    uri: Column, protocol: Column, host: Column, path: Column, query: Column
) -> Column:
    url_address = concat_ws(
        KEY_DELIMITER,
        protocol,
        host,
        path,
        coalesce(query, lit(NULL_QUERY_PLACEHOLDER)),
    )
    return when(protocol.isNull(), uri).otherwise(url_address)


@expression
def page_key(page_address: Column, stamp: Column) -> Column:
    return concat(page_address, coalesce(concat(lit(KEY_DELIMITER), stamp), lit("")))


@expression
def key_stamp(key: Column) -> Column:
    """Return the trailing 14-digit stamp of a stored key, or null."""
    return empty_to_null(
        regexp_extract(right(key, lit(_STAMP_SUFFIX_LENGTH)), r"::(\d{14})", 1)
    )


@expression
def key_address(key: Column, stamp: Column) -> Column:
    return when(stamp.isNull(), key).otherwise(
        left(key, length(key) - _STAMP_SUFFIX_LENGTH)
    )


@expression
def address_fields(page_address: Column) -> Column:
    """Extract the raw fields of a single-line address, to be stored in a column and passed to `address_parts`."""
    return extract_leading_groups(page_address, _ADDRESS_PATTERN, 4, "\n")


@expression
def address_host(page_address: Column) -> Column:
    """Extract the same host as `address_parts`, with support for multiline addresses."""
    pattern = rf"(?s)\A{_ADDRESS_PATTERN}"
    return when(page_address.rlike(pattern), regexp_extract(page_address, pattern, 2))


@expression
def address_parts(fields: Column) -> Column:
    """Return a struct of an address's URL components, with a flag for an ambiguous path/query split."""
    is_url, query = fields[0] != "", fields[3]
    return struct(
        when(is_url, fields[0]).alias("protocol"),
        when(is_url, fields[1]).alias("host"),
        when(is_url, fields[2]).alias("url_path"),
        when(is_url & (query != NULL_QUERY_PLACEHOLDER), query).alias("url_query"),
        (query.startswith(":") | query.contains(KEY_DELIMITER)).alias("ambiguous"),
    )
