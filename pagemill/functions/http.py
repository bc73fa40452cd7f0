"""Parse the headers of WARC records and of the HTTP messages they contain."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    decode,
    least,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

from pagemill.functions.base import empty_to_null, expression

_STATUS_LINE_PATTERN = r"\AHTTP/\d\.\d \d{3}"
_REQUEST_LINE_PATTERN = r"\A[A-Za-z0-9!#$%&'*+.^_`|~-]+ [^ \n]+ HTTP/\d\.\d\r?\n"


@expression
def record_header(record_head: Column, *, name: str) -> Column:
    """Return the trimmed value of the first WARC header called `name`, or null if missing or empty."""
    text = make_valid_utf8(record_head.cast("string"))
    return empty_to_null(
        trim(regexp_extract(text, rf"(?is)\r\n\Q{name}\E:(.*?)\r\n", 1))
    )


@expression
def record_date(record_head: Column) -> Column:
    """Parse the capture timestamp from WARC-Date. Return null unless it is in UTC, as the spec requires."""
    raw_date = record_header(record_head, name="WARC-Date")
    return regexp_extract(raw_date, r"\A[\d-]+T[\d:.]+Z\z", 0).try_cast("timestamp")


@expression
def head_text_size(block: Column) -> Column:
    """Count the bytes before the line feed that precedes a block's first empty line, if it has one.

    `substring_index` searches bytes, so it finds header sections of any length without decoding the body.
    """
    before_crlf_line = concat(
        substring_index(block.cast("string"), "\n\r\n", 1), lit("\n")
    )
    return least(
        octet_length(before_crlf_line) - 1,
        octet_length(substring_index(before_crlf_line, "\n\n", 1)),
    )


@expression
def head_size(block: Column, text_size: Column) -> Column:
    """Return the header size in bytes, including the block's first empty line, or null if there is none."""
    ends_with_lf = substring(block, text_size + 1, 2) == b"\n\n"
    ends_with_crlf = substring(block, text_size + 1, 3) == b"\n\r\n"
    return when(ends_with_lf, text_size + 2).when(ends_with_crlf, text_size + 3)


@expression
def raw_head(block: Column, size: Column) -> Column:
    return decode(substring(block, 1, size), "ISO-8859-1")


@expression
def message_kind(record_content_type: Column, head: Column) -> Column:
    """Return `response` or `request` if the record's content type and the HTTP start line agree, else null."""
    declared_type = lower(replace(record_content_type, lit(" ")))
    is_response = (declared_type == "application/http;msgtype=response") & head.rlike(
        _STATUS_LINE_PATTERN
    )
    is_request = (declared_type == "application/http;msgtype=request") & head.rlike(
        _REQUEST_LINE_PATTERN
    )
    return when(is_response, "response").when(is_request, "request")


@expression
def unfolded(head: Column) -> Column:
    """Unfold multiline HTTP headers and normalize line endings to LF."""
    return regexp_replace(replace(head, lit("\r\n"), lit("\n")), r"\n[ \t]+", " ")


@expression
def http_header(head: Column, *, name: str) -> Column:
    """Return the first value for `name` in unfolded HTTP headers, trimmed, or null if missing or empty."""
    return empty_to_null(
        btrim(regexp_extract(head, rf"(?i)\n\Q{name}\E:([^\n]*)", 1), lit(" \t"))
    )


@expression
def header_lines(head: Column) -> Column:
    """Extract all `name:value` lines from unfolded HTTP headers."""
    return regexp_extract_all(head, lit(r"\n([^:\n]+:[^\n]*)"), 1)
