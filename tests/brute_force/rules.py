"""Reference parsing and validation rules for individual archives, records, URIs, dates and lines."""

import hashlib
import re
import string
import zlib
from datetime import UTC, datetime, timedelta
from functools import cache
from types import SimpleNamespace

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

PROTOCOLS = ("http", "https", "ftp", "file", "mailto")
STAR_SEPARATOR = "*_*_*_*_*_*_*_*_"
WHITESPACE = " \t\n\x0b\x0c\r"
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)

DAY_NAMES = "monday tuesday wednesday thursday friday saturday sunday".split()
MONTH_NAMES = "january february march april may june july august september october november december".split()
TIMEZONES_BY_UTC_OFFSET = {
    0: "gmt utc wet",
    1: "cet west bst",
    2: "cest eet",
    3: "eest",
    -4: "edt",
    -5: "est cdt",
    -6: "cst mdt",
    -7: "mst pdt",
    -8: "pst",
}


def md5(content):
    if content is None:
        return None
    return hashlib.md5(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def is_digits(text):
    return text.isascii() and text.isdigit()


def ascii_lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def decompress_gzip(compressed):
    """Return the decompressed bytes, the byte ranges of complete gzip members, and whether the input is valid."""
    decompressed = bytearray()
    members = {}
    position = 0
    while position < len(compressed):
        decompressor = zlib.decompressobj(31)
        decompressed_start = len(decompressed)
        compressed_start = position
        while not decompressor.eof:
            if position == len(compressed):
                return bytes(decompressed), members, False
            try:
                decompressed += decompressor.decompress(
                    compressed[position : position + 1]
                )
            except zlib.error:
                return bytes(decompressed), members, False
            position += 1
        members[decompressed_start, len(decompressed)] = (
            compressed_start,
            position - compressed_start,
        )
    return bytes(decompressed), members, True


def _parse_record_at(content, start):
    header_end = content.find(b"\r\n\r\n", start)
    version, *lines = content[start:header_end].split(b"\r\n")
    has_valid_headers = all(re.match(rb"[^:\r\n]+:", line) for line in lines)
    if (
        header_end < 0
        or version not in (b"WARC/1.0", b"WARC/1.1")
        or not has_valid_headers
    ):
        return None
    headers = {}
    for line in lines:
        name, value = line.split(b":", 1)
        headers.setdefault(
            name.lower(), value.decode(errors="replace").strip(" ") or None
        )
    length = headers.get(b"content-length") or ""
    if not is_digits(length):
        return None
    block_end = header_end + 4 + int(length)
    if content[block_end : block_end + 4] != b"\r\n\r\n":
        return None
    return headers, content[header_end + 4 : block_end], block_end + 4


def _parse_iso_timestamp(text):
    try:
        return datetime.fromisoformat(text or "")
    except ValueError:
        return None


def parse_archive_records(path, file_bytes):
    gzipped = file_bytes.startswith(b"\x1f\x8b")
    decompressed, members, is_valid = (
        decompress_gzip(file_bytes) if gzipped else (file_bytes, {}, True)
    )
    records, start = [], 0

    def append_record(headers, block, plain_range, stored_range):
        records.append(
            SimpleNamespace(
                source_file=path,
                record_index=len(records),
                record_id=headers.get(b"warc-record-id"),
                warc_type=headers.get(b"warc-type"),
                warc_date=_parse_iso_timestamp(headers.get(b"warc-date")),
                target_uri=headers.get(b"warc-target-uri"),
                record_content_type=headers.get(b"content-type"),
                block=block,
                plain_range=plain_range,
                stored_range=stored_range,
                read_error="damaged" if block is None else None,
            )
        )

    while start < len(decompressed) and (
        parsed := _parse_record_at(decompressed, start)
    ):
        headers, block, end = parsed
        plain_range = (start, end - start)
        append_record(
            headers,
            block,
            plain_range,
            members.get((start, end), (None, None)) if gzipped else plain_range,
        )
        start = end
    if start < len(decompressed) or not is_valid:
        append_record({}, None, (None, None), (None, None))
    return records


def _is_request_line(line):
    method, _, rest = line.partition(" ")
    is_token = method and set(method) <= set(
        string.ascii_letters + string.digits + "!#$%&'*+-.^_`|~"
    )
    return is_token and re.fullmatch(r"[^ ]+ HTTP/[0-9]\.[0-9]", rest)


def add_http_fields(record):
    """Parse the record's block as an HTTP message and add the HTTP fields in place."""
    vars(record).update(
        has_http=False,
        http_status=None,
        content_type=None,
        http_date=None,
        body=None,
        headers=[],
    )
    lines, rest = [], record.block or b""
    while not lines or lines[-1]:
        line, line_feed, rest = rest.partition(b"\n")
        if not line_feed:
            return record
        lines.append(line.removesuffix(b"\r").decode("latin-1"))
    content_type = (record.record_content_type or "").replace(" ", "").lower()
    if content_type == "application/http;msgtype=response" and re.match(
        r"HTTP/[0-9]\.[0-9] [0-9]{3}", lines[0]
    ):
        record.http_status = int(lines[0][9:12])
    elif content_type != "application/http;msgtype=request" or not _is_request_line(
        lines[0]
    ):
        return record
    unfolded_lines = []
    for line in lines:
        if line.startswith((" ", "\t")):
            unfolded_lines[-1] += " " + line.lstrip(" \t")
        else:
            unfolded_lines.append(line)
    header_pairs = [
        line.split(":", 1) for line in unfolded_lines[1:] if line.find(":") > 0
    ]
    record.headers = [
        (ascii_lower(name), value.strip(" \t")) for name, value in header_pairs
    ]
    record.has_http, record.body = True, rest
    record.content_type, record.http_date = header(record, "content-type"), header(
        record, "date"
    )
    return record


def header(record, header_name):
    return (
        next((value for name, value in record.headers if name == header_name), None)
        or None
    )


def is_valid_uri(uri):
    has_scheme = uri is not None and re.match("[A-Za-z][A-Za-z0-9+.-]*:", uri)
    return bool(has_scheme) and not any(char <= " " or char == "\x7f" for char in uri)


def parse_url(uri):
    null_parts = (None, None, None, None)
    scheme, colon, rest = (uri or "").split("#")[0].partition(":")
    if not colon or scheme.lower() not in PROTOCOLS:
        return null_parts
    path, question_mark, query = rest.partition("?")
    host = ""
    if path.startswith("//"):
        authority, slash, path = path[2:].partition("/")
        path = slash + path
        host_port = authority.split("@", 1)[-1]
        ip_literal = re.match(r"\[[^]]*\](?![^:])", host_port)
        host = ip_literal[0] if ip_literal else host_port.split(":")[0]
        port = host_port[len(host) + 1 :]
        if port and not is_digits(port):
            return null_parts
    return scheme.lower(), host, path, query if question_mark else None


def address(uri):
    protocol, host, path, query = parse_url(uri)
    return (
        uri
        if protocol is None
        else "::".join([protocol, host, path, "null" if query is None else query])
    )


def _remove_dot_segments(path):
    output = ""
    while path:
        segment = re.match("/?[^/]*", path)[0]
        rest = path[len(segment) :]
        if segment in (".", ".."):
            path = rest[1:]
        elif segment in ("/.", "/.."):
            path = rest or "/"
            output = output if segment == "/." else output.rpartition("/")[0]
        else:
            path, output = rest, output + segment
    return output


def resolve_url(base, link):
    """Resolve a link against a base URI per RFC 3986 section 5.2, dropping the fragment."""
    uri_pattern = re.compile(r"([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")
    scheme, authority, path, query = uri_pattern.match(link).groups("")
    base_scheme, base_authority, base_path, base_query = uri_pattern.match(base).groups(
        ""
    )
    if scheme or authority:
        return (scheme or base_scheme) + authority + _remove_dot_segments(path) + query
    if not path:
        return base_scheme + base_authority + base_path + (query or base_query)
    if not path.startswith("/"):
        path = (
            "/" + path
            if base_authority and not base_path
            else base_path[: base_path.rfind("/") + 1] + path
        )
    return base_scheme + base_authority + _remove_dot_segments(path) + query


def _utc_offset_minutes(zone):
    for hours, names in TIMEZONES_BY_UTC_OFFSET.items():
        if zone in names.split():
            return hours * 60
    pattern = (
        r"gmt([+-])(\d\d):(\d\d)" if zone.startswith("gmt") else r"([+-])(\d\d)(\d\d)"
    )
    match = re.fullmatch(pattern, zone, re.ASCII)
    if match and int(match[2]) < 24 and int(match[3]) < 60:
        return int(match[1] + "1") * (int(match[2]) * 60 + int(match[3]))
    return None


def parse_fetch_time(value):
    tokens = re.split(" +", ascii_lower(value or ""))
    if len(tokens) < 6 or not re.fullmatch(
        r"\d\d? \S+ \d{4} \d\d?:\d\d?:\d\d?", " ".join(tokens[1:5]), re.ASCII
    ):
        return None
    weekday, day, month, year, time_of_day, zone = tokens[:6]
    months = [
        number
        for number, name in enumerate(MONTH_NAMES, 1)
        if month in (name, name[:3])
    ]
    offset = _utc_offset_minutes(zone)
    if (
        not any(weekday in (f"{name},", f"{name[:3]},") for name in DAY_NAMES)
        or not months
        or offset is None
    ):
        return None
    hours, minutes, seconds = map(int, time_of_day.split(":"))
    since_month_start = timedelta(
        days=int(day) - 1, hours=hours, minutes=minutes - offset, seconds=seconds
    )
    return datetime(int(year), months[0], 1, tzinfo=UTC) + since_month_start


def format_legacy_timestamp(timestamp):
    return timestamp and f"{timestamp.year:04d}{timestamp:%M%d%I%M%S}"


def declared_charset(content_type):
    charset = None
    for param in (content_type or "").replace('"', "").replace("'", "").split(";"):
        separator = "=" if "=" in param else ":"
        if "charset" in param and separator in param:
            charset = param.split(separator, 1)[1]
    return charset


@cache
def is_usable(charset):
    try:
        return SparkSession.active()._jvm.java.nio.charset.Charset.isSupported(charset)
    except (Py4JJavaError, IllegalArgumentException):
        return False


def decode(body, charset):
    """Decode in Python when the result is known to match the JVM's, otherwise fall back to the JVM."""
    if body is None or not is_usable(charset):
        return None
    if re.match("(?i)utf-?8|iso-8859|koi8|windows-125", charset):
        try:
            return body.decode(charset)
        except (UnicodeDecodeError, LookupError):
            pass
    jvm = SparkSession.active()._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    writer = jvm.java.io.OutputStreamWriter(output, "UTF-8")
    jvm.java.io.InputStreamReader(
        jvm.java.io.ByteArrayInputStream(body), charset
    ).transferTo(writer)
    writer.close()
    return bytes(output.toByteArray()).decode()


def flatten(text, newline_replacement=""):
    if text is None:
        return None
    replacements = {"\r": " ", "\t": " ", "\n": newline_replacement}
    return re.sub(
        f"[{WHITESPACE}]+",
        lambda m: replacements.get(m[0], m[0]) if len(m[0]) == 1 else " ",
        text,
    )


def add_page_fields(record):
    """Add the derived page fields in place. The record must already have its HTTP fields."""
    record.protocol, record.host, record.url_path, record.url_query = parse_url(
        record.target_uri
    )
    record.site = (record.host or "").lower()
    record.address, record.fetched_at = address(record.target_uri), parse_fetch_time(
        record.http_date
    )
    record.stamp = format_legacy_timestamp(record.fetched_at)
    record.page_key = (
        f"{record.address}::{record.stamp}" if record.stamp else record.address
    )
    charset = declared_charset(record.content_type)
    record.charset, record.declared = (
        "UTF-8" if charset is None else charset
    ), charset is not None
    failures = {
        "bad_record": record.read_error is not None,
        "no_http": not record.has_http,
        "not_html": "text/html" not in (record.content_type or ""),
        "bad_uri": not is_valid_uri(record.target_uri),
        "bad_body": record.body is None,
        "bad_charset": not is_usable(record.charset),
    }
    record.reject_reason = next(
        (reason for reason, failed in failures.items() if failed), None
    )
    record.selected = not (
        failures["no_http"] or failures["not_html"] or failures["bad_uri"]
    )
    record.body_text = decode(record.body, record.charset) if record.selected else None
    record.html = flatten(record.body_text)
    return record


def add_line_fields(line):
    """Parse a stored line in place, adding its write time and either its page key and HTML or a validation error."""
    text = line.line_text or ""
    key, separator, html = text.partition("\t" if "\t" in text else STAR_SEPARATOR)
    failures = {
        "blank": not text,
        "line_break": "\r" in text or "\n" in text,
        "no_separator": not separator,
        "no_key": not key,
    }
    line.problem = next((reason for reason, failed in failures.items() if failed), None)
    line.page_key, line.html = (None, None) if line.problem else (key, html)
    has_timestamp = re.fullmatch("out_[0-9]{13}", line.out_folder)
    line.written_at = (
        EPOCH + timedelta(milliseconds=int(line.out_folder[4:]))
        if has_timestamp
        else None
    )
    return line


def parse_page_key(key):
    timestamp = key[-14:] if key[-16:-14] == "::" and is_digits(key[-14:]) else None
    defaults = {
        "protocol": None,
        "host": None,
        "path": None,
        "query": None,
        "ambiguous": False,
    }
    parts = SimpleNamespace(
        address=key[:-16] if timestamp else key, stamp=timestamp, **defaults
    )
    protocol, _, after_protocol = parts.address.partition("::")
    host_end = (
        after_protocol.find("]") + 1
        if after_protocol.startswith("[")
        else after_protocol.find("::")
    )
    rest = after_protocol[host_end + 2 :]
    if (
        protocol in PROTOCOLS
        and after_protocol[host_end:].startswith("::")
        and "::" in rest
    ):
        parts.protocol, parts.host = protocol, after_protocol[:host_end]
        parts.path, query = rest.split("::", 1)
        parts.query = None if query == "null" else query
        parts.ambiguous = sum(rest.startswith("::", i) for i in range(len(rest))) > 1
    return parts
