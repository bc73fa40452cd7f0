"""Builders for test archives, records and datasets. All content, including any corruption, is synthetic."""

import gzip
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagemill.sources.tables import TABLE_COLUMNS

RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
REQUEST_CONTENT_TYPE = "application/http; msgtype=request"
HTTP_DATE = "Tue, 15 Nov 2016 20:12:31 GMT"
CAPTURED_AT = datetime(2016, 9, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_record_counter = count(1)


def make_http_block(
    body=b"<p>Tere</p>", *headers, status=200, content_type="text/html; charset=utf-8"
):
    lines = [
        f"HTTP/1.1 {status} OK",
        f"Date: {HTTP_DATE}",
        f"Content-Type: {content_type}",
        *headers,
    ]
    return "".join(f"{line}\r\n" for line in lines).encode("latin-1") + b"\r\n" + body


def make_warc_record(
    block,
    uri="http://a.example/",
    kind="response",
    content_type=RESPONSE_CONTENT_TYPE,
    record_id=None,
    length=None,
):
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id or f'<urn:test:{next(_record_counter)}>'}\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Target-URI: {uri}\r\nContent-Type: {content_type}\r\n"
        f"Content-Length: {len(block) if length is None else length}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_page_record(name, **options):
    """Build a WARC record for a page with `name` as both its URL path and its body."""
    return make_warc_record(
        make_http_block(name.encode()), f"http://a.example/{name}", **options
    )


def expected_page_pair(name):
    """Return the expected (page_key, html) pair for `make_page_record(name)`."""
    return f"http::a.example::/{name}::null::20161215081231", name


def make_image_record():
    return make_warc_record(make_http_block(b"\x89PNG", content_type="image/png"))


def gzip_members(*chunks):
    return b"".join(gzip.compress(chunk, mtime=0) for chunk in chunks)


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def capture(target_uri="http://a.example/", body=b"<p>x</p>", **overrides):
    """Build an http_records row that yields a valid page by default. `overrides` replaces column values."""
    record_no = next(_record_counter)
    return {
        "capture_id": record_no,
        "source_file": f"file-{record_no % 3}.warc",
        "record_index": record_no,
        "loaded_at": CAPTURED_AT,
        "warc_type": "response",
        "warc_date": CAPTURED_AT,
        "target_uri": target_uri,
        "has_http": True,
        "http_status": 200,
        "content_type": "text/html",
        "http_date": HTTP_DATE,
        "body": body,
        **overrides,
    }


def make_raw_record(block, **overrides):
    """Build a warc_records row."""
    record_no = next(_record_counter)
    return {
        "record_no": record_no,
        "source_file": "file.warc",
        "record_index": record_no,
        "loaded_at": CAPTURED_AT,
        "warc_type": "response",
        "warc_date": CAPTURED_AT,
        "target_uri": "http://a.example/",
        "record_id": f"<urn:test:{record_no}>",
        "record_content_type": RESPONSE_CONTENT_TYPE,
        "block": block,
        **overrides,
    }


def make_arrow_table(name, rows):
    fields = (column.split() for column in TABLE_COLUMNS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_dataset(folder, **tables):
    """Write a crawl dataset as Parquet files. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder, f"{name}.parquet"),
        )
    return str(folder)
