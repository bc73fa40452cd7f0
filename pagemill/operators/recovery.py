"""Recover pages and dates that standard extraction drops, leaves empty or decodes incorrectly."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from pagemill.functions import charsets, dates
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import (
    select_keyed_records,
    select_html,
    with_charset,
    with_html,
    with_page_key,
    with_reject_reason,
)
from pagemill.operators.grouping import salted_left_join
from pagemill.operators.http import with_http, with_http_headers
from pagemill.scratch import materialize
from pagemill.sources.framing import GZIP_MAGIC, MAX_BLOCK_BYTES, OversizedRecordError

# The UDF returns decoded bodies in batches of about this size, regardless of compression ratio.
_DECODED_BATCH_BYTES = 16 << 20

_CHUNK_SIZE_LINE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)(?:;.*?)?\r\n", re.DOTALL)

_BODY_ENCODING_SQL = """
    CASE
        WHEN length(body) = 0 OR (transfer IS NULL AND coding IS NULL) THEN 'plain'
        WHEN transfer != 'chunked' OR coding != 'gzip' THEN 'unsupported'
        ELSE 'wrapped'
    END
"""


def _decode_chunked_body(body: bytes) -> bytes | None:
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_LINE_PATTERN.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return None


def _gunzip(body: bytes, name: str) -> bytes | None:
    """Decompress a gzip body, or return None if it is malformed. Raise if valid data exceeds the row size limit."""
    decompressed, size = io.BytesIO(), 0
    try:
        with gzip.open(io.BytesIO(body)) as stream:
            while chunk := stream.read1(1 << 20):
                size += len(chunk)
                if size <= MAX_BLOCK_BYTES:
                    decompressed.write(chunk)
    except (OSError, EOFError, zlib.error):
        return None
    if size > MAX_BLOCK_BYTES:
        raise OversizedRecordError(
            f"{name} inflates to {size} bytes, more than a row can hold"
        )
    return decompressed.getvalue() if body.startswith(GZIP_MAGIC) else None


def _decode_body_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for columns in batches:
        decoded_bodies, batch_bytes = [], 0
        for body, is_chunked, is_gzipped, name in zip(
            *(column.to_pylist() for column in columns)
        ):
            if body is not None and is_chunked:
                body = _decode_chunked_body(body)
            decoded_bodies.append(
                _gunzip(body, name) if body is not None and is_gzipped else body
            )
            batch_bytes += len(decoded_bodies[-1] or b"")
            if batch_bytes >= _DECODED_BATCH_BYTES:
                yield pa.array(decoded_bodies, pa.binary())
                decoded_bodies, batch_bytes = [], 0
        if decoded_bodies:
            yield pa.array(decoded_bodies, pa.binary())


def decode_http_bodies(messages: DataFrame) -> DataFrame:
    """Decode chunked transfer encoding and gzip content encoding in the output of `with_http`, and add outcome.

    outcome is `plain`, `unwrapped`, `unsupported` or `broken`; body is null for the last two. Only
    bodies that need decoding are sent to the Python UDF.
    """
    with_encodings = with_http_headers(
        messages, transfer="Transfer-Encoding", coding="Content-Encoding"
    )
    classified = with_encodings.withColumns(
        {
            name: expr(f"nullif(lower({name}), 'identity')")
            for name in ("transfer", "coding")
        }
    ).withColumn("outcome", expr(_BODY_ENCODING_SQL))
    name = expr(
        "if(outcome = 'wrapped', printf('%s: record %d', source_file, record_index), NULL)"
    )
    decoded_body = arrow_udf(_decode_body_batches, "binary")(
        expr("if(outcome = 'wrapped', body, NULL)"),
        isnotnull("transfer"),
        isnotnull("coding"),
        name,
    )
    return classified.withColumn("unwrapped", decoded_body).selectExpr(
        "* EXCEPT (body, outcome, unwrapped, transfer, coding)",
        "if(outcome = 'plain', body, unwrapped) AS body",
        "if(outcome = 'wrapped', if(unwrapped IS NULL, 'broken', 'unwrapped'), outcome) AS outcome",
    )


def resolve_revisit_pages(records: DataFrame) -> DataFrame:
    """Return record_no and page_key for each valid revisit record, with original_no and html.

    A revisit has headers but no body; the body is in the response whose record_id it references. If
    several valid responses match, the lowest record_no is used. If none does, original_no and html are null.

    Originals are selected by id first, so only their bodies are fetched.
    """
    pages = select_keyed_records(
        with_http(records.where("warc_type IN ('revisit', 'response')"))
    ).selectExpr(
        "record_no",
        "if(warc_type = 'revisit', page_key, NULL) AS page_key",
        "if(warc_type = 'revisit', refers_to, record_id) AS record_id",
    )
    ids = materialize(pages)
    revisits = ids.where("page_key IS NOT NULL").distinct()
    by_id = (
        ids.where("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            expr("min(record_no) FILTER (WHERE page_key IS NULL) AS record_no"),
            expr("count(page_key) AS revisits"),
        )
    )
    original_keys = materialize(
        by_id.where("revisits > 0 AND record_no IS NOT NULL").select("record_no")
    )

    responses = records.where("warc_type = 'response'").join(
        original_keys, "record_no", "left_semi"
    )
    decoded = with_html(
        with_charset(with_http(responses.dropDuplicates(["record_no"])))
    )
    originals = decoded.selectExpr("record_id", "record_no AS original_no", "html")
    return salted_left_join(
        revisits, originals, "record_id", spread_by="record_no"
    ).drop("record_id")


def recover_pages_by_meta_charset(records: DataFrame) -> DataFrame:
    """Decode pages with the charset from their `<meta>` tag when the header charset is missing or invalid.

    was_rejected distinguishes the two cases: standard extraction rejects a page with an invalid charset,
    whereas a missing charset only causes incorrect decoding.
    """
    candidates = with_reject_reason(select_html(records)).where(
        "coalesce(reject_reason = 'bad_charset', NOT declared)"
    )
    with_meta_charset = candidates.withColumns(
        {
            "was_rejected": isnotnull("reject_reason"),
            "charset": charsets.meta_charset("body"),
        }
    )
    return with_html(
        with_page_key(
            with_pushdown_barrier(with_meta_charset, "charset").where(
                charsets.is_usable_charset("charset")
            )
        )
    )


def with_fallback_time(records: DataFrame) -> DataFrame:
    """Add best_time and time_source by parsing http_date in legacy formats, falling back to the crawler's warc_date."""
    sources = {
        "rfc850": dates.rfc850_instant("http_date"),
        "asctime": dates.asctime_instant("http_date"),
        "iso": dates.iso_instant("http_date"),
        "warc_date": col("warc_date"),
    }
    parsed = records.withColumn(
        "_times", struct(*(time.alias(name) for name, time in sources.items()))
    )
    times = {name: col(f"_times.{name}") for name in sources}
    source_names = [when(time.isNotNull(), name) for name, time in times.items()]
    return parsed.withColumns(
        {
            "best_time": coalesce(*times.values()),
            "time_source": coalesce(*source_names, lit("none")),
        }
    ).drop("_times")
