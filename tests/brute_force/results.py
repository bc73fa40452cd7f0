"""Reference implementations that compute the expected rows for each exact query of the same name."""

import base64
import gzip
import hashlib
import re
import zlib
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta
from itertools import groupby, product

from tests.brute_force import rules
from tests.brute_force.dataset import columns, groups, kept
from tests.brute_force.rules import EPOCH, SECOND, md5

STREAM_START = datetime(2017, 1, 9, 3, tzinfo=UTC)
FIRST_RUN_CUTOFF = datetime(2017, 1, 10, tzinfo=UTC)
EARLIEST = datetime.min.replace(tzinfo=UTC)


def _length(content):
    return None if content is None else len(content)


def _count_distinct(rows, name):
    return len({getattr(row, name) for row in rows} - {None})


def _get_latest_per_address(pages):
    return {
        address: max(
            captures, key=lambda page: (page.fetched_at or EARLIEST, page.capture_id)
        )
        for address, captures in groups(pages, "address")
    }


def http_columns(data):
    return [
        (
            r.record_no,
            r.has_http,
            r.http_status,
            r.content_type,
            r.http_date,
            _length(r.body),
            md5(r.body),
        )
        for r in data.raw_rows
    ]


def select_html_records(data):
    return columns(
        [r for r in data.rows if r.selected], "capture_id target_uri content_type"
    )


def url_columns(data):
    return columns(data.rows, "capture_id protocol host url_path url_query")


def fetch_times(data):
    return columns(data.rows, "capture_id fetched_at")


def page_keys(data):
    return columns(
        [r for r in data.rows if r.target_uri is not None],
        "capture_id address stamp page_key",
    )


def declared_charsets(data):
    return columns(data.rows, "capture_id charset declared")


def decode_bodies(data):
    return [
        (r.capture_id, r.charset, rules.is_usable(r.charset), r.body_text)
        for r in data.rows
        if r.selected
    ]


def reject_reasons(data):
    return columns(data.rows, "capture_id source_file target_uri reject_reason")


def extract_pages(data):
    return columns(
        kept(data.rows), "capture_id page_key address host fetched_at charset html"
    )


def extract_pages_corrected(data):
    for page in kept(data.rows):
        suffix = (
            f"::{page.fetched_at.year:04d}{page.fetched_at:%m%d%H%M%S}"
            if page.fetched_at
            else ""
        )
        yield page.capture_id, page.address + suffix, rules.flatten(page.body_text, " ")


def write_compressed_outputs(data):
    formats = ("sequence_gzip", "sequence_lz4", "text_lz4")
    return [
        (fmt, page.page_key, md5(page.html))
        for fmt in formats
        for page in kept(data.rows)
    ]


def _summarize_records(files):
    return [
        (
            *columns(
                [r],
                "source_file record_index record_id warc_type target_uri record_content_type",
            )[0],
            _length(r.block),
            md5(r.block),
            r.block is None,
        )
        for file in files
        for r in file.records
    ]


def _key_html_pairs(files):
    return [(page.page_key, page.html) for file in files for page in file.pages]


def _admission_decision(file):
    if "COPYING" in file.file_path:
        return "uploading"
    if file.modified_at < STREAM_START:
        return "before_start"
    return "too_old" if file.arrived_at - file.modified_at > 600 * SECOND else "taken"


def _admitted_files(data):
    return [file for file in data.files if _admission_decision(file) == "taken"]


def _run_no(file):
    return 1 if file.arrived_at < FIRST_RUN_CUTOFF else 2


def _is_corrupt(file):
    return any(record.read_error for record in file.records)


def scan_archive_records(data):
    return _summarize_records(data.files)


def batch_archives_to_sequence_files(data):
    return _key_html_pairs(data.files)


def batch_archives_to_gzip_text(data):
    return [
        (key + rules.STAR_SEPARATOR + html,)
        for key, html in _key_html_pairs(data.files)
    ]


def archives_to_page_table(data):
    for file in data.files:
        for r in file.records:
            page = (
                (None,) * 5
                if r.reject_reason
                else (r.page_key, r.host, r.fetched_at, r.charset, r.html)
            )
            yield r.source_file, r.record_index, r.target_uri, r.reject_reason, *page


def resume_batch_ingest(data):
    uploaded_files = [
        file for file in data.files if _admission_decision(file) != "uploading"
    ]
    return [
        (file.file_path, _run_no(file), len(file.pages), _is_corrupt(file))
        for file in uploaded_files
    ]


def archive_integrity_report(data):
    for file in data.files:
        size = len(file.file_bytes)
        gzipped = file.file_bytes[:2] == b"\x1f\x8b"
        record_count = len(file.records) - _is_corrupt(file)
        status = (
            ("damaged" if record_count else "unreadable")
            if _is_corrupt(file)
            else "sound"
        )
        wrong_extension = size > 0 and gzipped != file.file_path.endswith(".gz")
        yield file.file_path, size, gzipped, wrong_extension, record_count, len(
            file.pages
        ), (status if size else "empty")


def archive_offset_index(data):
    return [
        (
            page.source_file,
            page.record_index,
            page.page_key,
            *page.plain_range,
            *page.stored_range,
        )
        for file in data.files
        for page in file.pages
    ]


def fetch_indexed_records(data):
    pages = [page for file in data.files for page in file.pages]
    return [
        (r.source_file, r.record_index, r.page_key, r.record_id, md5(r.block), False)
        for r in pages
    ]


def fetch_kept_records(data):
    for file in data.archives("kept_archives"):
        current_bytes = (
            b""
            if file.removed
            else (
                file.file_bytes
                if file.rewritten_bytes is None
                else file.rewritten_bytes
            )
        )
        decompressed = (
            rules.decompress_gzip(current_bytes)[0]
            if current_bytes[:2] == b"\x1f\x8b"
            else current_bytes
        )
        for r in file.pages:
            start, length = (
                r.plain_range if r.stored_range == (None, None) else r.stored_range
            )
            content = (
                decompressed if r.stored_range == (None, None) else current_bytes
            )[start : start + length]
            parsed = next(
                (
                    rules.add_page_fields(rules.add_http_fields(record))
                    for record in rules.parse_archive_records("", content)
                ),
                None,
            )
            is_unchanged = parsed is not None and (parsed.page_key, parsed.block) == (
                r.page_key,
                r.block,
            )
            fetched = (
                (parsed.record_id, md5(r.block), False)
                if is_unchanged
                else (None, None, True)
            )
            yield r.source_file, r.record_index, r.page_key, *fetched


def stage_archives_on_cluster(data):
    uploaded_files = [
        file for file in data.files if _admission_decision(file) != "uploading"
    ]
    for file in uploaded_files:
        record_count = len(file.records) - _is_corrupt(file)
        yield file.file_path, len(file.file_bytes), md5(
            file.file_bytes
        ), record_count, len(file.pages)


def archives_to_crawl_tables(data):
    records = [r for file in data.files for r in file.records]
    rows = columns(
        records,
        "source_file record_index warc_date target_uri has_http http_status content_type",
    )
    return [
        (*row, rules.header(r, "location"), md5(r.body))
        for r, row in zip(records, rows)
    ]


def repeated_archive_records(data):
    arrival_times = {file.file_path: file.arrived_at for file in data.files}
    for record_id, copies in groups(
        [r for file in data.files for r in file.records], "record_id"
    ):
        if record_id is not None and len(copies) > 1:
            first_file = min(
                (arrival_times[r.source_file], r.source_file) for r in copies
            )[1]
            yield record_id, len(copies), _count_distinct(
                copies, "source_file"
            ), _count_distinct(copies, "block"), first_file


def repack_html_archives(data):
    return [
        (r.record_id, r.warc_type, r.target_uri, md5(r.block))
        for file in data.files
        for r in file.pages
    ]


def stream_archives_to_text_folders(data):
    return _key_html_pairs(_admitted_files(data))


def stream_restart_after_stop(data):
    return [
        (_run_no(file), *pair)
        for file in _admitted_files(data)
        for pair in _key_html_pairs([file])
    ]


def backfill_skipped_archives(data):
    return [
        (
            file.file_path,
            page.record_index,
            _admission_decision(file),
            page.page_key,
            page.html,
        )
        for file in data.files
        if _admission_decision(file) in ("before_start", "too_old")
        for page in file.pages
    ]


def reconcile_batch_and_stream(data):
    batch = Counter(_key_html_pairs(data.files))
    stream = Counter(_key_html_pairs(_admitted_files(data)))
    return [
        (pair[0], md5(pair[1]), batch[pair], stream[pair])
        for pair in batch
        if batch[pair] != stream[pair]
    ]


def stream_file_admission(data):
    return [
        (
            file.file_path,
            _admission_decision(file),
            (file.arrived_at - file.modified_at) // SECOND,
        )
        for file in data.files
    ]


def stream_archive_records(data):
    return _summarize_records(
        file for file in data.files if _admission_decision(file) != "uploading"
    )


def stream_interval_volume(data):
    for window_index, files in groups(
        _admitted_files(data), lambda file: (file.arrived_at - EPOCH) // (10 * SECOND)
    ):
        if _key_html_pairs(files):
            total_bytes = sum(len(file.file_bytes) for file in files)
            yield EPOCH + window_index * 10 * SECOND, len(files), total_bytes, len(
                _key_html_pairs(files)
            )


def stream_consume_page_lines(data):
    for host, lines in groups(
        data.good_lines,
        lambda line: (rules.parse_page_key(line.page_key).host or "").lower(),
    ):
        missing_timestamp_count = sum(
            rules.parse_page_key(line.page_key).stamp is None for line in lines
        )
        last_written_at = max(
            (line.written_at for line in lines if line.written_at), default=None
        )
        yield host, len(lines), missing_timestamp_count, sum(
            len(line.html) for line in lines
        ), last_written_at


def stream_hourly_outcomes(data):
    def get_hour_and_outcome(r):
        return (
            r.warc_date.replace(minute=0, second=0, microsecond=0),
            r.reject_reason or "page",
        )

    on_time = [
        r
        for r in data.rows
        if r.warc_date and r.loaded_at - r.warc_date <= timedelta(hours=72)
    ]
    return [
        (*key, len(rows), sum(len(r.body or b"") for r in rows))
        for key, rows in groups(on_time, get_hour_and_outcome)
    ]


def stream_drop_redelivered_captures(data):
    return {
        (page.target_uri, page.warc_date, page.page_key, md5(page.html))
        for page in data.pages
    }


def _merge_page_store(data):
    merged = {
        address: (address, page.fetched_at, page.charset_name, page.html, None, "kept")
        for address, page in data.store.items()
    }
    for address, page in _get_latest_per_address(data.pages).items():
        if address not in merged or (page.fetched_at or EARLIEST) > (
            merged[address][1] or EARLIEST
        ):
            action = "updated" if address in merged else "inserted"
            merged[address] = (
                address,
                page.fetched_at,
                page.charset,
                page.html,
                page.capture_id,
                action,
            )
    return merged.values()


def stream_upsert_page_store(data):
    return [row[:5] for row in _merge_page_store(data)]


def upsert_page_store(data):
    return [(*row[:4], row[5]) for row in _merge_page_store(data)]


def stream_pair_requests(data):
    responses = [
        r
        for r in data.raw_records
        if r.warc_type in ("response", "revisit") and r.warc_date
    ]
    responses_by_id = dict(
        groups([r for r in responses if r.record_id is not None], "record_id")
    )
    for request in (r for r in data.raw_records if r.warc_type == "request"):
        matches = [
            (response.record_no, (response.warc_date - request.warc_date) // SECOND)
            for response in responses_by_id.get(request.concurrent_to, [])
            if request.warc_date
            and abs(response.warc_date - request.warc_date) <= 600 * SECOND
        ]
        for response_no, latency_seconds in matches or [(None, None)]:
            yield request.record_no, response_no, request.target_uri, latency_seconds


def stream_host_visits(data):
    responses = [
        r for r in data.rows if r.http_status is not None and r.warc_date and r.site
    ]
    for host, rows in groups(sorted(responses, key=lambda r: r.warc_date), "site"):
        sessions = []
        for row in rows:
            if not sessions or row.warc_date - sessions[-1][-1].warc_date > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(row)
        yield from (
            (
                host,
                session[0].warc_date,
                session[-1].warc_date,
                len(session),
                len(kept(session)),
            )
            for session in sessions
        )


def read_page_lines(data):
    return columns(data.lines, "out_folder written_at page_key html problem")


def split_page_keys(data):
    return {
        (line.page_key, *vars(rules.parse_page_key(line.page_key)).values())
        for line in data.good_lines
    }


def recover_fetch_times(data):
    for folder, key, written_at in set(
        columns(data.good_lines, "out_folder page_key written_at")
    ):
        legacy_timestamp = rules.parse_page_key(key).stamp
        candidates = []
        if legacy_timestamp and written_at:
            year = int(legacy_timestamp[:4])
            minute = int(legacy_timestamp[4:6])
            day = int(legacy_timestamp[6:8])
            second = int(legacy_timestamp[12:])
            for month, hour in product(range(1, 13), range(24)):
                with suppress(ValueError):
                    candidate = datetime(
                        year, month, day, hour, minute, second, tzinfo=UTC
                    )
                    if (
                        rules.format_legacy_timestamp(candidate) == legacy_timestamp
                        and EPOCH <= candidate <= written_at
                    ):
                        candidates.append(candidate)
            yield folder, key, len(candidates), min(candidates, default=None), max(
                candidates, default=None
            )


def compact_output_folders(data):
    for page, lines in groups(data.good_lines, lambda line: (line.page_key, line.html)):
        yield min(
            (line.written_at.date() for line in lines if line.written_at), default=None
        ), *page


def convert_lines_to_sequence_files(data):
    return columns(data.good_lines, "page_key html")


def export_page_table_lines(data):
    pages = [
        page
        for page in data.table("pages")
        if page.html is not None and rules.is_valid_uri(page.url)
    ]
    return [
        (f"{rules.address(page.url)}\t{rules.flatten(page.html)}",) for page in pages
    ]


def _check_block_digest(record):
    algorithm, colon, value = rules.ascii_lower(record.block_digest or "").partition(
        ":"
    )
    if record.block is None:
        return "no_block"
    if not record.block_digest:
        return "no_digest"
    if not colon or algorithm not in ("sha1", "sha256"):
        return "unknown"
    digest = hashlib.new(algorithm, record.block).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    return (
        "ok"
        if value == digest.hex() or value.rstrip("=") == base32_digest
        else "mismatch"
    )


def verify_block_digests(data):
    return [
        (r.record_no, r.source_file, _check_block_digest(r)) for r in data.raw_records
    ]


def truncated_bodies(data):
    for r in data.raw_records:
        content_length = rules.header(r, "content-length") or ""
        expects_body = r.warc_type == "response" and r.http_status not in (
            None,
            204,
            304,
        )
        if (
            expects_body
            and not rules.header(r, "transfer-encoding")
            and re.fullmatch("[0-9]{1,18}", content_length)
        ):
            if int(content_length) != len(r.body):
                yield r.record_no, r.target_uri, int(content_length), len(
                    r.body
                ), r.reject_reason is None


def resolve_revisits(data):
    pages = sorted(kept(data.raw_records), key=lambda r: -r.record_no)
    originals = {
        r.record_id: (r.record_no, r.html) for r in pages if r.warc_type == "response"
    }
    originals.pop(None, None)
    revisits = [r for r in pages if r.warc_type == "revisit"]
    return [
        (r.record_no, r.page_key, *originals.get(r.refers_to, (None, None)))
        for r in revisits
    ]


def _decode_chunked(body):
    decoded = b""
    while True:
        size_line, body = body.split(b"\r\n", 1)
        hex_size = size_line.split(b";")[0]
        if not re.fullmatch(b"[0-9a-fA-F]+", hex_size):
            raise ValueError("bad chunk size")
        size = int(hex_size, 16)
        if size == 0:
            return decoded
        if body[size : size + 2] != b"\r\n":
            raise ValueError("bad chunk end")
        decoded = decoded + body[:size]
        body = body[size + 2 :]


def _decode_http_body(record):
    transfer_encoding = (
        rules.header(record, "transfer-encoding") or "identity"
    ).lower()
    content_encoding = (rules.header(record, "content-encoding") or "identity").lower()
    if not record.body or transfer_encoding == content_encoding == "identity":
        return "plain", record.body
    if transfer_encoding not in ("identity", "chunked") or content_encoding not in (
        "identity",
        "gzip",
    ):
        return "unsupported", None
    try:
        body = (
            _decode_chunked(record.body)
            if transfer_encoding == "chunked"
            else record.body
        )
        return "unwrapped", (
            gzip.decompress(body or b"no gzip data")
            if content_encoding == "gzip"
            else body
        )
    except (ValueError, OSError, EOFError, zlib.error):
        return "broken", None


def unwrap_encoded_bodies(data):
    for record in kept(data.raw_records):
        outcome, body = _decode_http_body(record)
        yield record.record_no, record.page_key, outcome, rules.flatten(
            rules.decode(body, record.charset)
        )


def _extract_meta_charset(body):
    lower_body = body.lower()
    for match in re.finditer(b"charset=", lower_body):
        if lower_body.rfind(b"<meta", 0, match.start()) > lower_body.rfind(
            b">", 0, match.start()
        ):
            return re.match(rb"""["']?([\w-]*)""", body[match.end() :])[1].decode()
    return ""


def rescue_meta_charsets(data):
    for r in data.captures:
        if r.reject_reason == "bad_charset" or (
            r.reject_reason is None and not r.declared
        ):
            charset = _extract_meta_charset(r.body)
            if rules.is_usable(charset):
                html = rules.flatten(rules.decode(r.body, charset))
                yield r.capture_id, r.page_key, r.reject_reason is not None, charset, html


def _parse_obsolete_http_date(value):
    """Parse an RFC 850, asctime or ISO 8601 date. The text must round-trip, but the weekday need not match the date."""
    weekday, _, rest = value.partition(" ")
    day_names = [name.title() for name in rules.DAY_NAMES]
    with suppress(ValueError):
        parsed = datetime.strptime(rest, "%d-%b-%y %H:%M:%S GMT")
        if (
            weekday in [f"{name}," for name in day_names]
            and f"{parsed:%d-%b-%y %H:%M:%S} GMT" == rest
        ):
            return (
                parsed.replace(
                    year=2069 if parsed.year == 1969 else parsed.year, tzinfo=UTC
                ),
                "rfc850",
            )
    with suppress(ValueError):
        parsed = datetime.strptime(rest, "%b %d %H:%M:%S %Y")
        if (
            weekday in [name[:3] for name in day_names]
            and f"{parsed:%b %e %H:%M:%S %Y}" == rest
        ):
            return parsed.replace(tzinfo=UTC), "asctime"
    with suppress(ValueError):
        parsed = datetime.strptime(value, "%Y-%m-%dT%H:%M:%SZ")
        if f"{parsed.isoformat()}Z" == value:
            return parsed.replace(tzinfo=UTC), "iso"
    return None


def fallback_fetch_times(data):
    for page in data.pages:
        if page.fetched_at is None:
            warc_fallback = (page.warc_date, "warc_date" if page.warc_date else "none")
            yield page.capture_id, *(
                _parse_obsolete_http_date(page.http_date or "") or warc_fallback
            )


def http_header_census(data):
    headers = [
        (r.record_no, *pair)
        for r in data.raw_records
        if r.http_status is not None
        for pair in r.headers
    ]
    for name, rows in groups(headers, lambda header: header[1]):
        most_common = min(
            Counter(header[2] for header in rows).items(),
            key=lambda item: (-item[1], item[0]),
        )
        yield name, len(rows), len({header[0] for header in rows}), *most_common


def extraction_funnel(data):
    reasons = (
        None,
        "bad_record",
        "no_http",
        "not_html",
        "bad_uri",
        "bad_body",
        "bad_charset",
    )
    rows_per_file = Counter(r.source_file for r in data.rows)
    for file, rows in groups(data.captures, "source_file"):
        counts = Counter(r.reject_reason for r in rows)
        reason_counts = [counts[reason] for reason in reasons]
        yield file, len(rows), *reason_counts, counts[None] / len(rows), rows_per_file[
            file
        ] - len(rows)


def media_type(record):
    return (record.content_type or "").split(";")[0].strip(" ").lower()


def content_type_census(data):
    for mime_type, rows in groups([r for r in data.captures if r.has_http], media_type):
        html_count = sum("text/html" in (r.content_type or "") for r in rows)
        yield mime_type, len(rows), sum(len(r.body or b"") for r in rows), html_count, (
            len(rows) - html_count
        ) * ("html" in mime_type)


def charset_census(data):
    with_body = [r for r in data.captures if r.selected and r.body is not None]
    for charset, rows in groups(with_body, lambda r: r.charset.lower()):
        with_replacement_count = sum(
            "\N{REPLACEMENT CHARACTER}" in (r.body_text or "") for r in rows
        )
        is_supported = any(rules.is_usable(r.charset) for r in rows)
        yield charset, is_supported, len(rows), sum(
            not r.declared for r in rows
        ), with_replacement_count


def key_collisions(data):
    for key, pages in groups(data.pages, "page_key"):
        uri_count = _count_distinct(pages, "target_uri")
        timestamp_count = _count_distinct(pages, "fetched_at")
        causes = {
            "stamp": timestamp_count > 1,
            "uri": uri_count > 1,
            "undated": timestamp_count == 0,
            "repeat": True,
        }
        if len(pages) > 1:
            yield key, len(pages), uri_count, timestamp_count, _count_distinct(
                pages, "html"
            ), next(filter(causes.get, causes))


def separator_conflicts(data):
    pages = columns(kept(data.rows), "page_key html")
    for name, sep in {
        "tab": "\t",
        "stars": rules.STAR_SEPARATOR,
        "colons": "::",
        "bar": "|",
    }.items():
        bad_split_count = sum(
            (key + sep + html).split(sep)[0] != key for key, html in pages
        )
        yield name, len(pages), sum(sep in key for key, _ in pages), sum(
            sep in html for _, html in pages
        ), bad_split_count


def sample_rejects(data):
    for _, rows in groups(
        [r for r in data.captures if r.reject_reason], "reject_reason"
    ):
        sample = sorted(rows, key=lambda r: md5(str(r.capture_id)))[:20]
        yield from columns(
            sample, "capture_id reject_reason source_file target_uri content_type"
        )


def crawl_growth_by_day(data):
    pages_by_day = dict(
        groups([p for p in data.pages if p.warc_date], lambda p: p.warc_date.date())
    )
    seen = set()
    for day in sorted(pages_by_day):
        addresses = {page.address for page in pages_by_day[day]}
        new_addresses = addresses - seen
        seen = seen | addresses
        rolling_count = sum(
            len(pages)
            for other_day, pages in pages_by_day.items()
            if 0 <= (day - other_day).days < 30
        )
        yield day, len(pages_by_day[day]), len(addresses), len(new_addresses), len(
            seen
        ), rolling_count


def host_summary(data):
    for host, pages in groups(data.pages, "site"):
        statuses, timestamps = [p.http_status or 0 for p in pages], [
            p.fetched_at for p in pages if p.fetched_at
        ]
        yield (
            host,
            len(pages),
            _count_distinct(pages, "address"),
            sum(300 <= status < 400 for status in statuses),
            sum(status >= 400 for status in statuses),
            sum(not page.html for page in pages),
            sum(len(page.html) for page in pages),
            min(timestamps, default=None),
            max(timestamps, default=None),
        )


def date_header_audit(data):
    for host, pages in groups(data.pages, "site"):
        dated_pages = [page for page in pages if page.fetched_at and page.warc_date]
        skews = sorted(
            (p.fetched_at - EPOCH) // SECOND - (p.warc_date - EPOCH) // SECOND
            for p in dated_pages
        )
        missing = sum(p.http_date is None for p in pages)
        undated = sum(p.fetched_at is None for p in pages)
        median = skews[(len(skews) - 1) // 2] if skews else None
        yield host, len(pages), missing, undated - missing, sum(
            abs(skew) > 300 for skew in skews
        ), median


def _count_flatten_damage(text):
    adjacent_chars = [
        (text[max(m.start() - 1, 0) : m.start()], text[m.end() : m.end() + 1])
        for m in re.finditer("\n", text)
    ]
    dropped_newlines = [
        (left, right)
        for left, right in adjacent_chars
        if not set(left + right) & set(rules.WHITESPACE)
    ]
    return len(dropped_newlines), sum(
        left not in ("", ">") and right not in ("", "<")
        for left, right in dropped_newlines
    )


def flatten_damage_by_host(data):
    for host, pages in groups(data.pages, "site"):
        dropped_newline_counts, merged_word_counts = zip(
            *(_count_flatten_damage(page.body_text) for page in pages)
        )
        yield host, len(pages), sum(dropped_newline_counts), sum(
            merged_word_counts
        ), sum(map(bool, merged_word_counts))


def longest_lines_per_host(data):
    for host, pages in groups(data.pages, "site"):
        lines = sorted(
            (-len(f"{p.page_key}\t{p.html}".encode()), p.capture_id, p.page_key)
            for p in pages
        )
        yield from (
            (host, rank, capture_id, key, -neg_size)
            for rank, (neg_size, capture_id, key) in enumerate(lines[:3], 1)
        )


def host_link_graph(data):
    links = []
    crawled_hosts = {page.site for page in data.pages}
    for page in data.pages:
        for after_href in (
            rules.ascii_lower(page.html).replace("href=", "href\n").split("\n")[1:]
        ):
            match = re.match(r"""["']?https?://([a-z0-9._-]+)""", after_href)
            if match and page.site not in ("", match[1]):
                links.append((page.site, match[1], page.address))
    for edge, rows in groups(links, lambda link: link[:2]):
        yield *edge, len(rows), len(set(rows)), edge[1] in crawled_hosts


def redirect_chains(data):
    responses = [
        r for r in data.rows if r.target_uri is not None and r.http_status is not None
    ]
    latest = {
        r.target_uri: r
        for r in sorted(
            responses, key=lambda r: (r.warc_date or EARLIEST, r.capture_id)
        )
    }
    redirects = {}
    for uri, r in latest.items():
        if r.http_status in (301, 302, 303, 307, 308) and r.http_location is not None:
            target = r.http_location.split("#")[0]
            redirects[uri] = (
                "/".join(uri.split("/")[:3]) + target
                if re.match("/(?!/)", target)
                else target
            )
    for uri in redirects:
        current_uri, hops = uri, 0
        while current_uri in redirects and hops <= len(redirects):
            current_uri = redirects[current_uri]
            hops = hops + 1
        if current_uri in redirects:
            yield uri, "loop", None, None, None
        elif current_uri in latest:
            yield uri, "resolved", current_uri, hops, latest[current_uri].http_status
        else:
            yield uri, "unfetched", current_uri, hops, None


def components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def host_alias_groups(data):
    permanent_redirects = [r for r in data.rows if r.http_status in (301, 308)]
    edges = [
        (r.site, (rules.parse_url(r.http_location)[1] or "").lower())
        for r in permanent_redirects
    ]
    component_by_host = components(
        (src, dst) for src, dst in edges if src and dst and src != dst
    )
    return [
        (host, min(component), len(component))
        for host, component in component_by_host.items()
    ]


def compute_depths(edges):
    """Compute (node, depth, root) by breadth-first search over (node, parent) pairs. A None parent marks a root."""
    frontier = {node: node for node, parent in edges if parent is None}
    visited, depth = {}, 0
    while frontier:
        visited.update({node: (depth, root) for node, root in frontier.items()})
        candidates = [
            (frontier[parent], node)
            for node, parent in edges
            if parent in frontier and node not in visited
        ]
        frontier, depth = {
            node: root for root, node in sorted(candidates, reverse=True)
        }, depth + 1
    return {(node, *visited.get(node, (None, None))) for node, _ in edges}


def discovery_depth(data):
    edges = []
    for r in data.raw_records:
        if (
            r.warc_type == "metadata"
            and r.target_uri is not None
            and r.block is not None
        ):
            lines = re.split("\r?\n", rules.decode(r.block, "UTF-8"))
            edges.append(
                (
                    r.target_uri,
                    next(
                        (line[5:] for line in lines if line.startswith("via: ")), None
                    ),
                )
            )
    return compute_depths(edges)


def snapshot_as_of(data):
    as_of = datetime(2016, 10, 2, tzinfo=UTC)
    latest = _get_latest_per_address(
        [page for page in data.pages if page.fetched_at and page.fetched_at <= as_of]
    )
    return columns(latest.values(), "address capture_id fetched_at http_status html")


def page_versions(data):
    valid_pages = [
        page
        for page in data.pages
        if page.http_status == 200 and page.html and page.fetched_at
    ]
    for address, pages in groups(
        sorted(valid_pages, key=lambda p: (p.fetched_at, p.capture_id)), "address"
    ):
        runs = [list(run) for _, run in groupby(pages, lambda page: page.html)]
        start_times = [run[0].fetched_at for run in runs] + [None]
        for version, run in enumerate(runs, 1):
            yield address, version, md5(run[0].html), len(run), start_times[
                version - 1
            ], start_times[version]


def diff_against_store(data):
    crawled = {
        address: page.html
        for address, page in _get_latest_per_address(data.pages).items()
    }
    stored = {address: page.html for address, page in data.store.items()}
    for address in crawled.keys() | stored.keys():
        old = stored.get(address)
        new = crawled.get(address)
        change_types = {
            "new": old is None,
            "unseen": new is None,
            "same": old == new,
            "changed": True,
        }
        yield address, next(filter(change_types.get, change_types)), _length(
            old
        ), _length(new)


def withdraw_site(data):
    def should_retain(key):
        return (
            not f".{rules.ascii_lower(rules.parse_page_key(key).host or '')}".endswith(
                ".varuvelo.example"
            )
        )

    retained_pages = [
        page
        for page in data.store.values()
        if should_retain(f"{page.address}::{'0' * 14}")
    ]
    lines = [
        ("lines", line.out_folder, line.page_key, md5(line.html))
        for line in data.good_lines
    ]
    return [
        ("store", None, page.address, md5(page.html)) for page in retained_pages
    ] + [row for row in lines if should_retain(row[2])]


def missing_link_targets(data):
    def normalize_address(uri):
        protocol, host, path, query = rules.parse_url(uri)
        return (
            "::".join(
                [
                    protocol,
                    host.lower(),
                    path or "/",
                    "null" if query is None else query,
                ]
            )
            if protocol
            else uri
        )

    links = set()
    for page in (page for page in data.pages if page.http_status == 200):
        for _, link in re.findall(r"""(?ais)href=(["'])(.*?)\1""", page.body_text):
            uri = rules.resolve_url(page.target_uri, link.replace("&amp;", "&"))
            protocol, host, *_ = rules.parse_url(uri)
            if rules.is_valid_uri(uri) and protocol in ("http", "https") and host:
                links.add((normalize_address(uri), normalize_address(page.target_uri)))
    responses_by_address = dict(
        groups(
            [r for r in data.rows if r.http_status is not None],
            lambda r: normalize_address(r.target_uri),
        )
    )
    for target, source_count in Counter(target for target, _ in links).items():
        responses = sorted(
            responses_by_address.get(target, []),
            key=lambda r: (r.warc_date or EARLIEST, r.capture_id),
        )
        if not any(200 <= r.http_status <= 399 for r in responses):
            yield target, source_count, responses[-1].http_status if responses else None
