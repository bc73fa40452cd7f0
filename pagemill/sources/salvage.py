"""Recover records from corrupt archives by reading past the point where a regular scan stops."""

import math
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from pagemill.scratch import materialize
from pagemill.sources.archives import BlockRequirement, map_frames, scan_archives
from pagemill.sources.framing import (
    BLANK_LINE,
    VERSION_LINE,
    ArchiveReader,
    Frame,
    parse_content_length,
    find_candidate_offsets,
)
from pagemill.sources.spans import plan_spans


def _is_embedded_version_line(reader: ArchiveReader) -> bool:
    """Return whether the current version line is more likely payload text than the start of a record.

    WARC records must have an ID. One without an ID is accepted only if followed by another record or EOF.
    """
    head = reader.head()
    if head is None:
        return True
    if b"\r\nwarc-record-id:" in head.lower():
        return False
    lookahead = reader.fork()
    lookahead.discard(len(head) + (parse_content_length(head) or 0) + len(BLANK_LINE))
    return lookahead.fill(1) and lookahead.head() is None


def _reader_after_corruption(reader: ArchiveReader) -> ArchiveReader:
    """Return a new reader positioned at the next record or at the end of the readable data."""
    lookahead = reader.fork()
    lookahead.discard(1)
    while lookahead.skip_to(VERSION_LINE) and _is_embedded_version_line(lookahead):
        lookahead.discard(1)
    return lookahead


def _skip_corrupt_record(reader: ArchiveReader) -> Frame | None:
    """Advance to the next record. Return the corrupt one with its recovery status if its header is complete."""
    start = reader.position
    record_size = _reader_after_corruption(reader).position - reader.position
    head = reader.head()
    if head is None or len(head) > record_size:
        reader.discard(record_size)
        return None
    reader.discard(len(head))
    block_length = record_size - len(head)
    declared_length = parse_content_length(head)
    lookahead = reader.fork()
    lookahead.discard(max(block_length - 2 * len(BLANK_LINE), 0))
    tail, _ = lookahead.read_block(start + record_size - lookahead.position)

    is_terminated = tail.endswith(BLANK_LINE)
    stripped_tail = tail.removesuffix(BLANK_LINE)
    block_length -= len(tail) - len(stripped_tail)
    excess_bytes = -1 if declared_length is None else block_length - declared_length
    if 0 <= excess_bytes <= len(BLANK_LINE) and stripped_tail.endswith(
        BLANK_LINE[:excess_bytes]
    ):
        block_length = declared_length
    block, digest = reader.read_block(block_length)
    reader.discard(start + record_size - reader.position)
    recovery_status = (
        "reframed" if is_terminated or block_length == declared_length else "partial"
    )
    return Frame(
        head,
        block,
        block_length,
        start,
        record_size,
        read_error=recovery_status,
        outsized_md5=digest,
    )


def _find_gzip_resume_offset(reader: ArchiveReader) -> int | None:
    """Return the file offset to resume from if the current error involves corrupt gzip data, otherwise None."""
    failed_member_offset = _reader_after_corruption(reader).failed_member
    if failed_member_offset is None:
        return None
    return next(
        find_candidate_offsets(reader.stream, failed_member_offset + 1, math.inf), None
    )


def _read_frames_permissive(stream: BinaryIO) -> Iterator[Frame | None]:
    """Yield every frame in an archive, with None for each corrupt section that has no recoverable record."""
    reader = ArchiveReader(stream)
    stored_offset = 0
    plain_offset = 0
    while True:
        start = reader.position
        frame = next(reader.frames(), None)
        if frame is None:
            return
        if not frame.read_error:
            yield frame
            continue
        resume_offset = _find_gzip_resume_offset(reader)
        if resume_offset is not None or reader.position != start:
            # Rewind: a truncated gzip member ran into the next one, or a wrong Content-Length misplaced the reader.
            reader = ArchiveReader(
                stream,
                stored_offset,
                plain_offset,
                stored_end=resume_offset or math.inf,
            )
            reader.discard(start - plain_offset)
        yield _skip_corrupt_record(reader)
        if not reader.fill(1):
            if resume_offset is None:
                return
            stored_offset = resume_offset
            plain_offset = reader.position
            reader = ArchiveReader(stream, stored_offset, plain_offset)


def _read_salvaged_frames(
    stream: BinaryIO, _archive: dict
) -> Iterator[tuple[int, Frame]]:
    record_index, seen_corruption = 0, False
    for frame in _read_frames_permissive(stream):
        seen_corruption = (
            seen_corruption or frame is None or frame.read_error is not None
        )
        if frame is not None:
            if seen_corruption:
                BlockRequirement.HTML_BYTES.check(frame, record_index)
                yield record_index, frame
            record_index += 1


def salvage_records(archives_df: DataFrame) -> DataFrame:
    """Recover the records that `scan_archives` misses due to corruption, continuing its record numbering.

    Reading resumes at the next version line or gzip member. The recovery column indicates how reliable
    a record is: `intact` if the record itself is valid, `reframed` if its end had to be found by searching,
    and `partial` if its block is truncated. Valid archives produce no rows.

    Files are first scanned for corruption, large ones across multiple tasks, and only corrupt files are salvaged.
    """
    if "file_bytes" in archives_df.columns:
        input_df = archives_df.select("file_path", "file_bytes")
    else:
        errors_df = scan_archives(
            archives_df,
            needs=BlockRequirement.NOTHING,
            carry=["location", "size_bytes"],
        )
        corrupt_files_df = materialize(
            errors_df.selectExpr("source_file AS file_path", "location", "size_bytes")
        )
        input_df = plan_spans(corrupt_files_df, cut=False).even
    return map_frames(input_df, _read_salvaged_frames).selectExpr(
        "* EXCEPT (read_error, damaged)",
        "coalesce(read_error, 'intact') AS recovery",
        "string(NULL) AS read_error",
    )
