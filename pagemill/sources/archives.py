"""Read web archives into a DataFrame of records.

Each input row describes an archive by file_path and either a file system reference (location and
size_bytes, as returned by `list_files`) or inline content (file_bytes). Tasks stream the files, so
file size is not limited by memory. Gzip compression is detected from the magic bytes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from enum import Enum, auto
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pagemill.functions.http import record_date, record_header
from pagemill.operators.extraction import HTML_TYPE
from pagemill.sources.files import list_files
from pagemill.sources.framing import ArchiveReader, Frame, OversizedRecordError, is_gzip
from pagemill.sources.spans import plan_spans
from pagemill.sources.storage import Storage

# Maps each output column to the WARC header it is parsed from.
RECORD_HEADERS = {
    "record_id": "WARC-Record-ID",
    "warc_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_content_type": "Content-Type",
    "concurrent_to": "WARC-Concurrent-To",
    "refers_to": "WARC-Refers-To",
    "block_digest": "WARC-Block-Digest",
    "ip_address": "WARC-IP-Address",
}

_FRAME_SCHEMA = pa.schema(
    {
        "gzipped": pa.bool_(),
        "record_index": pa.int64(),
        "record_head": pa.binary(),
        "block": pa.binary(),
        "block_bytes": pa.int64(),
        "plain_offset": pa.int64(),
        "plain_length": pa.int64(),
        "stored_offset": pa.int64(),
        "stored_length": pa.int64(),
        "read_error": pa.string(),
        "block_md5": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20

FrameReader = Callable[[BinaryIO, dict], Iterator[tuple[int | None, Frame]]]


class BlockRequirement(Enum):
    """The block content a job requires, which determines how blocks too large for a row are handled.

    If an oversized block's bytes are required, the job fails with an error identifying the record.
    Otherwise the row has the size and digest of the full block, and only the HTTP headers in `block`.
    """

    ALL_BYTES = auto()
    HTML_BYTES = auto()
    HEADS = auto()
    NOTHING = auto()

    def check(self, frame: Frame, record_index: int) -> None:
        if frame.outsized_md5 is None:
            return
        if self is BlockRequirement.ALL_BYTES or (
            self is BlockRequirement.HTML_BYTES and HTML_TYPE.encode() in frame.block
        ):
            raise OversizedRecordError(
                f"record {record_index} has {frame.block_bytes} bytes, more than a row can hold"
            )


def _open_archives(
    batches: Iterable[pa.RecordBatch], storage: Storage, missing_ok: bool
) -> Iterator[tuple[pa.RecordBatch, int, BinaryIO, dict]]:
    """Yield (batch, row index, archive stream, row values) per row. Consecutive rows for a file share a stream."""

    def iter_rows() -> Iterator[tuple[pa.RecordBatch, int, dict]]:
        for batch in batches:
            metadata = batch.select(
                [name for name in batch.schema.names if name != "file_bytes"]
            )
            yield from (
                (batch, row_index, row)
                for row_index, row in enumerate(metadata.to_pylist())
            )

    for location, file_rows in groupby(
        iter_rows(), lambda item: item[2].get("location")
    ):
        if location is None:
            for batch, row_index, row in file_rows:
                yield batch, row_index, pa.BufferReader(
                    batch["file_bytes"][row_index].as_buffer()
                ), row
        else:
            with storage.open(location, missing_ok) as stream:
                yield from (
                    (batch, row_index, stream, row)
                    for batch, row_index, row in file_rows
                )


def _build_record_batch(
    passthrough_batch: pa.RecordBatch, rows: list[tuple]
) -> pa.RecordBatch:
    """Build an Arrow batch from tuples of a row index into `passthrough_batch` followed by the frame columns."""
    row_indices, *frame_columns = zip(*rows)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(frame_columns, _FRAME_SCHEMA)
    ]
    names = passthrough_batch.schema.names + _FRAME_SCHEMA.names
    return pa.RecordBatch.from_arrays(
        passthrough_batch.take(pa.array(row_indices)).columns + arrays, names
    )


def map_frames(
    archives_df: DataFrame,
    read_frames: FrameReader,
    carry: Sequence[str] = (),
    missing_ok: bool = False,
) -> DataFrame:
    """Open each archive in a task and emit one record row per (index, frame) pair from `read_frames`.

    With `missing_ok`, missing files are treated as empty.
    """
    passthrough_cols = ["file_path", *carry]
    storage = Storage.of(archives_df.sparkSession)

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch_archives in groupby(
            _open_archives(batches, storage, missing_ok), lambda item: id(item[0])
        ):
            rows, buffered_bytes = [], 0
            for batch, row_index, stream, archive in batch_archives:
                gzipped = is_gzip(stream)
                try:
                    for record_index, frame in read_frames(stream, archive):
                        rows.append((row_index, gzipped, record_index, *frame))
                        buffered_bytes += frame.plain_length or 0
                        if buffered_bytes >= _BATCH_BYTES:
                            yield _build_record_batch(
                                batch.select(passthrough_cols), rows
                            )
                            rows, buffered_bytes = [], 0
                except OversizedRecordError as error:
                    raise OversizedRecordError(
                        f"{archive['file_path']}: {error}"
                    ) from None
            if rows:
                yield _build_record_batch(batch.select(passthrough_cols), rows)

    schema = StructType(
        [archives_df.schema[name] for name in passthrough_cols]
        + from_arrow_schema(_FRAME_SCHEMA).fields
    )
    frames_df = archives_df.mapInArrow(extract_records, schema).withColumnRenamed(
        "file_path", "source_file"
    )
    return frames_df.withColumns(
        {
            **{
                column: record_header("record_head", name=header)
                for column, header in RECORD_HEADERS.items()
            },
            "warc_date": record_date("record_head"),
            "block_md5": expr("coalesce(block_md5, md5(block))"),
            "damaged": isnotnull("read_error"),
        }
    )


def scan_archives(
    archives_df: DataFrame,
    *,
    needs: BlockRequirement = BlockRequirement.ALL_BYTES,
    carry: Sequence[str] = (),
    block_contains: bytes = b"",
    keep_empty: bool = False,
    missing_ok: bool = False,
    task_bytes: int | None = None,
) -> DataFrame:
    """Return one row per record, with source_file, record_index, block, its digest and offsets, and RECORD_HEADERS.

    Reading a file stops at the first corruption, which produces one row with damaged set to true and
    the reason in read_error. Other files are unaffected.

    needs: with `BlockRequirement.NOTHING`, blocks are skipped and only the error rows are returned.
    carry: columns of `archives_df` to pass through to each record, which avoids a join on a skewed key.
    block_contains: filter out valid records whose block lacks these bytes. Catalyst can't push a
        predicate down into Python, so this avoids serializing images and similar content to the JVM.
    keep_empty: emit one row with a null record_index for each empty file.
    missing_ok: emit an error row instead of failing when a file was removed after being listed.
    """

    def read_span(
        stream: pa.NativeFile, span: dict
    ) -> Iterator[tuple[int | None, Frame]]:
        reader = ArchiveReader(
            stream, span.get("entry_offset", 0), span.get("first_plain_offset", 0)
        )
        if span.get("size_bytes") and not stream.size():
            yield span["first_index"], Frame(read_error="file is gone or was emptied")
        elif keep_empty and not span.get("entry_offset") and not reader.fill(1):
            yield None, Frame()
        frames = islice(
            reader.frames(blocks=needs is not BlockRequirement.NOTHING),
            span.get("record_limit"),
        )
        for record_index, frame in enumerate(frames, span.get("first_index", 0)):
            if frame.read_error or (
                frame.block is not None and block_contains in frame.block
            ):
                needs.check(frame, record_index)
                yield record_index, frame

    if "file_bytes" in archives_df.columns:
        return map_frames(
            archives_df.select("file_path", "file_bytes", *carry), read_span, carry
        )
    required_cols = dict.fromkeys(["file_path", "location", "size_bytes", *carry])
    plan = plan_spans(archives_df.select(*required_cols), task_bytes)
    records_df = map_frames(plan.even, read_span, carry, missing_ok)
    if plan.bulky is None:
        return records_df
    # Unsplittable input must be read by a single task, so repartition its records to parallelize downstream work.
    return records_df.union(
        map_frames(plan.bulky, read_span, carry, missing_ok).repartition(
            plan.bulky_tasks
        )
    )


def read_warc(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the records of all archives at a folder (recursively), file or glob pattern. See `scan_archives`."""
    return scan_archives(list_files(spark, path), **options)
