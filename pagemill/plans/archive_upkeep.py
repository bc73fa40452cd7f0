"""Archive maintenance jobs: delivery, page offset indexing and repacking."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pagemill import folders
from pagemill.operators.admission import is_uploading
from pagemill.operators.extraction import with_page_key
from pagemill.operators.http import with_http
from pagemill.plans.batch import archive_pages
from pagemill.scratch import ScratchTable
from pagemill.sinks.archives import write_warc
from pagemill.sinks.files import copy_files
from pagemill.sources.archives import BlockRequirement, map_frames
from pagemill.sources.files import find_files, with_location
from pagemill.sources.framing import ArchiveReader, Frame
from pagemill.sources.spans import plan_spans
from pagemill.sources.storage import resolve_task_location
from pagemill.sources.tables import column_names, read_parquet

_INDEX_COLUMNS = (
    "source_file string, record_index long, page_key string, "
    "plain_offset long, plain_length long, stored_offset long, stored_length long, block_md5 string"
)

# Index entries in the same stored byte range of this size are fetched by one task.
_FETCH_RANGE_BYTES = 128 << 20


def deliver_archives(spark: SparkSession, source: str, input_folder: str) -> int:
    """Copy fully uploaded archives that are missing from the jobs' input folder, and return the number copied.

    Each file is staged next to the folder and moved in as soon as it is complete, so a job watching the
    folder sees a complete file with a recent modification time, and an interrupted run is safe to retry.
    `source` must be readable by the executors and is not modified.
    """
    folders.require_non_empty_paths(source=source, input_folder=input_folder)
    target = resolve_task_location(spark, input_folder)
    uploaded = find_files(spark, source).where(~is_uploading())
    folders.make_dirs(spark, target)
    missing = ScratchTable(
        uploaded.join(find_files(spark, target), "file_path", "left_anti")
    )
    if missing.count:
        copy_files(plan_spans(missing.rows, cut=False).even, target)
    missing.drop()
    return missing.count


def write_offset_index(archives: DataFrame, folder: str) -> None:
    """Write each page record's stored and decompressed byte ranges and its digest to a new table.

    The stored range can be read and decompressed independently. In a gzip file it is null unless the
    record has its own gzip member. Output files are sorted by key, so a key lookup skips most of each file.
    """
    index = archive_pages(archives, needs=BlockRequirement.HEADS).select(
        column_names(_INDEX_COLUMNS)
    )
    index.sortWithinPartitions("page_key").write.parquet(folder)


def read_offset_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, folder, _INDEX_COLUMNS)


class _IndexEntryReader:
    """Reads index entries in file order. Entries without a stored range share one sequential scan of their file."""

    def __init__(self):
        self._passing: ArchiveReader | None = None

    def __call__(
        self, stream: pa.NativeFile, entry: dict
    ) -> Iterator[tuple[int, Frame]]:
        frame = next(
            self._frames(stream, entry),
            Frame(read_error="archive is gone or ends before the indexed place"),
        )
        BlockRequirement.ALL_BYTES.check(frame, entry["record_index"])
        yield entry["record_index"], frame

    def _frames(self, stream: pa.NativeFile, entry: dict) -> Iterator[Frame]:
        start = entry["stored_offset"]
        if start is None:
            if self._passing is None or self._passing.stream is not stream:
                self._passing = ArchiveReader(stream)
            self._passing.discard(entry["plain_offset"] - self._passing.position)
            yield from self._passing.fork().frames()
        elif start < stream.size():
            yield from ArchiveReader(
                stream, start, entry["plain_offset"], start + entry["stored_length"]
            ).frames()


def fetch_records(entries: DataFrame, archive_folder: str) -> DataFrame:
    """Fetch the original record for each given index entry, and add indexed_key.

    Reads only an entry's byte range. For entries without a stored range, the file is scanned up to the
    last such entry. If the archive is missing, or the offset no longer points to a valid record with the
    indexed key and digest, the row is flagged as damaged and its record columns are null.
    """
    renames = {
        "source_file": "file_path",
        "page_key": "indexed_key",
        "block_md5": "indexed_md5",
    }
    partitioned = entries.repartition(
        "source_file", expr(f"stored_offset DIV {_FETCH_RANGE_BYTES}")
    )
    sorted_entries = partitioned.sortWithinPartitions(
        "source_file", "plain_offset"
    ).withColumnsRenamed(renames)
    located = with_location(sorted_entries, archive_folder)
    records = map_frames(
        located,
        _IndexEntryReader(),
        carry=["indexed_key", "indexed_md5"],
        missing_ok=True,
    )

    matches_index = expr("page_key <=> indexed_key AND block_md5 <=> indexed_md5")
    validated = with_page_key(with_http(records)).withColumn("damaged", ~matches_index)
    entry_columns = ("source_file", "record_index", "indexed_key", "damaged")
    record_columns = [
        name
        for name in records.columns
        if name not in (*entry_columns, "indexed_md5", "read_error")
    ]
    return validated.selectExpr(
        *entry_columns,
        "if(damaged, coalesce(read_error, 'record differs from the indexed one'), NULL) AS read_error",
        *(f"if(damaged, NULL, {name}) AS {name}" for name in record_columns),
    )


def repack_pages(archives: DataFrame, folder: str) -> None:
    """Copy only the records that produce pages to new archives, which yield the same extraction output."""
    write_warc(archive_pages(archives), folder)
