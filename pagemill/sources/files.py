"""Distributed file listing and streaming file sources."""

import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index, timestamp_micros
from pyspark.sql.types import StructType

from pagemill import folders
from pagemill.scratch import materialize
from pagemill.session import core_count, enable_batched_listing
from pagemill.sources.storage import Storage, resolve_task_location

# Soft limit on input bytes per micro-batch. Any remaining backlog is deferred to later batches.
BATCH_BYTES = 16 << 30

_ENTRY_COLUMNS = (
    "file_path string, size_bytes long, modified_micros long, is_folder boolean"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000

# Name pattern and magic bytes of the checksum sidecar file that Hadoop writes for each local file.
_CHECKSUM_NAME = re.compile(r"(\A|/)\.[^/]*\.crc\Z")
_CHECKSUM_SIGNATURE = b"crc\0"


def _list_entries(
    storage: Storage, root: str, folder: str, recursive: bool
) -> Iterator[dict]:
    """Yield a folder's entries with paths relative to `root`, or nothing if it was moved concurrently."""
    file_system, base_path = storage.connect(root)
    selector = fs.FileSelector(
        f"{base_path}/{folder}" if folder else base_path,
        allow_not_found=True,
        recursive=recursive,
    )
    for info in file_system.get_file_info(selector):
        if info.type in (fs.FileType.File, fs.FileType.Directory):
            entry = (
                info.path[len(base_path) :].lstrip("/"),
                info.size,
                (info.mtime_ns or 0) // 1000,
                not info.is_file,
            )
            yield dict(zip(_ENTRY_SCHEMA.names, entry))


def _is_checksum_file(storage: Storage, root: str, entry: dict) -> bool:
    if entry["is_folder"] or not _CHECKSUM_NAME.search(entry["file_path"]):
        return False
    with suppress(FileNotFoundError), storage.open(
        f"{root}/{entry['file_path']}"
    ) as stream:
        return stream.read(len(_CHECKSUM_SIGNATURE)) == _CHECKSUM_SIGNATURE
    return True


def _expand_folders(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents and filter out checksum files."""
    storage = Storage.of(entries_df.sparkSession)

    def expand_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded_entries = (
            item
            for batch in batches
            for entry in batch.to_pylist()
            for item in (
                _list_entries(storage, root, entry["file_path"], recursive)
                if entry["is_folder"]
                else [entry]
            )
            if not _is_checksum_file(storage, root, item)
        )
        while chunk := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    return entries_df.mapInArrow(expand_partition, _ENTRY_COLUMNS)


def _list_glob_matches(
    spark: SparkSession, root: str, folder_pattern: str, name_regex: str
) -> DataFrame:
    """Resolve only the folder pattern on the driver, then list and filter the folders' contents in tasks."""
    folder_rows = [
        (folder[len(root) + 1 :], True)
        for folder in folders.glob_folders(spark, folder_pattern)
    ]
    entries_df = _expand_folders(
        spark.createDataFrame(folder_rows, "file_path string, is_folder boolean"),
        root,
        recursive=False,
    )
    return entries_df.where(
        substring_index("file_path", "/", -1).rlike(rf"(?s)\A(?:{name_regex})\z")
    )


def _resolve_input_path(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the root folder for relative file paths and the entries matching a path or glob pattern."""
    path = resolve_task_location(spark, path)
    if folders.is_folder(spark, path):
        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' AS file_path", "true AS is_folder"
        )
        return path, _expand_folders(root_df, path, recursive=False)
    pattern = folders.escape_glob(path) if folders.exists(spark, path) else path
    literal_prefix = re.split(r"[*?\[{]", path)[0] if pattern == path else path
    root = literal_prefix.rpartition("/")[0]
    match_dfs = (
        _list_glob_matches(spark, root, *alternative)
        for alternative in folders.split_glob_pattern(spark, pattern)
    )
    entries_df = reduce(DataFrame.union, match_dfs).distinct()
    if entries_df.isEmpty():
        raise FileNotFoundError(f"input path does not exist: {path}")
    return root, entries_df


def with_location(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a location column with the full path of each file_path under `folder`."""
    return files_df.withColumn(
        "location",
        concat(
            lit(f"{resolve_task_location(files_df.sparkSession, folder)}/"), "file_path"
        ),
    )


def watch_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
    **options,
) -> DataFrame:
    """Stream files from a folder recursively, lifting the maxFileAge limit that would silently drop old files.

    As a result, Spark tracks and lists every file indefinitely. Set cleanSource and sourceArchiveDir
    in `options` to archive processed files.
    """
    enable_batched_listing(spark)
    limits = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}
    reader = spark.readStream.options(recursiveFileLookup=True, **limits, **options)
    return reader.load(folders.escape_glob(folder), file_format, schema)


def find_files(spark: SparkSession, path: str) -> DataFrame:
    """Return file_path, size_bytes, modified_at and location for all files at a folder, file or glob pattern.

    Spark's built-in file sources skip empty files and names such as `_a.warc` or `a.warc._COPYING_`.
    This listing excludes only Hadoop checksum files, identified by both name and content.
    Subfolders are listed recursively in parallel, and the listing is recomputed on every action.
    """
    root, entries_df = _resolve_input_path(spark, path)
    expanded_df = _expand_folders(
        entries_df.repartition(core_count(spark), "file_path"), root, recursive=True
    )
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return with_location(
        expanded_df.where("NOT is_folder").select(
            "file_path", "size_bytes", modified_at
        ),
        root,
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the result of `find_files` so that every action and retry sees the same files."""
    return materialize(find_files(spark, path))
