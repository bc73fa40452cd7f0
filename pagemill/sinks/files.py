"""Write and copy files of any format to explicit paths from Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from pagemill import folders
from pagemill.sources.storage import Storage, resolve_task_location

_COPY_CHUNK_BYTES = 8 << 20

Rows = Iterator[tuple[pa.Scalar, ...]]


def run_per_partition(df: DataFrame, func: Callable[[Storage, Rows], None]) -> None:
    """Call `func` on the rows of each partition. It must be idempotent because tasks can be retried."""
    storage = Storage.of(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(storage, (row for batch in batches for row in zip(*batch.columns)))
        yield from ()

    df.mapInArrow(process_partition, df.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_files_atomically(
    df: DataFrame,
    folder: str,
    get_buffers: Callable[[Storage, pa.Scalar], Iterable[pa.Buffer]],
) -> None:
    """Stage each file in a sibling folder, then move it into place, so a failed task leaves no partial file."""
    spark = df.sparkSession
    root = resolve_task_location(spark, folder)
    staging_folder = folders.RunScopedFolder(
        spark, resolve_task_location(spark, root.rpartition("/")[0]), "_draft"
    )
    staging_path = staging_folder.path

    def write_partition(storage: Storage, partition_rows: Rows) -> None:
        for path_scalar, file_rows in groupby(partition_rows, key=itemgetter(0)):
            file_path = path_scalar.as_py()
            if {"", ".", ".."} & set(file_path.split("/")):
                raise ValueError(
                    f"file_path is not a plain relative path: {file_path!r}"
                )
            file_system, target_path = storage.connect(f"{root}/{file_path}")
            temp_path = f"{storage.connect(staging_path)[1]}/{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                stream.writelines(
                    buffer
                    for _, value in file_rows
                    for buffer in get_buffers(storage, value)
                )
            file_system.create_dir(target_path.rpartition("/")[0])
            file_system.move(temp_path, target_path)

    folders.make_dirs(spark, root)
    folders.make_dirs(spark, staging_path)
    try:
        run_per_partition(df, write_partition)
    finally:
        staging_folder.remove()


def write_files(pieces: DataFrame, folder: str) -> None:
    """Write (relative path, bytes) rows to files. Rows for the same file must be contiguous in one partition."""
    _write_files_atomically(pieces, folder, lambda _, chunk: [chunk.as_buffer()])


def _read_chunks(storage: Storage, location: pa.Scalar) -> Iterator[pa.Buffer]:
    with storage.open(location.as_py()) as stream:
        while chunk := stream.read_buffer(_COPY_CHUNK_BYTES):
            yield chunk


def copy_files(files_df: DataFrame, folder: str) -> None:
    """Copy each file from its `location` to its `file_path` under `folder`."""
    _write_files_atomically(
        files_df.select("file_path", "location"), folder, _read_chunks
    )
