"""Replay historical data through the streaming jobs to backfill their tables for a completed crawl."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.scratch import scratch_folder, temporary_folder
from pagemill.sinks.archives import unpack_archives
from pagemill.sinks.files import write_files
from pagemill.sinks.page_files import build_line_file_chunks
from pagemill.sources.files import watch_files
from pagemill.sources.page_files import watch_lines
from pagemill.streaming.arrivals import watch_archives

Job = Callable[[DataFrame], StreamingQuery]


def _with_delivery_number(
    df: DataFrame, time_column: str, deliveries: int
) -> DataFrame:
    """Add a `delivery` column that buckets rows into equal-width intervals of `time_column`."""
    micros = unix_micros(time_column)
    start, end = (bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first())
    bucket_width = (end - start) // deliveries + 1
    return df.withColumn(
        "delivery",
        expr(
            f"coalesce((unix_micros({time_column}) - {start}L) DIV {bucket_width}L, 0)"
        ),
    )


def _replay_deliveries(
    spark: SparkSession,
    write: Callable[[str], object],
    read_stream: Callable[[str], DataFrame],
    job: Job,
) -> None:
    """Stage the deliveries, then move each into an inbox and run the job to completion from its checkpoint."""
    with temporary_folder(spark, "replay") as folder:
        staging = f"{folder}/waiting"
        inbox = f"{folder}/inbox"
        write(staging)
        folders.make_dirs(spark, f"{staging}/delivery=0")
        folders.make_dirs(spark, inbox)
        for name in sorted(
            folders.list_child_names(spark, staging, "delivery="),
            key=lambda name: (len(name), name),
        ):
            folders.move(spark, f"{staging}/{name}", f"{inbox}/{name}")
            job(read_stream(inbox)).awaitTermination()


def replay_table(
    df: DataFrame, time_column: str, job: Job, deliveries: int = 2
) -> None:
    """Replay a table through `job` in `time_column` order. The job must use `interval=None`."""
    spark = df.sparkSession
    writer = _with_delivery_number(df, time_column, deliveries).write.partitionBy(
        "delivery"
    )
    _replay_deliveries(
        spark,
        writer.parquet,
        lambda inbox: watch_files(spark, inbox, "parquet", df.schema),
        job,
    )


def replay_lines(
    lines: DataFrame, time_column: str, job: Job, deliveries: int = 2
) -> None:
    """Replay stored output lines like `replay_table`, delivering them as folders of text files."""
    spark = lines.sparkSession
    chunks = build_line_file_chunks(
        _with_delivery_number(lines, time_column, deliveries),
        expr("printf('delivery=%d/', delivery)"),
    )
    _replay_deliveries(
        spark, partial(write_files, chunks), partial(watch_lines, spark), job
    )


@dataclass(frozen=True)
class ArchiveInbox:
    """An input folder and its delivery log, populated from a table of packed archives."""

    spark: SparkSession
    folder: str
    delivery_log: str

    @classmethod
    def create(cls, spark: SparkSession) -> Self:
        return cls(
            spark, scratch_folder(spark, "inbox"), scratch_folder(spark, "deliveries")
        )

    def deliver(self, archives: DataFrame) -> None:
        unpack_archives(archives, self.folder)
        log = archives.selectExpr(
            "file_path",
            "bigint(length(file_bytes)) AS size_bytes",
            "modified_at",
            "arrived_at",
        )
        log.write.mode("append").parquet(self.delivery_log)

    def replay(self, job: Job, output_folder: str) -> None:
        """Run `job` on the archives delivered since its last run. The job must use `interval=None`."""
        source = watch_archives(
            self.spark, self.folder, output_folder, delivery_log=self.delivery_log
        )
        source.feed(job, None).awaitTermination()
