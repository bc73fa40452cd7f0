"""Stream a watched folder as one metadata row per incoming file.

Spark's file source is unsuitable for archives: it ignores empty files and names starting with `_` or `.`,
tracks every path in one process, and doesn't poll while a micro-batch is running. Instead, a separate
query lists the folder on the cluster and appends new files to an arrival log, which jobs read as a stream.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.operators.admission import AdmissionPolicy
from pagemill.scratch import ScratchTable
from pagemill.sources.archives import scan_archives
from pagemill.sources.files import BATCH_BYTES, find_files, with_location
from pagemill.sources.tables import column_names, read_appended
from pagemill.streaming.runner import QueryGroup, start_foreach_batch

DELIVERY_COLUMNS = (
    "file_path string, size_bytes long, modified_at timestamp, arrived_at timestamp"
)


@dataclass(frozen=True)
class WatchedFolder:
    """Watches a directory tree and records each file once in the arrival `log`.

    Producers should move completed files into place, or keep an upload marker in the name while writing.
    A file's arrival time is when it is first discovered. If producers maintain a `delivery_log` (a Parquet
    folder with the DELIVERY_COLUMNS schema and one row per file), any timestamps it contains at discovery
    take precedence.
    """

    spark: SparkSession
    folder: str
    log: str
    delivery_log: str | None = None
    batch_bytes: int = BATCH_BYTES

    def look(self, after_downtime: bool = False) -> None:
        """Poll for new files and log them oldest first, in part files covering about `batch_bytes` of archives.

        Arrival times during downtime are unknown, so `after_downtime` uses the modification time (age 0).
        """
        listed_files = find_files(self.spark, self.folder)
        new_files = listed_files.join(
            read_appended(self.spark, self.log, DELIVERY_COLUMNS),
            "file_path",
            "left_anti",
        )
        timestamped = new_files.withColumn(
            "arrived_at", col("modified_at") if after_downtime else current_timestamp()
        )
        staged = ScratchTable(
            timestamped.select(column_names(DELIVERY_COLUMNS)), size=F.sum("size_bytes")
        )
        try:
            folders.make_dirs(self.spark, self.log)
            if staged.count:
                num_partitions = min(
                    max(math.ceil(staged.totals["size"] / self.batch_bytes), 1),
                    staged.count,
                )
                poll_number = (
                    folders.get_latest_folder_number(self.spark, self.log, "look") or 0
                ) + 1
                partitioned = self._as_delivered(staged.rows).repartitionByRange(
                    num_partitions, "arrived_at", "file_path"
                )
                folders.publish_atomically(
                    self.spark,
                    folders.numbered_folder_path(self.log, "look", poll_number),
                    partitioned.write.parquet,
                )
        finally:
            staged.drop()

    def arrivals(self) -> DataFrame:
        """Stream the arrival log as DELIVERY_COLUMNS plus location, one part file per micro-batch."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=1
        )
        return with_location(
            reader.load(folders.escape_glob(self.log), "parquet", DELIVERY_COLUMNS),
            self.folder,
        )

    def feed(
        self, start_job: Callable[[DataFrame], StreamingQuery], interval: str | None
    ) -> QueryGroup:
        """Start a job on the arrival stream and poll for new files every `interval`, even while the job is busy."""
        self.look(after_downtime=True)
        queries = [start_job(self.arrivals())]
        if interval:
            ticks = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            queries.append(
                start_foreach_batch(ticks, lambda *_: self.look(), self.log, interval)
            )
        return QueryGroup(queries)

    def _as_delivered(self, files: DataFrame) -> DataFrame:
        """Override file timestamps with those in the delivery log, where available.

        The log is read after the folder is listed, so it includes every entry written before a file arrived.
        """
        if self.delivery_log is None:
            return files
        deliveries = read_appended(self.spark, self.delivery_log, DELIVERY_COLUMNS)
        delivery_times = deliveries.groupBy("file_path").agg(
            expr("min(struct(arrived_at, modified_at)) AS logged")
        )
        overrides = {
            name: coalesce(f"logged.{name}", name)
            for name in ("modified_at", "arrived_at")
        }
        return (
            files.join(delivery_times, "file_path", "left")
            .withColumns(overrides)
            .drop("logged")
        )


def watch_archives(
    spark: SparkSession, folder: str, output_folder: str, **options
) -> WatchedFolder:
    """Create a watcher for `folder` that stores its arrival log under the job's `output_folder`."""
    return WatchedFolder(spark, folder, f"{output_folder}/_arrivals/log", **options)


def filter_admitted_archives(
    arrivals: DataFrame, admission: AdmissionPolicy
) -> DataFrame:
    return admission.decide(arrivals).where("decision = 'taken'")


def read_warc_stream(
    arrivals: DataFrame, admission: AdmissionPolicy, **options
) -> DataFrame:
    """Read records from admitted archives as a streaming DataFrame, for custom jobs started with `feed`."""
    return scan_archives(filter_admitted_archives(arrivals, admission), **options)
