"""Streaming jobs for incoming archives: page extraction, record ingestion and monitoring."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.functions import dates
from pagemill.operators.admission import AdmissionPolicy
from pagemill.plans.batch import archive_pages
from pagemill.plans.page_folders import write_micro_batch
from pagemill.sinks.page_files import TAB
from pagemill.sinks.tables import MergedTable, create_sum_table
from pagemill.sources.archives import RECORD_HEADERS, BlockRequirement, scan_archives
from pagemill.sources.files import BATCH_BYTES
from pagemill.sources.tables import column_names, read_appended
from pagemill.streaming.arrivals import filter_admitted_archives, watch_archives
from pagemill.streaming.runner import (
    DEFAULT_INTERVAL,
    QueryGroup,
    append_batch,
    cached,
    start_foreach_batch,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

_RECORD_COLUMNS = (
    f"source_file string, record_index long, {', '.join(f'{name} string' for name in RECORD_HEADERS)}, "
    "warc_date timestamp, block binary, block_bytes long, block_md5 string, damaged boolean, read_error string"
)


def resolve_admission_start(
    spark: SparkSession,
    output_folder: str,
    admission: AdmissionPolicy,
    store: bool = True,
) -> AdmissionPolicy:
    """Return the policy with the first run's start time, so files delivered during downtime aren't treated as old.

    If this output has no saved start time and `store` is True, persist `admission.start`, defaulting to now.
    """
    folder = f"{output_folder}/_first_start"
    if not store and not folders.exists(spark, folder):
        return admission
    micros = (
        (admission.start or datetime.now(UTC)).astimezone(UTC) - _EPOCH
    ) // _MICROSECOND
    return replace(
        admission,
        start=_EPOCH
        + folders.get_or_store_number(spark, folder, micros) * _MICROSECOND,
    )


def start_extraction(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    separator: str = TAB,
    admission: AdmissionPolicy = AdmissionPolicy(),
    new_files_only: bool = True,
    delivery_log: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    interval: str | None = DEFAULT_INTERVAL,
    legacy: bool = True,
) -> QueryGroup:
    """Extract pages from incoming archives and write them as gzip text, one folder per micro-batch.

    In-progress uploads and files that are too old on arrival are skipped. With `new_files_only`, so are
    files modified before the job's initial start time (`admission.start`, defaulting to now). Every
    decision is logged (see `read_logged_decisions`) so that `run_backfill` can process skipped files.
    Files that are corrupt or deleted before processing don't fail the job.
    """
    folders.require_non_empty_paths(
        input_folder=input_folder, output_folder=output_folder
    )
    policy = (
        resolve_admission_start(spark, output_folder, admission)
        if new_files_only
        else replace(admission, start=None)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_micro_batch(
            policy.decide(batch),
            batch_id,
            input_folder,
            output_folder,
            separator,
            legacy,
        )

    watcher = watch_archives(
        spark,
        input_folder,
        output_folder,
        delivery_log=delivery_log,
        batch_bytes=batch_bytes,
    )
    return watcher.feed(
        lambda arrivals: start_foreach_batch(
            arrivals, write_batch, output_folder, interval
        ),
        interval,
    )


def start_admission_log(
    arrivals: DataFrame,
    folder: str,
    admission: AdmissionPolicy,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Log the admission decision for each incoming file without reading its contents."""

    def append_decisions(batch: DataFrame, batch_id: int) -> bool:
        return append_batch(batch, folder, batch_id)

    decisions = admission.decide(arrivals).select(
        "file_path", "decision", "age_seconds"
    )
    return start_foreach_batch(decisions, append_decisions, folder, interval)


def read_admission_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(
        spark, folder, "file_path string, decision string, age_seconds long"
    )


def start_record_table(
    arrivals: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append the records and blocks of every fully uploaded archive to a table, regardless of file age."""

    def append_records(archives: DataFrame, batch_id: int) -> bool:
        with cached(archives):
            records = scan_archives(archives, missing_ok=True)
            return append_batch(
                records.select(column_names(_RECORD_COLUMNS)), folder, batch_id
            )

    return start_foreach_batch(
        filter_admitted_archives(arrivals, AdmissionPolicy(max_age=None)),
        append_records,
        folder,
        interval,
    )


def read_record_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder, _RECORD_COLUMNS)


def _volume_table(spark: SparkSession, folder: str) -> MergedTable:
    return create_sum_table(
        spark,
        folder,
        "interval_start timestamp",
        "files long, input_bytes long, pages long",
    )


def start_volume_monitor(
    arrivals: DataFrame,
    folder: str,
    admission: AdmissionPolicy,
    interval: str | None = DEFAULT_INTERVAL,
    period_seconds: int = 10,
) -> StreamingQuery:
    """Aggregate file, byte and page counts of admitted archives by arrival period.

    Totals are merged into the table rather than kept in streaming state, so late files are always counted.
    """
    table = _volume_table(arrivals.sparkSession, folder)

    def merge_batch(archives: DataFrame, batch_id: int) -> bool:
        with cached(archives):
            files = archives.selectExpr("interval_start", "1L", "size_bytes", "0L")
            pages = archive_pages(
                archives,
                carry=["interval_start"],
                needs=BlockRequirement.HEADS,
                missing_ok=True,
            )
            metrics = files.union(pages.selectExpr("interval_start", "0L", "0L", "1L"))
            return table.merge(
                metrics.toDF("interval_start", "files", "input_bytes", "pages"),
                batch_id,
            )

    period = dates.period_start("arrived_at", seconds=period_seconds)
    admitted = filter_admitted_archives(arrivals, admission).withColumn(
        "interval_start", period
    )
    return start_foreach_batch(admitted, merge_batch, folder, interval)


def read_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Read volume metrics for periods that produced at least one page."""
    return _volume_table(spark, folder).read().where("pages > 0")
