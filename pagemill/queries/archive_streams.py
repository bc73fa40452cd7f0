"""Streaming jobs on archives, run against a replay of the deliveries in a dataset's warc_files table."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pagemill import folders
from pagemill.operators.admission import AdmissionPolicy
from pagemill.plans import page_folders
from pagemill.plans.batch import run_batch
from pagemill.queries.archive_jobs import FIRST_RUN_CUTOFF, summarize_records
from pagemill.scratch import scratch_folder
from pagemill.sources.tables import read_parquet, read_table
from pagemill.streaming import archives
from pagemill.streaming.arrivals import DELIVERY_COLUMNS
from pagemill.streaming.replay import ArchiveInbox, replay_table

# Default admission policy for replayed deliveries.
REPLAY_ADMISSION = AdmissionPolicy(start=datetime(2017, 1, 9, 3, tzinfo=UTC))


def _create_populated_inbox(spark: SparkSession, data_dir: str) -> ArchiveInbox:
    inbox = ArchiveInbox.create(spark)
    inbox.deliver(read_table(spark, data_dir, "warc_files"))
    return inbox


def _extract_available(
    inbox: ArchiveInbox, output_folder: str, admission: AdmissionPolicy
) -> None:
    archives.start_extraction(
        inbox.spark,
        inbox.folder,
        output_folder,
        admission=admission,
        delivery_log=inbox.delivery_log,
        interval=None,
    ).awaitTermination()


def stream_archives_to_text_folders(
    spark: SparkSession, data_dir: str, admission: AdmissionPolicy = REPLAY_ADMISSION
) -> DataFrame:
    """Run the streaming job and return the pages in its output folders."""
    output_folder = scratch_folder(spark, "pages")
    _extract_available(
        _create_populated_inbox(spark, data_dir), output_folder, admission
    )
    return page_folders.read_page_folders(spark, output_folder).select(
        "page_key", "html"
    )


def stream_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    admission: AdmissionPolicy = REPLAY_ADMISSION,
    stop_at: datetime = FIRST_RUN_CUTOFF,
) -> DataFrame:
    """Stop the streaming job, resume it six hours later, and return each page with the run that wrote it."""
    warc_files = read_table(spark, data_dir, "warc_files")
    before_stop = col("arrived_at") < stop_at
    inbox = ArchiveInbox.create(spark)
    output_folder = scratch_folder(spark, "pages")

    inbox.deliver(warc_files.where(before_stop))
    _extract_available(inbox, output_folder, admission)
    last_before_stop = max(
        folders.list_child_names(spark, output_folder, "out_"), default=""
    )

    inbox.deliver(warc_files.where(~before_stop))
    _extract_available(
        inbox, output_folder, replace(admission, start=stop_at + timedelta(hours=6))
    )

    run_no = when(col("out_folder") <= last_before_stop, 1).otherwise(2).alias("run_no")
    return page_folders.read_page_folders(spark, output_folder).select(
        run_no, "page_key", "html"
    )


def backfill_skipped_archives(
    spark: SparkSession, data_dir: str, admission: AdmissionPolicy = REPLAY_ADMISSION
) -> DataFrame:
    """Backfill the archives that the streaming job skips as too old, and return their pages."""
    inbox = _create_populated_inbox(spark, data_dir)
    decisions = admission.decide(
        read_parquet(spark, inbox.delivery_log, DELIVERY_COLUMNS)
    )
    pages = page_folders.run_backfill(
        decisions, inbox.folder, scratch_folder(spark, "pages")
    )
    return pages.selectExpr(
        "source_file AS file_path",
        "record_index",
        "decision AS skip_reason",
        "page_key",
        "html",
    )


def reconcile_batch_and_stream(
    spark: SparkSession, data_dir: str, admission: AdmissionPolicy = REPLAY_ADMISSION
) -> DataFrame:
    """Run the batch and streaming jobs on the same archives and return the pages whose counts differ."""
    inbox = _create_populated_inbox(spark, data_dir)
    batch_output = scratch_folder(spark, "pages")
    stream_output = scratch_folder(spark, "pages")
    run_batch(spark, inbox.folder, batch_output)
    _extract_available(inbox, stream_output, admission)
    return page_folders.reconcile(spark, batch_output, stream_output)


def stream_file_admission(
    spark: SparkSession, data_dir: str, admission: AdmissionPolicy = REPLAY_ADMISSION
) -> DataFrame:
    """Return the streaming job's admission decision for each arriving archive, including any skip reason."""
    log_folder = scratch_folder(spark, "admissions")
    arrivals = read_table(spark, data_dir, "warc_files").drop("file_bytes")
    replay_table(
        arrivals,
        "arrived_at",
        lambda stream: archives.start_admission_log(
            stream, log_folder, admission, None
        ),
    )
    return archives.read_admission_log(spark, log_folder)


def stream_archive_records(
    spark: SparkSession, data_dir: str, stop_at: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Stream the records of all fully uploaded archives into a table, with one restart, and list them."""
    warc_files = read_table(spark, data_dir, "warc_files")
    before_stop = col("arrived_at") < stop_at
    inbox = ArchiveInbox.create(spark)
    table_folder = scratch_folder(spark, "records")
    for arrival_filter in (before_stop, ~before_stop):
        inbox.deliver(warc_files.where(arrival_filter))
        inbox.replay(
            lambda arrivals: archives.start_record_table(arrivals, table_folder, None),
            table_folder,
        )
    return summarize_records(archives.read_record_table(spark, table_folder))


def stream_interval_volume(
    spark: SparkSession, data_dir: str, admission: AdmissionPolicy = REPLAY_ADMISSION
) -> DataFrame:
    """Count the streaming job's archives, bytes and pages for each ten-second window that produces output."""
    inbox = _create_populated_inbox(spark, data_dir)
    table_folder = scratch_folder(spark, "volumes")
    inbox.replay(
        lambda arrivals: archives.start_volume_monitor(
            arrivals, table_folder, admission, None
        ),
        table_folder,
    )
    return archives.read_volumes(spark, table_folder)
