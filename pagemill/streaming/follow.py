"""Streaming consumers that incrementally update a table, each mapped to its source type."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.operators.admission import AdmissionPolicy
from pagemill.sources.files import watch_files
from pagemill.sources.page_files import watch_lines
from pagemill.sources.tables import TABLE_COLUMNS
from pagemill.streaming import activity, archives, monitoring, pages
from pagemill.streaming.arrivals import watch_archives
from pagemill.streaming.runner import DEFAULT_INTERVAL, QueryGroup

# Each job's source is one of: archives, archives with an admission policy, text output, or a record table.
CONSUMER_JOBS: dict[str, tuple[str, Callable[..., StreamingQuery]]] = {
    "records": ("archives", archives.start_record_table),
    "admissions": ("admitted", archives.start_admission_log),
    "volumes": ("admitted", archives.start_volume_monitor),
    "host-totals": ("lines", monitoring.start_host_totals),
    "hourly-outcomes": ("http_records", monitoring.start_hourly_outcomes),
    "frequent-hosts": ("http_records", monitoring.start_frequent_hosts),
    "distinct-captures": ("http_records", pages.start_distinct_captures),
    "live-store": ("http_records", pages.start_store_updates),
    "host-visits": ("http_records", activity.start_host_visits),
    "request-pairs": ("warc_records", activity.start_request_pairing),
}


def start_consumer(
    spark: SparkSession,
    job: str,
    input_folder: str,
    output_folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    *,
    admission: AdmissionPolicy = AdmissionPolicy(),
    stream_output: str | None = None,
    separator: str | None = None,
) -> StreamingQuery | QueryGroup:
    """Start one of CONSUMER_JOBS.

    Given the `stream_output` of a streaming job on the same archives, the consumer reuses that job's
    arrival log and initial start time, so both agree on every file. Otherwise it maintains its own.
    """
    source, start_job = CONSUMER_JOBS[job]
    start = partial(start_job, folder=output_folder, interval=interval)
    if source in TABLE_COLUMNS:
        return start(watch_files(spark, input_folder, "parquet", TABLE_COLUMNS[source]))
    if source == "lines":
        return start(watch_lines(spark, input_folder), separator=separator)

    watcher = watch_archives(spark, input_folder, stream_output or output_folder)
    if stream_output and not folders.exists(spark, watcher.log):
        raise FileNotFoundError(f"no streaming job has been started on {stream_output}")
    if source == "admitted":
        policy = archives.resolve_admission_start(
            spark, stream_output or output_folder, admission, store=not stream_output
        )
        start = partial(start, admission=policy)
    return start(watcher.arrivals()) if stream_output else watcher.feed(start, interval)
