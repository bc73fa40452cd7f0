"""Streaming queries on records and lines, run by replaying a dataset's tables in load order.

Each query is stopped and restarted from its checkpoint between replay batches.
"""

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators.page_lines import with_written_at
from pagemill.scratch import scratch_folder
from pagemill.sources.tables import read_table
from pagemill.streaming import activity, monitoring, pages
from pagemill.streaming.replay import replay_lines, replay_table


def stream_consume_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the streaming job's text output as a stream and compute running totals per host."""
    lines = with_written_at(read_table(spark, data_dir, "page_lines"))
    table_dir = scratch_folder(spark, "totals")
    replay_lines(
        lines,
        "written_at",
        lambda stream: monitoring.start_host_totals(stream, table_dir, None),
    )
    return monitoring.read_host_totals(spark, table_dir)


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and rejects by capture hour, dropping records that are undated or over 72 hours late."""
    records = read_table(spark, data_dir, "http_records")
    table_dir = scratch_folder(spark, "outcomes")
    replay_table(
        records,
        "loaded_at",
        lambda stream: monitoring.start_hourly_outcomes(stream, table_dir, None),
    )
    return monitoring.read_hourly_outcomes(spark, table_dir)


def stream_frequent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that account for at least 1% of all records, with their estimated counts."""
    records = read_table(spark, data_dir, "http_records").select(
        "loaded_at", "target_uri"
    )
    table_dir = scratch_folder(spark, "frequent-hosts")
    replay_table(
        records,
        "loaded_at",
        lambda stream: monitoring.start_frequent_hosts(stream, table_dir, None),
    )
    return monitoring.read_frequent_hosts(spark, table_dir)


def stream_drop_redelivered_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate captures and return each with the MD5 digest of its HTML."""
    records = read_table(spark, data_dir, "http_records")
    table_dir = scratch_folder(spark, "captures")
    replay_table(
        records,
        "loaded_at",
        lambda stream: pages.start_distinct_captures(stream, table_dir, None),
    )
    captures = pages.read_distinct_captures(spark, table_dir)
    return captures.selectExpr(
        "target_uri", "warc_date", "page_key", "md5(html) AS html_md5"
    )


def stream_upsert_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl stream into the page store and return the updated store."""
    records = read_table(spark, data_dir, "http_records")
    store = read_table(spark, data_dir, "page_store")
    table_dir = scratch_folder(spark, "store")
    replay_table(
        records,
        "loaded_at",
        lambda stream: pages.start_store_updates(stream, table_dir, None, store),
    )
    return pages.live_store(spark, table_dir).read()


def stream_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its response and latency, or with nulls if it has no response."""
    records = read_table(spark, data_dir, "warc_records").drop("block")
    table_dir = scratch_folder(spark, "pairs")
    replay_table(
        records,
        "loaded_at",
        lambda stream: activity.start_request_pairing(stream, table_dir, None),
    )
    return activity.read_request_pairs(spark, table_dir)


def stream_host_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the crawl by host and report each visit's yield. A gap of over 30 minutes ends a visit."""
    records = read_table(spark, data_dir, "http_records")
    table_dir = scratch_folder(spark, "visits")
    replay_table(
        records,
        "loaded_at",
        lambda stream: activity.start_host_visits(stream, table_dir, None),
    )
    return activity.visit_table(spark, table_dir).read()
