"""Integrity checks on raw records and recovery from extraction errors. Each record is counted once."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import recovery
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import select_keyed_records, with_html
from pagemill.operators.http import with_http
from pagemill.reports import archives as reports
from pagemill.sources.tables import read_table


def verify_block_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each record's block against the digest written by the crawler."""
    return reports.check_block_digests(read_table(spark, data_dir, "warc_records"))


def truncated_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose stored body length differs from their Content-Length header."""
    return reports.find_length_mismatches(read_table(spark, data_dir, "warc_records"))


def resolve_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve revisit records to pages using the responses they reference."""
    return recovery.resolve_revisit_pages(read_table(spark, data_dir, "warc_records"))


def unwrap_encoded_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages after decoding chunked and gzip-encoded bodies."""
    records = select_keyed_records(
        with_http(read_table(spark, data_dir, "warc_records"))
    )
    pages = with_html(
        recovery.decode_http_bodies(records.dropDuplicates(["record_no"]))
    )
    return pages.select("record_no", "page_key", "outcome", "html")


def rescue_meta_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pages using their meta tag's charset when the HTTP header's is missing or unusable."""
    pages = recovery.recover_pages_by_meta_charset(
        read_table(spark, data_dir, "http_records")
    )
    return pages.select(
        "capture_id", "page_key", "was_rejected", "charset", "html"
    ).distinct()


def fallback_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available fallback timestamp for each page without a fetch time."""
    pages = select_keyed_records(read_table(spark, data_dir, "http_records"))
    undated = with_pushdown_barrier(pages, "fetched_at").where("fetched_at IS NULL")
    captures = undated.select("capture_id", "http_date", "warc_date").distinct()
    return recovery.with_fallback_time(captures).select(
        "capture_id", "best_time", "time_source"
    )
