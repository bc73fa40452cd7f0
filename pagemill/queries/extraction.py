"""Queries for page extraction and its individual steps on a dataset's record tables. Duplicate rows are kept."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators import extraction
from pagemill.operators.http import with_http
from pagemill.plans.page_folders import read_page_folders
from pagemill.scratch import materialize, scratch_folder
from pagemill.sinks.page_files import write_pages
from pagemill.sources.page_files import read_sequence_files
from pagemill.sources.tables import read_table


def http_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HTTP status, content type, Date header, and body size and MD5 of each raw record."""
    return with_http(read_table(spark, data_dir, "warc_records")).selectExpr(
        "record_no",
        "has_http",
        "http_status",
        "content_type",
        "http_date",
        "bigint(length(body)) AS body_bytes",
        "md5(body) AS body_md5",
    )


def select_html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select HTTP records with an HTML content type and a valid URI, without reading their bodies."""
    html_records = extraction.select_html(read_table(spark, data_dir, "http_records"))
    return html_records.select("capture_id", "target_uri", "content_type")


def url_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's URI into protocol, host, path and query."""
    parsed = extraction.with_url_parts(read_table(spark, data_dir, "http_records"))
    return parsed.select("capture_id", "protocol", "host", "url_path", "url_query")


def fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's server-reported fetch time, or null if unavailable."""
    records = extraction.with_fetch_time(read_table(spark, data_dir, "http_records"))
    return records.select("capture_id", "fetched_at")


def page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address, key timestamp and page key of each record that has a URI."""
    records = read_table(spark, data_dir, "http_records").where(
        "target_uri IS NOT NULL"
    )
    return extraction.with_page_key(records).select(
        "capture_id", "address", "stamp", "page_key"
    )


def declared_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charset declared in each record's content type, falling back to the default."""
    records = extraction.with_charset(read_table(spark, data_dir, "http_records"))
    return records.select("capture_id", "charset", "declared")


def decode_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each HTML body to text using the record's charset."""
    html_records = extraction.with_charset(
        extraction.select_html(read_table(spark, data_dir, "http_records"))
    )
    return extraction.with_body_text(html_records).select(
        "capture_id", "charset", "usable", "body_text"
    )


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's reject reason, or null if it produces a page."""
    validated = extraction.with_reject_reason(
        read_table(spark, data_dir, "http_records")
    )
    return validated.select("capture_id", "source_file", "target_uri", "reject_reason")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract keyed, decoded, single-line pages in the exact format that existing consumers expect."""
    pages = extraction.extract_pages(read_table(spark, data_dir, "http_records"))
    return pages.select(
        "capture_id", "page_key", "address", "host", "fetched_at", "charset", "html"
    )


def extract_pages_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages with chronologically sortable key timestamps, preserving word boundaries at line breaks."""
    pages = extraction.extract_pages(
        read_table(spark, data_dir, "http_records"), legacy=False
    )
    return pages.select("capture_id", "page_key", "html")


def write_compressed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages once, write gzip and lz4 SequenceFiles and lz4 text, and return each output's page digests."""
    pages = materialize(extract_pages(spark, data_dir).select("page_key", "html"))

    def round_trip(file_format: str, codec: str) -> DataFrame:
        output_dir = scratch_folder(spark, "pages")
        write_pages(pages, output_dir, file_format, compression=codec)
        reader = read_sequence_files if file_format == "sequence" else read_page_folders
        format_expr = f"'{file_format}_{codec}' AS output_form"
        return reader(spark, output_dir).selectExpr(
            format_expr, "page_key", "md5(html) AS html_md5"
        )

    return reduce(
        DataFrame.union,
        [
            round_trip("sequence", "gzip"),
            round_trip("sequence", "lz4"),
            round_trip("text", "lz4"),
        ],
    )
