"""Extraction, host and link reports for a crawl dataset."""

from pyspark.sql import DataFrame, SparkSession

from pagemill.operators.extraction import extract_pages
from pagemill.reports import archives, extraction, hosts, links
from pagemill.scratch import materialize, scratch_folder
from pagemill.sources.tables import read_table


def http_header_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a crawl's response headers, how often they repeat, and their most common values."""
    return archives.summarize_headers(read_table(spark, data_dir, "warc_records"))


def extraction_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archive's extracted pages and its rejected records by reason."""
    return extraction.count_outcomes_by_archive(
        read_table(spark, data_dir, "http_records")
    )


def content_type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crawl size by media type, including the HTML that the case-sensitive filter misses."""
    return extraction.summarize_media_types(read_table(spark, data_dir, "http_records"))


def charset_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize declared charsets, which ones cause dropped pages, and how many pages have decoding errors."""
    return extraction.summarize_charsets(read_table(spark, data_dir, "http_records"))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page keys shared by multiple captures, with the cause of each collision."""
    return extraction.find_key_collisions(read_table(spark, data_dir, "http_records"))


def separator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conflicts that each candidate separator would cause in text output of these pages."""
    return extraction.count_separator_conflicts(
        extract_pages(read_table(spark, data_dir, "http_records"))
    )


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 rejected records per reason for manual review."""
    return extraction.sample_rejects_by_reason(
        read_table(spark, data_dir, "http_records")
    )


def crawl_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and new addresses per crawl day."""
    return extraction.compute_daily_growth(read_table(spark, data_dir, "http_records"))


def approx_body_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate body size quantiles by media type, for sizing extraction runs."""
    return extraction.estimate_body_size_quantiles(
        read_table(spark, data_dir, "http_records")
    )


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extracted pages by host."""
    return hosts.summarize_pages_by_host(read_table(spark, data_dir, "http_records"))


def date_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reliability of each host's Date headers, which page keys depend on."""
    return hosts.audit_clock_skew(read_table(spark, data_dir, "http_records"))


def flatten_damage_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hosts that need the corrected extraction because removing bare line feeds joins adjacent text."""
    return hosts.measure_flattening_errors(read_table(spark, data_dir, "http_records"))


def longest_lines_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest output lines for each host."""
    return hosts.find_longest_lines(read_table(spark, data_dir, "http_records"))


def approx_addresses_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store address sketches by host and month, and estimate monthly and total distinct counts from them."""
    sketch_folder = scratch_folder(spark, "sketches")
    hosts.save_address_sketches(
        read_table(spark, data_dir, "http_records"), sketch_folder
    )
    return hosts.estimate_distinct_addresses(spark, sketch_folder)


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the host link graph, flagging linked hosts that are missing from the crawl."""
    return links.host_links(read_table(spark, data_dir, "http_records"))


def host_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by the links between them."""
    return links.host_ranks(read_table(spark, data_dir, "http_records"))


def missing_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the frontier for a follow-up crawl: linked addresses never fetched successfully."""
    return materialize(
        links.unfetched_targets(read_table(spark, data_dir, "http_records"))
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect chain to its final target, a dead end or a loop."""
    return links.redirect_outcomes(read_table(spark, data_dir, "http_records"))


def host_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host names that permanent redirects identify as aliases of the same site."""
    return links.alias_groups(read_table(spark, data_dir, "http_records"))


def discovery_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URI's crawl depth, in hops from a seed URL."""
    return links.discovery_paths(read_table(spark, data_dir, "warc_records"))
