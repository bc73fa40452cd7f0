"""Per-host reports. Host names are lowercased, and a missing host is reported as an empty string."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    expr,
    hll_sketch_agg,
    lit,
    substring_index,
)

from pagemill.functions import dates, text, urls
from pagemill.operators.extraction import extract_pages
from pagemill.operators.grouping import top_n_per_group, lower_median
from pagemill.scratch import materialize
from pagemill.sources.tables import read_parquet

# 2 ** 14 registers: at most 16 kB per sketch, with a standard error under 1%.
_SKETCH_PRECISION = 14
_SKETCH_COLUMNS = "host string, crawl_month string, pages long, sketch binary"


def _host_column() -> Column:
    return urls.host_name("host").alias("host")


def _deduplicate_captures(pages: DataFrame, *exprs: str) -> DataFrame:
    """Select the capture ID, host and given SQL expressions, then drop duplicate rows."""
    return pages.select("capture_id", _host_column(), *map(expr, exprs)).distinct()


def summarize_pages_by_host(records: DataFrame) -> DataFrame:
    """Report each host's page, address, redirect, error and empty-page counts, HTML size and fetch time range."""
    captures = _deduplicate_captures(
        extract_pages(records),
        "address",
        "http_status",
        "fetched_at",
        "length(html) AS chars",
    )
    return captures.groupBy("host").agg(
        expr("count(*) AS pages"),
        expr("count(DISTINCT address) AS addresses"),
        expr("count_if(http_status BETWEEN 300 AND 399) AS redirect_pages"),
        expr("count_if(http_status >= 400) AS error_pages"),
        expr("count_if(chars = 0) AS empty_pages"),
        expr("sum(chars) AS html_chars"),
        expr("min(fetched_at) AS first_fetch"),
        expr("max(fetched_at) AS last_fetch"),
    )


def audit_clock_skew(records: DataFrame, max_skew_seconds: int = 300) -> DataFrame:
    """Count missing and unparseable Date headers per host, and measure clock skew relative to the crawler."""
    captures = _deduplicate_captures(
        extract_pages(records),
        "http_date IS NULL AS missing",
        "http_date IS NOT NULL AND fetched_at IS NULL AS unreadable",
        "unix_seconds(fetched_at) - unix_seconds(warc_date) AS skew",
    )
    counts = materialize(
        captures.groupBy("host", "missing", "unreadable", "skew").count()
    )
    totals = counts.groupBy("host").agg(
        expr("sum(count) AS pages"),
        expr("sum(if(missing, count, 0)) AS missing"),
        expr("sum(if(unreadable, count, 0)) AS unreadable"),
        expr(f"sum(if(abs(skew) > {max_skew_seconds:d}, count, 0)) AS far_off"),
    )
    medians = lower_median(counts, "host", "skew", "count").withColumnRenamed(
        "skew", "median_skew"
    )
    return totals.join(medians, "host", "left")


def measure_flattening_errors(records: DataFrame) -> DataFrame:
    """Count the line feeds removed by legacy flattening per host, and the removals that merge adjacent text."""
    pages = extract_pages(records).withColumn(
        "breaks", text.lone_line_feeds("body_text")
    )
    captures = _deduplicate_captures(
        pages, "size(breaks) AS lost", "size(array_remove(breaks, '')) AS glued"
    )
    return captures.groupBy("host").agg(
        expr("count(*) AS pages"),
        expr("sum(lost) AS lost_breaks"),
        expr("sum(glued) AS glued_breaks"),
        expr("count_if(glued > 0) AS glued_pages"),
    )


def find_longest_lines(records: DataFrame, per_host: int = 3) -> DataFrame:
    """Return each host's longest tab-separated output lines, ranked by size in bytes."""
    size_expr = "bigint(octet_length(page_key)) + 1 + octet_length(html) AS line_bytes"
    captures = _deduplicate_captures(extract_pages(records), "page_key", size_expr)
    longest = top_n_per_group(
        captures, "host", [desc("line_bytes"), "capture_id"], per_host, place="place"
    )
    return longest.select("host", "place", "capture_id", "page_key", "line_bytes")


def save_address_sketches(records: DataFrame, folder: str) -> None:
    """Append a crawl's page counts and HyperLogLog address sketches, grouped by host and month, to a table."""
    month = coalesce(
        substring_index(dates.utc_day("warc_date").cast("string"), "-", 2),
        lit("undated"),
    )
    sketches = (
        extract_pages(records)
        .groupBy(_host_column(), month.alias("crawl_month"))
        .agg(
            count("*").alias("pages"),
            hll_sketch_agg("address", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    sketches.write.mode("append").parquet(folder)


def estimate_distinct_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages and estimate distinct addresses from saved sketches, by host and month with an `all` rollup."""
    sketches = read_parquet(spark, folder, _SKETCH_COLUMNS)
    periods = sketches.withColumn(
        "crawl_month", expr("explode(array(crawl_month, 'all'))")
    )
    return periods.groupBy("host", "crawl_month").agg(
        expr("sum(pages) AS pages"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS addresses"),
    )
