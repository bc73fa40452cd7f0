"""Reports on extracted pages, rejected records, key collisions and separator conflicts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    instr,
    length,
    lit,
    percentile_approx,
    struct,
    unix_date,
)

from pagemill.functions import charsets, dates, digests
from pagemill.operators.extraction import (
    HTML_TYPE,
    REJECT_REASONS,
    extract_pages,
    filter_http,
    select_keyed_records,
    select_html,
    with_body_text,
    with_charset,
    with_reject_reason,
)
from pagemill.operators.grouping import top_n_per_group
from pagemill.operators.page_lines import LONG_SEPARATOR

CANDIDATE_SEPARATORS = {
    "tab": "\t",
    "stars": LONG_SEPARATOR,
    "colons": "::",
    "bar": "|",
}

_COLLISION_CAUSE_SQL = """
    CASE
        WHEN instants > 1 THEN 'stamp'
        WHEN uris > 1 THEN 'uri'
        WHEN instants = 0 THEN 'undated'
        ELSE 'repeat'
    END AS cause
"""


def count_outcomes_by_archive(records: DataFrame) -> DataFrame:
    """For each source_file its records, pages, rejects by reason, and rows loaded more than once."""
    captures = (
        with_reject_reason(records)
        .groupBy("source_file", "capture_id", "reject_reason")
        .count()
    )
    return captures.groupBy("source_file").agg(
        expr("count(*) AS records"),
        expr("count_if(reject_reason IS NULL) AS pages"),
        *(
            expr(f"count_if(reject_reason = '{reason}') AS {reason}")
            for reason in REJECT_REASONS
        ),
        expr("count_if(reject_reason IS NULL) / count(*) AS page_share"),
        expr("sum(count) - count(*) AS reloaded"),
    )


def summarize_media_types(records: DataFrame) -> DataFrame:
    """Count records, bytes, HTML filter matches and HTML records the filter misses, by media type."""
    captures = filter_http(records).select(
        "capture_id",
        charsets.media_type("content_type").alias("media_type"),
        expr("coalesce(length(body), 0) AS size"),
        expr(f"coalesce(contains(content_type, '{HTML_TYPE}'), false) AS passes"),
    )
    return (
        captures.distinct()
        .groupBy("media_type")
        .agg(
            expr("count(*) AS records"),
            expr("sum(size) AS body_bytes"),
            expr("count_if(passes) AS passing"),
            expr("count_if(NOT passes AND contains(media_type, 'html')) AS missed"),
        )
    )


def estimate_body_size_quantiles(
    records: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum body size for each media type.

    Percentiles come from mergeable sketches, with a rank error of at most `relative_error` times the row count.
    """
    sizes = (
        filter_http(records)
        .where("body IS NOT NULL")
        .select(
            charsets.media_type("content_type").alias("media_type"),
            expr("bigint(length(body)) AS size"),
        )
    )
    summary = sizes.groupBy("media_type").agg(
        expr("count(*) AS records"),
        percentile_approx("size", [0.5, 0.9, 0.99], int(1 / relative_error)).alias(
            "at"
        ),
        expr("max(size) AS max_bytes"),
    )
    return summary.selectExpr(
        "media_type",
        "records",
        "at[0] AS p50_bytes",
        "at[1] AS p90_bytes",
        "at[2] AS p99_bytes",
        "max_bytes",
    )


def summarize_charsets(records: DataFrame) -> DataFrame:
    """Count HTML records by charset, including how many default to it and how many contain U+FFFD once decoded."""
    decoded = with_body_text(
        with_charset(select_html(records).where("body IS NOT NULL"))
    )
    captures = decoded.selectExpr(
        "capture_id",
        "lower(charset) AS charset",
        "usable",
        "declared",
        "contains(body_text, '\N{REPLACEMENT CHARACTER}') AS replaced",
    )
    return (
        captures.distinct()
        .groupBy("charset")
        .agg(
            expr("bool_or(usable) AS usable"),
            expr("count(*) AS records"),
            expr("count_if(NOT declared) AS defaulted"),
            expr("count_if(replaced) AS replaced_records"),
        )
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find page keys shared by multiple captures and classify the cause of each collision."""
    captures = extract_pages(records).select(
        "capture_id",
        "page_key",
        "target_uri",
        "fetched_at",
        digests.fingerprint("html").alias("text"),
    )
    totals = (
        captures.distinct()
        .groupBy("page_key")
        .agg(
            expr("count(*) AS captures"),
            expr("count(DISTINCT target_uri) AS uris"),
            expr("count(DISTINCT fetched_at) AS instants"),
            expr("count(DISTINCT text) AS texts"),
        )
    )
    return totals.where("captures > 1").selectExpr("*", _COLLISION_CAUSE_SQL)


def count_separator_conflicts(
    pages: DataFrame, separators: Mapping[str, str] = CANDIDATE_SEPARATORS
) -> DataFrame:
    """For each named separator, count the pages that contain it and those whose line it would split too early.

    All candidates are counted in one pass over the pages.
    """
    key = col("page_key")
    counts = [
        struct(
            lit(name).alias("separator_name"),
            count("*").alias("pages"),
            count_if(key.contains(separator)).alias("in_key"),
            count_if(col("html").contains(separator)).alias("in_html"),
            count_if(
                instr(concat(key, lit(separator)), separator) <= length(key)
            ).alias("missplit"),
        )
        for name, separator in separators.items()
    ]
    return pages.agg(array(*counts).alias("candidates")).select(inline("candidates"))


def sample_rejects_by_reason(records: DataFrame, per_reason: int = 20) -> DataFrame:
    """Take a deterministic pseudorandom sample of rejects per reason by selecting the lowest capture ID hashes."""
    validated = with_reject_reason(records).select(
        "capture_id", "reject_reason", "source_file", "target_uri", "content_type"
    )
    rejects = validated.where("reject_reason IS NOT NULL").distinct()
    return top_n_per_group(
        rejects, "reject_reason", [expr("md5(string(capture_id))")], per_reason
    )


def compute_daily_growth(records: DataFrame) -> DataFrame:
    """Count pages, addresses and first-seen addresses per UTC crawl day, with running totals.

    Both windows, per address and global, have at most one row per day in each partition.
    """
    captures = select_keyed_records(records.where("warc_date IS NOT NULL")).select(
        "capture_id", "address", dates.utc_day("warc_date").alias("crawl_day")
    )
    address_days = captures.distinct().groupBy("address", "crawl_day").count()
    is_new = col("crawl_day") == F.min("crawl_day").over(Window.partitionBy("address"))
    daily_totals = (
        address_days.withColumn("is_new", is_new)
        .groupBy("crawl_day")
        .agg(
            expr("sum(count) AS pages"),
            expr("count(*) AS addresses"),
            expr("count_if(is_new) AS new_addresses"),
        )
    )
    date_window = Window.orderBy(unix_date("crawl_day"))
    return daily_totals.select(
        "*",
        F.sum("new_addresses").over(date_window).alias("total_addresses"),
        F.sum("pages").over(date_window.rangeBetween(-29, 0)).alias("pages_30d"),
    )
