"""Capture history per address: latest page, point-in-time lookup and version history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, md5

from pagemill.functions.digests import fingerprint
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import extract_pages, select_keyed_records, with_html
from pagemill.operators.grouping import top_n_per_group
from pagemill.operators.ordered import PartitionedHistories


def get_latest_pages(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest page per address by fetched_at, breaking ties by the highest capture_id.

    Undated pages rank as the oldest. With `as_of`, undated pages and pages fetched after it are excluded.
    Deduplication runs first, so only the selected pages are decoded.
    """
    candidates = select_keyed_records(records).select(
        "address", "capture_id", "fetched_at", "http_status", "charset", "body"
    )
    if as_of is not None:
        candidates = with_pushdown_barrier(candidates, "fetched_at").where(
            col("fetched_at") <= as_of
        )
    newest_first = [desc_nulls_last("fetched_at"), desc("capture_id")]
    return with_html(top_n_per_group(candidates, "address", newest_first)).drop(
        "body", "body_text", "usable"
    )


def build_capture_histories(
    records: DataFrame, time_column: str
) -> PartitionedHistories:
    """Return each address's successful, non-empty captures, ordered by `time_column`, then capture_id.

    Page text is reduced to html_md5 before any shuffle. changed indicates whether the text differs from
    the previous capture, and previous_at is that capture's timestamp; both are null for the first capture.
    """
    pages = extract_pages(records.where("http_status = 200")).select(
        "address", "capture_id", time_column, "html"
    )
    valid_pages = with_pushdown_barrier(pages, time_column, "html").where(
        f"{time_column} IS NOT NULL AND html != ''"
    )
    captures = valid_pages.select(
        "address",
        "capture_id",
        time_column,
        md5("html").alias("html_md5"),
        fingerprint("html").alias("text"),
    )
    return (
        PartitionedHistories.of(
            captures.distinct(), "address", [time_column, "capture_id"]
        )
        .with_previous(previous_text="text", previous_at=time_column)
        .with_columns(changed=expr("text != previous_text"))
    )


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive identical captures.

    Returns address, version_no, html_md5, captures, valid_from and valid_to.
    """
    versioned = (
        build_capture_histories(records, "fetched_at")
        .with_columns(opens_version=expr("bigint(coalesce(changed, true))"))
        .with_running_sums(version_no="opens_version")
        .to_frame()
    )
    # Emit an extra row for each changed capture to close the previous version, which avoids a self-join.
    exploded = versioned.withColumn(
        "ends", expr("explode(if(changed, array(false, true), array(false)))")
    )
    return exploded.groupBy(
        "address", expr("version_no - bigint(ends) AS version_no")
    ).agg(
        expr("min(html_md5) FILTER (WHERE NOT ends) AS html_md5"),
        expr("count_if(NOT ends) AS captures"),
        expr("min(fetched_at) AS valid_from"),
        expr("min(fetched_at) FILTER (WHERE ends) AS valid_to"),
    )
