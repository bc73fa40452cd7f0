"""Streaming page tables built from HTTP records: deduplicated captures and the latest page per address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc_nulls_first,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from pagemill.functions.digests import fingerprint
from pagemill.operators.extraction import extract_pages
from pagemill.operators.grouping import top_n_per_group
from pagemill.operators.history import get_latest_pages
from pagemill.sinks.tables import MergedTable
from pagemill.sources.tables import TABLE_COLUMNS, column_names, read_appended
from pagemill.streaming.runner import (
    DEFAULT_INTERVAL,
    append_batch,
    start_foreach_batch,
)

_CAPTURE_COLUMNS = (
    "target_uri string, warc_date timestamp, page_key string, html string"
)


def deduplicate_new_captures(
    records: DataFrame, existing_digests: DataFrame
) -> DataFrame:
    """Return one page per distinct capture not in `existing_digests`, with its digest in the `capture` column.

    The digest covers the URI, capture time, page key and HTML. Duplicates are dropped within each task
    before the shuffle.
    """
    pages = extract_pages(records).select(column_names(_CAPTURE_COLUMNS))
    captured_at = expr("coalesce(string(unix_micros(warc_date)), '')")
    digest = fingerprint(concat_ws("\t", "target_uri", captured_at, "page_key", "html"))
    return (
        pages.withColumn("capture", digest)
        .dropDuplicates(["capture"])
        .join(existing_digests, "capture", "left_anti")
    )


def start_distinct_captures(
    records: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a query that appends each capture's page exactly once, however late its duplicates arrive.

    The output table serves as the deduplication state. Each micro-batch reads only the stored digests
    within its own capture time range, so Parquet predicate pushdown can skip the rest.
    """

    def append_new_captures(batch: DataFrame, batch_id: int) -> None:
        time_range = batch.selectExpr(
            "unix_micros(min(warc_date))", "unix_micros(max(warc_date))"
        ).first()
        in_range = col("warc_date").between(
            *(timestamp_micros(lit(bound or 0)) for bound in time_range)
        )
        stored = read_appended(
            batch.sparkSession, folder, "capture binary, warc_date timestamp"
        )
        append_batch(
            deduplicate_new_captures(
                batch, stored.where(in_range | isnull("warc_date"))
            ),
            folder,
            batch_id,
        )

    return start_foreach_batch(records, append_new_captures, folder, interval)


def read_distinct_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder, _CAPTURE_COLUMNS)


def _get_latest_per_address(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched page for each address.

    Ties prefer the page from the initial store (null `capture_id`), then the highest `capture_id`.
    """
    return top_n_per_group(
        pages,
        "address",
        [desc_nulls_last("fetched_at"), desc_nulls_first("capture_id")],
    )


def live_store(spark: SparkSession, folder: str) -> MergedTable:
    """Return the page store table maintained by `start_store_updates`."""
    return MergedTable(
        spark,
        folder,
        f"{TABLE_COLUMNS['page_store']}, capture_id long",
        _get_latest_per_address,
    )


def start_store_updates(
    records: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    initial_store: DataFrame | None = None,
) -> StreamingQuery:
    """Start a query that upserts pages into a page store, optionally seeded from `initial_store`.

    An older capture never overwrites a newer one.
    """
    table = live_store(records.sparkSession, folder)
    if initial_store is not None:
        table.seed(
            initial_store.selectExpr(
                *column_names(TABLE_COLUMNS["page_store"]), "bigint(NULL) AS capture_id"
            )
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        pages = get_latest_pages(batch).selectExpr(
            "address", "fetched_at", "charset AS charset_name", "html", "capture_id"
        )
        table.merge(pages, batch_id)

    return start_foreach_batch(records, upsert_batch, folder, interval)
