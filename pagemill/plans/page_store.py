"""The page store: the latest known page for each address, maintained across crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length, max_by, struct

from pagemill.functions.digests import fingerprint
from pagemill.operators.extraction import extract_pages
from pagemill.operators.history import get_latest_pages
from pagemill.sinks.tables import current_version, publish_version
from pagemill.sources.tables import TABLE_COLUMNS, read_appended, read_parquet

_MERGED_COLUMNS = f"{TABLE_COLUMNS['page_store']}, merge_action string"

_MERGE_ACTION_SQL = """
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN coalesce(crawled.fetched_at > stored.fetched_at, crawled.fetched_at IS NOT NULL) THEN 'updated'
        ELSE 'kept'
    END
"""

_CHANGE_TYPE_SQL = """
    CASE
        WHEN stored IS NULL THEN 'new'
        WHEN crawled IS NULL THEN 'unseen'
        WHEN stored.text = crawled.text THEN 'same'
        ELSE 'changed'
    END AS difference
"""


def merge_crawl(store: DataFrame, records: DataFrame) -> DataFrame:
    """Return the store with a crawl's pages upserted, plus merge_action. Only a later fetch replaces a page."""
    stored = store.selectExpr(
        "address", "struct(fetched_at, charset_name, html) AS stored"
    )
    crawled = get_latest_pages(records).selectExpr(
        "address", "struct(fetched_at, charset AS charset_name, html) AS crawled"
    )
    return (
        stored.join(crawled, "address", "full")
        .withColumn("merge_action", expr(_MERGE_ACTION_SQL))
        .withColumn("winner", expr("if(merge_action = 'kept', stored, crawled)"))
        .select("address", "winner.*", "merge_action")
    )


def run_upsert(store: DataFrame, records: DataFrame, store_folder: str) -> None:
    """Publish the merged store as the folder's next version, failing if it has duplicate addresses.

    `store` may be the folder's own current version, which remains unchanged and readable.
    """

    def write(staging_path: str) -> None:
        merge_crawl(store, records).write.parquet(staging_path)
        addresses = read_parquet(store.sparkSession, staging_path, "address string")
        duplicate = addresses.groupBy("address").count().where("count > 1").first()
        if duplicate:
            raise ValueError(
                f"the merged store would hold {duplicate.address!r} more than once"
            )

    publish_version(store.sparkSession, store_folder, write)


def read_store(spark: SparkSession, store_folder: str) -> DataFrame:
    """Read the store's current version, or return an empty DataFrame if none has been published."""
    return read_appended(spark, current_version(spark, store_folder), _MERGED_COLUMNS)


def compare_with_store(store: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each address as `new`, `changed`, `same` or `unseen` in a crawl, with both page lengths.

    Each page is reduced to a digest and a length map-side, to avoid shuffling page content.
    """
    summary = struct(
        fingerprint("html").alias("text"), length("html").cast("long").alias("chars")
    )
    captures = extract_pages(records).select(
        "address", "fetched_at", "capture_id", summary.alias("crawled")
    )
    latest = captures.groupBy("address").agg(
        max_by("crawled", struct("fetched_at", "capture_id")).alias("crawled")
    )
    joined = store.select("address", summary.alias("stored")).join(
        latest, "address", "full"
    )
    return joined.selectExpr(
        "address",
        _CHANGE_TYPE_SQL,
        "stored.chars AS stored_chars",
        "crawled.chars AS crawl_chars",
    )
