"""Queries that track page history within a dataset's crawl and against its page store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pagemill.operators import history, membership
from pagemill.operators.extraction import select_keyed_records
from pagemill.plans import page_store
from pagemill.scratch import materialize, scratch_folder
from pagemill.sources.tables import read_table

SNAPSHOT_MOMENT = datetime(2016, 10, 2, tzinfo=UTC)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_MOMENT
) -> DataFrame:
    """Return a point-in-time snapshot with the latest capture of each address up to `as_of`."""
    pages = history.get_latest_pages(
        read_table(spark, data_dir, "http_records"), as_of=as_of
    )
    return pages.select("address", "capture_id", "fetched_at", "http_status", "html")


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each page's version history with validity intervals."""
    return materialize(
        history.build_version_history(read_table(spark, data_dir, "http_records"))
    )


def upsert_page_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl into the page store, then publish and return the result."""
    store = read_table(spark, data_dir, "page_store")
    records = read_table(spark, data_dir, "http_records")
    output_dir = scratch_folder(spark, "store")
    page_store.run_upsert(store, records, output_dir)
    return page_store.read_store(spark, output_dir)


def diff_against_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify addresses as new, changed, unchanged or not recrawled relative to the page store."""
    store = read_table(spark, data_dir, "page_store")
    records = read_table(spark, data_dir, "http_records")
    return page_store.compare_with_store(store, records)


def screen_new_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the crawl's addresses against a saved Bloom filter of the store. False means definitely new."""
    bloom_filter_dir = scratch_folder(spark, "address-filter")
    membership.save_bloom_filter(
        read_table(spark, data_dir, "page_store"), "address", bloom_filter_dir
    )
    pages = select_keyed_records(read_table(spark, data_dir, "http_records"))
    addresses = pages.groupBy("address").agg(count("*").alias("pages"))
    return membership.with_membership(
        addresses, "address", bloom_filter_dir, into="maybe_stored"
    )
