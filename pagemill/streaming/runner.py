"""Helpers for starting streaming queries with the settings and idempotent sinks shared by all jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.session import sql_settings
from pagemill.sinks.tables import MergedTable
from pagemill.sources.tables import column_names

DEFAULT_INTERVAL = "10 seconds"

# For state that grows with the crawl: RocksDB keeps it on disk, and changelog checkpoints store only the changes.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch at hand for a handler that reads it more than once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None,
    *,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its batch ID.

    The handler returns False for a batch it has already committed. That batch is still evaluated
    through the noop sink, because the query's state must advance past it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if handler(batch, batch_id) is False:
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode).foreachBatch(process_batch).trigger(**trigger)
    )
    with sql_settings(df.sparkSession, _LARGE_STATE_SETTINGS if large_state else {}):
        return writer.start(checkpointLocation=f"{folder}/_checkpoint")


@dataclass(frozen=True)
class QueryGroup:
    """A job's streaming queries, awaited and stopped as a unit."""

    members: list[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for any query to terminate, then stop the others. If it failed, raise its error."""
        try:
            while not any(query.awaitTermination(1) for query in self.members):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.members:
            query.stop()


def append_batch(df: DataFrame, folder: str, batch_id: int) -> bool:
    """Append a micro-batch to a Parquet table exactly once. Use `read_appended` to read the table."""
    return folders.publish_atomically(
        df.sparkSession,
        folders.numbered_folder_path(folder, "batch", batch_id),
        df.write.parquet,
    )


def totals_table(
    spark: SparkSession, folder: str, key_schema: str, value_schema: str
) -> MergedTable:
    """Return the target table for `start_totals`, which keeps each key's latest values by batch ID."""
    keys = column_names(key_schema)
    values = column_names(value_schema)

    def get_latest_per_key(df: DataFrame) -> DataFrame:
        latest = df.groupBy(*keys).agg(
            F.max(struct("batch_id", *values)).alias("newest")
        )
        return latest.select(*keys, "newest.*")

    return MergedTable(
        spark,
        folder,
        f"{key_schema}, batch_id long, {value_schema}",
        get_latest_per_key,
    )


def start_totals(
    totals: DataFrame,
    table: MergedTable,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a `totals_table`, writing only changed groups."""

    def upsert_batch(updates: DataFrame, batch_id: int) -> bool:
        return table.merge(
            updates.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )

    return start_foreach_batch(
        totals,
        upsert_batch,
        table.folder,
        interval,
        mode="update",
        large_state=large_state,
    )
