"""Parquet tables that are published atomically, so readers never see a partial write."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagemill import folders
from pagemill.session import sql_settings
from pagemill.sources.tables import column_names, read_appended, read_parquet


def write_side_by_side(rows: DataFrame, folder: str, table_name: Column) -> None:
    """Partition rows into multiple tables at `<folder>/table=<name>` in a single pass, without caching."""
    with sql_settings(
        rows.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}
    ):
        rows.withColumn("table", table_name).write.partitionBy("table").parquet(folder)


def read_side_table(
    spark: SparkSession, folder: str, table_name: str, schema: str
) -> DataFrame:
    """Read one table written by `write_side_by_side`. The result is empty if no rows were written to it."""
    return (
        read_parquet(spark, folder, f"{schema}, table string")
        .where(col("table") == table_name)
        .drop("table")
    )


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Replace a dataset by publishing its next version, and return that version's path.

    Readers use `current_version`, so they see the previous version until the new one is complete.
    Expiring old versions is left to the dataset's owner.
    """
    next_version = (folders.get_latest_folder_number(spark, folder, "version") or 0) + 1
    target_path = folders.numbered_folder_path(folder, "version", next_version)
    if not folders.publish_atomically(spark, target_path, write_fn):
        raise FileExistsError(f"another job has just published {target_path}")
    return target_path


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version, or a nonexistent path if no version has been published."""
    return folders.numbered_folder_path(
        folder,
        "version",
        folders.get_latest_folder_number(spark, folder, "version") or 0,
    )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table for streaming micro-batches, with write cost proportional to batch size.

    `combine` defines the merge: it reduces rows with the table's schema to the table's content, and
    must be associative. Rewriting the table for every micro-batch would get more expensive as it grows,
    so each batch is stored alongside the base and merged with it at read time. Once the batches exceed
    the base in size, they are compacted into a new generation.
    """

    spark: SparkSession
    folder: str
    columns: str
    combine: Callable[[DataFrame], DataFrame]

    def seed(self, rows: DataFrame) -> None:
        """Initialize a new table with `rows`. Do nothing if the table already exists."""
        if self._first_unfolded_batch() is None:
            self._start_generation(0, rows)

    def merge(self, rows: DataFrame, batch_id: int) -> bool:
        """Merge a micro-batch idempotently. Return True if it is new, or False if it was already merged."""
        first_batch_id = self._first_unfolded_batch()
        if first_batch_id is None:
            return self._start_generation(batch_id + 1, self.combine(rows))
        if batch_id < first_batch_id:
            return False
        generation_path = folders.numbered_folder_path(
            self.folder, "generation", first_batch_id
        )
        target_path = folders.numbered_folder_path(generation_path, "batch", batch_id)
        is_new = folders.publish_atomically(
            self.spark, target_path, self.combine(rows).write.parquet
        )
        if folders.get_size_bytes(
            self.spark, generation_path
        ) > 2 * folders.get_size_bytes(self.spark, f"{generation_path}/base"):
            self._start_generation(batch_id + 1, self.read())
        return is_new

    def read(self) -> DataFrame:
        generation_path = folders.numbered_folder_path(
            self.folder, "generation", self._first_unfolded_batch() or 0
        )
        rows = read_appended(self.spark, generation_path, self.columns)
        return (
            self.combine(rows)
            if folders.list_child_names(self.spark, generation_path, "batch-")
            else rows
        )

    def _first_unfolded_batch(self) -> int | None:
        return folders.get_latest_folder_number(self.spark, self.folder, "generation")

    def _start_generation(self, first_batch_id: int, base_df: DataFrame) -> bool:
        target_path = folders.numbered_folder_path(
            self.folder, "generation", first_batch_id
        )
        return folders.publish_atomically(
            self.spark,
            target_path,
            lambda staging_path: base_df.write.parquet(f"{staging_path}/base"),
        )


def create_sum_table(
    spark: SparkSession, folder: str, key_schema: str, value_schema: str
) -> MergedTable:
    """Create a table that sums values by key. It keeps no streaming state, so late data is never dropped."""

    def sum_by_key(rows: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in column_names(value_schema))
        return rows.groupBy(column_names(key_schema)).agg(*sum_exprs)

    return MergedTable(spark, folder, f"{key_schema}, {value_schema}", sum_by_key)
