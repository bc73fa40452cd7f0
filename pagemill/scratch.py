"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pagemill import folders
from pagemill.session import sql_settings

# A table's shuffle files are not read again once it is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scratch_roots: dict[str, folders.RunScopedFolder] = {}
_intermediate_folders: ContextVar[list[folders.RunScopedFolder]] = ContextVar("steps")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return folders.qualify_path(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_scratch_root(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_roots:
        _scratch_roots[app_id] = folders.RunScopedFolder(
            spark, _get_checkpoint_dir(spark), "pagemill"
        )
    return _scratch_roots[app_id].path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch root without creating it."""
    return folders.RunScopedFolder(spark, _get_scratch_root(spark), label).path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path like `scratch_folder` and delete it when the context exits."""
    folder = folders.RunScopedFolder(spark, _get_scratch_root(spark), label)
    try:
        yield folder.path
    finally:
        folder.remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate tables, invalidating any DataFrames that depend on them."""
    root = _scratch_roots.pop(spark.sparkContext.applicationId, None)
    if root is not None:
        root.remove()


class ScratchTable:
    """A DataFrame materialized as Parquet to truncate its lineage and allow reuse without recomputation.

    `rows` reads the stored data. `count` is the row count, and `totals` holds the results of the
    named aggregates. Both are observed during the write, so no second pass is needed.
    """

    def __init__(self, source: DataFrame, **aggregates: Column):
        spark = source.sparkSession
        self._folder = folders.RunScopedFolder(spark, _get_scratch_root(spark), "table")
        _intermediate_folders.get([]).append(self._folder)
        observation = Observation()
        metrics = [column.alias(name) for name, column in aggregates.items()]
        with sql_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            source.observe(
                observation, expr("count(*) AS _rows"), *metrics
            ).write.parquet(self._folder.path)
        self.totals = dict(observation.get)
        self.count: int = self.totals.pop("_rows")
        self.rows = spark.read.schema(source.schema).parquet(
            folders.escape_glob(self._folder.path)
        )

    def drop(self) -> None:
        self._folder.remove()


def materialize(source: DataFrame) -> DataFrame:
    """Eagerly write `source` to a scratch table and return a DataFrame that reads it."""
    return ScratchTable(source).rows


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables that `build` created."""
    intermediates = []
    token = _intermediate_folders.set(intermediates)
    try:
        result = build()
    finally:
        _intermediate_folders.reset(token)
    materialized = materialize(result)
    for folder in intermediates:
        folder.remove()
    return materialized
