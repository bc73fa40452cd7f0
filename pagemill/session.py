"""Spark session configuration.

The library works with any classic session. It applies the settings it needs through the
`enable_*` functions, and none of its results depend on the session's time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without these, `decode` accepts only seven charsets and fails on the first malformed byte.
DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Rows hold whole pages, so Spark's default batch sizes can exhaust executor memory.
ARROW_BATCH_BYTES = 8 << 20
SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}

JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark's default file open cost of 4 MB is too high: 4 MB of compressed pages takes seconds to process.
    "spark.sql.files.openCostInBytes": "1m",
    **SMALL_BATCH_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the command-line jobs. Master and resource settings come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently, based on its default parallelism."""
    return spark.sparkContext.defaultParallelism


def _apply_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)


def _apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    _apply_settings(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )


def enable_lenient_decoding(spark: SparkSession) -> None:
    """Allow `decode` to use any JVM charset and replace malformed bytes with U+FFFD."""
    _apply_settings(spark, DECODING_SETTINGS)


def enable_batched_listing(spark: SparkSession) -> None:
    """Limit file listing parallelism to one task per core, unless already configured.

    By default Spark launches one task per path, which dominates the runtime of a micro-batch of small files.
    """
    _apply_default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                core_count(spark)
            )
        },
    )


def enable_small_batches(spark: SparkSession) -> None:
    """Use small batches for Parquet reads and Arrow transfers to Python, unless already configured."""
    _apply_default_settings(spark, SMALL_BATCH_SETTINGS)


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values when the context exits."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
