"""Streaming crawl metrics: hourly outcomes, per-host totals and the most frequent hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.functions import dates, urls
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import with_host_name, with_reject_reason
from pagemill.operators.page_lines import good_lines, with_key_parts, with_written_at
from pagemill.sinks.tables import MergedTable, create_sum_table
from pagemill.sources.tables import read_appended
from pagemill.streaming.runner import (
    DEFAULT_INTERVAL,
    append_batch,
    start_foreach_batch,
    start_totals,
    totals_table,
)

_MICROS_PER_HOUR = 3_600_000_000

# Number of counters in the frequent-hosts sketch. The estimation error is below 0.1% of the total row count.
_TRACKED_HOSTS = 4_000


def _hourly_table(spark: SparkSession, folder: str) -> MergedTable:
    key_schema = "hour_start timestamp, outcome string"
    return create_sum_table(
        spark, f"{folder}/hours", key_schema, "records long, body_bytes long"
    )


def start_hourly_outcomes(
    records: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    late_hours: int = 72,
) -> StreamingQuery:
    """Count pages and rejects by capture hour, routing undated and excessively late records to a side table.

    Lateness is measured from a record's `warc_date` to its `loaded_at`, so it is independent of arrival order.
    """
    table = _hourly_table(records.sparkSession, folder)
    on_time = coalesce(
        dates.micros_between("warc_date", "loaded_at") <= late_hours * _MICROS_PER_HOUR,
        lit(False),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        outcomes = with_reject_reason(batch.where(on_time)).select(
            dates.period_start("warc_date", seconds=3600).alias("hour_start"),
            expr("coalesce(reject_reason, 'page') AS outcome"),
            expr("1L AS records"),
            expr("coalesce(length(body), 0) AS body_bytes"),
        )
        table.merge(outcomes, batch_id)
        append_batch(batch.where(~on_time), f"{folder}/set_aside", batch_id)

    return start_foreach_batch(records, process_batch, folder, interval)


def read_hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly_table(spark, folder).read()


def read_excluded_records(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the records excluded by `start_hourly_outcomes`, selecting the input columns in `schema`."""
    return read_appended(spark, f"{folder}/set_aside", schema)


def _host_totals_table(spark: SparkSession, folder: str) -> MergedTable:
    value_schema = (
        "pages long, unstamped long, html_chars long, last_written_at timestamp"
    )
    return totals_table(spark, folder, "host string", value_schema)


def start_host_totals(
    lines: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    separator: str | None = None,
) -> StreamingQuery:
    """Maintain running totals per host over a stream of output lines from `watch_lines`."""
    pages = with_written_at(with_key_parts(good_lines(lines, separator)))
    totals = pages.groupBy(urls.host_name("host").alias("host")).agg(
        expr("count(*) AS pages"),
        expr("count_if(stamp IS NULL) AS unstamped"),
        expr("sum(length(html)) AS html_chars"),
        expr("max(written_at) AS last_written_at"),
    )
    return start_totals(
        totals,
        _host_totals_table(lines.sparkSession, folder),
        interval,
        large_state=True,
    )


def read_host_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _host_totals_table(spark, folder).read().drop("batch_id")


def start_frequent_hosts(
    records: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    share: float = 0.01,
) -> StreamingQuery:
    """After each micro-batch, report the hosts that account for at least `share` of all records so far.

    The only state is a fixed-size frequent-items sketch, merged from per-task sketches. The threshold is
    25% below `share`. This margin exceeds the sketch's error bound, so there are no false negatives.
    """
    threshold = share * 0.75
    max_items_tracked = max(_TRACKED_HOSTS, int(40 / share))
    hosts = with_pushdown_barrier(with_host_name(records).select("host"), "host").where(
        "host != ''"
    )
    summary = hosts.selectExpr(
        "count(*) AS total",
        f"approx_top_k(host, {int(2 / threshold)}, {max_items_tracked}) AS top",
    )

    def write_report(batch: DataFrame, batch_id: int) -> bool:
        frequent_hosts = batch.selectExpr(
            "total", "inline(top) AS (host, records)"
        ).where(f"records >= {threshold} * total")
        return append_batch(frequent_hosts.drop("total"), folder, batch_id)

    return start_foreach_batch(summary, write_report, folder, interval, mode="complete")


def read_frequent_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest frequent-hosts report."""
    latest_path = folders.numbered_folder_path(
        folder, "batch", folders.get_latest_folder_number(spark, folder, "batch") or 0
    )
    return read_appended(spark, latest_path, "host string, records long")
