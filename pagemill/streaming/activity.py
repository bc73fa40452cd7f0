"""Streaming jobs for crawler activity: host visit sessionization and request-response pairing.

Records may arrive weeks late and must still be counted, which rules out a watermark. Without one,
Spark's session windows and stream-stream joins accumulate unbounded state. These jobs store their
history in Parquet instead, laid out so that each micro-batch accesses only a small part of it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, expr, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from pagemill import folders
from pagemill.functions import dates
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import with_host_name, with_reject_reason
from pagemill.sinks.tables import MergedTable
from pagemill.sources.tables import read_appended
from pagemill.streaming.runner import (
    DEFAULT_INTERVAL,
    append_batch,
    cached,
    start_foreach_batch,
)

VISIT_GAP_SECONDS = 1800
MAX_WAIT_SECONDS = 600

_MESSAGE_COLUMNS = "record_no long, is_request boolean, response_id string, warc_date timestamp, target_uri string, batch_id long"
_PAIR_COLUMNS = "request_no long, response_no long, wait_seconds long"


def merge_visits(pieces: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Merge each host's partial visits (first_at, last_at, responses, pages) that are at most `gap_seconds` apart.

    Partial visits that start in the same `gap_seconds` time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, regardless of a host's response count.
    """
    aggregations = [
        expr("min(first_at) AS first_at"),
        expr("max(last_at) AS last_at"),
        expr("sum(responses) AS responses"),
        expr("sum(pages) AS pages"),
    ]
    buckets = pieces.groupBy(
        "host", dates.period_start("first_at", seconds=gap_seconds)
    ).agg(*aggregations)
    host_window = Window.partitionBy("host").orderBy("first_at")
    previous_end = F.max("last_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_gap",
        dates.micros_between(previous_end, "first_at") > gap_seconds * 1_000_000,
    )
    sessionized = flagged.withColumn("visit", count_if("after_gap").over(host_window))
    return sessionized.groupBy("host", "visit").agg(*aggregations).drop("visit")


def visit_table(
    spark: SparkSession, folder: str, gap_seconds: int = VISIT_GAP_SECONDS
) -> MergedTable:
    """Return the table maintained by `start_host_visits`."""
    schema = (
        "host string, first_at timestamp, last_at timestamp, responses long, pages long"
    )
    return MergedTable(
        spark, folder, schema, partial(merge_visits, gap_seconds=gap_seconds)
    )


def start_host_visits(
    records: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize each host's responses into visits. A late response may extend a visit or merge two."""
    responses = with_host_name(
        records.where("http_status IS NOT NULL AND warc_date IS NOT NULL")
    )
    partial_visits = with_reject_reason(
        with_pushdown_barrier(responses, "host").where("host != ''")
    ).selectExpr(
        "host",
        "warc_date AS first_at",
        "warc_date AS last_at",
        "1L AS responses",
        "bigint(reject_reason IS NULL) AS pages",
    )
    return start_foreach_batch(
        partial_visits,
        visit_table(records.sparkSession, folder, gap_seconds).merge,
        folder,
        interval,
    )


def _join_requests_to_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join on response ID and time bucket, so that a reused ID doesn't produce a Cartesian product.

    Each bucket spans twice the maximum wait, so a request's matching responses fall within two buckets.
    """

    def time_bucket(offset_seconds: int) -> str:
        return f"floor((unix_seconds(warc_date) + {offset_seconds}) / {2 * MAX_WAIT_SECONDS})"

    keyed_requests = requests.where("is_request").selectExpr(
        "response_id",
        f"explode(array({time_bucket(-MAX_WAIT_SECONDS)}, {time_bucket(MAX_WAIT_SECONDS)})) AS period",
        "record_no AS request_no",
        "warc_date AS asked_at",
    )
    keyed_responses = responses.where("NOT is_request").selectExpr(
        "response_id",
        f"{time_bucket(0)} AS period",
        "record_no AS response_no",
        "warc_date AS answered_at",
    )
    within_max_wait = (
        F.abs(dates.micros_between("asked_at", "answered_at"))
        <= MAX_WAIT_SECONDS * 1_000_000
    )
    wait = dates.seconds_between("asked_at", "answered_at").alias("wait_seconds")
    return (
        keyed_requests.join(keyed_responses, ["response_id", "period"])
        .where(within_max_wait)
        .select("request_no", "response_no", wait)
    )


def _write_daily_partitions(messages: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch partitioned by day, skipping partitions already published by an earlier attempt."""
    spark = messages.sparkSession
    staging = folders.RunScopedFolder(spark, folder, "_draft")
    try:
        messages.hint("rebalance", "day").write.partitionBy("day").parquet(staging.path)
        for day in folders.list_child_names(spark, staging.path, "day="):
            folders.make_dirs(spark, f"{folder}/{day}")
            target = folders.numbered_folder_path(f"{folder}/{day}", "batch", batch_id)
            folders.publish_atomically(
                spark, target, partial(folders.move, spark, f"{staging.path}/{day}")
            )
    finally:
        staging.remove()


def _pair_batch(
    spark: SparkSession, folder: str, batch: DataFrame, batch_id: int
) -> None:
    """Write a micro-batch's deduplicated messages, then append the pairs with at least one new message.

    Matching messages are within minutes of each other, so only the partitions for the batch's days and
    adjacent days are read. The joins run on stored tables, where adaptive query execution can handle
    skew from an ID referenced by many requests.
    """

    def read_partitions(days: set[int]) -> DataFrame:
        return read_appended(
            spark,
            [f"{folder}/messages/day={day}" for day in sorted(days)],
            _MESSAGE_COLUMNS,
        )

    with cached(batch):
        candidate_days = {
            row.day + offset
            for row in batch.select("day").distinct().collect()
            for offset in (-1, 0, 1)
        }
        prior_messages = read_partitions(candidate_days).where(f"batch_id < {batch_id}")
        deduplicated = batch.distinct().join(prior_messages, "record_no", "left_anti")
        _write_daily_partitions(
            deduplicated.selectExpr("*", f"{batch_id}L AS batch_id"),
            f"{folder}/messages",
            batch_id,
        )
    all_messages = read_partitions(candidate_days)
    new_messages = all_messages.where(f"batch_id = {batch_id}")
    append_batch(
        _join_requests_to_responses(new_messages, all_messages).union(
            _join_requests_to_responses(prior_messages, new_messages)
        ),
        f"{folder}/pairs",
        batch_id,
    )


def start_request_pairing(
    records: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Pair each request with the responses or revisits it references, regardless of arrival order."""
    messages = records.where("warc_type IN ('request', 'response', 'revisit')").select(
        "record_no",
        expr("warc_type = 'request' AS is_request"),
        expr("if(warc_type = 'request', concurrent_to, record_id) AS response_id"),
        "warc_date",
        expr("if(warc_type = 'request', target_uri, NULL) AS target_uri"),
        coalesce(unix_date(dates.utc_day("warc_date")), lit(0)).alias("day"),
    )
    return start_foreach_batch(
        messages, partial(_pair_batch, records.sparkSession, folder), folder, interval
    )


def read_request_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all request-response pairs so far, including unmatched requests with null response columns."""
    requests = read_appended(spark, f"{folder}/messages", _MESSAGE_COLUMNS).where(
        "is_request"
    )
    pairs = read_appended(spark, f"{folder}/pairs", _PAIR_COLUMNS)
    paired = requests.withColumnRenamed("record_no", "request_no").join(
        pairs, "request_no", "left"
    )
    return paired.select("request_no", "response_no", "target_uri", "wait_seconds")
