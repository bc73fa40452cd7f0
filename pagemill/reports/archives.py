"""Data quality checks on a batch of archives and the records parsed from them."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    explode,
    expr,
    isnull,
    length,
    substring_index,
    when,
)

from pagemill.functions import digests, http, text
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import validate_records, with_reject_reason
from pagemill.operators.http import with_http, with_http_headers
from pagemill.sources.archives import BlockRequirement, scan_archives
from pagemill.sources.salvage import salvage_records
from pagemill.sources.spans import plan_spans
from pagemill.sources.storage import Storage

_FILE_STATUS_SQL = """
    CASE
        WHEN size_bytes = 0 THEN 'empty'
        WHEN damaged AND records = 0 THEN 'unreadable'
        WHEN damaged THEN 'damaged'
        ELSE 'sound'
    END AS verdict
"""


def check_file_integrity(archives: DataFrame) -> DataFrame:
    """Report each archive's size, extension/compression mismatch, record and page counts, and status."""
    if "size_bytes" not in archives.columns:
        archives = archives.withColumn("size_bytes", length("file_bytes").cast("long"))
    records = scan_archives(
        archives, needs=BlockRequirement.HEADS, carry=["size_bytes"], keep_empty=True
    )
    validated = with_reject_reason(with_http(records))
    totals = validated.groupBy("source_file", "size_bytes", "gzipped").agg(
        expr("count_if(record_index IS NOT NULL AND NOT damaged) AS records"),
        expr("count_if(reject_reason IS NULL) AS pages"),
        expr("bool_or(damaged) AS damaged"),
    )
    return totals.selectExpr(
        "source_file AS file_path",
        "size_bytes",
        "gzipped",
        "size_bytes > 0 AND gzipped != endswith(source_file, '.gz') AS misnamed",
        "records",
        "pages",
        _FILE_STATUS_SQL,
    )


def compute_file_digests(files: DataFrame) -> DataFrame:
    """Return file_path and file_md5 (the digest of the stored bytes) for each row from `list_files`."""
    storage = Storage.of(files.sparkSession)

    def hash_file(location: str) -> str:
        with storage.open(location) as stream:
            return hashlib.file_digest(stream, "md5").hexdigest()

    def hash_files(locations: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, locations.to_pylist()), pa.string())

    file_md5 = arrow_udf(hash_files, "string")("location").alias("file_md5")
    return plan_spans(files, cut=False).even.select("file_path", file_md5)


def salvaged_pages(archives: DataFrame) -> DataFrame:
    """Return the records recovered by `salvage_records`, with page_key and html for those that produce a page."""
    provenance_columns = ("source_file", "record_index", "plain_offset", "recovery")
    validated = validate_records(with_http(salvage_records(archives)))
    return validated.select(
        *provenance_columns,
        "record_id",
        "warc_type",
        "target_uri",
        "block_bytes",
        "page_key",
        "html"
    )


def find_duplicate_records(archives: DataFrame) -> DataFrame:
    """The record ids that occur more than once in archives that have an arrived_at."""
    records = scan_archives(
        archives, needs=BlockRequirement.HEADS, carry=["arrived_at"]
    ).selectExpr(
        "record_id",
        "source_file",
        "arrived_at",
        "struct(block_md5, xxhash64(block)) AS version",
    )
    totals = (
        records.where("record_id IS NOT NULL")
        .groupBy("record_id")
        .agg(
            expr("count(*) AS copies"),
            expr("count(DISTINCT source_file) AS files"),
            expr("count(DISTINCT version) AS versions"),
            expr("min(struct(arrived_at, source_file)).source_file AS first_file"),
        )
    )
    return totals.where("copies > 1")


def check_block_digests(records: DataFrame) -> DataFrame:
    """Verify each record's block against the digest written by the crawler."""
    hashed = records.withColumn(
        "algorithm", digests.digest_algorithm("block_digest")
    ).withColumn("actual", digests.hex_digest("block", "algorithm"))
    status = (
        when(isnull("block"), "no_block")
        .when(expr("coalesce(block_digest, '') = ''"), "no_digest")
        .when(isnull("actual"), "unknown")
        .when(digests.digest_matches("block_digest", "actual"), "ok")
        .otherwise("mismatch")
    )
    return hashed.select("record_no", "source_file", status.alias("verdict")).distinct()


def find_length_mismatches(records: DataFrame) -> DataFrame:
    """Find responses whose stored body length differs from Content-Length, and flag those that produce a page.

    Statuses without a body and transfer-encoded responses are excluded, as their lengths may legitimately differ.
    """
    responses = with_http(records.where("warc_type = 'response'")).where(
        "http_status NOT IN (204, 304)"
    )
    parsed = with_http_headers(
        responses, stated_length="Content-Length", transfer="Transfer-Encoding"
    )
    validated = with_reject_reason(
        with_pushdown_barrier(parsed, "stated_length", "transfer")
    ).where("transfer IS NULL")
    lengths = validated.selectExpr(
        "record_no",
        "target_uri",
        r"try_cast(regexp_extract(stated_length, r'\A\d{1,18}\z', 0) AS long) AS declared_bytes",
        "bigint(length(body)) AS body_bytes",
        "reject_reason IS NULL AS gives_page",
    )
    return lengths.where("declared_bytes != body_bytes").distinct()


def summarize_headers(records: DataFrame) -> DataFrame:
    """Report the occurrence count, record count and most frequent value of each response header."""
    responses = with_http(records).where("http_status IS NOT NULL")
    http_heads = responses.select("record_no", "http_head").dropDuplicates(
        ["record_no"]
    )
    headers = (
        http_heads.select(
            "record_no", explode(http.header_lines("http_head")).alias("line")
        )
        .withColumn("header_name", substring_index("line", ":", 1))
        .select(
            "record_no",
            text.ascii_lower("header_name").alias("header_name"),
            expr(r"btrim(substring(line, length(header_name) + 2), ' \t') AS value"),
        )
    )
    # The rows are still partitioned by record_no, so this window needs no shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("record_no", "header_name").orderBy("value")
    )
    value_counts = (
        headers.withColumn("turn", row_number)
        .groupBy("header_name", "value")
        .agg(expr("count(*) AS uses"), expr("count_if(turn = 1) AS first_uses"))
    )
    return value_counts.groupBy("header_name").agg(
        expr("sum(uses) AS occurrences"),
        expr("sum(first_uses) AS records"),
        expr("min(struct(-uses, value)).value AS top_value"),
        expr("max(uses) AS top_count"),
    )
