"""The streaming job's output: gzip text in folders named `out_<epoch milliseconds>`.

The stream and the backfill append to it in the same way. The archives to read are first recorded in a
manifest under `_orders`, which also pins the output folder's name. Retrying a manifest after any failure
is therefore idempotent: it writes the same pages under the same name, or finds them already written.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pagemill import folders
from pagemill.operators.admission import AGE_SKIP_REASONS
from pagemill.operators.page_lines import good_lines
from pagemill.plans.batch import archive_pages
from pagemill.scratch import materialize
from pagemill.sinks.page_files import TAB, write_text
from pagemill.sources.files import with_location
from pagemill.sources.page_files import read_lines, read_sequence_files
from pagemill.sources.tables import column_names, read_appended

_MANIFEST_COLUMNS = (
    "file_path string, size_bytes long, decision string, age_seconds long"
)


def _read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, folder, _MANIFEST_COLUMNS)


def _write_manifest(decisions: DataFrame, manifest_path: str) -> None:
    folders.publish_atomically(
        decisions.sparkSession,
        manifest_path,
        decisions.select(column_names(_MANIFEST_COLUMNS)).write.parquet,
    )


def _publish_manifest_pages(
    pages: DataFrame, manifest_path: str, output_folder: str, separator: str
) -> None:
    """Publish a manifest's pages as one output folder. No folder is published if there are no pages."""
    spark = pages.sparkSession

    def write(staging_path: str) -> None:
        if not write_text(pages, staging_path, separator, "gzip"):
            raise folders.NothingToPublish

    millis = time.time_ns() // 1_000_000
    while folders.exists(spark, f"{output_folder}/out_{millis}"):
        millis += 1
    folders.publish_atomically(
        spark,
        f"{output_folder}/out_{folders.get_or_store_number(spark, f'{manifest_path}/_name', millis)}",
        write,
    )
    folders.make_dirs(spark, f"{manifest_path}/_done")


def _extract_manifest_pages(
    manifest: DataFrame, input_folder: str, legacy: bool
) -> DataFrame:
    return archive_pages(
        with_location(manifest, input_folder),
        legacy,
        carry=["decision"],
        missing_ok=True,
    )


def write_micro_batch(
    decisions: DataFrame,
    batch_id: int,
    input_folder: str,
    output_folder: str,
    separator: str = TAB,
    legacy: bool = True,
) -> None:
    """Log a micro-batch's admission decisions and write the pages of the admitted archives."""
    spark = decisions.sparkSession
    manifest_path = folders.numbered_folder_path(
        f"{output_folder}/_orders/stream", "batch", batch_id
    )
    _write_manifest(decisions, manifest_path)
    if not folders.exists(spark, f"{manifest_path}/_done"):
        admitted = _read_manifests(spark, manifest_path).where("decision = 'taken'")
        _publish_manifest_pages(
            _extract_manifest_pages(admitted, input_folder, legacy),
            manifest_path,
            output_folder,
            separator,
        )


def read_logged_decisions(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read each archive's admission decision, as logged by the streaming job that writes to this folder."""
    return _read_manifests(spark, f"{output_folder}/_orders/stream")


def run_backfill(
    decisions: DataFrame,
    input_folder: str,
    output_folder: str,
    separator: str = TAB,
    legacy: bool = True,
) -> DataFrame:
    """Backfill the archives skipped as too old into one new output folder, excluding any already backfilled.

    `decisions` has the schema returned by `read_logged_decisions`. Returns the table from which the folder
    was written: source_file, record_index, decision, page_key and html for each page.
    """
    spark = decisions.sparkSession
    manifest_root = f"{output_folder}/_orders/backfill"

    def process_manifest(manifest_path: str) -> DataFrame:
        extracted = _extract_manifest_pages(
            _read_manifests(spark, manifest_path), input_folder, legacy
        )
        pages = materialize(
            extracted.select(
                "source_file", "record_index", "decision", "page_key", "html"
            )
        )
        _publish_manifest_pages(pages, manifest_path, output_folder, separator)
        return pages

    last_run_no = folders.get_latest_folder_number(spark, manifest_root, "run") or 0
    last_path, next_path = (
        folders.numbered_folder_path(manifest_root, "run", run_no)
        for run_no in (last_run_no, last_run_no + 1)
    )
    if last_run_no and not folders.exists(spark, f"{last_path}/_done"):
        process_manifest(last_path)
    skipped = decisions.where(col("decision").isin(*AGE_SKIP_REASONS))
    _write_manifest(
        skipped.join(_read_manifests(spark, manifest_root), "file_path", "left_anti"),
        next_path,
    )
    return process_manifest(next_path)


def read_page_folders(
    spark: SparkSession, output_folder: str, separator: str | None = None
) -> DataFrame:
    """Read out_folder, page_key and html for every page in the output folders."""
    return good_lines(read_lines(spark, output_folder), separator).drop("line_text")


def reconcile(
    spark: SparkSession,
    sequence_folder: str,
    text_folder: str,
    separator: str | None = None,
) -> DataFrame:
    """Return the pages whose row counts differ between the batch and streaming outputs.

    Both sides are reduced to digests and counted in one aggregation, to avoid shuffling page content.
    """

    def compute_digests(pages: DataFrame, from_batch: bool) -> DataFrame:
        columns = (
            "page_key",
            "md5(html) AS html_md5",
            "xxhash64(html) AS second_digest",
        )
        return pages.selectExpr(*columns, f"{from_batch} AS from_batch")

    combined = compute_digests(read_sequence_files(spark, sequence_folder), True).union(
        compute_digests(read_page_folders(spark, text_folder, separator), False)
    )
    counts = combined.groupBy("page_key", "html_md5", "second_digest").agg(
        expr("count_if(from_batch) AS batch_rows"),
        expr("count_if(NOT from_batch) AS stream_rows"),
    )
    return counts.where("batch_rows != stream_rows").drop("second_digest")
