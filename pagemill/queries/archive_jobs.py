"""Batch jobs and checks on archives, run against a dataset's warc_files table."""

from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from pagemill.operators.page_lines import LONG_SEPARATOR
from pagemill.plans import archive_upkeep, ingest, page_table
from pagemill.plans.batch import run_batch
from pagemill.plans.crawl_tables import write_crawl_tables
from pagemill.reports import archives as reports
from pagemill.scratch import scratch_folder
from pagemill.sinks.archives import unpack_archives
from pagemill.sources.archives import BlockRequirement, read_warc
from pagemill.sources.files import list_files
from pagemill.sources.page_files import read_lines, read_sequence_files
from pagemill.sources.tables import read_table

# Default arrival cutoff for the first run in queries that run a job twice.
FIRST_RUN_CUTOFF = datetime(2017, 1, 10, tzinfo=UTC)


def _unpack_to_scratch(
    spark: SparkSession, data_dir: str, table: str = "warc_files"
) -> str:
    """Unpack the dataset's archives into a new scratch folder and return its path."""
    folder = scratch_folder(spark, "archives")
    unpack_archives(read_table(spark, data_dir, table), folder)
    return folder


def summarize_records(records: DataFrame) -> DataFrame:
    """Select the metadata of scanned records, with each block's size and digest instead of its bytes."""
    return records.selectExpr(
        "source_file",
        "record_index",
        "record_id",
        "warc_type",
        "target_uri",
        "record_content_type",
        "block_bytes",
        "block_md5",
        "damaged",
    )


def scan_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archive record, plus one for each file whose scan ends early due to corruption."""
    return summarize_records(
        read_warc(
            spark, _unpack_to_scratch(spark, data_dir), needs=BlockRequirement.HEADS
        )
    )


def batch_archives_to_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the key-value pairs in its SequenceFiles."""
    output_folder = scratch_folder(spark, "pages")
    run_batch(spark, _unpack_to_scratch(spark, data_dir), output_folder)
    return read_sequence_files(spark, output_folder)


def batch_archives_to_gzip_text(
    spark: SparkSession, data_dir: str, separator: str = LONG_SEPARATOR
) -> DataFrame:
    """Run the batch job with gzip text output and return the lines."""
    archive_folder = _unpack_to_scratch(spark, data_dir)
    output_folder = scratch_folder(spark, "pages")
    run_batch(
        spark,
        archive_folder,
        output_folder,
        file_format="text",
        separator=separator,
        compression="gzip",
    )
    return read_lines(spark, output_folder).select("line_text")


def archives_to_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page and reject tables and return their union, with one row per scanned record."""
    output_folder = scratch_folder(spark, "page-table")
    page_table.write_page_table(
        list_files(spark, _unpack_to_scratch(spark, data_dir)), output_folder
    )
    pages = page_table.read_pages(spark, output_folder)
    rejects = page_table.read_rejects(spark, output_folder)
    provenance_columns = ("source_file", "record_index", "target_uri", "reject_reason")
    combined = pages.unionByName(rejects, allowMissingColumns=True)
    return combined.select(
        *provenance_columns, "page_key", "host", "fetched_at", "charset", "html"
    )


def archives_to_crawl_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives into the record tables used by the reports, and return the HTTP records."""
    output_folder = scratch_folder(spark, "dataset")
    write_crawl_tables(read_table(spark, data_dir, "warc_files"), output_folder)
    return read_table(spark, output_folder, "http_records").selectExpr(
        "source_file",
        "record_index",
        "warc_date",
        "target_uri",
        "has_http",
        "http_status",
        "content_type",
        "http_location",
        "md5(body) AS body_md5",
    )


def resume_batch_ingest(
    spark: SparkSession, data_dir: str, first_run_until: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Ingest a growing folder in three incremental runs, the last a no-op, and return the ledger."""
    warc_files = read_table(spark, data_dir, "warc_files")
    archive_folder = scratch_folder(spark, "archives")
    table_folder = scratch_folder(spark, "ingested")
    before_cutoff = col("arrived_at") < first_run_until
    for arrival_filter in (before_cutoff, ~before_cutoff):
        unpack_archives(warc_files.where(arrival_filter), archive_folder)
        ingest.run_ingest(spark, archive_folder, table_folder)
    ingest.run_ingest(spark, archive_folder, table_folder)
    return ingest.read_ingested_archives(spark, table_folder)


def archive_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which archives are empty, unreadable, damaged or misnamed, with record and page counts."""
    return reports.check_file_integrity(read_table(spark, data_dir, "warc_files"))


def archive_offset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an index of each page record's offsets within its archive."""
    index_folder = scratch_folder(spark, "index")
    archive_upkeep.write_offset_index(
        read_table(spark, data_dir, "warc_files"), index_folder
    )
    return archive_upkeep.read_offset_index(spark, index_folder).drop("block_md5")


def _fetch_all(
    spark: SparkSession, original_folder: str, current_folder: str
) -> DataFrame:
    index_folder = scratch_folder(spark, "index")
    archive_upkeep.write_offset_index(list_files(spark, original_folder), index_folder)
    fetched = archive_upkeep.fetch_records(
        archive_upkeep.read_offset_index(spark, index_folder), current_folder
    )
    return fetched.selectExpr(
        "source_file",
        "record_index",
        "indexed_key AS page_key",
        "record_id",
        "block_md5",
        "damaged",
    )


def fetch_indexed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archives, then fetch every indexed record using only its offsets."""
    archive_folder = _unpack_to_scratch(spark, data_dir)
    return _fetch_all(spark, archive_folder, archive_folder)


def fetch_kept_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index kept_archives as delivered, then fetch from the current files, flagging lost records as damaged."""
    kept_archives = read_table(spark, data_dir, "kept_archives")
    current_folder = scratch_folder(spark, "archives")
    remaining = kept_archives.where("NOT removed").withColumn(
        "file_bytes", coalesce("rewritten_bytes", "file_bytes")
    )
    unpack_archives(remaining, current_folder)
    return _fetch_all(
        spark, _unpack_to_scratch(spark, data_dir, "kept_archives"), current_folder
    )


def stage_archives_on_cluster(
    spark: SparkSession, data_dir: str, input_folder: str | None = None
) -> DataFrame:
    """Deliver fully uploaded archives to an input folder, then report on the files in it.

    By default, a new folder is used, with a ViewFS URI that only the session's mount table resolves.
    """
    if input_folder is None:
        mount_target = scratch_folder(spark, "store")
        mount_table = mount_target.rpartition("/")[2]
        spark.conf.set(
            f"fs.viewfs.mounttable.{mount_table}.link./crawl",
            quote(mount_target, safe=":/@"),
        )
        input_folder = f"viewfs://{mount_table}/crawl/incoming"
    archive_upkeep.deliver_archives(
        spark, _unpack_to_scratch(spark, data_dir), input_folder
    )
    delivered = list_files(spark, input_folder)
    report = reports.check_file_integrity(delivered).join(
        reports.compute_file_digests(delivered), "file_path"
    )
    return report.select("file_path", "size_bytes", "file_md5", "records", "pages")


def salvage_damaged_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from each archive's first corruption onward, with key and text for recovered pages."""
    return reports.salvaged_pages(read_table(spark, data_dir, "warc_files"))


def repeated_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records delivered more than once, which the jobs would turn into repeated pages."""
    return reports.find_duplicate_records(read_table(spark, data_dir, "warc_files"))


def repack_html_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repack only the records that produce pages into new archives, and return a scan of the result."""
    output_folder = scratch_folder(spark, "repacked")
    archive_upkeep.repack_pages(
        read_table(spark, data_dir, "warc_files"), output_folder
    )
    return summarize_records(read_warc(spark, output_folder)).select(
        "record_id", "warc_type", "target_uri", "block_md5"
    )
