"""Load archives into the record tables of a crawl dataset, which the reports read.

Each load adds one subfolder to each table, published by an atomic rename. The warc_records subfolder also
holds a manifest of the load's archives and their numbers. A record number combines the archive number
(high bits) with the record index (low bits).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    sha2,
    shiftleft,
    unix_millis,
)

from pagemill import folders
from pagemill.operators.http import with_http, with_http_headers
from pagemill.operators.ordered import PartitionedHistories
from pagemill.scratch import ScratchTable
from pagemill.sources.archives import scan_archives
from pagemill.sources.tables import (
    TABLE_COLUMNS,
    column_names,
    read_appended,
    read_parquet,
    table_path,
)

_RAW_COLUMNS = f"{TABLE_COLUMNS['warc_records']}, ip_address string"
_ARCHIVE_COLUMNS = "file_path string, edition string, archive_no long"
_ARCHIVE_MANIFEST_PATH = "_load/archives"
_RECORD_INDEX_BITS = 32


def _with_archive_version(archives: DataFrame) -> DataFrame:
    """Add an `edition` column that distinguishes archives delivered under the same name."""
    if "file_bytes" in archives.columns:
        return archives.withColumn("edition", sha2("file_bytes", 256))
    return archives.withColumn(
        "edition", concat_ws(" ", "size_bytes", unix_millis("modified_at"), "location")
    )


def _assign_archive_numbers(archives: DataFrame, start_no: int) -> DataFrame:
    """Assign sequential archive numbers from `start_no`, ordered by file path and edition."""
    ordered = PartitionedHistories.of(
        archives.selectExpr("*", "1L AS one"), "one", ["file_path", "edition"]
    )
    ranked = ordered.with_running_sums(place="one").to_frame()
    return ranked.selectExpr(
        "file_path", "edition", f"{start_no} + place - 1 AS archive_no"
    )


def _write_records(
    archives: DataFrame, archive_numbers: DataFrame, folder: str
) -> None:
    archive_numbers.write.parquet(f"{folder}/{_ARCHIVE_MANIFEST_PATH}")
    manifest = read_parquet(
        archives.sparkSession, f"{folder}/{_ARCHIVE_MANIFEST_PATH}", _ARCHIVE_COLUMNS
    )
    records = scan_archives(
        archives.join(manifest, ["file_path", "edition"]), carry=["archive_no"]
    )
    record_no = shiftleft("archive_no", _RECORD_INDEX_BITS) + col("record_index")
    loaded = records.withColumns(
        {"record_no": record_no, "loaded_at": current_timestamp()}
    )
    loaded.select(column_names(_RAW_COLUMNS)).write.mode("append").parquet(folder)


def _derive_http_records(spark: SparkSession, data_dir: str) -> None:
    """Parse the HTTP messages of every load missing from http_records, including interrupted loads."""
    warc_path, http_path = (
        table_path(data_dir, name) for name in ("warc_records", "http_records")
    )
    for load in sorted(
        {*folders.list_child_names(spark, warc_path, "load-")}
        - {*folders.list_child_names(spark, http_path)}
    ):
        records = read_parquet(
            spark, f"{warc_path}/{load}", _RAW_COLUMNS
        ).withColumnRenamed("record_no", "capture_id")
        messages = with_http_headers(with_http(records), http_location="Location")
        captures = messages.select(column_names(TABLE_COLUMNS["http_records"]))
        folders.publish_atomically(spark, f"{http_path}/{load}", captures.write.parquet)


def write_crawl_tables(archives: DataFrame, data_dir: str) -> None:
    """Incrementally load new archives into a dataset's warc_records and http_records tables.

    Record numbers match in both tables, are unique across loads, and are deterministic for the same loads.
    The archives are scanned once; http_records is derived from warc_records.
    """
    spark = archives.sparkSession
    warc_path = table_path(data_dir, "warc_records")
    loads = folders.list_child_names(spark, warc_path, "load-")
    if not loads and [
        name
        for name in folders.list_child_names(spark, warc_path)
        if name[0] not in "._"
    ]:
        raise FileExistsError(
            f"{warc_path} holds records that were numbered in another way"
        )
    existing = read_appended(
        spark,
        [f"{warc_path}/{load}/{_ARCHIVE_MANIFEST_PATH}" for load in loads],
        _ARCHIVE_COLUMNS,
    )
    incoming = _with_archive_version(archives)
    pending = ScratchTable(
        incoming.select("file_path", "edition").join(
            existing, ["file_path", "edition"], "left_anti"
        )
    )
    if pending.count or not loads:
        archive_numbers = _assign_archive_numbers(
            pending.rows,
            existing.selectExpr("coalesce(max(archive_no) + 1, 0)").first()[0],
        )
        load_path = folders.numbered_folder_path(
            warc_path,
            "load",
            (folders.get_latest_folder_number(spark, warc_path, "load") or 0) + 1,
        )
        folders.publish_atomically(
            spark,
            load_path,
            lambda staging_path: _write_records(
                incoming, archive_numbers, staging_path
            ),
        )
    _derive_http_records(spark, data_dir)
