"""Schemas and readers for a crawl dataset: a folder with any of these tables, each stored as `<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagemill import folders
from pagemill.session import enable_batched_listing

TABLE_COLUMNS = {
    # Small archives stored as binary rows, with their delivery timestamps.
    "warc_files": "file_path string, modified_at timestamp, arrived_at timestamp, file_bytes binary",
    # Another archive delivery, which also tracks whether each file was later deleted or overwritten.
    "kept_archives": (
        "file_path string, modified_at timestamp, arrived_at timestamp, file_bytes binary, "
        "removed boolean, rewritten_bytes binary"
    ),
    # Records with their raw blocks. Rows with the same record_no are duplicates from a repeated load.
    "warc_records": (
        "record_no long, source_file string, record_index long, loaded_at timestamp, warc_type string, "
        "warc_date timestamp, target_uri string, record_id string, concurrent_to string, refers_to string, "
        "block_digest string, record_content_type string, block binary, read_error string"
    ),
    # Records with parsed HTTP messages. Rows with the same capture_id are duplicates.
    "http_records": (
        "capture_id long, source_file string, record_index long, loaded_at timestamp, warc_type string, "
        "warc_date timestamp, target_uri string, ip_address string, has_http boolean, http_status int, "
        "content_type string, http_date string, http_location string, body binary, read_error string"
    ),
    # Text output lines, each with the name of its output folder.
    "page_lines": "out_folder string, line_text string",
    # The latest known page for each address.
    "page_store": "address string, fetched_at timestamp, charset_name string, html string",
    # Pages from external sources, already decoded to text.
    "pages": "page_id long, url string, html string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string such as `host string, pages long`."""
    return [column.split()[0] for column in schema.split(",")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table stored as a single file or a directory tree."""
    reader = spark.read.schema(TABLE_COLUMNS[name])
    return reader.parquet(
        folders.escape_glob(table_path(data_dir, name)), recursiveFileLookup=True
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(folders.escape_glob(path))


def read_appended(
    spark: SparkSession, folder: str | Sequence[str], schema: str
) -> DataFrame:
    """Recursively read all rows published under one or more folders. Missing folders are treated as empty."""
    enable_batched_listing(spark)
    paths = [folder] if isinstance(folder, str) else folder
    existing_paths = [
        folders.escape_glob(path) for path in paths if folders.exists(spark, path)
    ]
    return spark.read.schema(schema).parquet(*existing_paths, recursiveFileLookup=True)
