"""Batch job that extracts keyed, single-line pages from a folder of web archives into an output folder."""

from pyspark.sql import DataFrame, SparkSession

from pagemill import folders
from pagemill.operators.columns import with_pushdown_barrier
from pagemill.operators.extraction import HTML_TYPE, extract_pages
from pagemill.operators.http import with_http
from pagemill.sinks.page_files import TAB, write_pages
from pagemill.sources.archives import BlockRequirement, scan_archives
from pagemill.sources.files import list_files


def archive_pages(
    archives: DataFrame,
    legacy: bool = True,
    needs: BlockRequirement = BlockRequirement.HTML_BYTES,
    **options,
) -> DataFrame:
    """Extract pages from archives, keeping the record columns. See `scan_archives` for `archives` and `options`."""
    records = scan_archives(
        archives, needs=needs, block_contains=HTML_TYPE.encode(), **options
    )
    return extract_pages(
        with_http(with_pushdown_barrier(records, "target_uri")), legacy
    )


def run_batch(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    *,
    file_format: str = "sequence",
    separator: str = TAB,
    compression: str | None = None,
    legacy: bool = True,
) -> None:
    """Extract the pages of every file under `input_path` into a new folder.

    Reading, extraction and writing run in a single stage. A corrupt archive yields the pages that precede
    the corruption. The job fails before reading anything if the output folder exists.
    """
    folders.require_non_empty_paths(input_path=input_path, output_folder=output_folder)
    folders.require_not_exists(spark, output_folder)
    pages = archive_pages(list_files(spark, input_path), legacy)
    write_pages(pages, output_folder, file_format, separator, compression)
