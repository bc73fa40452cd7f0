"""Maintenance jobs for text output: load it as a table, compact it, convert it, and export to it.

The jobs take rows of out_folder and line_text, as returned by `read_lines`, and the same `separator` as
`split_lines`. A malformed line never fails a job; it is quarantined with its text and failure reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, substring_index

from pagemill.functions import dates, text, urls
from pagemill.operators.extraction import with_address
from pagemill.operators.page_lines import good_lines, split_lines, with_written_at
from pagemill.sinks.page_files import TAB, protect_leading_bom, page_line, write_pages
from pagemill.sinks.tables import (
    current_version,
    publish_version,
    read_side_table,
    write_side_by_side,
)
from pagemill.sources.page_files import read_lines
from pagemill.sources.tables import read_parquet

_PAGE_COLUMNS = "out_folder string, written_at timestamp, page_key string, html string"
_MALFORMED_COLUMNS = (
    "out_folder string, written_at timestamp, line_text string, problem string"
)


def _write_quarantine(lines: DataFrame, folder: str, separator: str | None) -> None:
    """Write malformed lines to a quarantine subfolder that readers of the output folder ignore."""
    malformed = with_written_at(split_lines(lines, separator)).where(
        "problem IS NOT NULL"
    )
    malformed.select("out_folder", "written_at", "line_text", "problem").write.parquet(
        f"{folder}/_quarantine/lines"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines quarantined by a conversion or by one version of a compaction."""
    return read_parquet(spark, f"{folder}/_quarantine/lines", _MALFORMED_COLUMNS)


def load_lines(lines: DataFrame, folder: str, separator: str | None = None) -> None:
    """Write a page table and a table of malformed lines to a new folder in a single pass."""
    parsed = with_written_at(split_lines(lines, separator)).withColumn(
        "line_text", expr("if(problem IS NULL, NULL, line_text)")
    )
    write_side_by_side(parsed, folder, expr("if(problem IS NULL, 'pages', 'broken')"))


def read_loaded_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_side_table(spark, folder, "pages", _PAGE_COLUMNS)


def read_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_side_table(spark, folder, "broken", _MALFORMED_COLUMNS)


def compact_lines(lines: DataFrame, folder: str, separator: str | None = None) -> str:
    """Deduplicate pages and rewrite them as gzip text, partitioned by the UTC day each was first written.

    Publishes the result as the folder's current version and returns its path.
    The rebalance hint gives a low-volume day one file and splits a high-volume day into one file per task.
    """
    by_line = with_written_at(good_lines(lines, separator)).groupBy(
        page_line(separator or TAB).alias("line")
    )
    first_written = by_line.agg(F.min("written_at").alias("written_at"))
    daily = first_written.select(
        protect_leading_bom("line"), dates.utc_day("written_at").alias("written_day")
    )

    def write(staging_path: str) -> None:
        writer = daily.hint("rebalance", "written_day").write.partitionBy("written_day")
        writer.text(staging_path, compression="gzip", lineSep="\n")
        _write_quarantine(lines, staging_path, separator)

    return publish_version(lines.sparkSession, folder, write)


def read_compacted(
    spark: SparkSession, folder: str, separator: str | None = None
) -> DataFrame:
    """Read written_day, page_key and html from the current compacted output."""
    pages = good_lines(read_lines(spark, current_version(spark, folder)), separator)
    written_day = substring_index("out_folder", "=", -1).try_cast("date")
    return pages.select(written_day.alias("written_day"), "page_key", "html")


def convert_lines(lines: DataFrame, folder: str, separator: str | None = None) -> None:
    """Convert text lines to SequenceFiles in a new folder, leaving the pages unchanged."""
    write_pages(good_lines(lines, separator), folder, "sequence")
    _write_quarantine(lines, folder, separator)


def export_lines(pages: DataFrame, folder: str, legacy: bool = True) -> None:
    """Write rows of url and html as text lines in a new folder. The page keys have no timestamp."""
    valid_pages = pages.where(urls.is_acceptable_uri("url") & isnotnull("html"))
    keyed_pages = with_address(valid_pages, "url").select(
        "address", text.flattened("html", legacy=legacy)
    )
    write_pages(keyed_pages.toDF("page_key", "html"), folder, "text")
