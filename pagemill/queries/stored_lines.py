"""Queries on the text output of earlier runs, stored in a dataset's page_lines table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pagemill.functions import dates, keys
from pagemill.operators.page_lines import good_lines, with_key_parts, with_written_at
from pagemill.plans import line_files, withdrawal
from pagemill.plans.page_folders import read_page_folders
from pagemill.plans.page_store import read_store
from pagemill.scratch import scratch_folder
from pagemill.sinks.files import write_files
from pagemill.sinks.page_files import build_line_file_chunks
from pagemill.sinks.tables import publish_version
from pagemill.sources.page_files import read_lines, read_sequence_files
from pagemill.sources.tables import read_table


def read_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lines into page and quarantine tables and return their union, with one row per line."""
    output_dir = scratch_folder(spark, "lines")
    line_files.load_lines(read_table(spark, data_dir, "page_lines"), output_dir)
    malformed = line_files.read_malformed_lines(spark, output_dir).drop("line_text")
    return line_files.read_loaded_pages(spark, output_dir).unionByName(
        malformed, allowMissingColumns=True
    )


def split_page_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct stored page key into its components and flag ambiguous keys."""
    distinct_keys = (
        good_lines(read_table(spark, data_dir, "page_lines"))
        .select("page_key")
        .distinct()
    )
    return with_key_parts(distinct_keys).select(
        "page_key",
        "address",
        "stamp",
        "protocol",
        "host",
        "url_path",
        "url_query",
        "ambiguous",
    )


def recover_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate fetch times from each stored page's key timestamp, with its write time as the upper bound."""
    pages = with_written_at(good_lines(read_table(spark, data_dir, "page_lines")))
    key_stamps = pages.select(
        "out_folder",
        "page_key",
        "written_at",
        keys.key_stamp("page_key").alias("stamp"),
    )
    return (
        key_stamps.dropna()
        .distinct()
        .withColumn("instants", dates.legacy_stamp_instants("stamp"))
        .selectExpr(
            "out_folder",
            "page_key",
            "filter(instants, instant -> instant <= written_at) AS possible",
        )
        .selectExpr(
            "out_folder",
            "page_key",
            "size(possible) AS candidates",
            "array_min(possible) AS earliest_at",
            "array_max(possible) AS latest_at",
        )
    )


def compact_output_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small output folders into deduplicated daily folders and return their pages."""
    output_dir = scratch_folder(spark, "compacted")
    line_files.compact_lines(read_table(spark, data_dir, "page_lines"), output_dir)
    return line_files.read_compacted(spark, output_dir)


def convert_lines_to_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert lines to the batch job's SequenceFile format and return the key-value pairs written."""
    output_dir = scratch_folder(spark, "converted")
    line_files.convert_lines(read_table(spark, data_dir, "page_lines"), output_dir)
    return read_sequence_files(spark, output_dir)


def export_page_table_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset's pages table in the jobs' line format and return the lines."""
    output_dir = scratch_folder(spark, "exported")
    line_files.export_lines(read_table(spark, data_dir, "pages"), output_dir)
    return read_lines(spark, output_dir).select("line_text")


def withdraw_site(
    spark: SparkSession, data_dir: str, domain: str = "varuvelo.example"
) -> DataFrame:
    """Delete a site from copies of the page store and text output, and return the pages remaining in each."""
    store_dir = scratch_folder(spark, "store")
    lines_dir = scratch_folder(spark, "pages")
    publish_version(
        spark, store_dir, read_table(spark, data_dir, "page_store").write.parquet
    )
    write_files(
        build_line_file_chunks(
            good_lines(read_table(spark, data_dir, "page_lines")), lit("")
        ),
        lines_dir,
    )
    withdrawal.delete_site_from_store(spark, store_dir, domain)
    withdrawal.delete_site_from_lines(spark, lines_dir, domain)

    store_pages = read_store(spark, store_dir).selectExpr(
        "'store'", "string(NULL)", "address", "md5(html)"
    )
    line_pages = read_page_folders(spark, lines_dir).selectExpr(
        "'lines'", "out_folder", "page_key", "md5(html)"
    )
    return store_pages.union(line_pages).toDF(
        "held_in", "out_folder", "page_key", "html_md5"
    )
