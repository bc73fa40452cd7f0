"""Incremental extraction from a growing folder, processing each archive exactly once.

A run's pages and its ledger of processed archives are published together by an atomic rename. An
interrupted run therefore publishes neither, and the next run picks up the same archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pagemill import folders
from pagemill.operators.admission import is_uploading
from pagemill.plans.page_table import PAGE_COLUMNS, read_outcomes, write_page_table
from pagemill.scratch import ScratchTable
from pagemill.sources.files import find_files

_LEDGER_COLUMNS = "file_path string, run_no int, pages long, damaged boolean"


def _read_from_runs(
    spark: SparkSession, table_folder: str, subpath: str, schema: str
) -> DataFrame:
    matched_paths = folders.glob_folders(
        spark, f"{folders.escape_glob(table_folder)}/run-*/{subpath}"
    )
    paths = [folders.escape_glob(path) for path in matched_paths]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_ingested_archives(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the ledger of ingested archives, with each one's run number, page count and damaged flag."""
    return _read_from_runs(spark, table_folder, "archives", _LEDGER_COLUMNS)


def read_ingested_pages(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the combined page table of all runs."""
    return _read_from_runs(spark, table_folder, "records/table=pages", PAGE_COLUMNS)


def run_ingest(
    spark: SparkSession, input_path: str, table_folder: str, legacy: bool = True
) -> int:
    """Ingest the fully uploaded archives that haven't been processed yet, and return their count."""
    folders.require_non_empty_paths(input_path=input_path, table_folder=table_folder)
    run_no = (folders.get_latest_folder_number(spark, table_folder, "run") or 0) + 1
    uploaded = find_files(spark, input_path).where(~is_uploading())
    pending = ScratchTable(
        uploaded.join(
            read_ingested_archives(spark, table_folder), "file_path", "left_anti"
        )
    )

    def write_run(staging_path: str) -> None:
        folders.make_dirs(spark, staging_path)
        if not pending.count:
            return
        write_page_table(pending.rows, f"{staging_path}/records", legacy)
        outcomes = read_outcomes(spark, f"{staging_path}/records").selectExpr(
            "source_file AS file_path", "coalesce(reject_reason, 'page') AS outcome"
        )
        with_empty_files = outcomes.union(
            pending.rows.selectExpr("file_path", "'listed'")
        )
        with_empty_files.groupBy("file_path").agg(
            lit(run_no).alias("run_no"),
            expr("count_if(outcome = 'page') AS pages"),
            expr("bool_or(outcome = 'bad_record') AS damaged"),
        ).write.parquet(f"{staging_path}/archives")

    folders.publish_atomically(
        spark, folders.numbered_folder_path(table_folder, "run", run_no), write_run
    )
    return pending.count
