"""Extract archives into a page table and a reject table, so that every record read is accounted for."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from pagemill import folders
from pagemill.operators.extraction import validate_records
from pagemill.operators.http import with_http
from pagemill.sinks.tables import read_side_table, write_side_by_side
from pagemill.sources.archives import BlockRequirement, scan_archives
from pagemill.sources.tables import column_names, read_parquet

_PROVENANCE_COLUMNS = "source_file string, record_index long, record_id string, warc_date timestamp, target_uri string, http_status int"
_PAGE_FIELDS = (
    "page_key string, protocol string, host string, url_path string, url_query string, "
    "fetched_at timestamp, charset string, html string"
)
PAGE_COLUMNS = f"{_PROVENANCE_COLUMNS}, {_PAGE_FIELDS}"
REJECT_COLUMNS = f"{_PROVENANCE_COLUMNS}, reject_reason string, read_error string"


def write_page_table(archives: DataFrame, folder: str, legacy: bool = True) -> None:
    """Scan archives once, writing their pages and rejected records as two tables in a new folder.

    Fails if the combined row count of the two tables differs from the number of records read.
    """
    spark = archives.sparkSession
    folders.require_not_exists(spark, folder)
    scan_metrics = Observation()
    validated = validate_records(
        with_http(scan_archives(archives, needs=BlockRequirement.HTML_BYTES)), legacy
    )
    rows = validated.select(column_names(f"{REJECT_COLUMNS}, {_PAGE_FIELDS}"))
    observed = rows.observe(scan_metrics, count("*").alias("records"))
    write_side_by_side(
        observed, folder, expr("if(reject_reason IS NULL, 'pages', 'rejects')")
    )

    read_count = scan_metrics.get["records"]
    written_count = read_outcomes(spark, folder).count()
    if written_count != read_count:
        raise RuntimeError(
            f"{read_count} records were read, but {folder} holds {written_count} pages and rejects"
        )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_side_table(spark, folder, "pages", PAGE_COLUMNS)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return read_side_table(spark, folder, "rejects", REJECT_COLUMNS)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the provenance and reject_reason of every row in the page and reject tables."""
    return read_parquet(spark, folder, REJECT_COLUMNS).drop("table")
