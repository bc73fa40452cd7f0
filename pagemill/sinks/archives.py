"""Writers for web archives."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, concat, lit

from pagemill import folders
from pagemill.session import sql_settings
from pagemill.sinks.files import write_files
from pagemill.sources.framing import BLANK_LINE, GZIP_FORMAT


def unpack_archives(archives: DataFrame, folder: str) -> None:
    """Write each row's file_bytes to its file_path under `folder`."""
    write_files(archives.select("file_path", "file_bytes"), folder)


def _gzip_each(records: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.compress(record.as_buffer(), wbits=GZIP_FORMAT) for record in records],
        pa.binary(),
    )


def write_warc(records: DataFrame, folder: str, file_bytes: int = 1 << 30) -> None:
    """Write scanned records, byte for byte, to WARC files of about `file_bytes` each in a new folder.

    Each record is a separate gzip member, so the archives can be split and indexed. Records are
    compressed map-side, so only compressed bytes are shuffled to the output partitions.
    """
    spark = records.sparkSession
    folders.require_not_exists(spark, folder)
    member = arrow_udf(_gzip_each, "binary")(
        concat("record_head", "block", lit(BLANK_LINE))
    )
    members = records.select(member.alias("member")).hint("rebalance")
    chunks = members.selectExpr(
        "format_string('part-%05d.warc.gz', spark_partition_id()) AS name", "member"
    )
    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            file_bytes // 5 + 1
        ),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with sql_settings(spark, aqe_settings):
        folders.publish_atomically(
            spark, folder, lambda staging_dir: write_files(chunks, staging_dir)
        )
