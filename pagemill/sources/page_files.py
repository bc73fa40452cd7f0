"""Read the (page key, HTML) pairs that the jobs write as SequenceFiles or text lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    url_decode,
    when,
)

from pagemill import folders
from pagemill.session import enable_batched_listing
from pagemill.sources.files import watch_files


def read_sequence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read page_key and html from compressed or uncompressed (Text, Text) SequenceFiles.

    This mirrors `SparkContext.sequenceFile` but avoids pickling every page to Python.
    """
    jvm_spark = spark._jvm.org.apache.spark
    text_class = spark._jvm.java.lang.Class.forName("org.apache.hadoop.io.Text")
    # Hadoop treats a comma outside braces as a path separator.
    pattern = folders.escape_glob(folder).replace(",", r"{\,}")
    writable_rdd = spark._jsc.sequenceFile(pattern, text_class, text_class).rdd()
    converter = jvm_spark.api.python.WritableToJavaConverter(None)
    pair_rdd = jvm_spark.api.python.PythonHadoopUtil.convertRDD(
        writable_rdd, converter, converter
    )
    string_encoder = jvm_spark.sql.Encoders.STRING()
    dataset = spark._jsparkSession.createDataset(
        pair_rdd, jvm_spark.sql.Encoders.tuple(string_encoder, string_encoder)
    )
    return DataFrame(dataset.toDF(), spark).toDF("page_key", "html")


def _folder() -> Column:
    """Return the full path of the folder containing each line's source file."""
    uri = regexp_replace("_metadata.file_path", r"/[^/]*\z", "")
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def _as_lines(text_df: DataFrame) -> DataFrame:
    """Select out_folder (the folder name, URL-decoded if of the form `out_folder=<name>`) and line_text."""
    folder_name = substring_index(_folder(), "/", -1)
    decoded_name = when(
        folder_name.startswith("out_folder="),
        try_url_decode(substring_index(folder_name, "=", -1)),
    )
    return text_df.select(
        coalesce(decoded_name, folder_name).alias("out_folder"),
        col("value").alias("line_text"),
    )


def _read_text(spark: SparkSession, folder: str) -> DataFrame:
    enable_batched_listing(spark)
    return spark.read.text(
        folders.escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read out_folder and line_text from all text files under a folder. LF is the only line separator."""
    return _as_lines(_read_text(spark, folder))


def read_lines_with_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_lines`, but return each line's full folder path in a `folder` column."""
    return _read_text(spark, folder).select(
        _folder().alias("folder"), col("value").alias("line_text")
    )


def watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `read_lines` that picks up new subfolders as they appear, regardless of file age."""
    return _as_lines(watch_files(spark, folder, "text", "value string", lineSep="\n"))
