"""Write (page key, HTML) pairs for downstream consumers as SequenceFiles or text lines."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import concat, count, expr, lit

from pagemill import folders

TAB = "\t"

SEQUENCE_CODECS = {
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "lz4": "org.apache.hadoop.io.compress.Lz4Codec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}

FORMATS = ("sequence", "text")


def page_line(separator: str = TAB) -> Column:
    """Concatenate page_key, the separator and html without quoting, escaping or trimming."""
    return concat("page_key", lit(separator), "html")


def protect_leading_bom(line_col: str) -> Column:
    """Prepend a newline to a line starting with a BOM (U+FEFF), which readers strip at the start of a file."""
    return expr(
        rf"if(startswith(`{line_col}`, '\uFEFF'), '\n' || `{line_col}`, `{line_col}`)"
    )


def build_line_file_chunks(lines_df: DataFrame, path_prefix: Column) -> DataFrame:
    """Convert (out_folder, line_text) rows into `write_files` input that writes each line back to its folder.

    `path_prefix` is prepended to each path. Folder names that don't match `out_<digits>` are URL-encoded.
    """
    folder = expr(
        r"if(out_folder RLIKE r'\Aout_\d+\z', out_folder, 'out_folder=' || url_encode(out_folder))"
    )
    # A stored line with an embedded line feed is malformed and must not be read back as two valid lines.
    line = expr(r"replace(coalesce(line_text, ''), '\n', '\r') || '\n' AS line")
    rebalanced_df = lines_df.select(
        concat(path_prefix, folder).alias("folder"), line
    ).hint("rebalance", "folder")
    path = expr("printf('%s/part-%05d', folder, spark_partition_id()) AS path")
    return rebalanced_df.sortWithinPartitions("folder").select(
        path, protect_leading_bom("line").cast("binary").alias("line")
    )


def write_text(
    pages_df: DataFrame,
    folder: str,
    separator: str = TAB,
    compression: str | None = None,
) -> int:
    """Write one UTF-8 line per page to a new folder and return the line count."""
    observation = Observation()
    lines_df = pages_df.select(page_line(separator)).observe(
        observation, count("*").alias("lines")
    )
    lines_df.write.text(folder, compression=compression or "none", lineSep="\n")
    return observation.get["lines"]


def write_sequence_files(
    pages_df: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write pages to a new folder as (Text, Text) SequenceFiles, with optional record-level compression.

    There is no DataFrame writer for this format. This mirrors `RDD.saveAsNewAPIHadoopFile` but runs
    entirely in the JVM to avoid pickling the pages to Python and back.
    """
    spark = pages_df.sparkSession
    jvm_spark = spark._jvm.org.apache.spark
    load_class = spark._jvm.java.lang.Class.forName
    hadoop_conf = folders.get_hadoop_conf(spark)
    hadoop_conf.setBoolean(
        "mapreduce.output.fileoutputformat.compress", compression is not None
    )
    if compression is not None:
        hadoop_conf.set(
            "mapreduce.output.fileoutputformat.compress.codec",
            SEQUENCE_CODECS[compression],
        )
        hadoop_conf.set("mapreduce.output.fileoutputformat.compress.type", "RECORD")

    string_encoder = jvm_spark.sql.Encoders.STRING()
    dataset = getattr(pages_df.select("page_key", "html")._jdf, "as")(
        jvm_spark.sql.Encoders.tuple(string_encoder, string_encoder)
    )
    converter = jvm_spark.api.python.JavaToWritableConverter()
    writable_rdd = jvm_spark.api.python.PythonHadoopUtil.convertRDD(
        dataset.rdd(), converter, converter
    )
    text_class = load_class("org.apache.hadoop.io.Text")
    format_class = load_class(
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
    )
    pair_rdd = jvm_spark.api.java.JavaPairRDD.fromJavaRDD(writable_rdd.toJavaRDD())
    pair_rdd.saveAsNewAPIHadoopFile(
        folder, text_class, text_class, format_class, hadoop_conf
    )


def write_pages(
    pages_df: DataFrame,
    folder: str,
    file_format: str,
    separator: str = TAB,
    compression: str | None = None,
) -> None:
    """Write pages in one of FORMATS. Fail without writing anything if the folder already exists."""
    if file_format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {file_format!r}")
    folders.require_not_exists(pages_df.sparkSession, folder)
    if file_format == "sequence":
        write_sequence_files(pages_df, folder, compression)
    else:
        write_text(pages_df, folder, separator, compression)
