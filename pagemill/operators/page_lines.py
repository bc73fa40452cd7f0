"""Parse stored text lines into pages, and page keys into their components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    contains,
    expr,
    lit,
    regexp_extract,
    timestamp_millis,
    when,
)

from pagemill.functions import keys
from pagemill.operators.columns import with_pushdown_barrier, with_struct_fields

# Legacy separator, used in output written when pages could still contain TABs.
LONG_SEPARATOR = "*_*_*_*_*_*_*_*_"

_PARSE_ERROR_SQL = r"""
    CASE
        WHEN line_text IS NULL OR line_text = '' THEN 'blank'
        WHEN contains(line_text, '\n') OR contains(line_text, '\r') THEN 'line_break'
        WHEN _key = line_text THEN 'no_separator'
        WHEN _key = '' THEN 'no_key'
    END
"""


def with_written_at(lines: DataFrame) -> DataFrame:
    """Add written_at, parsed from a folder name of the form `out_<epoch milliseconds>`."""
    millis = regexp_extract("out_folder", r"\Aout_(\d{13})\z", 1).try_cast("long")
    return lines.withColumn("written_at", timestamp_millis(millis))


def split_lines(lines: DataFrame, separator: str | None = None) -> DataFrame:
    """Add page_key and html for valid lines, and the parse error in problem for malformed ones.

    line_text is split at the first `separator`. The default is TAB, falling back to LONG_SEPARATOR for
    lines without a TAB.
    """
    default_separator = when(contains("line_text", lit("\t")), "\t").otherwise(
        LONG_SEPARATOR
    )
    validated = (
        lines.withColumn(
            "_separator", lit(separator) if separator else default_separator
        )
        .withColumn("_key", expr("substring_index(line_text, _separator, 1)"))
        .withColumn("problem", expr(_PARSE_ERROR_SQL))
    )
    return with_pushdown_barrier(validated, "_separator", "_key", "problem").selectExpr(
        "* EXCEPT (_separator, _key)",
        "if(problem IS NULL, _key, NULL) AS page_key",
        "if(problem IS NULL, substring(line_text, length(_key) + length(_separator) + 1), NULL) AS html",
    )


def good_lines(lines: DataFrame, separator: str | None = None) -> DataFrame:
    """Return the lines that parse successfully, with page_key and html."""
    return split_lines(lines, separator).where("problem IS NULL").drop("problem")


def with_key_parts(pages: DataFrame) -> DataFrame:
    """Add stamp, address, protocol, host, url_path, url_query and ambiguous from page_key."""
    parsed = (
        pages.withColumn("stamp", keys.key_stamp("page_key"))
        .withColumn("address", keys.key_address("page_key", "stamp"))
        .withColumn("_address", keys.address_fields("address"))
    )
    return with_struct_fields(parsed, keys.address_parts("_address")).drop("_address")
