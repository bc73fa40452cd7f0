"""A Bloom filter stored as a table, so that both building and probing it scale beyond one machine.

All bits for a value are in one 64-bit word. Building is therefore a `bit_or` per word, and probing is a
single join against a table of about four bytes per value, which Spark broadcasts only if it is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from pagemill.sources.tables import read_parquet

# These settings give a false positive rate of about 1 in 250.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6

_FILTER_COLUMNS = "word_no long, bits long, words long"


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bit_mask(column: str) -> Column:
    bit_exprs = (
        f"shiftleft(1L, int(xxhash64(`{column}`, {seed}) & 63))"
        for seed in range(_BITS_PER_VALUE)
    )
    return expr(" | ".join(bit_exprs))


def save_bloom_filter(df: DataFrame, column: str, folder: str) -> None:
    """Write a Bloom filter of a column's values to a new folder. The values can't be recovered from it."""
    num_words = df.count() // _VALUES_PER_WORD + 16
    by_word = df.groupBy(_word_index(column, num_words).alias("word_no"))
    bloom_filter = by_word.agg(
        bit_or(_bit_mask(column)).alias("bits"),
        lit(num_words).cast("long").alias("words"),
    )
    bloom_filter.write.parquet(folder)


def with_membership(df: DataFrame, column: str, folder: str, into: str) -> DataFrame:
    """Add a Bloom filter membership flag, with rare false positives and no false negatives."""
    bloom_filter = read_parquet(df.sparkSession, folder, _FILTER_COLUMNS)
    first_row = bloom_filter.select("words").first()
    probes = df.withColumn(
        "word_no", _word_index(column, first_row.words if first_row else 1)
    )
    might_contain = (
        col("bits").bitwiseAND(_bit_mask(column)).eqNullSafe(_bit_mask(column))
    )
    return probes.join(bloom_filter.drop("words"), "word_no", "left").select(
        *df.columns, might_contain.alias(into)
    )
