"""Per-group operators that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

# The first phase of the median groups values into buckets of width 2 ** _MEDIAN_RANGE_BITS.
_MEDIAN_RANGE_BITS = 16


def top_n_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    count: int = 1,
    place: str | None = None,
) -> DataFrame:
    """Return the first `count` rows per key, with their 1-based rank in the column `place`, if given.

    Spark applies the `row_number` limit both before and after the shuffle, so each task shuffles at
    most `count` rows of a hot key.
    """
    rank_column = place or "_place"
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(col(rank_column) <= count).drop("_place")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join `df`, whose join key may be skewed, to a lookup table with one row per key.

    Rows are salted by `spread_by`. A lookup row is replicated only for the salts that occur with its
    key, so rare keys cost nothing extra. `df` is read twice and should be cheap or materialized.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def lower_median(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the exact lower median per key from integer values and their frequencies.

    Finds the bucket that contains the median, then the value within it, so no window covers more than
    one key's buckets or one bucket's values. `counts` is read twice and should be materialized.
    """

    def select_row_at_rank(df: DataFrame, order_by: str) -> DataFrame:
        """Return each key's first row whose cumulative weight reaches _rank, with _rank relative to that row."""
        running_window = (
            Window.partitionBy(key)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        relative_rank = col("_rank") - (
            F.sum(weight).over(running_window) - col(weight)
        )
        return df.withColumn("_rank", relative_rank).where(
            col("_rank").between(1, col(weight))
        )

    values = counts.where(isnotnull(value)).select(
        key, value, weight, shiftright(value, _MEDIAN_RANGE_BITS).alias("_range")
    )
    buckets = values.groupBy(key, "_range").agg(F.sum(weight).alias(weight))
    median_rank = shiftright(F.sum(weight).over(Window.partitionBy(key)) + 1, 1)
    median_bucket = select_row_at_rank(
        buckets.withColumn("_rank", median_rank), "_range"
    ).drop(weight)
    return select_row_at_rank(
        values.join(median_bucket, [key, "_range"]), value
    ).select(key, value)
