"""Helpers for adding derived columns without having them computed more than once."""

from pyspark.sql import Column, DataFrame


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct expression as a column, replacing any column of the same name."""
    struct_df = df.withColumn("_struct", struct)
    field_names = struct_df.schema["_struct"].dataType.names
    return struct_df.drop(*field_names).select("*", "_struct.*").drop("_struct")


def with_pushdown_barrier(df: DataFrame, *column_names: str) -> DataFrame:
    """Block predicate pushdown on the given columns so that they are evaluated only once.

    Catalyst pushes a filter below a projection by inlining a column's full expression at every
    reference, which repeats regex evaluation. It can't inline a generator's output, so the columns
    are passed through a single-row `inline`. Filters on other columns are still pushed down to the scan.
    """
    quoted_columns = ", ".join(f"`{name}`" for name in column_names)
    return df.selectExpr(
        f"* EXCEPT ({quoted_columns})", f"inline_outer(array(struct({quoted_columns})))"
    )
