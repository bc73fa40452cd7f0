"""Skew-resistant `lag` and running sums that don't require a key's entire history in one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pagemill.scratch import materialize


@dataclass(frozen=True)
class PartitionedHistories:
    """Rows range-partitioned by key and order into evenly sized partitions, regardless of key skew.

    Windows run within a partition, identified by _slice. Only a partition's last key can continue in
    the next one, so just one row per partition is carried over. The number of carried rows is bounded
    by the number of shuffle partitions, which makes them safe to broadcast.
    """

    rows: DataFrame
    key: str
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str],
        num_partitions: int | None = None,
    ) -> Self:
        """Range-partition `df`. The key must be non-null and the `order` columns unique within a key."""
        sort_keys = [key, *order]
        partitioned = (
            df.repartitionByRange(num_partitions, *sort_keys)
            if num_partitions
            else df.repartitionByRange(*sort_keys)
        )
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            key,
            order,
        )

    def with_columns(self, **columns: Column) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_previous(self, **sources: str) -> Self:
        """For each `name=source`, add a column with the source column's value in the key's previous row."""
        joined = self._with_carry(
            self.rows, {name: col(source) for name, source in sources.items()}
        )
        is_first_row = row_number().over(self._window()) == 1
        lag_columns = {
            name: when(is_first_row, col("_carry")[name]).otherwise(
                lag(source).over(self._window())
            )
            for name, source in sources.items()
        }
        return replace(self, rows=joined.withColumns(lag_columns).drop("_carry"))

    def with_running_sums(self, **sources: str) -> Self:
        """For each `name=source`, add the inclusive running sum of the source column, which must be non-null."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_sums = self.rows.withColumns(
            {
                name: F.sum(source).over(running_window)
                for name, source in sources.items()
            }
        )
        carry_window = Window.partitionBy(self.key).orderBy("_slice")
        joined = self._with_carry(
            local_sums, {name: F.sum(name).over(carry_window) for name in sources}
        )
        totals = {
            name: col(name) + coalesce(col("_carry")[name], lit(0)) for name in sources
        }
        return replace(self, rows=joined.withColumns(totals).drop("_carry"))

    def to_frame(self) -> DataFrame:
        return self.rows.drop("_slice")

    def _window(self) -> WindowSpec:
        return Window.partitionBy("_slice", self.key).orderBy(*self.order)

    def _with_carry(self, df: DataFrame, values: dict[str, Column]) -> DataFrame:
        """Add _carry: `values` evaluated on the previous partition's last row, if that row has the same key."""
        last_row = max_by(struct(*df.columns), struct(self.key, *self.order))
        boundary_rows = (
            df.groupBy("_slice").agg(last_row.alias("tail")).select("tail.*")
        )
        carry = boundary_rows.select(
            lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
            col(self.key).alias("_key"),
            struct(*(value.alias(name) for name, value in values.items())).alias(
                "_carry"
            ),
        )
        join_condition = (col("_slice") == col("_next")) & (
            col(self.key) == col("_key")
        )
        return df.join(broadcast(carry), join_condition, "left").drop("_next", "_key")
