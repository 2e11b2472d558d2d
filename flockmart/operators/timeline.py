"""Ordered window functions that handle skewed partition keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lead,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import WindowSpec

from flockmart.scratch import checkpoint

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by a non-null ``key`` and sorted by an ``order`` unique within the key.

    A standard window processes all rows of a key in one task. To avoid this, :meth:`split` first
    range-partitions hot keys into consecutive blocks. Each function is then computed per block and
    combined with a single value carried over from the key's other blocks.
    """

    key: str
    order: str

    def split(self, rows: DataFrame, hot: list) -> DataFrame:
        """Range-partition the rows of the ``hot`` keys into blocks. Call before the other methods."""
        if not hot:
            return rows
        is_hot = col(self.key).isin(hot)
        partitioned = rows.filter(is_hot).repartitionByRange(self.key, self.order)
        blocks = checkpoint(partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id()))
        return rows.filter(~is_hot).unionByName(blocks, allowMissingColumns=True)

    def running_total(
        self, rows: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``amount`` per key, including the current row."""
        block_cumsum = F.sum(amount).over(
            self._within(rows).rowsBetween(Window.unboundedPreceding, 0)
        )
        preceding_blocks = self._across().rowsBetween(Window.unboundedPreceding, -1)
        with_carry = self._carry(
            rows, block_cumsum, F.sum(F.sum(amount)).over(preceding_blocks)
        )
        total = expr("_within + coalesce(_carried, 0)")
        return with_carry.withColumn(output_col, total).drop("_within", "_carried")

    def previous(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the value of ``column`` from the key's previous row, like ``lag``."""
        return self._neighbour(rows, column, output_col, step=-1)

    def following(self, rows: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add the value of ``column`` from the key's next row, like ``lead``."""
        return self._neighbour(rows, column, output_col, step=1)

    def _neighbour(
        self, rows: DataFrame, column: str, output_col: str, step: int
    ) -> DataFrame:
        entry = struct(col(self.order).alias("place"), col(column).alias("value"))
        boundary_entry = F.min(entry) if step > 0 else F.max(entry)
        block_expr = lead(entry, step).over(self._within(rows))
        with_carry = self._carry(
            rows, block_expr, lead(boundary_entry, step).over(self._across())
        )
        value = expr("coalesce(_within, _carried).value")
        return with_carry.withColumn(output_col, value).drop("_within", "_carried")

    def _within(self, rows: DataFrame) -> WindowSpec:
        block_cols = [_BLOCK_COLUMN] if _BLOCK_COLUMN in rows.columns else []
        return Window.partitionBy(self.key, *block_cols).orderBy(self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_BLOCK_COLUMN)

    def _carry(
        self, rows: DataFrame, block_expr: Column, carry_expr: Column
    ) -> DataFrame:
        block_results = rows.withColumn("_within", block_expr)
        if _BLOCK_COLUMN not in rows.columns:
            return block_results.withColumn("_carried", lit(None))
        # Safe to broadcast at any data size: at most one row per range partition plus one per hot key.
        carry = rows.filter(f"{_BLOCK_COLUMN} IS NOT NULL").groupBy(
            self.key, _BLOCK_COLUMN
        )
        carry = carry.agg(carry_expr.alias("_carried"))
        return block_results.join(broadcast(carry), [self.key, _BLOCK_COLUMN], "left")
