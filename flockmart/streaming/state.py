"""State that streaming jobs persist between batches: running totals and already processed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from flockmart.functions.columns import alias_columns
from flockmart.operators.conform import union_by_name
from flockmart.operators.merge import get_matched_rows, get_unmatched_rows
from flockmart.scratch import Scratch
from flockmart.sources.base import Store


@dataclass(frozen=True)
class RunningTotals:
    """A stored table of per-group aggregates, to which each batch is applied exactly once.

    Each row records the last batch applied to it, which makes replays idempotent. A job must
    therefore update its totals before writing the tables that the deltas were derived from.

    Attributes:
        keys: The grouping columns. Null is treated as a regular key value.
        admits_new_groups: If false, deltas for groups that are not stored yet are dropped.
    """

    store: Store
    table: str
    keys: Sequence[str]
    sums: Sequence[str]
    maxima: Sequence[str] = ()
    admits_new_groups: bool = True

    def read(self) -> DataFrame:
        return self.store.read(self.table).drop("last_batch")

    def start_from(self, amounts: DataFrame, batch_name: str = "start") -> None:
        """Write the initial totals, unless the table already exists."""
        self.store.create_if_absent(self.table, self._per_group(amounts, batch_name))

    def add(self, deltas: DataFrame, batch_name: str) -> None:
        """Add a batch's deltas to the totals. A group may have any number of delta rows.

        The deltas are pre-aggregated, and unaffected stored groups are not shuffled.
        """
        if not self.store.exists(self.table):
            self.start_from(deltas, batch_name)
            return
        stored_df = self.store.read(self.table)
        keys = list(self.keys)
        with Scratch(self.store.spark) as scratch:
            batch_totals = scratch.save(self._per_group(deltas, batch_name))
            matched_df = get_matched_rows(stored_df, batch_totals, keys).withColumn(
                "_is_stored", lit(True)
            )
            combined_df = union_by_name(
                matched_df, batch_totals.withColumn("_is_stored", lit(False))
            )
            is_replay = bool_or(col("_is_stored") & (col("last_batch") == batch_name))

            def sum_unless_replayed(name: str) -> Column:
                stored_total = F.sum(when(col("_is_stored"), col(name)))
                return when(is_replay, stored_total).otherwise(F.sum(name)).alias(name)

            agg_exprs = [
                *map(sum_unless_replayed, self.sums),
                *self._latest(batch_name),
            ]
            is_allowed = bool_or("_is_stored") | lit(self.admits_new_groups)
            totals = combined_df.groupBy(keys).agg(
                *agg_exprs, is_allowed.alias("_is_admitted")
            )
            unmatched_df = get_unmatched_rows(
                stored_df, batch_totals, keys, scratch.save
            )
            merged_df = unmatched_df.unionByName(
                totals.filter("_is_admitted").drop("_is_admitted")
            )
            self.store.replace(self.table, merged_df)

    def _per_group(self, amounts: DataFrame, batch_name: str) -> DataFrame:
        sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in self.sums]
        return amounts.groupBy(*self.keys).agg(*sum_exprs, *self._latest(batch_name))

    def _latest(self, batch_name: str) -> list[Column]:
        return alias_columns(
            **{name: F.max(name) for name in self.maxima}, last_batch=lit(batch_name)
        )


def read_existing_tables(store: Store, *tables: str) -> list[DataFrame]:
    """Read the tables that exist. A job's tables are not created until its first batch."""
    return [store.read(table) for table in tables if store.exists(table)]


def read_batch_date_range(
    store: Store, tables: list[str], batch: DataFrame, date_col: str, margin: int = 0
) -> list[DataFrame]:
    """Read each existing table over the batch's ``date_col`` range, widened by ``margin`` days.

    Files outside the range are pruned, so the cost per batch does not grow with the history.
    """
    existing_tables = list(filter(store.exists, tables))
    start, end = (
        batch.agg(F.min(date_col), F.max(date_col)).first()
        if existing_tables
        else (None, None)
    )
    if start is None:
        return []
    padding = timedelta(margin)
    start, end = (
        max(start, date.min + padding) - padding,
        min(end, date.max - padding) + padding,
    )
    return [store.read_days(table, date_col, start, end) for table in existing_tables]


def deduplicate_batch(
    batch: DataFrame, stored_dfs: list[DataFrame], keys: list[str]
) -> DataFrame:
    """Deduplicate a batch and drop the rows already present in ``stored_dfs``.

    Rows with the same key must be exact duplicates. They then share their dates, so checking the
    stored rows in the batch's date range is enough, however long ago the original arrived.
    """
    if not stored_dfs:
        return batch.distinct()
    return batch.dropDuplicates(keys).join(
        union_by_name(*stored_dfs).select(*keys), keys, "left_anti"
    )
