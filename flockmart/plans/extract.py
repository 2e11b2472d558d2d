"""Read source tables for a load, optionally applying their change logs."""

from __future__ import annotations

import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from flockmart.errors import SchemaError
from flockmart.operators.changes import (
    latest_per_key,
    apply_changes,
    resolve_latest_versions,
)
from flockmart.operators.conform import project, union_by_name
from flockmart.operators.joins import BucketLayout
from flockmart.schemas import ASSIGNMENT_KEY, SOURCE_SCHEMAS
from flockmart.scratch import Scratch
from flockmart.sources.base import Source
from flockmart.sources.parquet import ParquetSource


class Extract:
    """Source tables accessed by name, each projected to its declared schema.

    Args:
        scratch: Staging area for the tables of a live source. Staged tables are fetched once, so
            the data cannot change between validation and write. Large tables are also bucketed
            by key there.
    """

    def __init__(self, source: Source, scratch: Scratch | None = None):
        self.source = source
        self._scratch = scratch
        self._tables: dict[str, DataFrame] = {}
        self._layouts: dict[str, BucketLayout] = {}
        # Base tables bucketed together with their change logs, reused across load dates.
        self._histories: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Extract:
        """Create an extract from the ``<table>.parquet`` datasets in ``folder``."""
        return cls(ParquetSource(spark, folder))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def layout(self, table: str) -> BucketLayout:
        """Return the bucket layout for joining to ``table`` on its key."""
        if table not in self._layouts:
            self._layouts[table] = BucketLayout(self._scratch, *self._inputs(table))
        return self._layouts[table]

    def by_key(self, table: str) -> DataFrame:
        """Return ``table`` bucketed by key according to its :meth:`layout`."""
        return self.layout(table).arrange(self[table], _key(table))

    def current(self, through: date | None = None) -> Extract:
        """Return an extract with all changes applied, or only those extracted up to ``through``.

        Tables without a ``_changes`` table in the source are returned unchanged.
        """
        return _CurrentExtract(self, through)

    def replacing(self, overrides: dict[str, DataFrame]) -> Extract:
        """Return a copy of this extract with the given tables overridden."""
        extract = copy.copy(self)
        extract._tables = self._tables | overrides
        extract._histories = {}
        return extract

    def _read(self, table: str) -> DataFrame:
        try:
            df = project(self.source.read(table), SOURCE_SCHEMAS[table])
        except SchemaError as error:
            raise SchemaError(f"source table {table}: {error}") from None
        return self._scratch.save(df) if self._scratch and self.source.is_live else df

    def _inputs(self, table: str) -> list[DataFrame]:
        return [self[table]]


class _CurrentExtract(Extract):
    def __init__(self, base: Extract, through: date | None):
        super().__init__(base.source, base._scratch)
        self._base = base
        self._through = through

    def by_key(self, table: str) -> DataFrame:
        return self[table] if self._has_changes(table) else super().by_key(table)

    def _read(self, table: str) -> DataFrame:
        if not self._has_changes(table):
            return self._base[table]
        base_df, changes_df = self._inputs(table)
        # For duplicate task-assignee pairs, the loads expect the lowest role.
        tiebreakers = (
            [asc_nulls_last("followup_user_role")] if table == "task_assignee" else []
        )
        within_cutoff = (
            col("extract_date") <= self._through if self._through else lit(True)
        )
        if not self.layout(table).has_buckets:
            return apply_changes(
                base_df, changes_df.filter(within_cutoff), _key(table), *tiebreakers
            )
        histories = self._base._histories
        if table not in histories:
            histories[table] = self._history(table)
        versions_df = histories[table].filter(col("_is_base") | within_cutoff)
        return resolve_latest_versions(versions_df, _key(table), *tiebreakers).select(
            *base_df.columns
        )

    def _history(self, table: str) -> DataFrame:
        """Union the base rows with the latest change per key and extract date, bucketed by key."""
        base_df, changes_df = self._inputs(table)
        changes_df = changes_df.select(
            *base_df.columns, "change_id", "extract_date", "is_deleted"
        )
        daily_changes_df = latest_per_key(changes_df, [*_key(table), "extract_date"])
        versions_df = union_by_name(
            base_df.withColumn("_is_base", lit(True)), daily_changes_df
        )
        return self.layout(table).arrange(versions_df, _key(table))

    def _inputs(self, table: str) -> list[DataFrame]:
        table_names = (
            [table, f"{table}_changes"] if self._has_changes(table) else [table]
        )
        return [self._base[name] for name in table_names]

    def _has_changes(self, table: str) -> bool:
        changes_table = f"{table}_changes"
        return changes_table in SOURCE_SCHEMAS and self.source.exists(changes_table)


def _key(table: str) -> list[str]:
    return ASSIGNMENT_KEY if table == "task_assignee" else ["id"]
