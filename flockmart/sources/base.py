"""Abstract base classes for read-only sources and writable stores."""

from __future__ import annotations

import copy
import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flockmart.operators.conform import project_partial, union_by_name
from flockmart.operators.keys import require_unique_keys

log = logging.getLogger(__name__)


def validate_identifier(name: str) -> str:
    """Validate and return a table or namespace name, guarding against path traversal."""
    if not re.fullmatch(r"\w[\w-]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits, '_' and '-'"
        )
    return name


@dataclass(frozen=True)
class WriteReport:
    """Row counts for a single write to a table.

    ``kept`` counts the existing rows that were not in an upsert's batch, and ``skipped`` counts
    the rows that an insert ignored because their key already existed.
    """

    table: str
    inserted: int = 0
    updated: int = 0
    kept: int = 0
    skipped: int = 0
    deleted: int = 0

    def __str__(self) -> str:
        return (
            f"{self.table}: {self.inserted} inserted, {self.updated} updated, "
            f"{self.kept} kept, {self.skipped} skipped, {self.deleted} deleted"
        )


class Source(ABC):
    """Readable tables, grouped in namespaces. The default namespace is the empty string."""

    # Whether concurrent writers can cause two reads of a table to differ.
    is_live = False
    # Whether multiple threads may work on different tables concurrently.
    allows_concurrency = True

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.namespace = ""

    def within(self, namespace: str) -> Self:
        """Return a copy of this source scoped to ``namespace``."""
        scoped = copy.copy(self)
        scoped.namespace = namespace and validate_identifier(namespace)
        return scoped

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists and can be read."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table. Raises :class:`MissingTableError` if it does not exist."""


class Store(Source):
    """Writable tables, supporting one writer per table at a time.

    Every write is atomic, resolves columns by name, and creates the table if it does not exist.
    A batch may omit columns but cannot add new ones.

    Keyed writes reject a batch with null or duplicate keys before writing anything. That check
    costs an extra scan of the batch; pass ``keys_checked`` if the keys are already validated.
    """

    # Whether the merge keys are also enforced as a table constraint.
    enforces_keys = True

    def read_days(
        self, table: str, column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read the rows with ``column`` between ``start_date`` and ``end_date``, inclusive."""
        return self.read(table).filter(col(column).between(start_date, end_date))

    def replace(self, table: str, df: DataFrame) -> WriteReport:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with self._batch(df) as batch_df:
            return _log_write_report(self._create(table, batch_df, []))

    def create_if_absent(self, table: str, df: DataFrame) -> WriteReport:
        """Create the table from ``df``; do nothing if it already exists."""
        return WriteReport(table) if self.exists(table) else self.replace(table, df)

    def append(self, table: str, df: DataFrame) -> WriteReport:
        """Append all rows, including duplicates."""
        if not self.exists(table):
            return self.replace(table, df)
        with self._batch(project_partial(df, self.schema(table))) as batch_df:
            return _log_write_report(self._append(table, batch_df))

    def insert_missing(
        self, table: str, df: DataFrame, keys: list[str], *, keys_checked: bool = False
    ) -> WriteReport:
        """Insert the rows whose key is not in the table. Existing rows are never updated."""
        return self._keyed_write(self._insert_missing, table, df, keys, keys_checked)

    def upsert(
        self, table: str, df: DataFrame, keys: list[str], *, keys_checked: bool = False
    ) -> WriteReport:
        """Update the supplied columns of matched rows, even to null, and insert unmatched rows."""
        return self._keyed_write(self._upsert, table, df, keys, keys_checked)

    def delete(self, table: str, values_df: DataFrame) -> WriteReport:
        """Delete the rows that match the single-column ``values_df`` on that column."""
        distinct_df = project_partial(values_df, self.schema(table)).dropna().distinct()
        with self._batch(distinct_df) as batch_df:
            return _log_write_report(self._delete(table, batch_df, *batch_df.columns))

    def upsert_and_delete(
        self, table: str, df: DataFrame, delete_keys_df: DataFrame
    ) -> None:
        """Upsert ``df`` and delete the rows that match the single-column ``delete_keys_df``.

        ``df`` must contain full rows with validated keys, disjoint from the keys to delete.
        """
        self.upsert(table, df, delete_keys_df.columns, keys_checked=True)
        self.delete(table, delete_keys_df)

    def add_columns(self, table: str, df: DataFrame) -> None:
        """Add the columns of ``df`` that are missing from the table. Existing rows get nulls."""
        new_columns_df = df.drop(*self.schema(table).names)
        if new_columns_df.columns:
            log.info("%s: adding %s", table, ", ".join(new_columns_df.columns))
            self._add_columns(table, new_columns_df.limit(0))

    def purge(self, table: str) -> list[str]:
        """Delete the old table versions that this store wrote, and list those of other writers."""
        return []

    def row_count(self, table: str) -> int:
        """Return the current row count, or 0 if the table does not exist."""
        return self.read(table).count() if self.exists(table) else 0

    @abstractmethod
    def schema(self, table: str) -> StructType:
        """Return the schema of an existing table."""

    @contextmanager
    def _batch(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the batch for one write. Subclasses may override this to prepare it."""
        yield df

    def _keyed_write(
        self,
        write_fn: Callable,
        table: str,
        df: DataFrame,
        keys: list[str],
        keys_checked: bool,
    ) -> WriteReport:
        with self._batch(df) as batch_df:
            if not keys_checked:
                require_unique_keys(batch_df, keys)
            if not self.exists(table):
                return _log_write_report(self._create(table, batch_df, keys))
            return _log_write_report(
                write_fn(table, project_partial(batch_df, self.schema(table)), keys)
            )

    def _add_columns(self, table: str, empty_df: DataFrame) -> None:
        self.replace(table, union_by_name(self.read(table), empty_df))

    @abstractmethod
    def _create(self, table: str, df: DataFrame, keys: list[str]) -> WriteReport:
        """Create or overwrite the table with ``df``; ``keys`` are its merge keys."""

    @abstractmethod
    def _append(self, table: str, df: DataFrame) -> WriteReport:
        """Append to an existing table."""

    @abstractmethod
    def _insert_missing(
        self, table: str, df: DataFrame, keys: list[str]
    ) -> WriteReport:
        """Insert the rows with new keys from a validated batch into an existing table."""

    @abstractmethod
    def _upsert(self, table: str, df: DataFrame, keys: list[str]) -> WriteReport:
        """Merge a validated batch into an existing table."""

    @abstractmethod
    def _delete(self, table: str, values_df: DataFrame, column: str) -> WriteReport:
        """Delete the rows that match the deduplicated ``values_df`` from an existing table."""


def _log_write_report(report: WriteReport) -> WriteReport:
    log.info("%s", report)
    return report
