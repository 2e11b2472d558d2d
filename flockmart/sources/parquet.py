"""Parquet-backed source and store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flockmart.errors import MissingTableError
from flockmart.folders import Folder, OwnedFolder
from flockmart.functions.columns import alias_columns
from flockmart.operators.conform import add_missing_columns
from flockmart.operators.joins import is_small, lookup_join
from flockmart.operators.merge import (
    OUTCOME_COLUMN,
    OUTCOMES,
    split_by_bloom_filter,
    get_unmatched_rows,
    upsert_with_outcome,
)
from flockmart.scratch import COMPRESSION, Scratch, create_scratch_dir
from flockmart.sources.base import Source, Store, WriteReport, validate_identifier
from flockmart.sources.versions import VersionedFolder

AuditHook = Callable[[str, DataFrame], None]


class ParquetSource(Source):
    """Reads extracted tables from ``<root>/<namespace>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self._root = Folder(spark, root)

    def exists(self, table: str) -> bool:
        return self._root.has(_relative_path(self.namespace, table) + ".parquet")

    def read(self, table: str) -> DataFrame:
        path = self._root.path_of(_relative_path(self.namespace, table) + ".parquet")
        if not self.exists(table):
            raise MissingTableError(f"there is no table at {path}")
        return self.spark.read.parquet(path)


class ParquetStore(Store):
    """A warehouse whose tables are versioned directories at ``<root>/<namespace>/<table>``.

    Args:
        audit: Called with the table name and the staged rows just before they are published.
            If it raises, the write is aborted and readers still see the previous version.
    """

    enforces_keys = False

    def __init__(self, spark: SparkSession, root: str, audit: AuditHook | None = None):
        super().__init__(spark)
        self._root = Folder(spark, root)
        self._audit = audit
        self._folders: dict[str, VersionedFolder] = {}
        # Schema inference runs a Spark job, so cache each table's latest schema with its path.
        self._schemas: dict[str, tuple[str, StructType]] = {}
        # File statistics: (version path, date column) -> [(file path, min date, max date)].
        self._spans: dict[tuple[str, str], list[tuple[str, date, date]]] = {}

    def folder(self, table: str) -> VersionedFolder:
        """Return the table's versioned directory, where other tools can find its current files."""
        path = self._root.path_of(_relative_path(self.namespace, table))
        if path not in self._folders:
            self._folders[path] = VersionedFolder(self.spark, path)
        return self._folders[path]

    def exists(self, table: str) -> bool:
        return self.folder(table).exists()

    def read(self, table: str) -> DataFrame:
        paths = self.folder(table).current()
        return self.spark.read.schema(self._schema_at(table, paths[0])).parquet(*paths)

    def read_days(
        self, table: str, column: str, start_date: date, end_date: date
    ) -> DataFrame:
        """Read a date range, pruning files by their min/max dates, which are cached per file."""
        paths = self.folder(table).current()
        reader = self.spark.read.schema(self.schema(table))
        uncached = {
            path.split("/")[-1]: path
            for path in paths
            if (path, column) not in self._spans
        }
        if uncached:
            dates_df = (
                reader.parquet(*uncached.values())
                .select("_metadata.file_path", column)
                .dropna()
            )
            new_stats = (
                dates_df.groupBy("file_path")
                .agg(F.min(column), F.max(column))
                .collect()
            )
            self._spans.update({(path, column): [] for path in uncached.values()})
            for uri, *bounds in new_stats:
                *_, version, name = uri.split("/")
                self._spans[uncached[version], column].append(
                    (f"{uncached[version]}/{name}", *bounds)
                )
        file_stats = (stats for path in paths for stats in self._spans[path, column])
        files = [
            file
            for file, min_date, max_date in file_stats
            if min_date <= end_date and start_date <= max_date
        ]
        return reader.parquet(*files).filter(col(column).between(start_date, end_date))

    def schema(self, table: str) -> StructType:
        return self._schema_at(table, self.folder(table).current()[0])

    def upsert_and_delete(
        self, table: str, df: DataFrame, delete_keys_df: DataFrame
    ) -> None:
        """Apply the upserts and deletes in a single table rewrite."""
        affected_keys_df = delete_keys_df.union(df.select(delete_keys_df.columns))
        with Scratch(self.spark, compact=True) as scratch:
            unchanged_df = get_unmatched_rows(
                self.read(table), affected_keys_df, delete_keys_df.columns, scratch.save
            )
            self.replace(table, unchanged_df.unionByName(df))

    def purge(self, table: str) -> list[str]:
        self.folder(table).remove_own_history()
        return self.folder(table).unused()

    def _schema_at(self, table: str, path: str) -> StructType:
        cached_path, schema = self._schemas.get(table, (None, None))
        if cached_path != path:
            schema = self.spark.read.parquet(path).schema
            self._schemas[table] = path, schema
        return schema

    def _create(self, table: str, df: DataFrame, keys: list[str]) -> WriteReport:
        metrics = Observation()
        return self._write(
            table, df.observe(metrics, *alias_columns(inserted="count(*)")), metrics
        )

    def _append(self, table: str, df: DataFrame) -> WriteReport:
        metrics = Observation()
        observed_df = df.observe(metrics, *alias_columns(inserted="count(*)"))
        return self._write(table, observed_df, metrics, adds=True)

    def _insert_missing(
        self, table: str, df: DataFrame, keys: list[str]
    ) -> WriteReport:
        target_keys_df = (
            self.read(table).select(*keys).distinct().withColumn("_stored", lit(True))
        )
        metrics = Observation()
        observed_df = df.join(target_keys_df, keys, "left").observe(
            metrics,
            *alias_columns(
                inserted="count(*) - count(_stored)", skipped="count(_stored)"
            ),
        )
        return self._write(
            table, observed_df.filter("_stored IS NULL"), metrics, adds=True
        )

    def _upsert(self, table: str, df: DataFrame, keys: list[str]) -> WriteReport:
        target_df = self.read(table)
        if df.columns == target_df.columns and not is_small(target_df):
            return self._upsert_whole_rows(table, df, keys)
        metrics = Observation()
        count_exprs = {
            name: f"count(if({OUTCOME_COLUMN} = '{name}', 1, NULL))"
            for name in OUTCOMES
        }
        merged_df = upsert_with_outcome(target_df, df, keys)
        observed_df = merged_df.observe(metrics, *alias_columns(**count_exprs))
        return self._write(table, observed_df.drop(OUTCOME_COLUMN), metrics)

    def _upsert_whole_rows(
        self, table: str, df: DataFrame, keys: list[str]
    ) -> WriteReport:
        """Stage the batch unchanged, then append the existing rows whose key is not in it."""
        target_df = self.read(table)
        with self.folder(table).staging() as version, Scratch(
            self.spark, compact=True
        ) as scratch:
            num_staged = _write_data_files(df, version)
            staged_df = self.spark.read.schema(df.schema).parquet(version.path)
            num_kept = _write_data_files(
                get_unmatched_rows(target_df, staged_df, keys, scratch.save), version
            )
            num_updated = target_df.count() - num_kept
            self._publish(table, version, df.schema)
        return WriteReport(
            table, inserted=num_staged - num_updated, updated=num_updated, kept=num_kept
        )

    def _delete(self, table: str, values_df: DataFrame, column: str) -> WriteReport:
        target_df = self.read(table)
        num_existing = target_df.count()
        with Scratch(self.spark, compact=True) as scratch:
            values_df = values_df if is_small(values_df) else scratch.save(values_df)
            unaffected_df, candidates_df = target_df.limit(0), target_df
            if not is_small(values_df):
                unaffected_df, candidates_df = split_by_bloom_filter(
                    target_df, values_df, [column]
                )
            unmatched_df = lookup_join(
                candidates_df,
                values_df,
                column,
                "left_anti",
                spread_by=target_df.columns[0],
            )
            num_kept = self._create(
                table, unaffected_df.unionByName(unmatched_df), []
            ).inserted
        return WriteReport(table, kept=num_kept, deleted=num_existing - num_kept)

    def _write(
        self, table: str, df: DataFrame, metrics: Observation, *, adds: bool = False
    ) -> WriteReport:
        """Stage and publish ``df``. The write populates ``metrics`` with the row counts."""
        if adds:
            df = add_missing_columns(df, self.schema(table))
        with self.folder(table).staging(adds=adds) as version:
            df.write.parquet(version.path, compression=COMPRESSION)
            report = WriteReport(table, **metrics.get)
            if report.inserted or not adds:
                self._publish(table, version, df.schema, adds=adds)
        return report

    def _publish(
        self,
        table: str,
        version: OwnedFolder,
        schema: StructType,
        *,
        adds: bool = False,
    ) -> None:
        if self._audit:
            self._audit(table, self.spark.read.schema(schema).parquet(version.path))
        self.folder(table).publish(version)
        if not adds:
            self._schemas[table] = version.path, schema


def create_temp_store(spark: SparkSession) -> ParquetStore:
    """Create an empty store in a unique subdirectory of Spark's shared checkpoint directory."""
    return ParquetStore(spark, create_scratch_dir(spark, "warehouse").path)


def _write_data_files(df: DataFrame, version: OwnedFolder) -> int:
    metrics = Observation()
    observed_df = df.observe(metrics, *alias_columns(rows="count(*)"))
    observed_df.write.parquet(version.path, mode="append", compression=COMPRESSION)
    return metrics.get["rows"]


def _relative_path(namespace: str, table: str) -> str:
    return (
        f"{namespace}/{validate_identifier(table)}"
        if namespace
        else validate_identifier(table)
    )
