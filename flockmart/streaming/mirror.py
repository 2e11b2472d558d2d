"""Replication of a source table from its change data capture (CDC) stream."""

from pyspark.sql import DataFrame

from flockmart.operators.changes import get_effective_changes, filter_out_deletes
from flockmart.operators.conform import project, union_by_name
from flockmart.scratch import Scratch
from flockmart.sources.base import Store
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.state import read_existing_tables


class CdcMirror(StreamJob):
    """Maintains the latest row for each key, as determined by the highest ``change_id``.

    Every batch is merged into the target table, so readers always see the current rows. Deleted
    keys are recorded as tombstones in ``<table>_deleted``, so that an older, late-arriving change
    cannot reinsert them.

    Args:
        key: The key column, which must not be null.
        follows_deletions: If false, deletes are ignored and the last upserted row is retained.
    """

    def __init__(
        self, store: Store, table: str, key: str, *, follows_deletions: bool = True
    ):
        self.store = store
        self.table = table
        self._key = key
        self._follows_deletions = follows_deletions
        self._deleted = f"{table}_deleted"

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Load the initial snapshot, which predates all changes, unless the mirror exists."""
        if not self.store.exists(self.table):
            initial_df = snapshot_df.selectExpr("*", "bigint(NULL) AS change_id")
            self.store.upsert(self.table, initial_df, [self._key])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df if self._follows_deletions else filter_out_deletes(stream_df)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        store, keys = self.store, [self._key]
        state_df = union_by_name(
            *read_existing_tables(store, self.table, self._deleted)
        )
        with Scratch(store.spark, compact=True) as scratch:
            changes_df = get_effective_changes(
                batch_df, state_df.select(*keys, "change_id"), keys, scratch.save
            )
            upserts_df = project(
                filter_out_deletes(changes_df), store.schema(self.table)
            )
            deletes_df = changes_df.filter("is_deleted").select(*keys, "change_id")
            store.upsert_and_delete(self.table, upserts_df, deletes_df.select(keys))
            # Write tombstones last, so a batch retried before this point still applies its deletes.
            if self._follows_deletions:
                store.append(self._deleted, deletes_df)

    def result(self) -> DataFrame:
        return self.store.read(self.table)
