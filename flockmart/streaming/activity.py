"""Streaming daily aggregates of testimonies, service requests and pledges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from flockmart.functions.dates import MICROS_PER_HOUR, micros_between
from flockmart.operators.conform import union_by_name
from flockmart.scratch import Scratch
from flockmart.sources.base import Store
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.state import (
    RunningTotals,
    deduplicate_batch,
    read_batch_date_range,
)

_GROUP_COLUMNS = ["activity_date", "kind"]


class DailyActivity(StreamJob):
    """Aggregates entries, distinct people and amounts by day and kind, deduplicated by activity ID.

    An entry is late if it was recorded more than ``late_after_hours`` after it occurred, regardless
    of what else has arrived. Late entries contribute only to ``late_entries``. Late and undated
    entries are quarantined in ``activity_set_aside``; the rest are written to ``activity_on_time``.
    """

    on_time = "activity_on_time"
    set_aside = "activity_set_aside"

    def __init__(self, store: Store, late_after_hours: int = 168):
        self._store = store
        self._allowance = late_after_hours * MICROS_PER_HOUR
        sum_columns = ["entries", "people", "amount", "late_entries"]
        self._totals = RunningTotals(
            store, "activity_daily", _GROUP_COLUMNS, sum_columns
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay = micros_between("occurred_at", "recorded_at")
        return stream_df.withColumns(
            {
                "activity_date": col("occurred_at").cast("date"),
                "recorded_on": col("recorded_at").cast("date"),
                "reason": when(delay.isNull(), "undated").when(
                    delay > self._allowance, "late"
                ),
            }
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        existing_dfs = read_batch_date_range(
            self._store, [self.on_time, self.set_aside], batch_df, "recorded_on"
        )
        with Scratch(self._store.spark) as scratch:
            entries_df = scratch.save(
                deduplicate_batch(batch_df, existing_dfs, ["activity_id"])
            )
            on_time_df = entries_df.filter("reason IS NULL").drop("reason")
            deltas_df = union_by_name(
                on_time_df.selectExpr(*_GROUP_COLUMNS, "1 AS entries", "amount"),
                self._newly_active(on_time_df).selectExpr(
                    *_GROUP_COLUMNS, "1 AS people"
                ),
                entries_df.filter("reason = 'late'").selectExpr(
                    *_GROUP_COLUMNS, "1 AS late_entries"
                ),
            )
            self._totals.add(deltas_df, batch_name)
            self._store.append(self.on_time, on_time_df)
            self._store.append(self.set_aside, entries_df.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return self._totals.read()

    def _newly_active(self, on_time_df: DataFrame) -> DataFrame:
        """Return one row per (date, kind, person) that has not been counted yet."""

        def select_visit_keys(entries_df: DataFrame) -> DataFrame:
            # A struct key makes the comparison null-safe, so rows with a null kind still match.
            key = struct(*_GROUP_COLUMNS, "person_id").alias("visit")
            return entries_df.filter("person_id IS NOT NULL").select(
                key, *_GROUP_COLUMNS
            )

        existing_dfs = read_batch_date_range(
            self._store, [self.on_time], on_time_df, "activity_date"
        )
        return deduplicate_batch(
            select_visit_keys(on_time_df),
            list(map(select_visit_keys, existing_dfs)),
            ["visit"],
        )
