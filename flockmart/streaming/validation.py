"""Validate incoming extracts before they are merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, when

from flockmart.operators.conform import union_by_name
from flockmart.scratch import Scratch
from flockmart.sources.base import Store
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.state import (
    RunningTotals,
    deduplicate_batch,
    read_batch_date_range,
)


class ExtractValidator(StreamJob):
    """Deduplicates changes, quarantines those with a null key, and counts late arrivals.

    Each change is written once, to ``<table>_accepted`` or with a reason to ``<table>_quarantine``.
    ``<table>_deliveries`` accounts for every delivered row by extract date.
    """

    _SUMS = ("delivered", "repeats", "quarantined", "accepted", "late")

    def __init__(self, store: Store, table: str, keys: list[str]):
        self._store = store
        self._keys = keys
        self.accepted = f"{table}_accepted"
        self.quarantine = f"{table}_quarantine"
        self._deliveries = RunningTotals(
            store,
            f"{table}_deliveries",
            ["extract_date"],
            self._SUMS,
            ["max_days_late"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        violations = [when(col(key).isNull(), f"{key}_required") for key in self._keys]
        return stream.withColumn("reason", nullif(concat_ws(",", *violations), lit("")))

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        stored_dfs = read_batch_date_range(
            self._store, [self.accepted, self.quarantine], batch, "extract_date"
        )
        with Scratch(self._store.spark) as scratch:
            deduped_df = scratch.save(
                deduplicate_batch(batch, stored_dfs, ["change_id"])
            )
            self._deliveries.add(self._amounts(batch, deduped_df), batch_name)
            self._store.append(
                self.accepted, deduped_df.filter("reason IS NULL").drop("reason")
            )
            self._store.append(self.quarantine, deduped_df.filter("reason IS NOT NULL"))

    def result(self) -> DataFrame:
        return self._deliveries.read()

    @staticmethod
    def _amounts(batch: DataFrame, deduped_df: DataFrame) -> DataFrame:
        # The duplicate count is the delivered rows minus the rows left after deduplication.
        delivered = batch.selectExpr("extract_date", "1 AS delivered", "1 AS repeats")
        outcomes = deduped_df.selectExpr(
            "extract_date",
            "-1 AS repeats",
            "int(reason IS NOT NULL) AS quarantined",
            "int(reason IS NULL) AS accepted",
            "accepted * greatest(datediff(extract_date, date(changed_at)), 0) AS max_days_late",
            "int(max_days_late > 0) AS late",
        )
        return union_by_name(outcomes, delivered)
