"""A persistent mapping from natural keys to surrogate keys."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flockmart.operators.keys import generate_surrogate_keys
from flockmart.scratch import Scratch
from flockmart.sources.base import Store, WriteReport


@dataclass(frozen=True)
class KeyMap:
    """Assigns each natural key a ``surrogate_key`` and records its ``first_seen`` date.

    The table is append-only, so keys are never changed or reused, and registration is
    idempotent.
    """

    store: Store
    table: str
    natural_key: list[str]

    def read(self) -> DataFrame:
        return self.store.read(self.table)

    def register(self, df: DataFrame, extract_date: date) -> WriteReport:
        """Append mappings for the new natural keys in ``df``, which may contain duplicates."""
        existing_mappings = self.read() if self.store.exists(self.table) else None
        distinct_keys = df.select(*self.natural_key).distinct()
        with Scratch(self.store.spark) as scratch:
            new_mappings = generate_surrogate_keys(
                distinct_keys,
                self.natural_key,
                "surrogate_key",
                existing_mappings,
                save=scratch.save,
            )
            return self.store.append(
                self.table, new_mappings.withColumn("first_seen", lit(extract_date))
            )

    def register_extracts(self, changes_df: DataFrame) -> list[WriteReport]:
        """Register a change log one ``extract_date`` at a time, oldest first."""
        # Only distinct dates are collected, so the result scales with days rather than row count.
        extract_dates = sorted(
            day for (day,) in changes_df.select("extract_date").distinct().collect()
        )
        return [
            self.register(changes_df.filter(col("extract_date") == day), day)
            for day in extract_dates
        ]
