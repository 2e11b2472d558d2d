"""Streaming jobs that maintain the person dimension and live counts from person change events."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flockmart.functions.columns import alias_columns
from flockmart.functions.people import baptism_flag, member_status
from flockmart.operators.changes import (
    get_effective_changes,
    latest_per_key,
    filter_out_deletes,
)
from flockmart.operators.conform import project
from flockmart.operators.keys import assign_surrogate_keys
from flockmart.operators.merge import get_matched_rows
from flockmart.plans import dimensions
from flockmart.plans.erasure import get_max_retired_key, exclude_erased_people
from flockmart.schemas import PERSON_DIM
from flockmart.scratch import Scratch
from flockmart.sources.base import Store
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.state import RunningTotals


@dataclass(frozen=True)
class PersonDimUpdater(StreamJob):
    """Cleans person changes and upserts them into an existing warehouse between daily loads.

    Deletes, erased people and rows with an unknown user type or family are skipped. The dimension
    has no change ID column, so applied changes are tracked in ``person_dim_changes``.
    """

    warehouse: Store
    user_type: DataFrame
    load_date: date

    applied = "person_dim_changes"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_out_deletes(stream)

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        fam_keys = self.warehouse.read("fam_dim").select("fam_id", "fam_key")
        # User type and family determine whether a row is loadable, so both are in the dedup key.
        candidates = latest_per_key(batch, ["id", "user_type_id", "fam_id"])
        loadable = dimensions.filter_loadable_people(
            candidates, self.user_type, fam_keys
        )
        loadable = exclude_erased_people(
            loadable, "id", self.warehouse, spread_by="change_id"
        )
        self.warehouse.create_if_absent(
            self.applied, batch.select("id", "change_id").limit(0)
        )
        with Scratch(self.warehouse.spark, compact=True) as scratch:
            applied_changes = self.warehouse.read(self.applied)
            new_changes = get_effective_changes(
                loadable, applied_changes, ["id"], scratch.save
            )
            if new_changes.isEmpty():
                return
            keyed_df = self._with_keys(
                dimensions.clean_people(new_changes, self.load_date), scratch
            )
            updates = project(keyed_df, PERSON_DIM)
            self.warehouse.upsert("person_dim", updates, ["id"], keys_checked=True)
            self.warehouse.append(self.applied, new_changes.select("id", "change_id"))

    def result(self) -> DataFrame:
        return self.warehouse.read("person_dim")

    def _with_keys(self, df: DataFrame, scratch: Scratch) -> DataFrame:
        """Assign surrogate keys, fetching only the matching stored keys and the maximum key."""
        stored_keys = self.result().select("id", "person_key")
        max_key_df = stored_keys.agg(lit(None).cast("string"), F.max("person_key"))
        existing_keys = scratch.save(
            get_matched_rows(stored_keys, df, ["id"]).union(max_key_df)
        )
        max_retired_key = get_max_retired_key(self.warehouse, "person_dim")
        return assign_surrogate_keys(
            df,
            ["id"],
            "person_key",
            existing_keys,
            taken=max_retired_key,
            save=scratch.save,
        )


class _IncrementalCounts(StreamJob):
    """Base class for counts in which each change retracts the person's previous contribution.

    Per-person state is kept in a narrow append-only log, where the latest row is the current state.
    """

    def __init__(self, totals: RunningTotals):
        self._totals = totals
        self._store = totals.store
        self._people = f"{totals.table}_people"

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        state_df = self._store.read(self._people)
        with Scratch(self._store.spark) as scratch:
            changes = get_effective_changes(batch, state_df, ["id"], scratch.save)
            self._totals.add(self._amounts(changes), batch_name)
            self._store.append(
                self._people, project(self._to_remember(changes), state_df.schema)
            )

    def _start_people(self, df: DataFrame) -> None:
        initial_state = df.selectExpr(
            "*", "bigint(NULL) AS change_id", "false AS is_deleted"
        )
        self._store.create_if_absent(self._people, initial_state)

    @abstractmethod
    def _amounts(self, changes: DataFrame) -> DataFrame:
        """Return the deltas to add to the totals. Each change has its prior state in ``before``."""

    def _to_remember(self, changes: DataFrame) -> DataFrame:
        return changes


class MemberCounts(_IncrementalCounts):
    """Counts total, baptised and converted people by known user type and member status."""

    _SUMS = ("people", "baptised", "converted")

    def __init__(
        self, store: Store, user_type: DataFrame, table: str = "member_counts"
    ):
        super().__init__(
            RunningTotals(store, table, ["user_type", "member_status"], self._SUMS)
        )
        self._user_type = user_type

    def start_from(self, person: DataFrame) -> None:
        """Initialise the counts from the initial snapshot, unless already initialised."""
        attributes_df = self._traits(person)
        self._totals.start_from(
            self._counted(attributes_df.withColumn("people", lit(1)))
        )
        self._start_people(attributes_df)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._traits(stream, "change_id", "is_deleted")

    def result(self) -> DataFrame:
        return self._totals.read().filter("people > 0")

    def _amounts(self, changes: DataFrame) -> DataFrame:
        additions = changes.drop("before").withColumn("people", lit(1))
        retractions = changes.select("before.*").withColumn("people", lit(-1))
        return self._counted(filter_out_deletes(additions.unionByName(retractions)))

    @staticmethod
    def _traits(person: DataFrame, *extra_cols: str) -> DataFrame:
        attribute_cols = alias_columns(
            member_status=member_status("member_status"),
            is_baptised=baptism_flag(col("baptism_date")),
            is_converted="conversion_date IS NOT NULL",
        )
        return person.select("id", "user_type_id", *attribute_cols, *extra_cols)

    def _counted(self, attributes_df: DataFrame) -> DataFrame:
        return dimensions.with_user_type(attributes_df, self._user_type).selectExpr(
            "*",
            "if(is_baptised, people, 0) AS baptised",
            "if(is_converted, people, 0) AS converted",
        )


class FamilySizes(_IncrementalCounts):
    """Tracks each family's member count, and arrivals and departures since the initial snapshot."""

    _SUMS = ("no_fam_members", "arrived", "departed")

    def __init__(self, store: Store, table: str = "family_sizes"):
        totals = RunningTotals(
            store, table, ["fam_id"], self._SUMS, admits_new_groups=False
        )
        super().__init__(totals)

    def start_from(self, fam: DataFrame, person: DataFrame) -> None:
        """Initialise the family sizes from the initial snapshot, unless already initialised."""
        sizes = dimensions.count_family_members(fam, person)
        self._totals.start_from(sizes.selectExpr("*", "0 AS arrived", "0 AS departed"))
        self._start_people(person.selectExpr("id", "fam_id", "fam_id AS first_fam_id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        fam_id_expr = "if(is_deleted, NULL, fam_id) AS fam_id"
        return stream.selectExpr("id", fam_id_expr, "change_id", "is_deleted")

    def result(self) -> DataFrame:
        return self._totals.read()

    def _amounts(self, changes: DataFrame) -> DataFrame:
        # Rejoining the original family retracts a departure; leaving any other retracts an arrival.
        deltas = changes.selectExpr(
            "before.first_fam_id",
            "stack(2, fam_id, 1, before.fam_id, -1) AS (fam_id, step)",
        )
        return deltas.selectExpr(
            "fam_id",
            "step AS no_fam_members",
            "if(fam_id = first_fam_id, 0, step) AS arrived",
            "if(fam_id = first_fam_id, -step, 0) AS departed",
        )

    def _to_remember(self, changes: DataFrame) -> DataFrame:
        return changes.selectExpr("*", "before.first_fam_id")
