"""Streaming interval join of pending tasks to their subsequent assignments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import MICROS_PER_HOUR, micros_between
from flockmart.operators.changes import filter_out_deletes
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import skew_join
from flockmart.plans.kpis import DEFAULT_LABELS, TaskLabels
from flockmart.scratch import Scratch
from flockmart.sources.base import Store
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.state import (
    deduplicate_batch,
    read_batch_date_range,
    read_existing_tables,
)

_MATCH_WINDOW_MICROS = 24 * MICROS_PER_HOUR
_PAIR_KEY = ["task_change_id", "assignee_change_id"]


def build_assignment_events(
    task_changes_df: DataFrame,
    assignee_changes_df: DataFrame,
    labels: TaskLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Union pending-task changes and assignee changes into a single event stream."""
    common_columns = ["change_id", "changed_at", "date(changed_at) AS day"]
    pending_df = filter_out_deletes(task_changes_df).filter(
        col("task_status") == labels.todo
    )
    assignments_df = filter_out_deletes(assignee_changes_df).dropna(
        subset=["task_id", "followup_user"]
    )
    return union_by_name(
        pending_df.selectExpr("true AS is_task", "id AS task_id", *common_columns),
        assignments_df.selectExpr(
            "false AS is_task", "task_id", *common_columns, "followup_user"
        ),
    )


@dataclass(frozen=True)
class AssignmentMatcher(StreamJob):
    """Matches each pending task to its assignments within the next 24 hours.

    Consumes the stream from :func:`build_assignment_events`. A pair is written as soon as both
    events have arrived. An unmatched task is never final, since an assignment may arrive days
    late, so unassigned tasks are recomputed at the end of each :meth:`run`. When running
    continuously with :meth:`start`, call :meth:`list_untaken` to refresh them on demand.
    """

    store: Store

    events = "assignment_events"
    pairs = "assignment_pairs"
    untaken = "untaken_tasks"

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        existing_event_dfs = read_batch_date_range(
            self.store, [self.events], batch_df, "day", margin=1
        )
        with Scratch(self.store.spark) as scratch:
            new_df = scratch.save(
                deduplicate_batch(
                    batch_df, existing_event_dfs, ["is_task", "change_id"]
                )
            )
            pairs_df = _join_tasks_to_assignments(
                union_by_name(
                    new_df.withColumn("is_new", lit(True)), *existing_event_dfs
                )
            )
            existing_pair_dfs = read_batch_date_range(
                self.store, [self.pairs], new_df, "day", margin=1
            )
            self.store.append(
                self.pairs, deduplicate_batch(pairs_df, existing_pair_dfs, _PAIR_KEY)
            )
            self.store.append(self.events, new_df)

    def run(self, stream_df: DataFrame, checkpoint_dir: str) -> None:
        super().run(stream_df, checkpoint_dir)
        if self.store.exists(self.events):
            self.list_untaken()

    def list_untaken(self) -> None:
        """Overwrite ``untaken_tasks`` with the pending tasks that have no matching assignment."""
        matched_df = self.store.read(self.pairs).select("task_change_id").distinct()
        pending_df = _get_pending_tasks(self.store.read(self.events))
        pending_df = pending_df.select("task_change_id", "task_id", "waiting_since")
        self.store.replace(
            self.untaken, pending_df.join(matched_df, "task_change_id", "left_anti")
        )

    def result(self) -> DataFrame:
        pairs_df = self.store.read(self.pairs).drop("day")
        return union_by_name(pairs_df, *read_existing_tables(self.store, self.untaken))


def _get_pending_tasks(events_df: DataFrame) -> DataFrame:
    renames = {"change_id": "task_change_id", "changed_at": "waiting_since"}
    return events_df.filter("is_task").drop("followup_user").withColumnsRenamed(renames)


def _join_tasks_to_assignments(events_df: DataFrame) -> DataFrame:
    """Return the task-assignment pairs in which at least one event is new.

    The join key includes the date, so a task joins only to assignments on the same or next day.
    """
    join_key = concat("day", "task_id")
    pending_df = _get_pending_tasks(events_df).withColumn(
        "day", expr("explode(array(day, day + 1))")
    )
    assignment_columns = alias_columns(
        slot=join_key,
        assignee_change_id="change_id",
        assigned_at="changed_at",
        is_new_assignment="is_new",
    )
    assignments_df = events_df.filter("NOT is_task").select(
        "followup_user", *assignment_columns
    )
    return (
        skew_join(
            pending_df.withColumn("slot", join_key),
            assignments_df,
            "slot",
            spread_by=tuple(_PAIR_KEY),
        )
        .withColumn("wait", micros_between("waiting_since", "assigned_at"))
        .filter(
            f"wait BETWEEN 0 AND {_MATCH_WINDOW_MICROS} AND (is_new OR is_new_assignment)"
        )
        .withColumn("wait_seconds", expr("wait div 1000000"))
        .select(*_PAIR_KEY, "task_id", "waiting_since", "followup_user", "wait_seconds")
        .withColumn("day", col("waiting_since").cast("date"))
    )
