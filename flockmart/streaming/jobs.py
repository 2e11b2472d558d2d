"""Preconfigured streaming jobs.

Each job replays a log from ``sf_dir`` as a file stream of several micro-batches, writes to a
temporary store under Spark's shared checkpoint directory, and returns the final state.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.plans import loads
from flockmart.plans.extract import Extract
from flockmart.schemas import ASSIGNMENT_KEY
from flockmart.scratch import create_scratch_dir
from flockmart.sources.parquet import ParquetStore, create_temp_store
from flockmart.streaming.activity import DailyActivity
from flockmart.streaming.assignments import AssignmentMatcher, build_assignment_events
from flockmart.streaming.mirror import CdcMirror
from flockmart.streaming.people import FamilySizes, MemberCounts, PersonDimUpdater
from flockmart.streaming.replay import ExtractReplayer
from flockmart.streaming.runner import StreamJob
from flockmart.streaming.validation import ExtractValidator

NUM_BATCHES = 3

_EXTRACT_ORDER = ["extract_date", "change_id"]


def stream_person_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert incoming extracts into a mirror of the person table, ignoring deletes."""
    extract = Extract.from_folder(spark, sf_dir)
    mirror = CdcMirror(
        create_temp_store(spark), "person", "id", follows_deletions=False
    )
    mirror.start_from(extract["person"])
    return _run_to_completion(mirror, _replay_as_stream(extract, "person_changes"))


def stream_task_upsert_restart(
    spark: SparkSession, sf_dir: str, stop_after: date = BASE_DATE + timedelta(4)
) -> DataFrame:
    """Mirror the task table with deletes, restarting from the checkpoint after ``stop_after``."""
    extract = Extract.from_folder(spark, sf_dir)
    replayer = ExtractReplayer(spark, "task_changes")
    checkpoint_dir = create_scratch_dir(spark, "progress")
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    in_first_run = col("extract_date") <= stop_after
    for run_filter in (in_first_run, ~in_first_run):
        # Simulate a restart: each run uses new objects and relies only on persisted state.
        mirror = CdcMirror(ParquetStore(spark, warehouse_dir.path), "task", "id")
        mirror.start_from(extract["task"])
        changes_df = extract["task_changes"].filter(run_filter)
        mirror.run(
            replayer.deliver(changes_df, _EXTRACT_ORDER, batches=2), checkpoint_dir.path
        )
    return mirror.result()


def stream_person_dim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean incoming person records and merge them into the loaded person dimension."""
    extract = Extract.from_folder(spark, sf_dir)
    warehouse = create_temp_store(spark)
    loads.initial_load(
        extract.source, warehouse, "", BASE_DATE, tables=["fam_dim", "person_dim"]
    )
    updater = PersonDimUpdater(warehouse, extract["user_type"], LAST_EXTRACT_DATE)
    return _run_to_completion(updater, _replay_as_stream(extract, "person_changes"))


def stream_member_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of people by user type and member status."""
    extract = Extract.from_folder(spark, sf_dir)
    job = MemberCounts(create_temp_store(spark), extract["user_type"])
    job.start_from(extract["person"])
    return _run_to_completion(job, _replay_as_stream(extract, "person_changes"))


def stream_family_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each family's member count as people are added, moved or deleted."""
    extract = Extract.from_folder(spark, sf_dir)
    job = FamilySizes(create_temp_store(spark))
    job.start_from(extract["fam"], extract["person"])
    return _run_to_completion(job, _replay_as_stream(extract, "person_changes"))


def stream_extract_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate incoming assignment extracts and account for every input row."""
    extract = Extract.from_folder(spark, sf_dir)
    validator = ExtractValidator(
        create_temp_store(spark), "task_assignee", ASSIGNMENT_KEY
    )
    return _run_to_completion(
        validator, _replay_as_stream(extract, "task_assignee_changes")
    )


def stream_activity_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate incoming activities by day, quarantining those recorded over a week late."""
    extract = Extract.from_folder(spark, sf_dir)
    stream_df = _replay_as_stream(
        extract, "person_activity", ["recorded_at", "activity_id"]
    )
    return _run_to_completion(DailyActivity(create_temp_store(spark)), stream_df)


def stream_task_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match pending tasks to assignments within the next 24 hours, and report unassigned tasks."""
    extract = Extract.from_folder(spark, sf_dir)
    events_df = build_assignment_events(
        _replay_as_stream(extract, "task_changes"),
        _replay_as_stream(extract, "task_assignee_changes"),
    )
    return _run_to_completion(AssignmentMatcher(create_temp_store(spark)), events_df)


def _replay_as_stream(
    extract: Extract, table: str, order_by: list[str] = _EXTRACT_ORDER
) -> DataFrame:
    df = extract[table]
    return ExtractReplayer(df.sparkSession, table).deliver(df, order_by, NUM_BATCHES)


def _run_to_completion(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    job.run(stream_df, create_scratch_dir(stream_df.sparkSession, "progress").path)
    return job.result()
