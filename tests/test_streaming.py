"""Tests for streaming jobs under out-of-order, duplicate and interrupted delivery."""

import random
from datetime import timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.errors import SchemaError
from flockmart.plans import loads
from flockmart.plans.extract import Extract
from flockmart.plans.sql import PERSON_DIM
from flockmart.schemas import ASSIGNMENT_KEY
from flockmart.sources.parquet import ParquetStore
from flockmart.streaming import jobs, sql
from flockmart.streaming.activity import DailyActivity
from flockmart.streaming.assignments import AssignmentMatcher, build_assignment_events
from flockmart.streaming.mirror import CdcMirror
from flockmart.streaming.people import FamilySizes, MemberCounts, PersonDimUpdater
from flockmart.streaming.replay import ExtractReplayer
from flockmart.streaming.runner import StreamJob, read_extracts
from flockmart.streaming.state import deduplicate_batch, read_batch_date_range
from flockmart.streaming.validation import ExtractValidator
from tests import odd_source
from tests.support import assert_matches_sql, rows_of, run_source_query


class BatchRecorder(StreamJob):
    """Records the change IDs in each micro-batch."""

    def __init__(self):
        self.batches = {}

    def apply(self, batch, batch_name):
        self.batches[batch_name] = sorted(row.change_id for row in batch.collect())

    def result(self):
        return list(self.batches.values())


class FaultInjectionHarness:
    """Streams edge-case rows in random order and fails each table's write once in the second batch."""

    def __init__(self, spark, folder: Path, source_folder: str):
        self._spark = spark
        self._folder = folder
        self._failed = set()
        self.source = Extract.from_folder(spark, source_folder)
        self.store = ParquetStore(spark, folder / "store", audit=self._fail_once)

    def stream(self, table: str):
        input_folder = self._folder / table
        input_folder.mkdir()
        rows = odd_source.tables()[table]
        random.Random(5).shuffle(rows)
        for file_index in range(3):
            odd_source.write_file(
                input_folder / f"{file_index}.parquet", table, rows[file_index::3]
            )
        return read_extracts(self._spark, table, str(input_folder), files_per_batch=1)

    def finish(self, job: StreamJob, stream):
        for failure_count in count():
            try:
                job.run(stream, str(self._folder / "progress"))
            except StreamingQueryException as error:
                assert "interrupted on purpose" in str(error)
            else:
                assert failure_count > 0
                return job.result()

    def _fail_once(self, table, _staged_df):
        commit_count = len(list(self._folder.glob("progress/commits/[0-9]*")))
        if commit_count == 1 and table not in self._failed:
            self._failed.add(table)
            raise InterruptedError("interrupted on purpose")


@pytest.fixture
def ordeal(spark, tmp_path, odd_folder):
    return FaultInjectionHarness(spark, tmp_path, odd_folder)


def assert_is_updated_dimension(person_dim_df, folder):
    """Assert expected rows and stable, gap-free surrogate keys; new keys may be assigned in any order."""
    sql_without_keys = f"SELECT * EXCLUDE (person_key) FROM ({sql.UPDATED_PERSON_DIM})"
    assert_matches_sql(person_dim_df.drop("person_key"), sql_without_keys, folder)
    keys = rows_of(person_dim_df.select("person_key", "id"))
    initial_keys = sorted(
        run_source_query(f"SELECT person_key, id FROM ({PERSON_DIM})", folder)
    )
    assert keys[: len(initial_keys)] == initial_keys
    assert [key for key, _ in keys] == list(range(1, len(keys) + 1))


def test_cdc_mirror(ordeal, odd_folder):
    mirror = CdcMirror(ordeal.store, "task", "id")
    mirror.start_from(ordeal.source["task"])
    ordeal.finish(mirror, ordeal.stream("task_changes"))
    assert_matches_sql(ordeal.store.read("task"), sql.MIRRORED_TASKS, odd_folder)


def test_cdc_mirror_publishes_every_batch_and_ignores_stale_changes(spark, tmp_path):
    def create_mirror() -> CdcMirror:
        return CdcMirror(ParquetStore(spark, tmp_path), "t", "id")

    create_mirror().start_from(spark.range(100).selectExpr("id", "'first' AS v"))
    for change, expected in [
        ((7, "edited", 2, False), [(7, "edited", 2)]),
        ((7, None, 5, True), []),
        ((7, "late", 4, False), []),
        ((7, "back", 6, False), [(7, "back", 6)]),
        ((7, None, 5, True), [(7, "back", 6)]),
    ]:
        schema = "id long, v string, change_id long, is_deleted boolean"
        batch_df = spark.createDataFrame([change], schema)
        create_mirror().apply(batch_df, "batch")
        assert (
            rows_of(ParquetStore(spark, tmp_path).read("t").filter("id = 7"))
            == expected
        )


def test_files_read_per_batch_do_not_grow_with_history(spark, store):
    def make_extract(day: int):
        df = spark.range(day, day + 1, numPartitions=1).withColumnRenamed(
            "id", "change_id"
        )
        return df.withColumn("day", lit(BASE_DATE + timedelta(day)))

    file_counts = []
    for day in range(30):
        batch_df = make_extract(day).union(make_extract(max(day - 1, 0)))
        history_dfs = read_batch_date_range(store, ["t"], batch_df, "day")
        file_counts.append(sum(len(df.inputFiles()) for df in history_dfs))
        store.append("t", deduplicate_batch(batch_df, history_dfs, ["change_id"]))
    assert file_counts == [0] + [1] * 29

    late_df = make_extract(0).union(make_extract(0).withColumn("change_id", lit(-1)))
    store.append(
        "t",
        deduplicate_batch(
            late_df, read_batch_date_range(store, ["t"], late_df, "day"), ["change_id"]
        ),
    )
    assert rows_of(store.read("t").select("change_id")) == [(n,) for n in range(-1, 30)]


def test_person_dimension(ordeal, odd_folder):
    tables = ["fam_dim", "person_dim"]
    loads.initial_load(ordeal.source.source, ordeal.store, "", BASE_DATE, tables=tables)
    updater = PersonDimUpdater(
        ordeal.store, ordeal.source["user_type"], LAST_EXTRACT_DATE
    )
    assert_is_updated_dimension(
        ordeal.finish(updater, ordeal.stream("person_changes")), odd_folder
    )


def test_person_dimension_on_sample_data(spark, sample_folder):
    assert_is_updated_dimension(
        jobs.stream_person_dim(spark, sample_folder), sample_folder
    )


def test_member_counts(ordeal, odd_folder):
    job = MemberCounts(ordeal.store, ordeal.source["user_type"])
    job.start_from(ordeal.source["person"])
    result_df = ordeal.finish(job, ordeal.stream("person_changes"))
    assert_matches_sql(result_df, sql.MEMBER_COUNTS, odd_folder)


def test_family_sizes(ordeal, odd_folder):
    job = FamilySizes(ordeal.store)
    job.start_from(ordeal.source["fam"], ordeal.source["person"])
    result_df = ordeal.finish(job, ordeal.stream("person_changes"))
    assert_matches_sql(result_df, sql.FAMILY_SIZES, odd_folder)


def test_extract_validation(ordeal, odd_folder):
    validator = ExtractValidator(ordeal.store, "task_assignee", ASSIGNMENT_KEY)
    result_df = ordeal.finish(validator, ordeal.stream("task_assignee_changes"))
    assert_matches_sql(result_df, sql.ASSIGNMENT_DELIVERIES, odd_folder)
    validation_sql = """SELECT DISTINCT *, concat_ws(',', if(task_id IS NULL, 'task_id_required', NULL),
        if(followup_user IS NULL, 'followup_user_required', NULL)) AS reason
        FROM task_assignee_changes"""
    accepted_df, quarantined_df = map(
        ordeal.store.read, (validator.accepted, validator.quarantine)
    )
    assert_matches_sql(
        quarantined_df, f"{validation_sql} WHERE reason <> ''", odd_folder
    )
    accepted_sql = (
        f"SELECT * EXCLUDE (reason) FROM ({validation_sql}) WHERE reason = ''"
    )
    assert_matches_sql(accepted_df, accepted_sql, odd_folder)


def test_daily_activity(ordeal, odd_folder):
    job = DailyActivity(ordeal.store)
    result_df = ordeal.finish(job, ordeal.stream("person_activity"))
    assert_matches_sql(result_df, sql.DAILY_ACTIVITY, odd_folder)
    expected_sql = """SELECT DISTINCT activity_id, if(occurred_at IS NULL, 'undated', 'late') AS reason
        FROM person_activity WHERE coalesce(recorded_at > occurred_at + INTERVAL 7 DAY, true)"""
    quarantined_df = ordeal.store.read(job.set_aside).select("activity_id", "reason")
    assert_matches_sql(quarantined_df, expected_sql, odd_folder)


def test_assignment_matching(ordeal, odd_folder):
    events_df = build_assignment_events(
        *map(ordeal.stream, ("task_changes", "task_assignee_changes"))
    )
    result_df = ordeal.finish(AssignmentMatcher(ordeal.store), events_df)
    assert_matches_sql(result_df, sql.TASK_ASSIGNMENT_WAIT_TIMES, odd_folder)


def test_extracts_with_missing_column_are_rejected(spark, odd_folder, tmp_path):
    changes_df = Extract.from_folder(spark, odd_folder)["task_changes"]
    changes_df.drop("task_status").write.parquet(str(tmp_path / "inbox"))
    with pytest.raises(SchemaError, match="task_status"):
        read_extracts(spark, "task_changes", str(tmp_path / "inbox"))


def test_replay_preserves_order_and_restart_reads_only_new_files(
    spark, odd_folder, tmp_path
):
    changes_df = Extract.from_folder(spark, odd_folder)["task_changes"]
    replayer = ExtractReplayer(spark, "task_changes")
    recorder = BatchRecorder()
    for predicate in ("change_id < 0", "change_id >= 0"):
        recorder.run(
            replayer.deliver(changes_df.filter(predicate), ["change_id"], batches=3),
            str(tmp_path),
        )
    assert len(recorder.result()) == 6
    delivered_ids = [(change_id,) for batch in recorder.result() for change_id in batch]
    assert delivered_ids == rows_of(changes_df.select("change_id"))
    assert not any(name.startswith(str(tmp_path)) for name in recorder.batches)
