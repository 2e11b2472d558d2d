"""Shuffle volume of jobs on large tables, and result correctness of the optimized paths."""

import re
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.errors import KeyViolationError, LoadError
from flockmart.operators import graph, joins, merge
from flockmart.plans import loads, sql
from flockmart.plans.extract import Extract
from flockmart.plans.tables import MEMBERSHIP_TABLES, LoadOptions
from flockmart.quality.constraints import PERSON_RULES, with_failed_rules
from flockmart.scratch import Scratch
from flockmart.sources.parquet import ParquetSource
from flockmart.streaming.mirror import CdcMirror
from tests import odd_source
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    like_a_huge_source,
    get_physical_plan,
    rows_of,
    settings,
)

PEOPLE_DIM_TABLES = ["fam_dim", "person_dim"]


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_BUCKET_BYTES", 1, raising=False)
    with like_a_huge_source(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1}
    ):
        yield


@pytest.fixture
def moves(monkeypatch):
    """Record the columns of each write's shuffles (``shuffled``) and bucketing (``arranged``)."""
    recorded = SimpleNamespace(shuffled=[], arranged=[])

    def spy_on(method_name: str) -> None:
        original_write = getattr(DataFrameWriter, method_name)

        def record_and_write(writer, *args, **kwargs):
            df = writer._df
            explain = df._sc._jvm.PythonSQLUtils.explainString
            plan = explain(df._jdf.queryExecution(), "formatted")
            recorded.shuffled.extend(
                re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
            )
            if method_name == "saveAsTable":
                recorded.arranged.append(df.columns)
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method_name, record_and_write)

    spy_on("parquet")
    spy_on("saveAsTable")
    return recorded


@pytest.fixture
def source(spark, odd_folder):
    return ParquetSource(spark, odd_folder)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the session's cumulative shuffle write bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    return get_shuffle_write_bytes


@pytest.fixture
def notes(spark):
    """Return synthetic rows with poorly compressible text; a full shuffle writes over 2 MB."""
    return spark.range(20_000).selectExpr(
        "string(id) AS id", "sha2(string(id), 512) AS note"
    )


def count_shuffles_with_column(shuffles: list, column: str) -> int:
    return sum(column in columns for columns in shuffles)


@pytest.mark.parametrize("buckets_per_task, files", [(200, 6), (1, 4)])
def test_bucketed_join_avoids_shuffle(spark, monkeypatch, buckets_per_task, files):
    monkeypatch.setattr(joins, "MAX_BUCKETS_PER_TASK", buckets_per_task)
    df = spark.range(100, numPartitions=3)
    tables_before = spark.catalog.listTables()
    with Scratch(spark) as scratch:
        layout = joins.BucketLayout(scratch, df)
        left, right = (
            layout.arrange(side, ["id"]) for side in (df, df.filter("id < 50"))
        )
        assert "Exchange" not in get_physical_plan(left.join(right, "id"))
        assert rows_of(left.join(right, "id")) == [(i,) for i in range(50)]
        assert spark.catalog.listTables() == tables_before
        bucket_files = [Path(uri.removeprefix("file:")) for uri in left.inputFiles()]
        assert sum(path.exists() for path in bucket_files) == files
    assert not any(path.exists() for path in bucket_files)


def test_daily_load_rerun_shuffles_only_changed_people(
    source, store, moves, odd_folder
):
    loads.initial_load(source, store, "", BASE_DATE, tables=PEOPLE_DIM_TABLES)
    loads.daily_load(source, store, "", LAST_EXTRACT_DATE, tables=["fam_dim"])
    moves.shuffled.clear()
    loads.daily_load(source, store, "", LAST_EXTRACT_DATE, tables=PEOPLE_DIM_TABLES)
    person_shuffles = [columns for columns in moves.shuffled if "first_name" in columns]
    assert ["extract_date" in columns for columns in person_shuffles] == [True]
    assert_matches_sql(store.read("fam_dim"), sql.REFRESHED_FAM_DIM, odd_folder)
    assert_matches_sql(store.read("person_dim"), sql.REFRESHED_PERSON_DIM, odd_folder)


def test_catch_up_shuffles_and_buckets_source_people_once(
    source, store, moves, odd_folder
):
    loads.initial_load(source, store, "", BASE_DATE, tables=MEMBERSHIP_TABLES)
    moves.shuffled.clear()
    moves.arranged.clear()
    end_date = BASE_DATE + timedelta(2)
    loads.catch_up(source, store, "", end_date, tables=MEMBERSHIP_TABLES)
    assert (
        count_shuffles_with_column(moves.shuffled, "first_name"),
        count_shuffles_with_column(moves.arranged, "first_name"),
    ) == (1, 1)
    expected_sql = f"FROM ({sql.DAILY_SNAPSHOTS}) WHERE load_date <= '{end_date}'"
    assert_matches_sql(store.read("church_fact"), expected_sql, odd_folder)


def test_column_rules_add_no_extra_person_shuffle(source, store, moves):
    options = LoadOptions(rules={"person": PERSON_RULES})
    loads.daily_load(
        source, store, "", LAST_EXTRACT_DATE, tables=PEOPLE_DIM_TABLES, options=options
    )
    assert count_shuffles_with_column(moves.shuffled, "gender") == 1
    checked_df = with_failed_rules(
        Extract(source).current(LAST_EXTRACT_DATE)["person"], PERSON_RULES
    )
    quarantined_df = store.read("person_quarantine").drop("load_date")
    assert (
        rows_of(quarantined_df)
        == rows_of(checked_df.filter("failed_rules <> ''"))
        != []
    )


def test_large_delete_avoids_shuffling_retained_rows(store, notes, shuffled_bytes):
    store.append("t", notes)
    bytes_before = shuffled_bytes()
    report = store.delete("t", notes.filter("id % 20 = 0").select("id"))
    assert 0 < shuffled_bytes() - bytes_before < 500_000
    assert report.deleted == 1_000
    assert rows_of(store.read("t")) == rows_of(notes.filter("id % 20 > 0"))


@pytest.mark.parametrize(
    "words, kind", [(2**20, "bigint"), (1, "bigint"), (2**20, "int")]
)
def test_bloom_filter_split_keeps_all_rows_and_matches(spark, monkeypatch, words, kind):
    monkeypatch.setattr(merge, "MAX_WORDS", words)
    target = spark.range(600).selectExpr(
        "nullif(id % 300, 7) AS a", "nullif(id % 3, 1) AS `b.c`"
    )
    batch = target.filter("a IS NULL OR a < 50").withColumn("a", target.a.cast(kind))
    unmatched, candidates = map(
        rows_of, merge.split_by_bloom_filter(target, batch, ["a", "b.c"])
    )
    assert_same_rows(unmatched + candidates, rows_of(target))
    assert not set(unmatched) & set(rows_of(batch))


def test_daily_load_upserts_on_surrogate_key(source, store, monkeypatch, odd_folder):
    loads.initial_load(source, store, "", BASE_DATE, tables=["fam_dim"])
    monkeypatch.setattr(store, "upsert", Mock(wraps=store.upsert))
    (report,) = loads.daily_load(
        source, store, "", LAST_EXTRACT_DATE, tables=["fam_dim"]
    )
    assert store.upsert.call_args.args[2] == ["fam_key"]
    assert (
        report.kept
        == store.read("fam_dim").filter(f"load_date = '{BASE_DATE}'").count()
    )
    assert_matches_sql(store.read("fam_dim"), sql.REFRESHED_FAM_DIM, odd_folder)


def test_task_refresh_shuffles_only_changed_new_and_kept_pairs(
    source, store, moves, odd_folder
):
    table = "process_task_dim"
    loads.initial_load(source, store, "", BASE_DATE, tables=[table])
    moves.shuffled.clear()
    loads.daily_load(source, store, "", LAST_EXTRACT_DATE, tables=[table])
    assert count_shuffles_with_column(moves.shuffled, "followup_user") == 3
    assert_matches_sql(store.read(table), sql.REFRESHED_PROCESS_TASK_DIM, odd_folder)


def test_duplicate_task_fails_load(spark, store, tmp_path):
    tables = {
        "process": [{"id": "r"}],
        "task": [{"id": "t", "process_id": "r"}] * 2,
        "task_assignee": [{"task_id": "t", "followup_user": "a"}],
    }
    source = ParquetSource(spark, odd_source.write(tmp_path / "source", tables))
    with pytest.raises(LoadError) as exc_info:
        loads.initial_load(source, store, "", BASE_DATE, tables=["process_task_dim"])
    assert isinstance(exc_info.value.__cause__, KeyViolationError)
    assert not store.exists("process_task_dim")


def test_restarted_initial_load_shuffles_no_full_person_rows(
    source, store, moves, odd_folder
):
    loads.initial_load(source, store, "", BASE_DATE, tables=["fam_dim"])
    loads.initial_load(source, store, "", BASE_DATE, tables=PEOPLE_DIM_TABLES)
    assert count_shuffles_with_column(moves.shuffled, "spiritual_challenge") == 0
    assert_matches_sql(store.read("fam_dim"), sql.FAM_DIM, odd_folder)
    assert_matches_sql(store.read("person_dim"), sql.PERSON_DIM, odd_folder)


def test_pagerank_never_shuffles_member_and_hub_columns_together(spark, moves):
    edges = spark.range(12).selectExpr(
        "string(id % 3) AS member", "string(id div 2) AS hub"
    )
    with Scratch(spark) as scratch:
        ranks = rows_of(graph.compute_pagerank(scratch.save(edges), scratch, 1, 0.85))
    assert not [
        columns
        for columns in moves.shuffled
        if "member#" in columns and "hub#" in columns
    ]
    assert_same_rows(ranks, [(member, 4, 1 / 3) for member in "012"])


@pytest.mark.parametrize("edited", ["id % 20 = 0", "id % 20 > 0"])
def test_large_upsert_shuffles_only_smaller_subset(
    store, notes, shuffled_bytes, edited
):
    store.append("t", notes)
    expected_df = notes.selectExpr("id", f"if({edited}, 'edited', note) AS note")
    bytes_before = shuffled_bytes()
    store.upsert("t", expected_df.filter(edited), ["id"], keys_checked=True)
    assert 0 < shuffled_bytes() - bytes_before < 1_000_000
    assert rows_of(store.read("t")) == rows_of(expected_df)


def test_cdc_mirror_shuffle_volume_stays_near_batch_size(store, notes, shuffled_bytes):
    mirror = CdcMirror(store, "t", "id")
    mirror.start_from(notes)
    changes_df = notes.filter("id % 20 = 0").selectExpr(
        "id", "'edited' AS note", "1L AS change_id"
    )
    bytes_before = shuffled_bytes()
    mirror.apply(changes_df.selectExpr("*", "false AS is_deleted"), "batch")
    assert 0 < shuffled_bytes() - bytes_before < 500_000
    unchanged_df = notes.filter("id % 20 > 0").selectExpr("*", "NULL")
    assert rows_of(mirror.result()) == rows_of(changes_df.union(unchanged_df))
