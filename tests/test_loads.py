"""Tests for load behavior: reruns, failures, namespaces, options and databases."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from flockmart import scratch
from flockmart.errors import (
    FlockmartError,
    KeyViolationError,
    LoadError,
    RuleViolationError,
)
from flockmart.plans import loads
from flockmart.plans.kpis import TaskLabels
from flockmart.plans.tables import MEMBERSHIP_TABLES, STAR_SCHEMA_TABLES, LoadOptions
from flockmart.quality.constraints import SOURCE_RULES
from flockmart.sources.base import WriteReport
from flockmart.sources.parquet import ParquetSource, ParquetStore
from tests import odd_source
from tests.support import rows_of

FIRST_DAY = date(2024, 1, 15)
NEXT_DAY = date(2024, 1, 16)
THIRD_DAY = date(2024, 1, 17)


def make_person(key: str, family_id: str, **columns) -> dict:
    return {"id": key, "fam_id": family_id, "user_type_id": 1} | columns


def make_change(
    change_id: int, extract_date: date, row: dict, is_deleted: bool = False
) -> dict:
    metadata = {
        "change_id": change_id,
        "extract_date": extract_date,
        "changed_at": datetime(2024, 1, 16),
    }
    return row | metadata | {"is_deleted": is_deleted}


# Synthetic congregation: "a" has a late-arriving family record, "b" is deleted and "c" turns 13.
CONGREGATION_SOURCE_ROWS = {
    "user_type": [{"id": 1, "name": "Visitor"}],
    "fam": [{"id": "f"}, {"id": "empty"}],
    "person": [
        make_person("b", "f", member_status="Active"),
        make_person("c", "f", dob="2011-01-16"),
        make_person("no type", "f", user_type_id=9),
    ],
    "process": [{"id": "r"}],
    "task": [
        {"id": "t", "process_id": "r", "task_type": "Welcome", "task_status": "Done"}
    ],
    "task_assignee": [{"task_id": "t", "followup_user": user} for user in "bc"],
    "fam_changes": [make_change(1, THIRD_DAY, {"id": "d"})],
    "person_changes": [
        make_change(1, NEXT_DAY, make_person("a", "d")),
        make_change(2, NEXT_DAY, {"id": "b"}, is_deleted=True),
    ],
}


@pytest.fixture
def source(spark, tmp_path):
    return ParquetSource(
        spark, odd_source.write(tmp_path / "source", CONGREGATION_SOURCE_ROWS)
    )


def collect_tables(store, tables):
    return {table: rows_of(store.read(table)) for table in tables}


def test_catch_up_loads_each_missed_day_once(source, store):
    with pytest.raises(FlockmartError, match="initial load"):
        loads.catch_up(source, store, "", THIRD_DAY)
    loads.initial_load(source, store, "", FIRST_DAY, tables=MEMBERSHIP_TABLES)
    reports_by_date = loads.catch_up(
        source, store, "", THIRD_DAY, tables=MEMBERSHIP_TABLES
    )
    assert list(reports_by_date) == [NEXT_DAY, THIRD_DAY]
    assert loads.catch_up(source, store, "", THIRD_DAY, tables=MEMBERSHIP_TABLES) == {}
    snapshots = store.read("church_fact").select(
        "date_key", "total_population", "no_of_kids"
    )
    assert rows_of(snapshots) == [(20240115, 2, 1), (20240116, 2, 0), (20240117, 3, 0)]


def test_daily_load_ignores_later_extracts(spark, source, tmp_path):
    results = []
    for load in (loads.daily_load, loads.catch_up):
        store = ParquetStore(spark, tmp_path / load.__name__)
        loads.initial_load(source, store, "", FIRST_DAY, tables=MEMBERSHIP_TABLES)
        load(source, store, "", NEXT_DAY, tables=MEMBERSHIP_TABLES)
        results.append(collect_tables(store, MEMBERSHIP_TABLES))
    assert results[0] == results[1]
    assert len(results[0]["fam_dim"]) == 2


@pytest.mark.parametrize("concurrent", [False, True])
def test_missing_source_column_fails_load(source, store, tmp_path, concurrent):
    path = tmp_path / "source" / "user_type.parquet"
    options = LoadOptions(concurrent=concurrent)
    pq.write_table(pq.read_table(path).drop_columns("name"), path)
    with pytest.raises(LoadError, match="person_dim.*user_type: missing columns: name"):
        loads.initial_load(
            source, store, "", FIRST_DAY, tables=MEMBERSHIP_TABLES, options=options
        )
    assert [store.exists(table) for table in MEMBERSHIP_TABLES] == [True, False, False]


def test_duplicate_source_key_fails_load(spark, store, tmp_path):
    folder = odd_source.write(tmp_path / "source", {"fam": [{"id": "f"}, {"id": "f"}]})
    with pytest.raises(LoadError) as exc_info:
        loads.initial_load(
            ParquetSource(spark, folder), store, "", FIRST_DAY, tables=["fam_dim"]
        )
    assert isinstance(exc_info.value.__cause__, KeyViolationError)
    assert not store.exists("fam_dim")


def test_unknown_table_is_rejected(source, store):
    with pytest.raises(ValueError, match="people"):
        loads.initial_load(source, store, "", FIRST_DAY, tables=["people"])


def test_each_namespace_has_its_own_rows_and_keys(spark, store, tmp_path):
    odd_source.write(tmp_path / "north", {"fam": [{"id": "a"}, {"id": "b"}]})
    odd_source.write(tmp_path / "south", {"fam": [{"id": "b"}]})
    source = ParquetSource(spark, tmp_path)
    expected = {"north": [(1, "a"), (2, "b")], "south": [(1, "b")]}
    for namespace in expected:
        loads.initial_load(source, store, namespace, FIRST_DAY, tables=["fam_dim"])
    for namespace, keys in expected.items():
        assert (
            rows_of(store.within(namespace).read("fam_dim").select("fam_key", "fam_id"))
            == keys
        )


def test_extended_kpis_can_be_enabled_later_with_custom_labels(source, store):
    loads.initial_load(source, store, "", FIRST_DAY, tables=MEMBERSHIP_TABLES)
    labels = TaskLabels(followup="Welcome", completed="Done")
    options = LoadOptions(extended_kpis=True, labels=labels)
    tables = ["process_task_dim", "church_fact"]
    loads.daily_load(source, store, "", NEXT_DAY, tables=tables, options=options)
    kpis = [
        "date_key",
        "total_population",
        "no_of_tasks_completed",
        "no_of_vistors_followedup",
    ]
    assert rows_of(store.read("church_fact").select(*kpis)) == [
        (20240115, 2, None, None),
        (20240116, 2, 1, 2),
    ]


def test_extended_kpis_are_backfilled_for_already_loaded_day(source, store):
    loads.initial_load(
        source, store, "", FIRST_DAY, tables=[*MEMBERSHIP_TABLES, "process_task_dim"]
    )
    options = LoadOptions(extended_kpis=True)
    loads.initial_load(
        source, store, "", FIRST_DAY, tables=["church_fact"], options=options
    )
    assert rows_of(
        store.read("church_fact").select("total_population", "no_of_tasks")
    ) == [(2, 1)]


def test_rule_violations_fail_load_or_are_quarantined(spark, store, tmp_path):
    overrides = {"null": {"country_code": None}, "long": {"country_code": "6 long"}}
    overrides |= {"zip": {"zip": "A1"}, "ok": {}}
    valid = {"country_code": "NG", "gender": "f", "zip": "001"}
    tables = CONGREGATION_SOURCE_ROWS | {
        "person": [
            make_person(key, "f", **valid | fields) for key, fields in overrides.items()
        ],
        "person_changes": [make_change(1, NEXT_DAY, make_person("zip", "f", **valid))],
    }
    source = ParquetSource(spark, odd_source.write(tmp_path / "source", tables))
    strict_options = LoadOptions(rules=SOURCE_RULES, refuses_violations=True)
    with pytest.raises(RuleViolationError, match="person .* breaks"):
        loads.initial_load(source, store, "", FIRST_DAY, options=strict_options)
    assert not any(map(store.exists, STAR_SCHEMA_TABLES))

    load_kwargs = {
        "tables": ["fam_dim", "person_dim"],
        "options": LoadOptions(rules=SOURCE_RULES),
    }
    loads.initial_load(source, store, "", FIRST_DAY, **load_kwargs)
    loads.daily_load(source, store, "", NEXT_DAY, **load_kwargs)
    rerun_reports = loads.daily_load(source, store, "", NEXT_DAY, **load_kwargs)
    assert WriteReport("person_quarantine", skipped=2) in rerun_reports
    assert rows_of(store.read("person_dim").select("person_key", "id")) == [
        (1, "ok"),
        (2, "zip"),
    ]
    assert rows_of(store.read("person_quarantine").groupBy("failed_rules").count()) == [
        ("country_code_length", 2),
        ("country_code_required", 2),
        ("zip_numeric", 1),
    ]
