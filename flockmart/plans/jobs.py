"""Predefined load jobs.

Each job reads the source tables from ``sf_dir``, builds a temporary warehouse under Spark's
shared checkpoint directory, and returns the data it wrote there.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.errors import LoadError
from flockmart.operators.changes import latest_per_key, filter_out_deletes
from flockmart.operators.conform import union_by_name
from flockmart.plans import facts, kpis, loads
from flockmart.plans.erasure import erase_people
from flockmart.plans.extract import Extract
from flockmart.plans.key_map import KeyMap
from flockmart.plans.tables import MEMBERSHIP_TABLES, STAR_SCHEMA_TABLES, LoadOptions
from flockmart.plans.totals import (
    control_totals,
    foreign_key_report,
    load_totals,
    quarantine_totals,
)
from flockmart.quality.constraints import SOURCE_RULES
from flockmart.scratch import checkpoint, create_scratch_dir
from flockmart.sources.base import Store
from flockmart.sources.parquet import ParquetSource, ParquetStore, create_temp_store

_CONCURRENT_OPTIONS = LoadOptions(concurrent=True)


def initial_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the full star schema and return the control totals of its six tables."""
    return control_totals(
        _build_initial_warehouse(spark, sf_dir, STAR_SCHEMA_TABLES, _CONCURRENT_OPTIONS)
    )


def fam_dim_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the family dimension with member counts, defaults and surrogate keys."""
    return _build_initial_warehouse(spark, sf_dir, ["fam_dim"]).read("fam_dim")


def person_dim_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the cleaned person dimension with user type, family key, age band and flags."""
    return _build_initial_warehouse(spark, sf_dir, ["fam_dim", "person_dim"]).read(
        "person_dim"
    )


def process_task_dim_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one row per task and assignee, with durations in hours."""
    return _build_initial_warehouse(spark, sf_dir, ["process_task_dim"]).read(
        "process_task_dim"
    )


def geography_dim_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load one row per distinct state in person and family addresses."""
    return _build_initial_warehouse(spark, sf_dir, ["geography_dim"]).read(
        "geography_dim"
    )


def fam_dim_with_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the family dimension with a foreign key to the geography dimension."""
    return _build_initial_warehouse(
        spark, sf_dir, ["geography_dim", "fam_geography_dim"]
    ).read("fam_geography_dim")


def person_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each person's tenure, testimonies, service requests and pledges."""
    return _build_initial_warehouse(
        spark, sf_dir, ["fam_dim", "person_dim", "person_fact"]
    ).read("person_fact")


def person_fact_seeded(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Load the person fact with placeholder measures, as for a source without activity data."""
    tables = ["fam_dim", "person_dim", "person_fact"]
    options = LoadOptions(measures_seed=seed)
    return _build_initial_warehouse(spark, sf_dir, tables, options).read("person_fact")


def seeded_measures(spark: SparkSession, sf_dir: str, seed: int = 42) -> DataFrame:
    """Generate deterministic placeholder measures for every person."""
    return facts.generate_seeded_measures(
        Extract.from_folder(spark, sf_dir)["person"], seed
    )


def church_fact_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily snapshot of twenty membership KPIs."""
    return _build_initial_warehouse(spark, sf_dir, MEMBERSHIP_TABLES).read(
        "church_fact"
    )


def church_fact_extended(
    spark: SparkSession, sf_dir: str, labels: kpis.TaskLabels = kpis.DEFAULT_LABELS
) -> DataFrame:
    """Load the extended snapshot and return its family, volunteer and task KPIs."""
    options = LoadOptions(extended_kpis=True, labels=labels, concurrent=True)
    warehouse = _build_initial_warehouse(
        spark, sf_dir, [*MEMBERSHIP_TABLES, "process_task_dim"], options
    )
    return warehouse.read("church_fact").select("date_key", *kpis.EXTENDED_COLUMNS)


def daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a daily load on a populated warehouse and return control totals and merge metrics."""
    warehouse = _build_initial_warehouse(
        spark, sf_dir, STAR_SCHEMA_TABLES, _CONCURRENT_OPTIONS
    )
    source = ParquetSource(spark, sf_dir)
    reports = loads.daily_load(
        source, warehouse, "", LAST_EXTRACT_DATE, options=_CONCURRENT_OPTIONS
    )
    return load_totals(warehouse, reports)


def validated_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial and daily loads with column validation rules, quarantining invalid rows."""
    source = ParquetSource(spark, sf_dir)
    warehouse = create_temp_store(spark)
    options = LoadOptions(concurrent=True, rules=SOURCE_RULES)
    results = []
    for load_fn, load_date in (
        (loads.initial_load, BASE_DATE),
        (loads.daily_load, LAST_EXTRACT_DATE),
    ):
        load_fn(source, warehouse, "", load_date, options=options)
        quarantine_summaries = [
            quarantine_totals(warehouse, f"{table}_quarantine", load_date)
            for table in SOURCE_RULES
        ]
        totals = union_by_name(control_totals(warehouse), *quarantine_summaries)
        results.append(
            checkpoint(totals.select(lit(load_date).alias("load_date"), "*"))
        )
    return union_by_name(*results)


def person_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bring the warehouse up to date, then erase the people who were deleted in the source."""
    source = ParquetSource(spark, sf_dir)
    warehouse = _build_initial_warehouse(
        spark, sf_dir, STAR_SCHEMA_TABLES, _CONCURRENT_OPTIONS
    )
    loads.daily_load(
        source, warehouse, "", LAST_EXTRACT_DATE, options=_CONCURRENT_OPTIONS
    )
    deleted_people = latest_per_key(Extract(source)["person_changes"], ["id"]).filter(
        "is_deleted"
    )
    reports = erase_people(
        warehouse, "", LAST_EXTRACT_DATE, deleted_people.select("id")
    )
    erased_counts = dict.fromkeys(STAR_SCHEMA_TABLES, 0) | {
        report.table: report.deleted for report in reports
    }
    return control_totals(warehouse, erased_rows=erased_counts)


def fam_dim_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert current families into the family dimension, preserving surrogate keys."""
    return _build_refreshed_warehouse(spark, sf_dir, ["fam_dim"]).read("fam_dim")


def person_dim_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert current people into the person dimension, recomputing ages and preserving keys."""
    return _build_refreshed_warehouse(spark, sf_dir, ["fam_dim", "person_dim"]).read(
        "person_dim"
    )


def process_task_dim_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert current processes, tasks and assignees into the task dimension."""
    return _build_refreshed_warehouse(spark, sf_dir, ["process_task_dim"]).read(
        "process_task_dim"
    )


def geography_dim_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert states from current addresses into the geography dimension, preserving keys."""
    return _build_refreshed_warehouse(spark, sf_dir, ["geography_dim"]).read(
        "geography_dim"
    )


def person_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each person's fact row for the new load date and insert rows for new people."""
    return _build_refreshed_warehouse(
        spark, sf_dir, ["fam_dim", "person_dim", "person_fact"]
    ).read("person_fact")


def church_fact_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the new daily snapshot to the history; loading it twice leaves one row for that date."""
    warehouse = _build_refreshed_warehouse(spark, sf_dir, MEMBERSHIP_TABLES)
    source = ParquetSource(spark, sf_dir)
    loads.daily_load(source, warehouse, "", LAST_EXTRACT_DATE, tables=["church_fact"])
    return warehouse.read("church_fact")


def daily_load_catch_up(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill every daily load since the initial load and return all daily snapshots."""
    warehouse = _build_initial_warehouse(spark, sf_dir, MEMBERSHIP_TABLES)
    source = ParquetSource(spark, sf_dir)
    loads.catch_up(source, warehouse, "", LAST_EXTRACT_DATE, tables=MEMBERSHIP_TABLES)
    return warehouse.read("church_fact")


def warehouse_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the referential integrity of every foreign key in a loaded warehouse."""
    return foreign_key_report(
        _build_initial_warehouse(spark, sf_dir, STAR_SCHEMA_TABLES, _CONCURRENT_OPTIONS)
    )


def stable_keys_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign person surrogate keys one extract at a time, never changing or reusing a key."""
    extract = Extract.from_folder(spark, sf_dir)
    key_map = KeyMap(create_temp_store(spark), "person_keys", ["id"])
    key_map.register(extract["person"], BASE_DATE)
    key_map.register_extracts(filter_out_deletes(extract["person_changes"]))
    return key_map.read()


def initial_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test recovery: fail the initial load while it writes ``person_dim``, then rerun it."""
    warehouse_path = create_scratch_dir(spark, "warehouse").path
    return _fail_and_restart(
        loads.initial_load, ParquetSource(spark, sf_dir), warehouse_path, BASE_DATE
    )


def daily_load_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test recovery: fail a daily load once the merged ``person_dim`` is staged, then rerun it."""
    source = ParquetSource(spark, sf_dir)
    warehouse_path = create_scratch_dir(spark, "warehouse").path
    loads.initial_load(
        source,
        ParquetStore(spark, warehouse_path),
        "",
        BASE_DATE,
        options=_CONCURRENT_OPTIONS,
    )
    return _fail_and_restart(
        loads.daily_load, source, warehouse_path, LAST_EXTRACT_DATE
    )


def _build_initial_warehouse(
    spark: SparkSession,
    sf_dir: str,
    tables: Collection[str],
    options: LoadOptions = loads.DEFAULT_OPTIONS,
) -> Store:
    source = ParquetSource(spark, sf_dir)
    warehouse = create_temp_store(spark)
    loads.initial_load(source, warehouse, "", BASE_DATE, tables=tables, options=options)
    return warehouse


def _build_refreshed_warehouse(
    spark: SparkSession, sf_dir: str, tables: Collection[str]
) -> Store:
    warehouse = _build_initial_warehouse(spark, sf_dir, tables)
    loads.daily_load(
        ParquetSource(spark, sf_dir), warehouse, "", LAST_EXTRACT_DATE, tables=tables
    )
    return warehouse


class _InjectedFailure(Exception):
    """Raised deliberately to test failure recovery."""


def _fail_on_person_dim(table: str, _staged_df: DataFrame) -> None:
    if table == "person_dim":
        raise _InjectedFailure("stopped by the recovery drill")


def _fail_and_restart(
    load_fn: Callable[..., object],
    source: ParquetSource,
    warehouse_path: str,
    load_date: date,
) -> DataFrame:
    """Fail and rerun a load; return control totals and the row counts visible before the rerun."""
    try:
        load_fn(
            source,
            ParquetStore(source.spark, warehouse_path, audit=_fail_on_person_dim),
            "",
            load_date,
        )
    except LoadError as error:
        if not isinstance(error.__cause__, _InjectedFailure):
            raise
    warehouse = ParquetStore(source.spark, warehouse_path)
    counts_at_failure = {
        table: warehouse.row_count(table) for table in STAR_SCHEMA_TABLES
    }
    load_fn(source, warehouse, "", load_date)
    return control_totals(warehouse, rows_at_stop=counts_at_failure)
