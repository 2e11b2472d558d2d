"""Initial, daily and backfill loads for the warehouse.

Dimensions are written before facts, and each write is atomic. Rows are matched on their natural
keys, so loads are idempotent: rerunning an interrupted load completes it, and rerunning a
completed load changes nothing.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from flockmart.errors import FlockmartError, LoadError, RuleViolationError
from flockmart.operators.conform import project
from flockmart.operators.joins import BucketLayout
from flockmart.operators.keys import assign_surrogate_keys
from flockmart.plans.erasure import get_max_retired_key, exclude_erased_people
from flockmart.plans.extract import Extract
from flockmart.plans.tables import (
    CHURCH_FACT,
    DAILY_TABLES,
    DIMENSION_CHAINS,
    FACTS,
    STAR_SCHEMA_TABLES,
    TABLE_NAMES,
    LoadContext,
    LoadOptions,
    TableSpec,
)
from flockmart.quality.constraints import with_failed_rules
from flockmart.scratch import Scratch
from flockmart.sources.base import Source, Store, WriteReport

log = logging.getLogger(__name__)

DEFAULT_OPTIONS = LoadOptions()

KeyedWrite = Callable[..., WriteReport]


def initial_load(
    source: Source,
    target: Store,
    namespace: str,
    load_date: date,
    *,
    tables: Collection[str] = STAR_SCHEMA_TABLES,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[WriteReport]:
    """Populate a warehouse namespace from the base tables in the matching source namespace.

    Rows are appended, skipping any that a previous attempt already wrote. Only the snapshot for
    ``load_date`` is overwritten.
    """
    warehouse = target.within(namespace)
    with Scratch(source.spark, compact=True) as scratch:
        extract = Extract(source.within(namespace), scratch)
        context = LoadContext(extract, warehouse, load_date, options)
        return _run_load(context, tables, warehouse.insert_missing)


def daily_load(
    source: Source,
    target: Store,
    namespace: str,
    load_date: date,
    *,
    tables: Collection[str] = DAILY_TABLES,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> list[WriteReport]:
    """Upsert the source data extracted up to ``load_date`` and add the snapshot for that date.

    Every row is rebuilt because ages and member counts change even if the source row does not.
    Existing rows keep their keys, and rows deleted from the source are left unchanged.
    """
    warehouse = target.within(namespace)
    with Scratch(source.spark, compact=True) as scratch:
        extract = Extract(source.within(namespace), scratch)
        context = LoadContext(
            extract.current(through=load_date), warehouse, load_date, options
        )
        return _run_load(context, tables, warehouse.upsert)


def catch_up(
    source: Source,
    target: Store,
    namespace: str,
    through: date,
    *,
    tables: Collection[str] = DAILY_TABLES,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> dict[date, list[WriteReport]]:
    """Backfill the missing daily loads up to ``through``, oldest first.

    Each load uses only the extracts available as of its load date. The snapshot table is written
    last, so its latest row identifies the last completed load.
    """
    if "church_fact" not in tables:
        raise ValueError(
            "catching up needs church_fact, which records the finished days"
        )
    warehouse = target.within(namespace)
    reports = {}
    with Scratch(source.spark, compact=True) as scratch:
        extract = Extract(source.within(namespace), scratch)
        for load_date in get_pending_load_dates(warehouse, through):
            context = LoadContext(
                extract.current(through=load_date), warehouse, load_date, options
            )
            reports[load_date] = _run_load(context, tables, warehouse.upsert)
    return reports


def get_pending_load_dates(warehouse: Store, through: date) -> list[date]:
    """Return the dates after the latest snapshot, up to and including ``through``."""
    last_load_date = None
    if warehouse.exists("church_fact"):
        last_load_date = (
            warehouse.read("church_fact").agg(F.max("load_date")).first()[0]
        )
    if last_load_date is None:
        raise FlockmartError(
            "the warehouse has no snapshot yet; run the initial load first"
        )
    return [
        last_load_date + timedelta(offset)
        for offset in range(1, (through - last_load_date).days + 1)
    ]


def _run_load(
    context: LoadContext, table_names: Collection[str], write_fn: KeyedWrite
) -> list[WriteReport]:
    unknown_tables = set(table_names) - set(TABLE_NAMES)
    if unknown_tables:
        raise ValueError(
            f"unknown warehouse tables: {', '.join(sorted(unknown_tables))}"
        )
    context, quarantine_reports = _validate_source(context)
    reports, failure_event = {}, Event()

    def load_sequentially(tables: Sequence[TableSpec]) -> None:
        for table in tables:
            if table.name not in table_names or failure_event.is_set():
                continue
            try:
                reports[table.name] = _load_table(context, table, write_fn)
            except Exception as error:
                failure_event.set()
                log.error(
                    "%s: failed; no further table is started for %s",
                    table.name,
                    context.day,
                )
                raise LoadError(table.name, error) from error

    backends = context.extract.source, context.warehouse
    if context.options.concurrent and all(
        backend.allows_concurrency for backend in backends
    ):
        _run_concurrently(context.warehouse.spark, load_sequentially, DIMENSION_CHAINS)
    else:
        for chain in DIMENSION_CHAINS:
            load_sequentially(chain)
    load_sequentially(FACTS)
    return [
        reports[name] for name in TABLE_NAMES if name in reports
    ] + quarantine_reports


def _validate_source(context: LoadContext) -> tuple[LoadContext, list[WriteReport]]:
    """Apply validation rules; return a context with only valid rows, and the quarantine reports."""
    valid_tables, reports = {}, []
    for table, rules in context.options.rules.items():
        flagged_df = with_failed_rules(context.extract[table], rules)
        invalid_df = flagged_df.filter("failed_rules <> ''").withColumn(
            "load_date", lit(context.day)
        )
        if table == "person":
            invalid_df = exclude_erased_people(
                invalid_df, "id", context.warehouse, spread_by="id"
            )
        if not context.options.refuses_violations:
            reports.append(
                _write_quarantine(context.warehouse, f"{table}_quarantine", invalid_df)
            )
        elif violation := invalid_df.select("id", "failed_rules").first():
            raise RuleViolationError(
                f"{table} {violation.id} breaks {violation.failed_rules}"
            )
        valid_tables[table] = flagged_df.filter("failed_rules = ''").drop(
            "failed_rules"
        )
    return replace(context, extract=context.extract.replacing(valid_tables)), reports


def _write_quarantine(
    warehouse: Store, table: str, invalid_df: DataFrame
) -> WriteReport:
    """Quarantine the few invalid rows, materialized first so key checks don't rescan the source."""
    with Scratch(warehouse.spark, compact=True) as scratch:
        return warehouse.insert_missing(
            table, scratch.save(invalid_df), ["id", "load_date"]
        )


def _run_concurrently(spark: SparkSession, fn: Callable, items: Sequence) -> None:
    """Call ``fn`` on each item in a separate thread, wait for all, and raise the first error."""
    with ThreadPoolExecutor(len(items)) as pool:
        # Each thread needs its own copy of Spark's job properties, so each gets its own wrapper.
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn), item) for item in items
        ]
    for future in futures:
        future.result()


def _load_table(
    context: LoadContext, table: TableSpec, write_fn: KeyedWrite
) -> WriteReport:
    warehouse = context.warehouse
    existing_df = warehouse.read(table.name) if warehouse.exists(table.name) else None
    with Scratch(warehouse.spark, compact=True) as scratch:
        context = replace(context, scratch=scratch)
        df, key_columns = table.build(context), table.natural_key
        layout = (
            context.extract.layout(table.source) if table.source else BucketLayout()
        )
        if table.person_column:
            df = exclude_erased_people(
                df, table.person_column, warehouse, spread_by=key_columns[0]
            )
        if table.is_summary or table.widen:
            df = (
                layout.arrange(df, key_columns)
                if layout.has_buckets
                else scratch.save(df)
            )
        if table.surrogate_key:
            key_options = {
                "taken": get_max_retired_key(warehouse, table.name),
                "save": scratch.save,
            }
            if table.complete:
                key_options["complete"] = partial(
                    _build_full_rows, context, table, layout
                )
            df = assign_surrogate_keys(
                df,
                key_columns,
                table.surrogate_key,
                existing_df,
                layout=layout,
                **key_options,
            )
        if table.widen:
            df = table.widen(context, df)
        if table.schema:
            df = project(df, table.schema)
        if existing_df is not None:
            warehouse.add_columns(table.name, df)
        if table.surrogate_key and not warehouse.enforces_keys:
            # Each natural key now maps to one surrogate key, which is much cheaper to shuffle.
            key_columns = [table.surrogate_key]
        write_fn = warehouse.upsert if table is CHURCH_FACT else write_fn
        return write_fn(
            table.name, df, key_columns, keys_checked=bool(table.surrogate_key)
        )


def _build_full_rows(
    context: LoadContext, table: TableSpec, layout: BucketLayout, rows: DataFrame
) -> DataFrame:
    """Build the full rows, materializing them if unbucketed so repeated reads don't reshuffle."""
    full_df = table.complete(context, rows)
    return full_df if layout.has_buckets else context.scratch.save(full_df)
