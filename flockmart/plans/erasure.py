"""Erase person records from a warehouse whose loads never delete rows.

Two small control tables make an erasure permanent: one lists the ids that later loads must exclude,
and the other records each dimension's maximum surrogate key so that erased keys are never reused.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flockmart.operators.joins import lookup_join
from flockmart.plans import kpis
from flockmart.plans.tables import (
    CHURCH_FACT,
    PERSON_DIM,
    PROCESS_TASK_DIM,
    LoadOptions,
    build_kpi_snapshot,
)
from flockmart.sources.base import Store, WriteReport

log = logging.getLogger(__name__)

ERASED_PEOPLE_TABLE = "erased_people"
RETIRED_KEYS_TABLE = "retired_keys"

_DIMENSIONS = (PROCESS_TASK_DIM, PERSON_DIM)


def erase_people(
    target: Store,
    namespace: str,
    load_date: date,
    person_ids: DataFrame,
    options: LoadOptions = LoadOptions(),
) -> list[WriteReport]:
    """Delete all records for ``person_ids`` and rebuild the snapshot for ``load_date``.

    Deletes their dimension, fact, task and quarantine rows, leaving other rows and keys unchanged.
    Unknown ids delete nothing. Facts are deleted before the people they reference, so referential
    integrity always holds and an interrupted erasure can be completed by rerunning it.

    A Parquet store also purges the older versions of these tables that it wrote itself. Versions
    from earlier runs are only logged and must be deleted by their owner.
    """
    warehouse = target.within(namespace)
    warehouse.insert_missing(
        ERASED_PEOPLE_TABLE, person_ids.toDF("id").dropna().distinct(), ["id"]
    )
    erased_ids = warehouse.read(ERASED_PEOPLE_TABLE)
    dimension_deletes = []
    for table in _DIMENSIONS:
        if warehouse.exists(table.name):
            max_key = F.max(table.surrogate_key).alias("highest_key")
            retired_keys = warehouse.read(table.name).agg(
                lit(table.name).alias("table_name"), max_key
            )
            warehouse.insert_missing(
                RETIRED_KEYS_TABLE, retired_keys.dropna(), retired_keys.columns
            )
            dimension_deletes.append((table.name, erased_ids.toDF(table.person_column)))

    person_keys = (
        warehouse.read("person_dim")
        .join(erased_ids, "id", "left_semi")
        .select("person_key")
    )
    deletes = [
        ("person_fact", person_keys),
        *dimension_deletes,
        ("person_quarantine", erased_ids),
    ]
    reports = [
        warehouse.delete(name, keys) for name, keys in deletes if warehouse.exists(name)
    ]
    for report in reports:
        for stale_copy in warehouse.purge(report.table):
            log.warning(
                "an earlier run's copy may still hold erased rows: %s", stale_copy
            )

    is_extended = kpis.EXTENDED_COLUMNS[0] in warehouse.schema(CHURCH_FACT.name).names
    snapshot_df = build_kpi_snapshot(
        warehouse, load_date, replace(options, extended_kpis=is_extended)
    )
    key_columns = CHURCH_FACT.natural_key
    return [
        *reports,
        warehouse.upsert(CHURCH_FACT.name, snapshot_df, key_columns, keys_checked=True),
    ]


def exclude_erased_people(
    df: DataFrame, person_column: str, warehouse: Store, spread_by: str
) -> DataFrame:
    """Filter out rows whose ``person_column`` references an erased person."""
    if not warehouse.exists(ERASED_PEOPLE_TABLE):
        return df
    erased_ids = warehouse.read(ERASED_PEOPLE_TABLE).toDF(person_column)
    return lookup_join(df, erased_ids, person_column, "left_anti", spread_by=spread_by)


def get_max_retired_key(warehouse: Store, table: str) -> int:
    """Return the dimension's maximum surrogate key recorded at any erasure, or 0 if none."""
    if not warehouse.exists(RETIRED_KEYS_TABLE):
        return 0
    retired_keys = warehouse.read(RETIRED_KEYS_TABLE).filter(col("table_name") == table)
    return retired_keys.agg(F.max("highest_key")).first()[0] or 0
