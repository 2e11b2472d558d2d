"""Data quality jobs that run on the source tables in the directory ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.operators.changes import (
    diff_snapshots,
    latest_per_key,
    filter_out_deletes,
)
from flockmart.operators.conform import union_by_name
from flockmart.plans import dimensions, loads
from flockmart.plans.extract import Extract
from flockmart.quality import (
    accounting,
    addresses,
    constraints,
    duplicates,
    merging,
    profiles,
)
from flockmart.schemas import ASSIGNMENT_KEY
from flockmart.scratch import Scratch, checkpoint
from flockmart.sources.base import Store
from flockmart.sources.parquet import create_temp_store


def constraint_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the person and family rows that violate the warehouse's column constraints."""
    source = Extract.from_folder(spark, sf_dir)
    person_report = constraints.check_constraints(
        source["person"], constraints.PERSON_RULES
    )
    family_report = constraints.check_constraints(
        source["fam"], constraints.FAMILY_RULES
    )
    return person_report.unionByName(family_report)


def constraint_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split people into accepted and quarantined rows; return the latter with the failed rules."""
    person = Extract.from_folder(spark, sf_dir)["person"]
    store = create_temp_store(spark)
    rules = constraints.PERSON_RULES
    constraints.quarantine(person, rules, store, "person_accepted", "person_quarantine")
    checked_columns = sorted({rule.column for rule in rules})
    return store.read("person_quarantine").select(
        "id", *checked_columns, "failed_rules"
    )


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the task assignment keys that are duplicated or contain a null."""
    task_assignee = Extract.from_folder(spark, sf_dir)["task_assignee"]
    return constraints.find_key_violations(task_assignee, ASSIGNMENT_KEY)


def dropped_row_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count source rows by load outcome: loaded, or the reason they were dropped."""
    return accounting.count_row_outcomes(Extract.from_folder(spark, sf_dir))


def source_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every text column of the five main source tables."""
    source = Extract.from_folder(spark, sf_dir)
    tables = ["person", "fam", "process", "task", "task_assignee"]
    return profiles.profile_text_columns({name: source[name] for name in tables})


def raw_date_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the free-text birth and baptism dates using the supported input formats."""
    person = Extract.from_folder(spark, sf_dir)["person"]
    return profiles.parse_date_columns(person, ["dob", "baptism_date"])


def geography_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the state names that the geography dimension would merge or split."""
    source = Extract.from_folder(spark, sf_dir)
    return profiles.find_geography_conflicts(
        dimensions.union_addresses(source["person"], source["fam"])
    )


def person_change_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the people the change feed added, removed or modified, with the changed columns.

    Only ids in the change feed are compared, since no other rows can differ.
    """
    source = Extract.from_folder(spark, sf_dir)
    person = source["person"]
    changes = source["person_changes"]
    before = person.join(changes.select("id").distinct(), "id", "left_semi")
    return diff_snapshots(
        before, filter_out_deletes(latest_per_key(changes, ["id"])), ["id"]
    )


def source_warehouse_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial and daily loads, then list person mismatches between source and warehouse."""
    extract = Extract.from_folder(spark, sf_dir)
    warehouse = create_temp_store(spark)
    tables = ["fam_dim", "person_dim"]
    loads.initial_load(extract.source, warehouse, "", BASE_DATE, tables=tables)
    loads.daily_load(extract.source, warehouse, "", LAST_EXTRACT_DATE, tables=tables)
    return accounting.reconcile_people(
        extract.current()["person"],
        extract["user_type"],
        warehouse.read("person_dim"),
        warehouse.read("fam_dim"),
        LAST_EXTRACT_DATE,
    )


def duplicate_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of person records that are likely duplicates."""
    return duplicates.find_duplicate_pairs(Extract.from_folder(spark, sf_dir)["person"])


def duplicate_person_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster duplicate person records under a master id."""
    return duplicates.find_duplicate_clusters(
        Extract.from_folder(spark, sf_dir)["person"]
    )


def duplicate_person_merge(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Merge duplicate person records and remap their activities and assignments to the master id.

    Writes the three tables, usable as a load source, and the ``person_masters`` mapping to
    ``store``.
    """
    source = Extract.from_folder(spark, sf_dir)
    store = store or create_temp_store(spark)
    store.replace(
        "person_masters", duplicates.find_duplicate_clusters(source["person"])
    )
    clusters = store.read("person_masters")
    store.replace("person", merging.merge_people(source["person"], clusters))

    record_counts = clusters.filter("is_master").selectExpr(
        "id", "cluster_size AS records"
    )
    result = store.read("person").join(record_counts, "id")
    for table, person_column, item_column, count_column in (
        ("person_activity", "person_id", "activity_id", "activities"),
        ("task_assignee", "followup_user", "task_id", "tasks"),
    ):
        store.replace(
            table,
            merging.with_master_ids(
                source[table], person_column, clusters, item_column
            ),
        )
        per_person = store.read(table).groupBy(col(person_column).alias("id"))
        counts = per_person.agg(count_distinct(item_column).alias(count_column))
        result = result.join(counts, "id", "left").fillna({count_column: 0})
    return result


def address_repair(
    spark: SparkSession, sf_dir: str, store: Store | None = None
) -> DataFrame:
    """Standardise location spellings and impute missing locations from addresses with the same zip.

    Writes the repaired ``person`` and ``fam`` tables, usable as a load source, to ``store``.
    """
    source = Extract.from_folder(spark, sf_dir)
    store = store or create_temp_store(spark)
    tables = {table: source[table] for table in addresses.COLUMN_PREFIXES}
    reports = []
    with Scratch(spark) as scratch:
        corrections = addresses.build_address_corrections(tables, scratch.save)
        for table, prefix in addresses.COLUMN_PREFIXES.items():
            repaired = addresses.repair_addresses(tables[table], prefix, corrections)
            store.replace(table, repaired.drop("filled", "respelled"))
            address_exprs = [
                f"{prefix}{column} AS {column}"
                for column in (*addresses.LOCATION_COLUMNS, "zip")
            ]
            source_expr = f"'{table}' AS source_table"
            reports.append(
                repaired.selectExpr(
                    source_expr, "id", *address_exprs, "filled", "respelled"
                )
            )
        return checkpoint(union_by_name(*reports))
