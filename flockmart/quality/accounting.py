"""Source-to-warehouse reconciliation of loaded and dropped rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, when

from flockmart.functions.columns import alias_columns
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import lookup_join
from flockmart.plans.extract import Extract


def count_row_outcomes(source: Extract) -> DataFrame:
    """Count the rows of each source table by load outcome: loaded, or the reason for dropping them.

    Child rows are pre-aggregated by parent key before joining, so a skewed key such as a
    catch-all family or a long-running process contributes a single row to each join.
    """
    family_count = source["fam"].agg(*alias_columns(row_count="count(*)"))
    return union_by_name(
        family_count.selectExpr(
            "'fam' AS source_table", "'loaded' AS outcome", "row_count"
        ),
        _count_person_outcomes(source["person"], source["user_type"], source["fam"]),
        _count_process_task_outcomes(
            source["process"], source["task"], source["task_assignee"]
        ),
    ).filter("row_count > 0")


def _with_type_check(person: DataFrame, user_type: DataFrame) -> DataFrame:
    type_lookup = user_type.selectExpr("id AS user_type_id", "true AS has_type")
    return lookup_join(person, type_lookup, "user_type_id", "left", spread_by="id")


def _count_person_outcomes(
    person: DataFrame, user_type: DataFrame, fam: DataFrame
) -> DataFrame:
    outcome = """CASE WHEN has_type IS NULL THEN 'unknown_type'
                      WHEN fam_id IS NULL THEN 'no_family'
                      WHEN has_family IS NULL THEN 'unknown_family'
                      ELSE 'loaded' END"""
    return (
        _with_type_check(person, user_type)
        .groupBy("fam_id", "has_type")
        .agg(*alias_columns(people="count(*)"))
        .join(fam.selectExpr("id AS fam_id", "true AS has_family"), "fam_id", "left")
        .groupBy(*alias_columns(source_table="'person'", outcome=outcome))
        .agg(*alias_columns(row_count="sum(people)"))
    )


# Row count expression for each (table, outcome), summed over the per-process aggregates.
_PROCESS_TASK_OUTCOMES = {
    ("process", "loaded"): "int(is_known AND staffed_tasks > 0)",
    ("process", "empty"): "int(is_known AND coalesce(staffed_tasks, 0) = 0)",
    ("task", "loaded"): "if(is_known, staffed_tasks, 0)",
    ("task", "unassigned"): "if(is_known, tasks - staffed_tasks, 0)",
    ("task", "unknown_process"): "if(is_known, 0, tasks)",
    ("task_assignee", "loaded"): "if(is_known, pairs, 0)",
    ("task_assignee", "repeated"): "if(is_known, rows_with_task - pairs, 0)",
    ("task_assignee", "unknown_process"): "if(is_known, 0, rows_with_task)",
    ("task_assignee", "unknown_task"): "rows_without_task",
    ("task_assignee", "null_key"): "rows_without_key",
}


def _count_process_task_outcomes(
    process: DataFrame, task: DataFrame, task_assignee: DataFrame
) -> DataFrame:
    assignments = task_assignee.withColumn(
        "task_id", expr("nvl2(followup_user, task_id, NULL)")
    )
    per_task = assignments.groupBy("task_id").agg(
        *alias_columns(entries="count(*)", pairs="count(DISTINCT followup_user)")
    )
    count_exprs = alias_columns(
        tasks="count(id)",
        staffed_tasks="count(id, task_id)",
        pairs="sum(pairs) FILTER (WHERE id IS NOT NULL)",
        rows_with_task="sum(entries) FILTER (WHERE id IS NOT NULL)",
        rows_without_task="sum(entries) FILTER (WHERE id IS NULL AND task_id IS NOT NULL)",
        rows_without_key="sum(entries) FILTER (WHERE task_id IS NULL)",
    )
    tasks = task.join(per_task, col("id") == col("task_id"), "full")
    process_ids = process.selectExpr("id AS process_id", "true AS is_known")
    per_process = (
        tasks.groupBy("process_id")
        .agg(*count_exprs)
        .join(process_ids, "process_id", "full")
    )
    totals_sql = ", ".join(
        f"struct('{table}' AS source_table, '{outcome}' AS outcome, sum({count_expr}) AS row_count)"
        for (table, outcome), count_expr in _PROCESS_TASK_OUTCOMES.items()
    )
    return per_process.agg(*alias_columns(totals=f"array({totals_sql})")).select(
        inline("totals")
    )


def reconcile_people(
    person: DataFrame,
    user_type: DataFrame,
    person_dim: DataFrame,
    fam_dim: DataFrame,
    load_date: date,
) -> DataFrame:
    """Return person discrepancies between the source and warehouse after the ``load_date`` load.

    ``finding`` is ``removed_at_source``, ``never_loaded``, ``stale`` (a warehouse row that the load
    could not refresh) or ``family_removed``. ``reason`` explains why a source row was not loaded.
    """
    family_dates = fam_dim.selectExpr("fam_key", "load_date AS family_load_date")
    target = lookup_join(person_dim, family_dates, "fam_key", "left", spread_by="id")
    target = target.select("id", "person_key", "load_date", "family_load_date")
    reason = "if(has_type, 'unknown_family', 'unknown_type') AS reason_if_dropped"
    source = _with_type_check(person, user_type).selectExpr("id", reason)
    finding = (
        when(col("reason_if_dropped").isNull(), "removed_at_source")
        .when(col("person_key").isNull(), "never_loaded")
        .when(col("load_date") != load_date, "stale")
        .when(col("family_load_date") < load_date, "family_removed")
    )
    return (
        target.join(source, "id", "full")
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .selectExpr(
            "id",
            "finding",
            "if(finding IN ('stale', 'never_loaded'), reason_if_dropped, NULL) AS reason",
            "person_key",
        )
    )
