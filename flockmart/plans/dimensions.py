"""Transformations from source tables to dimensions. Surrogate keys are assigned on write."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import completed_years, hours_between, parse_iso_date
from flockmart.functions.people import (
    NOT_AVAILABLE,
    age_band,
    baptism_flag,
    kid_class,
    member_status,
    volunteer_flag,
)
from flockmart.functions.text import full_name, title_case
from flockmart.operators.changes import first_per_key
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import lookup_join
from flockmart.schemas import ASSIGNMENT_KEY, PROCESS_TASK_DIM
from flockmart.scratch import Scratch

# Mappings from source to warehouse column names.
FAMILY_RENAMES = {
    "id": "fam_id",
    "last_name": "fam_name",
    "created_at": "fam_date_created",
}
PERSON_RENAMES = {
    "profession": "per_profession",
    "hobbies": "per_hobbies",
    "professional_interests": "interests",
    "industry": "per_industry",
    "join_date": "per_join_date",
}


def count_family_members(fam: DataFrame, person: DataFrame) -> DataFrame:
    """Apply warehouse column names to ``fam`` and add ``no_fam_members``, counting all user types."""
    member_counts = person.groupBy("fam_id").agg(
        *alias_columns(no_fam_members="count(*)")
    )
    families = fam.withColumnsRenamed(FAMILY_RENAMES)
    return families.join(member_counts, "fam_id", "left").fillna({"no_fam_members": 0})


def fam_dim(fam: DataFrame, person: DataFrame, load_date: date) -> DataFrame:
    """Build the family dimension: one row per family, including those with no members."""
    return (
        count_family_members(fam, person)
        .fillna(NOT_AVAILABLE, ["fam_city", "fam_state", "fam_country"])
        .withColumn("load_date", lit(load_date))
    )


def union_addresses(person: DataFrame, fam: DataFrame) -> DataFrame:
    """Union person and family addresses. Families have no country code."""
    person_cols = alias_columns(
        is_family="false", state_province="state", zipcode="zip", country_name="country"
    )
    family_cols = alias_columns(
        is_family="true",
        state_province="fam_state",
        zipcode="fam_zip",
        country_name="fam_country",
    )
    return union_by_name(
        person.select("id", "country_code", *person_cols),
        fam.select("id", *family_cols),
    )


def build_geography_dim(
    person: DataFrame, fam: DataFrame, load_date: date
) -> DataFrame:
    """Build one row per state name from its first address (people before families, then by id)."""
    with_state = union_addresses(person, fam).dropna(subset=["state_province"])
    return (
        first_per_key(with_state, ["state_province"], "is_family", "id")
        .drop("is_family", "id")
        .fillna(NOT_AVAILABLE, ["country_code", "country_name"])
        .withColumn("load_date", lit(load_date))
    )


def build_fam_geography_dim(
    fam: DataFrame, person: DataFrame, geography: DataFrame, load_date: date
) -> DataFrame:
    """Build the family dimension with a foreign key to the stored geography dimension, by state."""
    state_keys = geography.selectExpr("state_province AS fam_state", "geography_key")
    with_geography = lookup_join(fam, state_keys, "fam_state", "left", spread_by="id")
    return fam_dim(with_geography, person, load_date)


def with_user_type(person: DataFrame, user_type: DataFrame) -> DataFrame:
    """Add the type name as ``user_type``, dropping people with no matching type."""
    type_names = user_type.selectExpr("id AS user_type_id", "name AS user_type")
    return lookup_join(person, type_names, "user_type_id", spread_by="id")


def filter_loadable_people(
    person: DataFrame,
    user_type: DataFrame,
    families: DataFrame,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the people with both a matching user type and a matching family.

    Args:
        families: One row per valid ``fam_id``. Its other columns, such as ``fam_key``, are added
            to each member.
        scratch: Storage for a bucketed join, used when both people and families are large.
    """
    with_type = with_user_type(person, user_type)
    return lookup_join(with_type, families, "fam_id", spread_by="id", scratch=scratch)


def clean_people(people: DataFrame, load_date: date) -> DataFrame:
    """Apply warehouse column names and defaults, and derive flags and age as of ``load_date``."""
    cleaned = people.withColumnsRenamed(PERSON_RENAMES).withColumns(
        {
            "fullname": full_name("first_name", "last_name"),
            "member_status": member_status("member_status"),
            "gender": title_case("gender"),
            "dob": parse_iso_date(col("dob")),
            "baptism_status": baptism_flag(col("baptism_date")),
            "volunteer_status": volunteer_flag(col("volunteer_type")),
            "load_date": lit(load_date),
            # These three columns are reserved in the dimension and hold placeholder values.
            "spiritual_need": col("spiritual_challenge"),
            "spiritual_maturity": lit("Matured"),
            "flag_status": lit(False),
        }
    )
    return (
        cleaned.withColumn("per_age", completed_years("dob", load_date))
        .withColumn("per_age_interval", age_band(col("per_age")))
        .withColumn("kid_class", kid_class(col("per_age_interval"), col("grade")))
        .fillna(
            NOT_AVAILABLE,
            ["city", "state", "country", "country_code", "spiritual_challenge"],
        )
    )


def person_dim(
    person: DataFrame, user_type: DataFrame, families: DataFrame, load_date: date
) -> DataFrame:
    """Build the person dimension: one cleaned row per person with a valid user type and family."""
    return clean_people(filter_loadable_people(person, user_type, families), load_date)


def deduplicate_assignments(task_assignee: DataFrame) -> DataFrame:
    """Return one row per non-null task and assignee pair, keeping the minimum role."""
    non_null = task_assignee.filter("task_id IS NOT NULL AND followup_user IS NOT NULL")
    return non_null.groupBy(*ASSIGNMENT_KEY).agg(
        *alias_columns(followup_user_role="min(followup_user_role)")
    )


def join_process_tasks(process: DataFrame, task: DataFrame) -> DataFrame:
    """Inner join tasks to their processes and add both durations in hours."""
    return lookup_join(
        _prepare_tasks(task),
        _prepare_processes(process),
        "process_id",
        spread_by="task_id",
    )


def build_assignments(
    process: DataFrame, task: DataFrame, task_assignee: DataFrame
) -> DataFrame:
    """Build one row per task and assignee, excluding unassigned tasks and processes without tasks."""
    tasks = join_process_tasks(process, task)
    return lookup_join(
        deduplicate_assignments(task_assignee),
        tasks,
        "task_id",
        spread_by="followup_user",
    )


def process_task_dim(
    assignments: DataFrame,
    process: DataFrame,
    task: DataFrame,
    load_date: date,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Inner join ``assignments`` to their tasks and processes, and add the load and update dates."""
    required_cols = {"process_id", *PROCESS_TASK_DIM.names}
    tasks, processes = (
        df.drop(*set(df.columns) - required_cols)
        for df in (_prepare_tasks(task), _prepare_processes(process))
    )
    tasks = lookup_join(
        tasks, processes, "process_id", spread_by="task_id", scratch=scratch
    )
    tasks = tasks.drop("process_id")
    joined = lookup_join(
        assignments, tasks, "task_id", spread_by="followup_user", scratch=scratch
    )
    return joined.withColumns(
        dict.fromkeys(["load_date", "updated_at"], lit(load_date))
    )


def _prepare_processes(process: DataFrame) -> DataFrame:
    duration = hours_between("process_actual_starttime", "process_actual_endtime")
    return process.withColumnRenamed("id", "process_id").withColumn(
        "process_duration", duration
    )


def _prepare_tasks(task: DataFrame) -> DataFrame:
    duration = hours_between("task_actual_startdate", "task_actual_enddate")
    return task.withColumnRenamed("id", "task_id").withColumn("task_duration", duration)
