"""Input views for reports and models.

Most views compute the rows a load would write directly from the source, so they have no
surrogate keys. Spark prunes any columns that a report does not use.
"""

from datetime import date

from pyspark.sql import DataFrame

from flockmart.operators.joins import lookup_join
from flockmart.plans import dimensions
from flockmart.plans.extract import Extract
from flockmart.sources.base import Store


def read_people(source: Extract, as_of: date) -> DataFrame:
    """Return the person dimension rows, with ``fam_id`` instead of surrogate keys."""
    fam_ids = source["fam"].selectExpr("id AS fam_id")
    return dimensions.person_dim(source["person"], source["user_type"], fam_ids, as_of)


def read_warehouse_people(warehouse: Store) -> DataFrame:
    """Read the person dimension from a loaded warehouse and add ``fam_id`` for reporting."""
    fam_ids = warehouse.read("fam_dim").select("fam_key", "fam_id")
    return lookup_join(warehouse.read("person_dim"), fam_ids, "fam_key", spread_by="id")


def read_families(source: Extract, as_of: date) -> DataFrame:
    """Return the family dimension rows."""
    return dimensions.fam_dim(source["fam"], source["person"], as_of)


def read_assignments(source: Extract) -> DataFrame:
    """Return one row per task and assignee, with all task and process columns."""
    return dimensions.build_assignments(
        source["process"], source["task"], source["task_assignee"]
    )


def read_assigned_tasks(source: Extract) -> DataFrame:
    """Return one row per task that has a matching process and at least one assignee."""
    assigned_ids = (
        source["task_assignee"].filter("followup_user IS NOT NULL").select("task_id")
    )
    tasks = dimensions.join_process_tasks(source["process"], source["task"])
    return tasks.join(assigned_ids.distinct(), "task_id", "left_semi")
