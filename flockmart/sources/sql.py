"""Independent DuckDB reference queries for testing the exports and merges."""

from flockmart import schemas
from flockmart.plans.sql import latest_changes

_CHANGE_HEADER = ", ".join(schemas.CHANGE_HEADER.names)


def _build_upsert_sql(
    target: str, table: str, key: str = "id", predicate: str = "true"
) -> str:
    batch_sql = latest_changes(table, key, f"NOT is_deleted AND {predicate}")
    return f"""
        SELECT * FROM {target} ANTI JOIN {batch_sql} USING ({key})
        UNION ALL SELECT * EXCLUDE ({_CHANGE_HEADER}) FROM {batch_sql}"""


ACTIVE_PEOPLE = "SELECT * FROM person WHERE member_status = 'Active'"

ALL_TASKS = "SELECT * FROM task"

PEOPLE_WITH_TYPE_NAME = """
    SELECT p.id, fam_id, title, first_name, middle_name, last_name, u.name,
        p.* EXCLUDE (id, user_type_id, fam_id, title, first_name, middle_name, last_name,
                     country_code)
    FROM person p JOIN user_type u ON u.id = p.user_type_id"""

INSERT_ONLY_PROCESSES = f"""
    SELECT * FROM process
    UNION ALL
    SELECT * EXCLUDE ({_CHANGE_HEADER}) FROM process_changes ANTI JOIN process USING (id)
    WHERE NOT is_deleted QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id) = 1"""

UPSERTED_FAMILIES = _build_upsert_sql("fam", "fam")

UPSERTED_TASKS = _build_upsert_sql("task", "task")

_ASSIGNMENT_KEY_NOT_NULL = "task_id IS NOT NULL AND followup_user IS NOT NULL"

UPSERTED_ASSIGNMENTS = _build_upsert_sql(
    f"""(SELECT task_id, followup_user, min(followup_user_role) AS followup_user_role
         FROM task_assignee WHERE {_ASSIGNMENT_KEY_NOT_NULL} GROUP BY ALL)""",
    "task_assignee",
    "task_id, followup_user",
    _ASSIGNMENT_KEY_NOT_NULL,
)

PEOPLE_WITH_NEW_ADDRESSES = f"""
    WITH batch AS {latest_changes("person", where="NOT is_deleted")}
    SELECT * FROM person ANTI JOIN batch USING (id)
    UNION ALL
    SELECT p.* REPLACE (b.id AS id, b.zip AS zip, b.state AS state, b.country AS country,
                        b.country_code AS country_code, b.city AS city)
    FROM batch b LEFT JOIN person p ON p.id = b.id"""
