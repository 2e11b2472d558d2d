"""DuckDB batch queries that give the expected final results of the streaming jobs in tests."""

from flockmart.defaults import LAST_EXTRACT_DATE
from flockmart.plans.sql import (
    FAM_DIM,
    PERSON_DIM,
    current,
    upsert_dimension,
    latest_changes,
    person_rows,
)


def _build_mirror_sql(table: str, where: str) -> str:
    latest_sql = latest_changes(table, where=where)
    return f"""
        SELECT *, NULL::BIGINT AS change_id FROM {table} ANTI JOIN {latest_sql} USING (id)
        UNION ALL BY NAME
        SELECT * EXCLUDE (extract_date, changed_at, is_deleted)
        FROM {latest_sql} WHERE NOT is_deleted"""


MIRRORED_PEOPLE = _build_mirror_sql("person", "NOT is_deleted")

MIRRORED_TASKS = _build_mirror_sql("task", "true")

_LOADABLE_CHANGES = latest_changes(
    "person",
    where="""NOT is_deleted AND user_type_id IN (SELECT id FROM user_type)
             AND fam_id IN (SELECT id FROM fam)""",
)

UPDATED_PERSON_DIM = upsert_dimension(
    PERSON_DIM,
    person_rows(LAST_EXTRACT_DATE, FAM_DIM, _LOADABLE_CHANGES),
    "person_key",
    "id",
)

MEMBER_COUNTS = f"""
    SELECT u.name AS user_type, coalesce(p.member_status, 'Not Member') AS member_status,
        count(*) AS people, count(*) FILTER (baptism_date NOT IN ('', 'Null')) AS baptised,
        count(conversion_date) AS converted
    FROM {current("person")} p JOIN user_type u ON u.id = p.user_type_id GROUP BY 1, 2"""

FAMILY_SIZES = f"""
    WITH moves AS (
        SELECT a.fam_id AS was_in, b.fam_id AS is_in
        FROM person a FULL JOIN {current("person")} b USING (id))
    SELECT id AS fam_id,
        (SELECT count(*) FROM moves WHERE is_in = id) AS no_fam_members,
        (SELECT count(*) FROM moves WHERE is_in = id AND was_in IS DISTINCT FROM is_in) AS arrived,
        (SELECT count(*) FROM moves WHERE was_in = id AND is_in IS DISTINCT FROM was_in) AS departed
    FROM fam"""

ASSIGNMENT_DELIVERIES = """
    SELECT extract_date, count(*) AS delivered, count(*) - count(DISTINCT change_id) AS repeats,
        count(DISTINCT change_id) FILTER (NOT has_key) AS quarantined,
        count(DISTINCT change_id) FILTER (has_key) AS accepted,
        count(DISTINCT change_id) FILTER (has_key AND delay > 0) AS late,
        coalesce(max(delay) FILTER (has_key AND delay > 0), 0)::INT AS max_days_late
    FROM (
        SELECT *, task_id IS NOT NULL AND followup_user IS NOT NULL AS has_key,
            extract_date - changed_at::DATE AS delay
        FROM task_assignee_changes)
    GROUP BY extract_date"""

DAILY_ACTIVITY = """
    SELECT occurred_at::DATE AS activity_date, kind, count(*) FILTER (on_time) AS entries,
        count(DISTINCT person_id) FILTER (on_time) AS people,
        coalesce(sum(amount) FILTER (on_time), 0)::BIGINT AS amount,
        count(*) FILTER (NOT on_time) AS late_entries
    FROM (
        SELECT DISTINCT *, recorded_at <= occurred_at + INTERVAL 168 HOUR AS on_time
        FROM person_activity WHERE occurred_at IS NOT NULL)
    GROUP BY 1, 2"""

TASK_ASSIGNMENT_WAIT_TIMES = """
    SELECT DISTINCT t.change_id AS task_change_id, a.change_id AS assignee_change_id,
        t.id AS task_id, t.changed_at AS waiting_since, followup_user,
        (epoch_us(a.changed_at) - epoch_us(t.changed_at)) // 1000000 AS wait_seconds
    FROM task_changes t LEFT JOIN task_assignee_changes a
        ON a.task_id = t.id AND NOT a.is_deleted AND followup_user IS NOT NULL
        AND a.changed_at BETWEEN t.changed_at AND t.changed_at + INTERVAL 24 HOUR
    WHERE NOT t.is_deleted AND task_status = 'To Do'"""
