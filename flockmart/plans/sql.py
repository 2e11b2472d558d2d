"""Independent DuckDB SQL reference implementation of the loads, used by tests to verify output."""

from datetime import date, timedelta

from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE


def valid_date(column: str) -> str:
    """Return SQL that parses the first ten characters of a string as a date, or null if invalid."""
    return f"""CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column}[:4] <> '0000' THEN TRY_CAST({column}[:10] AS DATE) END"""


def age(start: str, end: str) -> str:
    """Return SQL for the number of completed years between two dates."""
    before_birthday = (
        f"month({end}) * 100 + day({end}) < month({start}) * 100 + day({start})"
    )
    return f"(year({end}) - year({start}) - ({before_birthday})::INT)::INT"


def hours_between(start: str, end: str) -> str:
    """Return SQL for the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600000000.0::DOUBLE)"


def latest_changes(table: str, key: str = "id", where: str = "true") -> str:
    """Return SQL for the latest change record per key among those matching ``where``."""
    return f"""(SELECT * FROM {table}_changes WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_id DESC) = 1)"""


def current(table: str, key: str = "id", through: date = date.max) -> str:
    """Return SQL that applies changes extracted on or before ``through`` to a source table."""
    changes_sql = latest_changes(table, key, f"extract_date <= DATE '{through}'")
    return f"""(
        SELECT * FROM {table} ANTI JOIN {changes_sql} USING ({key})
        UNION ALL BY NAME
        SELECT * EXCLUDE (change_id, extract_date, changed_at, is_deleted)
        FROM {changes_sql} WHERE NOT is_deleted)"""


def with_surrogate_keys(query: str, surrogate_key: str, natural_key: str) -> str:
    """Return SQL that assigns surrogate keys for an initial load."""
    return f"SELECT row_number() OVER (ORDER BY {natural_key}) AS {surrogate_key}, * FROM ({query})"


def upsert_dimension(
    target_sql: str, batch_sql: str, surrogate_key: str, natural_key: str
) -> str:
    """Return SQL that upserts a daily batch into an existing dimension."""
    return f"""
        WITH kept AS MATERIALIZED ({target_sql}), batch AS MATERIALIZED ({batch_sql})
        SELECT * FROM kept ANTI JOIN batch USING ({natural_key})
        UNION ALL BY NAME
        SELECT kept.{surrogate_key}, batch.* FROM batch JOIN kept USING ({natural_key})
        UNION ALL BY NAME
        SELECT (SELECT coalesce(max({surrogate_key}), 0) FROM kept)
            + row_number() OVER (ORDER BY {natural_key}) AS {surrogate_key}, *
        FROM batch ANTI JOIN kept USING ({natural_key})"""


def family_rows(load_date: date, fam: str = "fam", person: str = "person") -> str:
    """Return SQL for the family dimension on ``load_date``, without surrogate keys."""
    return f"""
        SELECT id AS fam_id, last_name AS fam_name,
            (SELECT count(*) FROM {person} p WHERE p.fam_id = f.id) AS no_fam_members,
            coalesce(fam_city, 'NA') AS fam_city, coalesce(fam_state, 'NA') AS fam_state,
            coalesce(fam_country, 'NA') AS fam_country, fam_wedding_date,
            created_at AS fam_date_created, DATE '{load_date}' AS load_date
        FROM {fam} f"""


def state_rows(load_date: date, fam: str = "fam", person: str = "person") -> str:
    """Return SQL for the geography dimension on ``load_date``, without surrogate keys."""
    return f"""
        SELECT DISTINCT ON (state) state AS state_province, zip AS zipcode,
            coalesce(country_code, 'NA') AS country_code, coalesce(country, 'NA') AS country_name,
            DATE '{load_date}' AS load_date
        FROM (
            SELECT 1 AS origin, id, state, zip, country_code, country FROM {person}
            UNION ALL SELECT 2, id, fam_state, fam_zip, NULL, fam_country FROM {fam})
        WHERE state IS NOT NULL ORDER BY state, origin, id"""


def person_rows(load_date: date, fam_dim: str, person: str = "person") -> str:
    """Return SQL for the person dimension on ``load_date``, without surrogate keys."""
    return rf"""
        SELECT p.id, title, first_name || ' ' || last_name AS fullname, u.name AS user_type,
            coalesce(member_status, 'Not Member') AS member_status, fam_key,
            coalesce(volunteer_type NOT IN ('', 'Null', 'false'), false) AS volunteer_status,
            CASE WHEN gender = '' THEN '' ELSE array_to_string(
                [upper(run[1]) || run[2:]
                 FOR run IN regexp_extract_all(lower(gender), '\pL+|\PL+')], '') END AS gender,
            born AS dob, race, highest_qualification, per_age,
            CASE WHEN per_age BETWEEN 1 AND 12 THEN '1 - 12'
                 WHEN per_age BETWEEN 13 AND 16 THEN '13 - 16'
                 WHEN per_age BETWEEN 17 AND 40 THEN '17 - 40'
                 WHEN per_age BETWEEN 41 AND 64 THEN '41 - 64'
                 WHEN per_age > 64 THEN '65+' ELSE 'Other' END AS per_age_interval,
            employment_status, membership_date,
            CASE WHEN per_age BETWEEN 1 AND 12 THEN grade ELSE 'Not a Kid' END AS kid_class,
            profession AS per_profession, job_title, hobbies AS per_hobbies,
            coalesce(city, 'NA') AS city, coalesce(state, 'NA') AS state,
            coalesce(country, 'NA') AS country, coalesce(country_code, 'NA') AS country_code,
            conversion_date, professional_interests AS interests, industry AS per_industry,
            join_date AS per_join_date, how_join,
            coalesce(baptism_date NOT IN ('', 'Null'), false) AS baptism_status,
            coalesce(p.spiritual_challenge, 'NA') AS spiritual_challenge,
            p.spiritual_challenge AS spiritual_need, 'Matured' AS spiritual_maturity,
            false AS flag_status, DATE '{load_date}' AS load_date
        FROM (
            SELECT *, {age("born", f"DATE '{load_date}'")} AS per_age
            FROM (SELECT *, {valid_date("dob")} AS born FROM {person})
        ) p
        JOIN user_type u ON u.id = p.user_type_id
        JOIN ({fam_dim}) f ON f.fam_id = p.fam_id"""


def task_rows(load_date: date, process: str, task: str, task_assignee: str) -> str:
    """Return SQL for the task dimension on ``load_date``, without surrogate keys."""
    return f"""
        SELECT process_name, process_type,
            {hours_between("process_actual_starttime", "process_actual_endtime")} AS process_duration,
            process_status, task_id, task_type, task_priority, task_status,
            {hours_between("task_actual_startdate", "task_actual_enddate")} AS task_duration,
            followup_user, min(followup_user_role) AS followup_user_role, task_date_created,
            task_date_completed, DATE '{load_date}' AS load_date, DATE '{load_date}' AS updated_at
        FROM {task_assignee} a
        JOIN {task} t ON t.id = a.task_id
        JOIN {process} p ON p.id = t.process_id
        WHERE followup_user IS NOT NULL
        GROUP BY ALL"""


def recorded_measures(as_of: date) -> str:
    """Return SQL that aggregates each person's activity recorded on or before ``as_of``."""
    return f"""
        SELECT person_id AS id, count(*) FILTER (kind = 'testimony') AS no_of_testimony,
            count(*) FILTER (kind = 'service_request') AS no_of_service_rqst,
            sum(amount) FILTER (kind = 'pledge')::BIGINT AS amount_pledged
        FROM (SELECT DISTINCT * FROM person_activity WHERE recorded_at::DATE <= DATE '{as_of}')
        GROUP BY ALL"""


def person_fact(load_date: date, person_dim: str, measures: str) -> str:
    """Return SQL for the person fact table on ``load_date``."""
    return f"""
        SELECT person_key AS person_fact_key, {load_date:%Y%m%d} AS date_key, person_key,
            365 * {age("per_join_date", f"DATE '{load_date}'")} AS no_of_days_sincejoined,
            coalesce(no_of_testimony, 0) AS no_of_testimony,
            coalesce(no_of_service_rqst, 0) AS no_of_service_rqst,
            coalesce(amount_pledged, 0) AS amount_pledged, DATE '{load_date}' AS load_date
        FROM ({person_dim}) LEFT JOIN ({measures}) USING (id)"""


def kpi_snapshot(as_of: date, person_dim: str, fam_dim: str) -> str:
    """Return SQL for the KPI snapshot row on ``as_of``."""
    return f"""
        WITH families AS MATERIALIZED ({fam_dim})
        SELECT {as_of:%Y%m%d} AS date_key, count(*) AS total_population,
            (SELECT count(*) FROM families) AS no_of_families,
            count(*) FILTER (gender = 'Male') AS no_of_males,
            count(*) FILTER (gender = 'Female') AS no_of_females,
            count(*) FILTER (per_age BETWEEN 1 AND 12) AS no_of_kids,
            count(*) FILTER (per_age BETWEEN 13 AND 16) AS no_of_teenagers,
            count(*) FILTER (per_age BETWEEN 17 AND 40) AS no_of_youths,
            count(*) FILTER (per_age BETWEEN 41 AND 64) AS no_of_adults,
            count(*) FILTER (per_age > 64) AS no_of_elders,
            count(*) FILTER (strftime(dob, '%m%d') = '{as_of:%m%d}') AS no_of_birthdays,
            (SELECT count(*) FROM families WHERE strftime(fam_wedding_date, '%m%d') = '{as_of:%m%d}')
                AS no_of_anniversaries,
            count(*) FILTER (baptism_status) AS no_of_baptisms,
            count(*) FILTER (per_join_date = DATE '{as_of}') AS no_of_new_members,
            count(*) FILTER (member_status = 'Active') AS no_of_active_members,
            count(*) FILTER (member_status = 'Inactive') AS no_of_inactive_members,
            count(*) FILTER (member_status = 'Ex-Member') AS no_of_exmembers,
            count(*) FILTER (user_type = 'Visitor') AS no_of_visitors,
            count(*) FILTER (member_status = 'Deceased') AS no_of_deceased_members,
            abs(no_of_active_members - no_of_inactive_members) AS no_of_churned_members,
            total_population - no_of_churned_members - no_of_deceased_members
                AS no_of_retained_members,
            DATE '{as_of}' AS load_date
        FROM ({person_dim})"""


def control_totals(
    families: str, people: str, tasks: str, facts: str, snapshots: str
) -> str:
    """Return SQL for the control totals of the date dimension and the five given tables."""
    tables = [
        ("date_dim", _CALENDAR, "date_key", "day_of_year"),
        ("fam_dim", families, "fam_key", "no_fam_members"),
        ("person_dim", people, "person_key", "fam_key"),
        ("process_task_dim", tasks, "process_key", "(task_status = 'Completed')::INT"),
        ("person_fact", facts, "person_fact_key", "amount_pledged"),
        ("church_fact", snapshots, "date_key", "total_population"),
    ]
    return " UNION ALL ".join(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
            count(DISTINCT {key}) AS distinct_keys, min({key})::BIGINT AS min_key,
            max({key})::BIGINT AS max_key, coalesce(sum({measure}), 0)::BIGINT AS control_total
        FROM ({query})""" for name, query, key, measure in tables)


def _daily_snapshots() -> str:
    ctes = [
        f"families_0 AS MATERIALIZED ({FAM_DIM})",
        f"people_0 AS MATERIALIZED ({PERSON_DIM})",
    ]
    days = [
        BASE_DATE + timedelta(n)
        for n in range((LAST_EXTRACT_DATE - BASE_DATE).days + 1)
    ]
    for n, day in enumerate(days[1:], start=1):
        person = current("person", through=day)
        families = family_rows(day, current("fam", through=day), person)
        families = upsert_dimension(
            f"FROM families_{n - 1}", families, "fam_key", "fam_id"
        )
        people = person_rows(day, f"FROM families_{n}", person)
        people = upsert_dimension(f"FROM people_{n - 1}", people, "person_key", "id")
        ctes.append(f"families_{n} AS MATERIALIZED ({families})")
        ctes.append(f"people_{n} AS MATERIALIZED ({people})")
    queries = [
        kpi_snapshot(day, f"FROM people_{n}", f"FROM families_{n}")
        for n, day in enumerate(days)
    ]
    return f"WITH {', '.join(ctes)} " + " UNION ALL ".join(
        f"({query})" for query in queries
    )


def _draw(measure: str) -> str:
    return f"('0x' || md5('42:{measure}:' || id)[:8])::BIGINT"


_CALENDAR = """
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, dayofyear(day) AS day_of_year
    FROM generate_series(DATE '2020-01-01', DATE '2099-12-31', INTERVAL 1 DAY) days(day)"""

LOADED_PEOPLE = f"""
    SELECT p.*, u.name AS user_type, {valid_date("dob")} AS born
    FROM person p JOIN user_type u ON u.id = p.user_type_id
    WHERE fam_id IN (SELECT id FROM fam)"""

ASSIGNMENTS = """
    SELECT DISTINCT a.task_id, a.followup_user, t.* EXCLUDE (id), p.process_type
    FROM task_assignee a JOIN task t ON t.id = a.task_id JOIN process p ON p.id = t.process_id
    WHERE followup_user IS NOT NULL"""

FAM_DIM = with_surrogate_keys(family_rows(BASE_DATE), "fam_key", "fam_id")

PERSON_DIM = with_surrogate_keys(person_rows(BASE_DATE, FAM_DIM), "person_key", "id")

PROCESS_TASK_DIM = with_surrogate_keys(
    task_rows(BASE_DATE, "process", "task", "task_assignee"),
    "process_key",
    "task_id, followup_user",
)

GEOGRAPHY_DIM = with_surrogate_keys(
    state_rows(BASE_DATE), "geography_key", "state_province"
)

FAM_GEOGRAPHY_DIM = f"""
    SELECT fam_id, fam_name, no_fam_members, geography_key, d.fam_city, d.fam_wedding_date,
        fam_date_created, d.load_date
    FROM ({FAM_DIM}) d JOIN fam f ON f.id = d.fam_id
    LEFT JOIN ({GEOGRAPHY_DIM}) g ON g.state_province = f.fam_state"""

SEEDED_MEASURES = f"""
    SELECT id,
        [0, 0, 0, 0, 0, 0, 0, 0, 2, 2, 2, 2, 2, 3, 3, 3, 5, 5, 8]
            [{_draw("no_of_testimony")} % 19 + 1]::BIGINT AS no_of_testimony,
        {_draw("no_of_service_rqst")} % 10 AS no_of_service_rqst,
        round_even({_draw("amount_pledged")} % 330000 / 1000, 0)::BIGINT * 1000 AS amount_pledged
    FROM person"""

PERSON_FACT = person_fact(BASE_DATE, PERSON_DIM, recorded_measures(BASE_DATE))

SEEDED_PERSON_FACT = person_fact(BASE_DATE, PERSON_DIM, SEEDED_MEASURES)

CHURCH_FACT = kpi_snapshot(BASE_DATE, PERSON_DIM, FAM_DIM)

EXTENDED_KPIS = f"""
    WITH people AS ({PERSON_DIM}), pairs AS ({PROCESS_TASK_DIM}),
    tasks AS (SELECT DISTINCT ON (task_id) * FROM pairs),
    followups AS (FROM tasks WHERE task_type = 'Follow-up' AND task_status = 'Completed'),
    visitors AS (FROM people WHERE user_type = 'Visitor')
    SELECT {BASE_DATE:%Y%m%d} AS date_key,
        (SELECT avg(no_fam_members) FROM ({FAM_DIM})) AS avg_fam_size,
        (SELECT count(*) FROM people WHERE volunteer_status) AS no_of_volunteers,
        (SELECT avg({hours_between("task_date_created", "task_date_completed")}) FROM followups)
            AS followup_completion_time,
        (SELECT max(task_duration) FROM followups) AS max_followup_time,
        (SELECT min(task_duration) FROM followups) AS min_followup_time,
        (SELECT count(conversion_date) / nullif(count(*), 0) FROM visitors)
            AS visitorconversion_rate,
        count(*) AS no_of_tasks,
        count(*) FILTER (task_status = 'To Do') AS no_of_tasks_todo,
        count(*) FILTER (task_status = 'In Progress') AS no_of_tasks_inprogress,
        count(*) FILTER (task_status = 'Completed') AS no_of_tasks_completed,
        (SELECT count(*) FROM visitors
         WHERE id IN (SELECT followup_user FROM pairs SEMI JOIN followups USING (task_id)))
            AS no_of_vistors_followedup,
        (SELECT avg(task_duration) FROM followups) AS avg_followup_duration
    FROM tasks"""

REFRESHED_FAM_DIM = upsert_dimension(
    FAM_DIM,
    family_rows(LAST_EXTRACT_DATE, current("fam"), current("person")),
    "fam_key",
    "fam_id",
)

REFRESHED_PERSON_DIM = upsert_dimension(
    PERSON_DIM,
    person_rows(LAST_EXTRACT_DATE, REFRESHED_FAM_DIM, current("person")),
    "person_key",
    "id",
)

REFRESHED_PROCESS_TASK_DIM = upsert_dimension(
    PROCESS_TASK_DIM,
    task_rows(
        LAST_EXTRACT_DATE,
        current("process"),
        current("task"),
        current("task_assignee", "task_id, followup_user"),
    ),
    "process_key",
    "task_id, followup_user",
)

REFRESHED_GEOGRAPHY_DIM = upsert_dimension(
    GEOGRAPHY_DIM,
    state_rows(LAST_EXTRACT_DATE, current("fam"), current("person")),
    "geography_key",
    "state_province",
)

REFRESHED_PERSON_FACT = person_fact(
    LAST_EXTRACT_DATE, REFRESHED_PERSON_DIM, recorded_measures(LAST_EXTRACT_DATE)
)

REFRESHED_CHURCH_FACT = f"""
    ({CHURCH_FACT})
    UNION ALL ({kpi_snapshot(LAST_EXTRACT_DATE, REFRESHED_PERSON_DIM, REFRESHED_FAM_DIM)})"""

DAILY_SNAPSHOTS = _daily_snapshots()

LOADED_TOTALS = control_totals(
    FAM_DIM, PERSON_DIM, PROCESS_TASK_DIM, PERSON_FACT, CHURCH_FACT
)

REFRESHED_TOTALS = control_totals(
    REFRESHED_FAM_DIM,
    REFRESHED_PERSON_DIM,
    REFRESHED_PROCESS_TASK_DIM,
    REFRESHED_PERSON_FACT,
    REFRESHED_CHURCH_FACT,
)

MERGE_OUTCOMES = f"""
    WITH stamps AS (
        SELECT 'fam_dim' AS table_name, load_date FROM ({REFRESHED_FAM_DIM})
        UNION ALL SELECT 'person_dim', load_date FROM ({REFRESHED_PERSON_DIM})
        UNION ALL SELECT 'process_task_dim', load_date FROM ({REFRESHED_PROCESS_TASK_DIM})
        UNION ALL SELECT 'person_fact', load_date FROM ({REFRESHED_PERSON_FACT})
        UNION ALL SELECT 'church_fact', DATE '{LAST_EXTRACT_DATE}'),
    supplied AS (
        SELECT table_name, count(*) AS supplied_rows
        FROM stamps WHERE load_date = DATE '{LAST_EXTRACT_DATE}' GROUP BY ALL)
    SELECT later.*, later.row_count - earlier.row_count AS inserted_rows,
        coalesce(supplied_rows, 0) - inserted_rows AS updated_rows,
        earlier.row_count - updated_rows AS kept_rows
    FROM ({REFRESHED_TOTALS}) later JOIN ({LOADED_TOTALS}) earlier USING (table_name)
    LEFT JOIN supplied USING (table_name)"""

_ERASED_IDS = f"(SELECT id FROM {latest_changes('person')} WHERE is_deleted)"
_REMAINING_PEOPLE = (
    f"SELECT * FROM ({REFRESHED_PERSON_DIM}) WHERE id NOT IN {_ERASED_IDS}"
)
_TOTALS_WITHOUT_ERASED = control_totals(
    REFRESHED_FAM_DIM,
    _REMAINING_PEOPLE,
    f"SELECT * FROM ({REFRESHED_PROCESS_TASK_DIM}) WHERE followup_user NOT IN {_ERASED_IDS}",
    person_fact(
        LAST_EXTRACT_DATE, _REMAINING_PEOPLE, recorded_measures(LAST_EXTRACT_DATE)
    ),
    f"""({CHURCH_FACT})
    UNION ALL ({kpi_snapshot(LAST_EXTRACT_DATE, _REMAINING_PEOPLE, REFRESHED_FAM_DIM)})""",
)

ERASURE_TOTALS = f"""
    SELECT later.*, earlier.row_count - later.row_count AS erased_rows
    FROM ({_TOTALS_WITHOUT_ERASED}) later JOIN ({REFRESHED_TOTALS}) earlier USING (table_name)"""

RESTARTED_LOAD_TOTALS = f"""
    SELECT *, if(table_name IN ('date_dim', 'fam_dim'), row_count, 0) AS rows_at_stop
    FROM ({LOADED_TOTALS})"""

RESTARTED_REFRESH_TOTALS = f"""
    SELECT later.*, if(table_name = 'fam_dim', later.row_count, earlier.row_count) AS rows_at_stop
    FROM ({REFRESHED_TOTALS}) later JOIN ({LOADED_TOTALS}) earlier USING (table_name)"""

FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, '{dimension}' AS dimension,
        count(*) AS row_count, count(DISTINCT {key}) AS keys_used,
        count(*) FILTER ({key} NOT IN (SELECT {key} FROM ({dimension_sql}))) AS orphan_rows
    FROM ({table_sql})"""
    for table, table_sql, key, dimension, dimension_sql in [
        ("person_dim", PERSON_DIM, "fam_key", "fam_dim", FAM_DIM),
        ("person_fact", PERSON_FACT, "person_key", "person_dim", PERSON_DIM),
        ("person_fact", PERSON_FACT, "date_key", "date_dim", _CALENDAR),
        ("church_fact", CHURCH_FACT, "date_key", "date_dim", _CALENDAR),
    ]
)

PERSON_KEY_MAP = f"""
    SELECT id, row_number() OVER (ORDER BY is_new, first_seen, id) AS surrogate_key, first_seen
    FROM (
        SELECT id, false AS is_new, DATE '{BASE_DATE}' AS first_seen FROM person
        UNION ALL
        SELECT id, true, min(extract_date) FROM person_changes ANTI JOIN person USING (id)
        WHERE NOT is_deleted GROUP BY id)"""
