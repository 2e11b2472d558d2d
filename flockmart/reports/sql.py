"""Independent DuckDB reference queries used to test the exact (non-approximate) reports."""

from flockmart.defaults import BASE_DATE, CALENDAR_START
from flockmart.plans.sql import (
    ASSIGNMENTS,
    LOADED_PEOPLE,
    PERSON_DIM,
    PERSON_FACT,
    age,
    current,
    hours_between,
)

_AS_OF_DATE = f"DATE '{BASE_DATE}'"
_DAYS = f"""(SELECT day::DATE AS day
    FROM generate_series(DATE '{CALENDAR_START}', {_AS_OF_DATE}, INTERVAL 1 DAY) days(day))"""
_VISITORS = f"(FROM ({LOADED_PEOPLE}) WHERE user_type = 'Visitor')"
_TASKS = f"(SELECT DISTINCT * EXCLUDE (followup_user) FROM ({ASSIGNMENTS}))"
_ACTIVITIES = "(SELECT DISTINCT * FROM person_activity)"
_DURATION = hours_between("task_actual_startdate", "task_actual_enddate")

KPIS_BY_GEOGRAPHY = f"""
    SELECT ['state', 'country', NULL, 'all'][grouping(country, state) + 1] AS grain, country, state,
        count(*) AS total_population, count(DISTINCT fam_key) AS no_of_families,
        count(*) FILTER (member_status = 'Active') AS no_of_active_members,
        count(*) FILTER (member_status = 'Inactive') AS no_of_inactive_members,
        count(*) FILTER (member_status = 'Deceased') AS no_of_deceased_members,
        count(*) FILTER (user_type = 'Visitor') AS no_of_visitors,
        count(*) FILTER (baptism_status) AS no_of_baptisms,
        abs(no_of_active_members - no_of_inactive_members) AS no_of_churned_members,
        total_population - no_of_churned_members - no_of_deceased_members AS no_of_retained_members
    FROM ({PERSON_DIM}) GROUP BY ROLLUP (country, state) HAVING count(*) > 0"""

DEMOGRAPHIC_CUBE = f"""
    SELECT grouping(per_age_interval, gender, member_status)::INT AS totalled,
        per_age_interval, gender, member_status, count(*) AS people,
        count(*) FILTER (baptism_status) AS baptised,
        count(*) FILTER (volunteer_status) AS volunteers, avg(per_age) AS avg_age,
        count(*) / max(count(*)) OVER () AS population_share
    FROM ({PERSON_DIM})
    GROUP BY CUBE (per_age_interval, gender, member_status) HAVING count(*) > 0"""

FAMILY_COMPOSITION = f"""
    WITH people AS (
        SELECT *, CASE WHEN born <= {_AS_OF_DATE} THEN {age("born", _AS_OF_DATE)} END AS years
        FROM ({LOADED_PEOPLE}))
    SELECT f.id AS fam_id, count(p.id) AS members, count(*) FILTER (years <= 16) AS children,
        count(*) FILTER (years >= 17) AS grown_ups, count(p.id) - count(years) AS unknown_age,
        count(*) FILTER (member_status = 'Active') AS active_members,
        min(years) AS youngest_age, max(years) AS oldest_age,
        first(p.id ORDER BY born, p.id) FILTER (years IS NOT NULL) AS oldest_id
    FROM fam f LEFT JOIN people p ON p.fam_id = f.id GROUP BY f.id"""

UPCOMING_CELEBRATIONS = f"""
    SELECT kind, id, day::DATE AS celebration_date, (year(day) - year(since))::INT AS years_marked,
        display_name
    FROM (
        SELECT 'birthday' AS kind, id, born AS since, first_name || ' ' || last_name AS display_name
        FROM ({LOADED_PEOPLE}) WHERE member_status IS DISTINCT FROM 'Deceased'
        UNION ALL SELECT 'anniversary', id, fam_wedding_date, last_name FROM fam)
    JOIN generate_series({_AS_OF_DATE}, {_AS_OF_DATE} + 59, INTERVAL 1 DAY) days(day)
        ON strftime(day, '%m%d') = strftime(since, '%m%d')
    WHERE years_marked >= 1"""

MATURITY_LEVELS = f"""
    SELECT id,
        CASE WHEN join_date <= {_AS_OF_DATE} - INTERVAL 7 YEAR THEN 3
             WHEN join_date <= {_AS_OF_DATE} - INTERVAL 3 YEAR THEN 2
             WHEN join_date <= {_AS_OF_DATE} - INTERVAL 1 YEAR THEN 1 ELSE 0 END AS tenure_points,
        if(baptism_date NOT IN ('', 'Null'), 2, 0) AS baptism_points,
        if(volunteer_type NOT IN ('', 'Null', 'false'), 2, 0) AS volunteer_points,
        if(testimonies > 0, 1, 0) + if(pledged > 0, 1, 0) + if(months > 2, 1, 0) AS activity_points,
        tenure_points + baptism_points + volunteer_points + activity_points AS points,
        CASE WHEN points < 2 THEN 'New' WHEN points < 5 THEN 'Growing'
             WHEN points < 7 THEN 'Established' ELSE 'Matured' END AS spiritual_maturity
    FROM ({LOADED_PEOPLE}) LEFT JOIN (
        SELECT person_id AS id, count(*) FILTER (kind = 'testimony') AS testimonies,
            sum(amount) FILTER (kind = 'pledge') AS pledged,
            count(DISTINCT strftime(occurred_at, '%Y%m')) AS months
        FROM {_ACTIVITIES}
        WHERE {_AS_OF_DATE} - occurred_at::DATE BETWEEN 0 AND 364 AND recorded_at::DATE <= {_AS_OF_DATE}
        GROUP BY ALL) USING (id)"""

MONTHLY_GROWTH = f"""
    WITH people AS (
        SELECT date_trunc('month', if(join_date <= {_AS_OF_DATE}, join_date, NULL)) AS came,
            date_trunc('month', if(conversion_date <= {_AS_OF_DATE}, conversion_date, NULL)) AS turned,
            date_trunc('month', if(membership_date <= {_AS_OF_DATE}, membership_date, NULL)) AS entered
        FROM ({LOADED_PEOPLE}))
    SELECT day AS first_day_of_month, count(*) FILTER (came = day) AS joined,
        count(*) FILTER (turned = day) AS converted,
        count(*) FILTER (entered = day) AS became_members,
        count(*) FILTER (came <= day) AS joined_to_date,
        count(*) FILTER (came = day - INTERVAL 1 YEAR) AS joined_year_before,
        joined / nullif(joined_year_before, 0) - 1 AS growth
    FROM (FROM {_DAYS} WHERE day(day) = 1) LEFT JOIN people ON true GROUP BY day"""

KPI_HISTORY = f"""
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, count(id) AS total_population,
        count(*) FILTER (years BETWEEN 1 AND 12) AS no_of_kids,
        count(*) FILTER (years BETWEEN 13 AND 16) AS no_of_teenagers,
        count(*) FILTER (years BETWEEN 17 AND 40) AS no_of_youths,
        count(*) FILTER (years BETWEEN 41 AND 64) AS no_of_adults,
        count(*) FILTER (years > 64) AS no_of_elders,
        count(*) FILTER (month(born) = month(day) AND day(born) = day(day)) AS no_of_birthdays,
        count(*) FILTER (join_date = day) AS no_of_new_members
    FROM (
        SELECT day, id, born, join_date, {age("born", "day")} AS years
        FROM {_DAYS} LEFT JOIN ({LOADED_PEOPLE})
            ON coalesce(join_date, DATE '{CALENDAR_START}') <= day)
    GROUP BY day"""

CALENDAR_ACTIVITY = f"""
    WITH people AS MATERIALIZED ({LOADED_PEOPLE})
    SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date_actual,
        epoch(day)::BIGINT AS epoch,
        day(day) || CASE WHEN day(day) BETWEEN 11 AND 13 THEN 'th'
                         ELSE coalesce(['st', 'nd', 'rd'][day(day) % 10], 'th') END AS day_suffix,
        dayname(day) AS day_name, isodow(day)::INT AS day_of_week, day(day)::INT AS day_of_month,
        (day - date_trunc('quarter', day)::DATE + 1)::INT AS day_of_quarter,
        dayofyear(day)::INT AS day_of_year, ((day(day) - 1) // 7 + 1)::INT AS week_of_month,
        week(day)::INT AS week_of_year, strftime(day, '%G-W%V-%u') AS week_of_year_iso,
        month(day)::INT AS month_actual, monthname(day) AS month_name,
        strftime(day, '%b') AS month_name_abbreviated, quarter(day)::INT AS quarter_actual,
        ['First', 'Second', 'Third', 'Fourth'][quarter(day)] AS quarter_name,
        year(day)::INT AS year_actual, date_trunc('week', day)::DATE AS first_day_of_week,
        first_day_of_week + 6 AS last_day_of_week,
        date_trunc('month', day)::DATE AS first_day_of_month, last_day(day) AS last_day_of_month,
        make_date(year(day), quarter(day) * 3 - 2, 1) AS first_day_of_quarter,
        last_day(make_date(year(day), quarter(day) * 3, 1)) AS last_day_of_quarter,
        make_date(year(day), 1, 1) AS first_day_of_year,
        make_date(year(day) + 1, 1, 1) - 1 AS last_day_of_year,
        strftime(day, '%m%Y') AS mmyyyy, strftime(day, '%m%d%Y') AS mmddyyyy,
        day_name LIKE 'S%' AS weekend_indr,
        (SELECT count(*) FROM people WHERE join_date = day) AS joined,
        (SELECT count(*) FROM people WHERE conversion_date = day) AS converted,
        (SELECT count(*) FROM people WHERE membership_date = day) AS became_members,
        (SELECT count(*) FROM {_ACTIVITIES} WHERE occurred_at::DATE = day) AS activities
    FROM {_DAYS}"""

STATUS_PERIODS = """
    WITH versions AS (
        SELECT id, NULL AS change_id, NULL AS changed_at,
            coalesce(member_status, 'Not Member') AS status FROM person
        UNION
        SELECT id, change_id, changed_at,
            if(is_deleted, 'Removed', coalesce(member_status, 'Not Member')) FROM person_changes),
    starts AS (
        FROM versions QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY id ORDER BY change_id NULLS FIRST))
    SELECT id, (row_number() OVER person)::INT AS period_no, status, changed_at AS valid_from,
        lead(changed_at) OVER person AS valid_to, lead(id) OVER person IS NULL AS is_current
    FROM starts WINDOW person AS (PARTITION BY id ORDER BY change_id NULLS FIRST)"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, to_status, count(*) AS people,
        count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
    FROM (
        SELECT if(a.id IS NULL, 'Absent', coalesce(a.member_status, 'Not Member')) AS from_status,
            if(b.id IS NULL, 'Absent', coalesce(b.member_status, 'Not Member')) AS to_status
        FROM person a FULL JOIN {current("person")} b ON a.id = b.id)
    GROUP BY from_status, to_status"""

PLEDGES_BY_SEGMENT = f"""
    SELECT user_type, per_age_interval, count(*) AS people,
        count(*) FILTER (f.amount_pledged > 0) AS pledgers,
        sum(f.amount_pledged)::BIGINT AS amount_pledged,
        sum(f.no_of_testimony)::BIGINT AS no_of_testimony,
        sum(f.no_of_service_rqst)::BIGINT AS no_of_service_rqst,
        median(f.amount_pledged) FILTER (f.amount_pledged > 0) AS median_pledged,
        avg(no_of_days_sincejoined) AS avg_days_sincejoined
    FROM ({PERSON_FACT}) f JOIN ({PERSON_DIM}) USING (person_key) GROUP BY ALL"""

TOP_PLEDGING_FAMILIES = f"""
    SELECT fam_country, fam_state,
        (row_number() OVER (state ORDER BY amount_pledged DESC, fam_id))::INT AS state_rank,
        fam_id, amount_pledged, pledgers,
        amount_pledged / sum(amount_pledged) OVER state AS state_share
    FROM (
        SELECT coalesce(fam_country, 'NA') AS fam_country, coalesce(fam_state, 'NA') AS fam_state,
            fam_id, sum(amount)::BIGINT AS amount_pledged, count(DISTINCT p.id) AS pledgers
        FROM {_ACTIVITIES} JOIN ({LOADED_PEOPLE}) p ON p.id = person_id JOIN fam f ON f.id = fam_id
        WHERE kind = 'pledge' AND amount IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0)
    WINDOW state AS (PARTITION BY fam_country, fam_state) QUALIFY state_rank <= 10"""

CONVERSION_COHORTS = f"""
    SELECT date_trunc('month', join_date)::DATE AS join_month, how_join, count(*) AS visitors,
        count(conversion_date) AS converted, converted / visitors AS conversion_rate,
        count(*) FILTER (wait BETWEEN 0 AND 30) AS within_30_days,
        count(*) FILTER (wait BETWEEN 0 AND 90) AS within_90_days,
        median(wait) FILTER (wait >= 0) AS median_wait_days
    FROM (SELECT *, conversion_date - join_date AS wait FROM {_VISITORS}) GROUP BY 1, 2"""

VISITORS_AWAITING_FOLLOWUP = f"""
    SELECT id, fam_id, join_date, ({_AS_OF_DATE} - join_date)::INT AS days_waiting,
        count(*) FILTER (task_status IN ('To Do', 'In Progress')) AS open_followups,
        min(task_date_created) FILTER (task_status IN ('To Do', 'In Progress'))
            AS oldest_open_created
    FROM {_VISITORS} LEFT JOIN ({ASSIGNMENTS}) ON followup_user = id AND task_type = 'Follow-up'
    GROUP BY ALL HAVING count(*) FILTER (task_status = 'Completed') = 0"""

CONVERSION_BY_FOLLOWUP_DELAY = f"""
    SELECT CASE WHEN first_day IS NULL THEN 'never' WHEN first_day - join_date > 90 THEN '91+'
                WHEN first_day - join_date > 30 THEN '31-90'
                WHEN first_day - join_date > 7 THEN '8-30' ELSE '0-7' END AS delay_band,
        count(*) AS visitors, count(conversion_date) AS converted,
        count(*) FILTER (conversion_date >= first_day) AS converted_after,
        converted / visitors AS conversion_rate
    FROM (
        SELECT join_date, conversion_date, (
            SELECT min(task_date_completed::DATE) FROM ({ASSIGNMENTS})
            WHERE followup_user = v.id AND task_type = 'Follow-up' AND task_status = 'Completed'
                AND task_date_completed::DATE >= join_date) AS first_day
        FROM {_VISITORS} v WHERE join_date IS NOT NULL)
    GROUP BY 1"""

FOLLOWUP_TIMES = f"""
    SELECT process_type, task_priority, count(*) AS followups, min(duration) AS min_duration,
        avg(duration) AS avg_duration, max(duration) AS max_duration,
        avg(completion) AS avg_completion, quantile_cont(completion, 0.5) AS median_completion,
        quantile_cont(completion, 0.9) AS p90_completion
    FROM (
        SELECT *, {_DURATION} AS duration,
            {hours_between("task_date_created", "task_date_completed")} AS completion
        FROM {_TASKS} WHERE task_type = 'Follow-up' AND task_status = 'Completed')
    GROUP BY ALL"""

ASSIGNEE_WORKLOAD = f"""
    SELECT *, rank() OVER (ORDER BY tasks_todo + tasks_inprogress DESC) AS open_rank
    FROM (
        SELECT followup_user, count(*) AS tasks, count(DISTINCT process_id) AS processes,
            count(*) FILTER (task_status = 'To Do') AS tasks_todo,
            count(*) FILTER (task_status = 'In Progress') AS tasks_inprogress,
            count(*) FILTER (task_status = 'Completed') AS tasks_completed,
            tasks_completed / tasks AS completion_rate,
            coalesce(sum({_DURATION}) FILTER ({_DURATION} >= 0), 0) AS hours_worked
        FROM ({ASSIGNMENTS}) GROUP BY followup_user)"""

PEAK_OVERLAP = f"""
    WITH timed AS (FROM ({ASSIGNMENTS}) WHERE task_actual_enddate > task_actual_startdate),
    steps AS (
        SELECT followup_user, task_actual_startdate AS instant, 1 AS step FROM timed
        UNION ALL SELECT followup_user, task_actual_enddate, -1 FROM timed),
    levels AS (
        SELECT *, sum(step) OVER person AS level, lead(instant) OVER person AS until
        FROM steps WINDOW person AS (PARTITION BY followup_user ORDER BY instant))
    SELECT followup_user, count(*) // 2 AS timed_tasks, max(level)::BIGINT AS peak_tasks,
        first(instant ORDER BY level DESC, instant) AS peak_at,
        sum({hours_between("instant", "until")}) FILTER (level > 0) AS busy_hours
    FROM levels GROUP BY followup_user"""

PROCESS_PROGRESS = """
    SELECT p.id AS process_id, process_status, count(DISTINCT t.id) AS tasks,
        count(DISTINCT t.id) FILTER (task_status = 'Completed') AS tasks_completed,
        count(DISTINCT t.id) FILTER (task_status IN ('To Do', 'In Progress')) AS tasks_open,
        count(t.id) FILTER (followup_user IS NULL) AS tasks_unassigned,
        count(DISTINCT followup_user) AS people,
        tasks_completed / nullif(tasks, 0) AS completion_rate,
        max(task_date_completed) FILTER (task_status = 'Completed') AS last_completed,
        coalesce(process_status = 'Closed' AND tasks_open > 0, false) AS closed_with_open_tasks
    FROM process p LEFT JOIN task t ON t.process_id = p.id
    LEFT JOIN task_assignee a ON a.task_id = t.id AND followup_user IS NOT NULL
    GROUP BY p.id, process_status"""

DAILY_BACKLOG = f"""
    WITH lives AS (
        SELECT task_type, task_date_created::DATE AS opens,
            if(task_date_completed IS NULL, DATE '9999-12-31',
               greatest(task_date_completed::DATE, opens)) AS closes
        FROM {_TASKS} WHERE opens IS NOT NULL AND task_status IS DISTINCT FROM 'Cancelled')
    SELECT day AS date_actual, task_type, count(*) FILTER (opens = day) AS opened,
        count(*) FILTER (closes = day) AS closed,
        count(*) FILTER (opens <= day AND closes > day) AS backlog,
        count(*) FILTER (day - opens > 7 AND closes > day) AS overdue
    FROM {_DAYS}, lives GROUP BY ALL"""
