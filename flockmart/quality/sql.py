"""Independent DuckDB reference queries used to test the data quality checks."""

from flockmart import schemas
from flockmart.defaults import BASE_DATE, LAST_EXTRACT_DATE
from flockmart.plans import sql as loads
from flockmart.plans.sql import (
    ASSIGNMENTS,
    REFRESHED_FAM_DIM,
    REFRESHED_PERSON_DIM,
    current,
    valid_date,
)

_PERSON_VIOLATIONS = {
    "country_code_length": "length(country_code) > 5",
    "country_code_required": "country_code IS NULL",
    "dob_date": f"dob IS NOT NULL AND {valid_date('dob')} IS NULL",
    "gender_required": "gender IS NULL",
    "zip_numeric": "NOT regexp_full_match(zip, '[0-9]+')",
}
_FAMILY_VIOLATIONS = {"fam_zip_numeric": "NOT regexp_full_match(fam_zip, '[0-9]+')"}

RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule_name, count(*) AS rows_checked,
        count(*) FILTER ({predicate}) AS violations, min(id) FILTER ({predicate}) AS first_id
    FROM {table}"""
    for table, rules in [("person", _PERSON_VIOLATIONS), ("fam", _FAMILY_VIOLATIONS)]
    for rule, predicate in rules.items()
)

_FAILED_RULES = ", ".join(
    f"CASE WHEN {predicate} THEN '{rule}' END"
    for rule, predicate in _PERSON_VIOLATIONS.items()
)

QUARANTINED_PEOPLE = f"""
    SELECT id, country_code, dob, gender, zip, concat_ws(',', {_FAILED_RULES}) AS failed_rules
    FROM person WHERE failed_rules <> ''"""

ASSIGNMENT_KEY_VIOLATIONS = """
    SELECT task_id, followup_user, count(*) AS row_count,
        count(DISTINCT [followup_user_role]) AS distinct_rows,
        CASE WHEN task_id IS NULL OR followup_user IS NULL THEN 'null_key'
             WHEN distinct_rows > 1 THEN 'conflict' ELSE 'exact_copy' END AS problem
    FROM task_assignee GROUP BY task_id, followup_user
    HAVING count(*) > 1 OR task_id IS NULL OR followup_user IS NULL"""

ROW_OUTCOMES = f"""
    WITH loaded AS ({ASSIGNMENTS}),
    outcomes(source_table, outcome) AS (
        SELECT 'fam', 'loaded' FROM fam
        UNION ALL
        SELECT 'person', CASE WHEN u.id IS NULL THEN 'unknown_type'
                              WHEN p.fam_id IS NULL THEN 'no_family'
                              WHEN f.id IS NULL THEN 'unknown_family' ELSE 'loaded' END
        FROM person p LEFT JOIN user_type u ON u.id = p.user_type_id
        LEFT JOIN fam f ON f.id = p.fam_id
        UNION ALL
        SELECT 'process', if(id IN (SELECT process_id FROM loaded), 'loaded', 'empty') FROM process
        UNION ALL
        SELECT 'task', CASE WHEN p.id IS NULL THEN 'unknown_process'
                            WHEN t.id IN (SELECT task_id FROM loaded) THEN 'loaded'
                            ELSE 'unassigned' END
        FROM task t LEFT JOIN process p ON p.id = t.process_id
        UNION ALL
        SELECT 'task_assignee',
            CASE WHEN task_id IS NULL OR followup_user IS NULL THEN 'null_key'
                 WHEN t.id IS NULL THEN 'unknown_task'
                 WHEN p.id IS NULL THEN 'unknown_process'
                 WHEN row_number() OVER (PARTITION BY task_id, followup_user) > 1 THEN 'repeated'
                 ELSE 'loaded' END
        FROM task_assignee a LEFT JOIN task t ON t.id = a.task_id
        LEFT JOIN process p ON p.id = t.process_id)
    SELECT source_table, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL"""

TEXT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS null_count,
        count(*) FILTER (v IN ('', 'Null', 'NA')) AS sentinel_count,
        count(*) FILTER (v LIKE ' %' OR v LIKE '% ') AS padded_count,
        count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
        first(v ORDER BY uses DESC, v) AS top_value, coalesce(max(uses), 0) AS top_count
    FROM (SELECT {column.name} AS v, count(v) OVER (PARTITION BY v) AS uses FROM {table})"""
    for table in ["person", "fam", "process", "task", "task_assignee"]
    for column in schemas.SOURCE_SCHEMAS[table]
    if column.dataType == schemas.TEXT
)

PARSED_DATES = r"""
    WITH cells AS (
        SELECT id, 'dob' AS column_name, trim(dob, ' ') AS text FROM person
        UNION ALL SELECT id, 'baptism_date', trim(baptism_date, ' ') FROM person),
    tried AS (
        SELECT *,
            CASE WHEN regexp_full_match(text, '(?s)\d{4}-\d\d-\d\d([ T].*)?')
                 AND text NOT LIKE '0000%' THEN try_strptime(text[:10], '%Y-%m-%d') END AS iso,
            regexp_full_match(text, '\d\d/\d\d/\d{4}') AND text NOT LIKE '%0000' AS slashed,
            CASE WHEN slashed THEN try_strptime(text, '%m/%d/%Y') END AS month_first,
            CASE WHEN slashed THEN try_strptime(text, '%d/%m/%Y') END AS day_first,
            CASE WHEN regexp_full_match(text, '\d\d? [A-Z][a-z][a-z] \d{4}')
                 AND text NOT LIKE '%0000' THEN try_strptime(text, '%d %b %Y') END AS named_month
        FROM cells)
    SELECT id, column_name,
        CASE WHEN coalesce(text, '') IN ('', 'Null') THEN 'missing'
             WHEN iso IS NOT NULL THEN 'iso'
             WHEN month_first IS NOT NULL THEN 'month_first'
             WHEN day_first IS NOT NULL THEN 'day_first'
             WHEN named_month IS NOT NULL THEN 'named_month' ELSE 'invalid' END AS outcome,
        coalesce(iso, month_first, day_first, named_month)::DATE AS parsed_date
    FROM tried"""

GEOGRAPHY_CONFLICTS = """
    WITH places AS (
        SELECT state, lower(trim(state, ' ')) AS state_name,
            CASE WHEN lower(trim(country, ' ')) NOT IN ('', 'na', 'null')
                 THEN lower(trim(country, ' ')) END AS land
        FROM (SELECT state, country FROM person UNION ALL SELECT fam_state, fam_country FROM fam)
        WHERE state_name NOT IN ('', 'na', 'null'))
    SELECT state_name, count(*) AS addresses, count(DISTINCT state) AS spellings,
        count(DISTINCT land) AS countries, first(land ORDER BY uses DESC, land) AS main_country,
        count(land) - max(uses) AS other_country_addresses
    FROM (SELECT *, count(land) OVER (PARTITION BY state_name, land) AS uses FROM places)
    GROUP BY state_name HAVING spellings > 1 OR countries > 1"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in schemas.PERSON.names[1:]
)

PERSON_DIFFERENCES = f"""
    SELECT coalesce(a.id, b.id) AS id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
             ELSE 'changed' END AS change_kind,
        CASE WHEN a.id = b.id THEN concat_ws(',', {_DIFFERING_COLUMNS}) END AS changed_columns
    FROM person a FULL JOIN {current("person")} b ON a.id = b.id
    WHERE changed_columns IS DISTINCT FROM ''"""

RECONCILIATION_FINDINGS = f"""
    SELECT coalesce(s.id, d.id) AS id,
        CASE WHEN s.id IS NULL THEN 'removed_at_source'
             WHEN d.id IS NULL THEN 'never_loaded'
             WHEN d.load_date <> DATE '{LAST_EXTRACT_DATE}' THEN 'stale'
             WHEN f.load_date < d.load_date THEN 'family_removed' END AS finding,
        CASE WHEN finding IN ('stale', 'never_loaded')
             THEN if(u.id IS NULL, 'unknown_type', 'unknown_family') END AS reason,
        person_key
    FROM {current("person")} s FULL JOIN ({REFRESHED_PERSON_DIM}) d ON d.id = s.id
    LEFT JOIN ({REFRESHED_FAM_DIM}) f ON f.fam_key = d.fam_key
    LEFT JOIN user_type u ON u.id = s.user_type_id
    WHERE finding IS NOT NULL"""

# DuckDB's built-in edit distance counts bytes, so each single-character edit is checked explicitly.
DUPLICATE_PAIRS = f"""
    WITH records AS (
        SELECT id, {valid_date("dob")} AS born,
            lower(nullif(trim(first_name, ' '), '') || ' ' || nullif(trim(last_name, ' '), ''))
                AS name
        FROM person WHERE born <> DATE '1900-01-01' AND name IS NOT NULL)
    SELECT a.id AS id_a, b.id AS id_b, a.born AS birth_date, (a.name <> b.name)::INT AS distance
    FROM records a JOIN records b ON a.born = b.born AND a.id < b.id
    WHERE list_bool_or([
        left(a.name, n) = left(b.name, n) AND (
            substr(a.name, n + 2) = substr(b.name, n + 2)
            OR substr(a.name, n + 2) = substr(b.name, n + 1)
            OR substr(a.name, n + 1) = substr(b.name, n + 2))
        FOR n IN range(length(a.name) + 1)])"""

DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED ({DUPLICATE_PAIRS}),
    links AS (SELECT id_a, id_b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
    reach(id, other) AS (
        SELECT id, id FROM person
        UNION SELECT id, id_b FROM reach JOIN links ON id_a = other),
    masters AS (SELECT id, min(other) AS master_id FROM reach GROUP BY id)
    SELECT id, master_id, count(*) OVER cluster AS cluster_size,
        count(DISTINCT fam_id) OVER cluster AS families, id = master_id AS is_master
    FROM masters JOIN person USING (id) WINDOW cluster AS (PARTITION BY master_id)"""


def _validated_totals() -> str:
    def with_violation_count(relation: str, rules: dict[str, str]) -> str:
        violation_count = " + ".join(
            f"coalesce({predicate}, false)::INT" for predicate in rules.values()
        )
        return f"(SELECT *, {violation_count} AS broken FROM {relation})"

    queries = []
    snapshots = []
    fam_dim = None
    person_dim = None
    for load_date, fam, person, task_dim in (
        (BASE_DATE, "fam", "person", loads.PROCESS_TASK_DIM),
        (
            LAST_EXTRACT_DATE,
            current("fam"),
            current("person"),
            loads.REFRESHED_PROCESS_TASK_DIM,
        ),
    ):
        fam, person = with_violation_count(
            fam, _FAMILY_VIOLATIONS
        ), with_violation_count(person, _PERSON_VIOLATIONS)
        valid_fam, valid_person = (
            f"(FROM {relation} WHERE broken = 0)" for relation in (fam, person)
        )
        dim_args = (
            loads.family_rows(load_date, valid_fam, valid_person),
            "fam_key",
            "fam_id",
        )
        fam_dim = (
            loads.upsert_dimension(fam_dim, *dim_args)
            if fam_dim
            else loads.with_surrogate_keys(*dim_args)
        )
        dim_args = (
            loads.person_rows(load_date, fam_dim, valid_person),
            "person_key",
            "id",
        )
        person_dim = (
            loads.upsert_dimension(person_dim, *dim_args)
            if person_dim
            else loads.with_surrogate_keys(*dim_args)
        )
        facts = loads.person_fact(
            load_date, person_dim, loads.recorded_measures(load_date)
        )
        snapshots.append(f"({loads.kpi_snapshot(load_date, person_dim, fam_dim)})")
        totals = loads.control_totals(
            fam_dim, person_dim, task_dim, facts, " UNION ALL ".join(snapshots)
        )
        queries.append(f"SELECT DATE '{load_date}' AS load_date, * FROM ({totals})")
        queries += [
            f"""SELECT DATE '{load_date}', '{table}_quarantine', count(*), count(DISTINCT id), NULL, NULL,
                coalesce(sum(broken), 0)::BIGINT FROM {relation} WHERE broken > 0"""
            for table, relation in (("fam", fam), ("person", person))
        ]
    return " UNION ALL ".join(queries)


def _merged_value(name: str) -> str:
    populated_template = "coalesce({}::VARCHAR NOT IN ('', 'Null'), false)::INT"
    ranking_columns = (
        schemas.ADDRESS_COLUMNS if name in schemas.ADDRESS_COLUMNS else [name]
    )
    return f"first({name} ORDER BY {' + '.join(map(populated_template.format, ranking_columns))} DESC, p.id) AS {name}"


VALIDATED_TOTALS = _validated_totals()

MERGED_PEOPLE = f"""
    WITH masters AS MATERIALIZED (SELECT id, master_id FROM ({DUPLICATE_CLUSTERS})),
    merged AS (
        SELECT master_id AS id, {", ".join(map(_merged_value, schemas.PERSON.names[1:]))},
            count(*) AS records
        FROM person p JOIN masters USING (id) GROUP BY master_id)
    SELECT *,
        (SELECT count(DISTINCT activity_id) FROM person_activity JOIN masters m ON m.id = person_id
         WHERE master_id = merged.id) AS activities,
        (SELECT count(DISTINCT task_id) FROM task_assignee JOIN masters m ON m.id = followup_user
         WHERE master_id = merged.id) AS tasks
    FROM merged"""

REPAIRED_ADDRESSES = """
    WITH pooled AS (
        SELECT 'person' AS source_table, id, zip, [city, state, country] AS places FROM person
        UNION ALL SELECT 'fam', id, fam_zip, [fam_city, fam_state, fam_country] FROM fam),
    cells AS (
        SELECT source_table, id, zip, place, places[place] AS raw, trim(raw, ' ') AS spelling,
            CASE WHEN lower(spelling) NOT IN ('', 'na', 'null') THEN lower(spelling) END AS name
        FROM pooled, range(1, 4) numbers(place)),
    usual AS (
        SELECT place, zip, name FROM cells
        WHERE name IS NOT NULL AND regexp_full_match(zip, '[0-9]+')
        GROUP BY place, zip, name
        QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY place, zip)),
    best AS (
        SELECT DISTINCT ON (place, name) place, name, spelling FROM cells
        GROUP BY place, name, spelling ORDER BY place, name, count(*) DESC, spelling)
    SELECT source_table, id, max(best.spelling) FILTER (c.place = 1) AS city,
        max(best.spelling) FILTER (c.place = 2) AS state,
        max(best.spelling) FILTER (c.place = 3) AS country, c.zip,
        (count(*) FILTER (c.name IS NULL AND best.name IS NOT NULL))::INT AS filled,
        (count(*) FILTER (c.name IS NOT NULL AND best.spelling <> raw))::INT AS respelled
    FROM cells c
    LEFT JOIN usual ON usual.place = c.place AND usual.zip = c.zip
    LEFT JOIN best ON best.place = c.place AND best.name = coalesce(c.name, usual.name)
    GROUP BY source_table, id, c.zip"""
