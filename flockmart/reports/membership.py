"""Congregation membership reports. ``people`` holds person dimension rows with ``fam_id``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when, year

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import completed_years, anniversaries_between
from flockmart.functions.people import MAX_CHILD_AGE
from flockmart.plans.facts import deduplicate_activities
from flockmart.plans.kpis import HEADCOUNT_KPIS, with_retention
from flockmart.scratch import checkpoint

# Minimum points for each maturity level, ordered from highest to lowest.
MATURITY_LEVELS = {"Matured": 7, "Established": 5, "Growing": 2, "New": 0}

_GEOGRAPHY_KPI_COLUMNS = [
    "no_of_active_members",
    "no_of_inactive_members",
    "no_of_deceased_members",
    "no_of_visitors",
    "no_of_baptisms",
]


def aggregate_kpis_by_geography(people: DataFrame) -> DataFrame:
    """Roll up headcount KPIs by state, by country and overall; ``grain`` identifies the level."""
    count_exprs = {
        name: HEADCOUNT_KPIS[name]
        for name in ["total_population", *_GEOGRAPHY_KPI_COLUMNS]
    }
    family_counts = people.groupBy("country", "state", "fam_id").agg(
        *alias_columns(**count_exprs)
    )
    agg_exprs = alias_columns(
        grain="decode(grouping_id(), 0, 'state', 1, 'country', 'all')",
        no_of_families="count(DISTINCT fam_id)",
        **{name: f"sum({name})" for name in count_exprs},
    )
    geography_totals = family_counts.rollup("country", "state").agg(*agg_exprs)
    columns = ["grain", "country", "state", "total_population", "no_of_families"]
    return with_retention(geography_totals.select(*columns, *_GEOGRAPHY_KPI_COLUMNS))


def build_demographic_cube(people: DataFrame) -> DataFrame:
    """Count people by every combination of age band, gender and member status.

    Rolled-up columns are null and flagged in ``totalled``, the ``grouping_id`` bitmask:
    4 for age band, 2 for gender and 1 for member status.
    """
    group_cols = ["per_age_interval", "gender", "member_status"]
    agg_exprs = alias_columns(
        people="count(*)",
        baptised="count_if(baptism_status)",
        volunteers="count_if(volunteer_status)",
        years="sum(per_age)",
        known_ages="count(per_age)",
    )
    preaggregated = checkpoint(people.groupBy(*group_cols).agg(*agg_exprs))
    cube = preaggregated.cube(*group_cols).agg(
        *alias_columns(
            totalled="int(grouping_id())",
            people="sum(people)",
            baptised="sum(baptised)",
            volunteers="sum(volunteers)",
            avg_age="try_divide(sum(years), sum(known_ages))",
        )
    )
    share = col("people") / preaggregated.agg(F.sum("people")).scalar()
    metric_cols = [
        "people",
        "baptised",
        "volunteers",
        "avg_age",
        share.alias("population_share"),
    ]
    return cube.select("totalled", *group_cols, *metric_cols)


def summarize_family_composition(people: DataFrame, families: DataFrame) -> DataFrame:
    """Summarize each family's size, children, active members and oldest member.

    Families with no members are included. A future birth date is treated as unknown.
    """
    count_exprs = {
        "members": "count(*)",
        "children": f"count_if(age <= {MAX_CHILD_AGE})",
        "grown_ups": f"count_if(age > {MAX_CHILD_AGE})",
        "unknown_age": "count_if(age IS NULL)",
        "active_members": HEADCOUNT_KPIS["no_of_active_members"],
    }
    agg_exprs = alias_columns(
        **count_exprs,
        youngest_age="min(age)",
        oldest_age="max(age)",
        oldest_id="min_by(id, struct(dob, id)) FILTER (WHERE age IS NOT NULL)",
    )
    people_with_age = people.withColumn("age", expr("if(per_age >= 0, per_age, NULL)"))
    family_stats = people_with_age.groupBy("fam_id").agg(*agg_exprs)
    return (
        families.select("fam_id")
        .join(family_stats, "fam_id", "left")
        .fillna(0, list(count_exprs))
    )


def find_upcoming_celebrations(
    people: DataFrame, families: DataFrame, start_date: date, days: int = 60
) -> DataFrame:
    """List upcoming birthdays of living people and upcoming wedding anniversaries."""
    birthdays = people.filter("member_status <> 'Deceased'").selectExpr(
        "'birthday' AS kind", "id", "dob AS since", "fullname AS display_name"
    )
    weddings = families.selectExpr(
        "'anniversary'", "fam_id", "fam_wedding_date", "fam_name"
    )
    celebration_date = explode(
        anniversaries_between("since", start_date, start_date + timedelta(days - 1))
    )
    return (
        birthdays.union(weddings)
        .withColumn("celebration_date", celebration_date)
        .withColumn("years_marked", year("celebration_date") - year("since"))
        .filter("years_marked >= 1")
        .select("kind", "id", "celebration_date", "years_marked", "display_name")
    )


def compute_maturity_levels(
    people: DataFrame, person_activity: DataFrame, as_of: date
) -> DataFrame:
    """Assign each person a spiritual maturity level from an auditable score of up to ten points.

    Tenure scores one point each at one, three and seven completed years. Baptism and volunteering
    score two each. Activity in the past 365 days scores one point each for a testimony, a positive
    net pledge amount, and being active in at least three distinct months.
    """
    recent_activity = person_activity.filter(
        col("occurred_at").cast("date").between(as_of - timedelta(364), as_of)
        & (col("recorded_at").cast("date") <= as_of)
    )
    activity_score_expr = """
        int(count_if(kind = 'testimony') > 0)
        + int(coalesce(sum(amount) FILTER (WHERE kind = 'pledge'), 0) > 0)
        + int(count(DISTINCT trunc(date(occurred_at), 'month')) >= 3)"""
    activity_scores = (
        deduplicate_activities(
            recent_activity, "person_id", "kind", "amount", "occurred_at"
        )
        .groupBy(*alias_columns(id="person_id"))
        .agg(*alias_columns(signs=activity_score_expr))
    )
    score_exprs = {
        "tenure_points": "int(years >= 1) + int(years >= 3) + int(years >= 7)",
        "baptism_points": "2 * int(baptism_status)",
        "volunteer_points": "2 * int(volunteer_status)",
        "activity_points": "coalesce(signs, 0)",
    }
    level_exprs = [
        when(col("points") >= min_points, name)
        for name, min_points in MATURITY_LEVELS.items()
    ]
    return (
        people.join(activity_scores, "id", "left")
        .withColumn("years", coalesce(completed_years("per_join_date", as_of), lit(0)))
        .select("id", *alias_columns(**score_exprs))
        .withColumn("points", expr(" + ".join(score_exprs)))
        .withColumn("spiritual_maturity", coalesce(*level_exprs))
    )
