"""Membership history reports. ``people`` holds rows of the person dimension.

These reports avoid cross joining people with dates. They derive a few dated events per person,
aggregate them by day, and apply window functions to one row per day or month of the period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    concat,
    greatest,
    inline,
    lag,
    lit,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import anniversary, date_key, anniversaries_between
from flockmart.functions.people import AGE_BANDS, member_status
from flockmart.operators.changes import latest_per_key
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import find_hot_keys
from flockmart.operators.timeline import Timeline
from flockmart.plans.calendar import build_date_spine
from flockmart.plans.facts import deduplicate_activities

# Maps each membership milestone to its date column.
_MILESTONES = {
    "joined": "per_join_date",
    "converted": "conversion_date",
    "became_members": "membership_date",
}


def compute_monthly_growth(
    people: DataFrame, start_month: date, as_of: date
) -> DataFrame:
    """Count monthly joins, conversions and new memberships, with year-over-year growth in joins."""
    lookback_start = start_month.replace(year=start_month.year - 1, day=1)
    date_spine = build_date_spine(
        people.sparkSession, lookback_start, (as_of - lookback_start).days + 1
    )
    # Bucket all dates before the lookback period into a single opening-balance month.
    month = greatest(trunc("date_actual", "month"), add_months(lit(lookback_start), -1))
    monthly_counts = (
        union_by_name(_count_daily_milestones(people), date_spine)
        .filter(col("date_actual") <= as_of)
        .groupBy(month.alias("first_day_of_month"))
        .agg(
            *alias_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in _MILESTONES}
            )
        )
    )
    month_window = Window.orderBy("first_day_of_month")
    return (
        monthly_counts.withColumn("joined_to_date", F.sum("joined").over(month_window))
        .withColumn("joined_year_before", lag("joined", 12).over(month_window))
        .withColumn("growth", try_divide("joined", "joined_year_before") - 1)
        .filter(col("first_day_of_month") >= start_month.replace(day=1))
    )


def build_calendar_activity(
    date_dim: DataFrame, people: DataFrame, person_activity: DataFrame
) -> DataFrame:
    """Return the date dimension with daily milestone and activity counts."""
    activities = deduplicate_activities(person_activity, "occurred_at")
    per_day = activities.groupBy(*alias_columns(date_actual="date(occurred_at)"))
    count_columns = [*_MILESTONES, "activities"]
    return (
        date_dim.join(_count_daily_milestones(people), "date_actual", "left")
        .join(per_day.agg(*alias_columns(activities="count(*)")), "date_actual", "left")
        .select(*date_dim.columns, *count_columns)
        .fillna(0, count_columns)
    )


def _count_daily_milestones(people: DataFrame) -> DataFrame:
    events = people.select(*alias_columns(**_MILESTONES)).unpivot(
        [], None, "milestone", "date_actual"
    )
    agg_exprs = {name: f"count_if(milestone = '{name}')" for name in _MILESTONES}
    return events.groupBy("date_actual").agg(*alias_columns(**agg_exprs))


def compute_kpi_history(
    people: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the daily KPIs derived from birth and join dates over a historical date range.

    People are counted from their join date, or for the whole range if it is null. Entering an age
    band emits +1 and leaving it emits -1, so cumulative sums give the daily counts.
    """
    cohort_start = greatest("per_join_date", lit(start_date))
    cohorts = people.groupBy(
        "dob",
        *alias_columns(start=cohort_start, is_new=col("per_join_date") >= start_date),
    ).agg(*alias_columns(people="count(*)"))
    events = cohorts.select("people", inline(_kpi_deltas(start_date, end_date)))

    cumulative_kpis = ["total_population", *[band.kpi for band in AGE_BANDS]]
    event_kpis = ["no_of_birthdays", "no_of_new_members"]
    date_spine = build_date_spine(
        people.sparkSession, start_date, (end_date - start_date).days + 1
    )
    agg_exprs = {
        name: f"sum(if(kpi = '{name}', step * people, 0))"
        for name in cumulative_kpis + event_kpis
    }
    daily_deltas = (
        union_by_name(events, date_spine)
        .filter(col("date_actual") <= end_date)
        .groupBy(date_key("date_actual").alias("date_key"))
        .agg(*alias_columns(**agg_exprs))
    )
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("date_key")) for name in cumulative_kpis}
    )


def _kpi_deltas(start_date: date, end_date: date) -> Column:
    """Build a cohort's array of KPI delta events. Events that never occur have a null date."""

    def build_event(kpi: str, event_date: Column, delta: int = 1) -> Column:
        return struct(
            *alias_columns(kpi=lit(kpi), date_actual=event_date, step=lit(delta))
        )

    cohort_start = col("start")
    events = [
        build_event("total_population", cohort_start),
        build_event("no_of_new_members", when(col("is_new"), cohort_start)),
    ]
    for band in AGE_BANDS:
        # If the cohort aged out before its start date, both deltas fall on that date and cancel.
        for age, delta in ((band.youngest, 1), (band.oldest and band.oldest + 1, -1)):
            if age is not None:
                event_date = greatest(cohort_start, anniversary("dob", age))
                events.append(
                    build_event(
                        band.kpi, when(col("dob").isNotNull(), event_date), delta
                    )
                )
    birthday_events = transform(
        anniversaries_between("dob", start_date, end_date),
        lambda birthday: build_event(
            "no_of_birthdays", when(birthday >= cohort_start, birthday)
        ),
    )
    return concat(array(*events), birthday_events)


def build_status_periods(person: DataFrame, person_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per person and period of unchanged member status.

    Periods from the base table have a null ``valid_from``. A delete starts a ``Removed`` period.
    """
    status = member_status("member_status")
    new_status = when(col("is_deleted"), "Removed").otherwise(status)
    changes = person_changes.select(
        "id", "change_id", "changed_at", new_status.alias("status")
    )
    versions = union_by_name(
        person.select("id", status.alias("status")), changes.distinct()
    )
    timeline = Timeline("id", "change_id")
    versions = timeline.split(
        versions, find_hot_keys(person_changes, "id", spread_by="change_id")
    )
    periods = timeline.previous(versions, "status", "before").filter(
        "NOT status <=> before"
    )
    periods = timeline.running_total(periods, lit(1), "period_no")
    return timeline.following(periods, "changed_at", "valid_to").selectExpr(
        "id",
        "int(period_no) AS period_no",
        "status",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def count_status_transitions(person: DataFrame, person_changes: DataFrame) -> DataFrame:
    """Count people by their member status before and after applying the change feed.

    ``Absent`` means the person is not in the table at that point.
    """
    status = member_status("member_status")
    before = person.select("id", status.alias("before"))
    after = latest_per_key(person_changes, ["id"]).select(
        "id", "is_deleted", status.alias("after")
    )
    transition_keys = alias_columns(
        from_status="coalesce(before, 'Absent')",
        to_status="if(is_deleted, 'Absent', coalesce(after, before))",
    )
    transitions = (
        before.join(after, "id", "full")
        .filter("before IS NOT NULL OR NOT is_deleted")
        .groupBy(*transition_keys)
        .agg(*alias_columns(people="count(*)"))
    )
    from_status_totals = transitions.groupBy("from_status").agg(
        *alias_columns(starters="sum(people)")
    )
    return transitions.join(from_status_totals, "from_status").selectExpr(
        "from_status", "to_status", "people", "people / starters AS share"
    )
