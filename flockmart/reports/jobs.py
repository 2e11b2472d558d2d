"""Report entry points that read the source tables from the ``sf_dir`` directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flockmart.defaults import BASE_DATE, CALENDAR_START, LAST_EXTRACT_DATE
from flockmart.operators.changes import filter_out_deletes
from flockmart.operators.conform import union_by_name
from flockmart.plans import calendar, facts, views
from flockmart.plans.extract import Extract
from flockmart.reports import estimates, giving, history, membership, tasks, visitors


def kpis_by_geography(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Aggregate the membership KPIs by country and state, with subtotals and a grand total."""
    return membership.aggregate_kpis_by_geography(
        views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    )


def demographic_cube(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Count people by every combination of age band, gender and member status."""
    return membership.build_demographic_cube(
        views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    )


def family_composition(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Summarize each family's size, children, active members and oldest member."""
    source = Extract.from_folder(spark, sf_dir)
    return membership.summarize_family_composition(
        views.read_people(source, as_of), views.read_families(source, as_of)
    )


def upcoming_celebrations(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """List the birthdays and wedding anniversaries in the next 60 days."""
    source = Extract.from_folder(spark, sf_dir)
    people = views.read_people(source, as_of)
    families = views.read_families(source, as_of)
    return membership.find_upcoming_celebrations(people, families, as_of)


def spiritual_maturity_levels(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Score each person's maturity from tenure, baptism, volunteering and recent activity."""
    source = Extract.from_folder(spark, sf_dir)
    return membership.compute_maturity_levels(
        views.read_people(source, as_of), source["person_activity"], as_of
    )


def membership_growth_monthly(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Count joins, conversions and new memberships per month."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    return history.compute_monthly_growth(people, CALENDAR_START, as_of)


def kpi_history_backfill(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Backfill the date-driven KPIs for every day from ``CALENDAR_START`` through ``as_of``."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    return history.compute_kpi_history(people, CALENDAR_START, as_of)


def calendar_activity(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Enrich the date dimension with daily join, conversion and activity counts up to ``as_of``."""
    source = Extract.from_folder(spark, sf_dir)
    date_dim = calendar.build_date_dim(
        spark, CALENDAR_START, (as_of - CALENDAR_START).days + 1
    )
    return history.build_calendar_activity(
        date_dim, views.read_people(source, as_of), source["person_activity"]
    )


def member_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of member status, which the person dimension overwrites."""
    source = Extract.from_folder(spark, sf_dir)
    return history.build_status_periods(source["person"], source["person_changes"])


def member_status_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count people by their member status before and after applying the change log."""
    source = Extract.from_folder(spark, sf_dir)
    return history.count_status_transitions(source["person"], source["person_changes"])


def pledges_by_segment(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Aggregate the person fact measures by user type and age band."""
    source = Extract.from_folder(spark, sf_dir)
    measures = facts.aggregate_activity_measures(source["person_activity"], as_of)
    people = facts.with_measures(views.read_people(source, as_of), measures, as_of)
    return giving.aggregate_pledges_by_segment(people)


def top_pledging_families(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Rank the top ten families in each state by amount pledged."""
    source = Extract.from_folder(spark, sf_dir)
    people = views.read_people(source, as_of)
    families = views.read_families(source, as_of)
    return giving.rank_top_pledging_families(
        people, families, source["person_activity"]
    )


def visitor_conversion_cohorts(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Compute visitor conversion rate and time to conversion by join month and channel."""
    return visitors.build_conversion_cohorts(
        views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    )


def visitors_awaiting_followup(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """List the visitors with no completed follow-up."""
    source = Extract.from_folder(spark, sf_dir)
    return visitors.find_visitors_awaiting_followup(
        views.read_people(source, as_of), views.read_assignments(source), as_of
    )


def first_followup_conversion(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Compute visitor conversion rate by time to the first completed follow-up."""
    source = Extract.from_folder(spark, sf_dir)
    people = views.read_people(source, as_of)
    return visitors.compute_conversion_by_followup_delay(
        people, views.read_assignments(source)
    )


def followup_time_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how long completed follow-ups take, by process type and priority."""
    return tasks.summarize_followup_times(
        views.read_assigned_tasks(Extract.from_folder(spark, sf_dir))
    )


def assignee_workload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each assignee's open and completed tasks and hours worked."""
    return tasks.summarize_assignee_workload(
        views.read_assignments(Extract.from_folder(spark, sf_dir))
    )


def assignee_peak_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each assignee's peak number of concurrent tasks and total busy hours."""
    return tasks.compute_peak_overlap(
        views.read_assignments(Extract.from_folder(spark, sf_dir))
    )


def process_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize task completion per process, including unassigned tasks."""
    source = Extract.from_folder(spark, sf_dir)
    return tasks.summarize_process_progress(
        source["process"], source["task"], source["task_assignee"]
    )


def task_backlog_daily(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Compute the daily backlog for each task type."""
    assigned_tasks = views.read_assigned_tasks(Extract.from_folder(spark, sf_dir))
    return tasks.compute_daily_backlog(assigned_tasks, CALENDAR_START, as_of)


def approx_population(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct person and family counts per country across all extracts."""
    source = Extract.from_folder(spark, sf_dir)
    person_versions = union_by_name(
        source["person"], filter_out_deletes(source["person_changes"])
    )
    return estimates.estimate_population_by_country(person_versions)


def approx_rolling_reach(
    spark: SparkSession, sf_dir: str, as_of: date = LAST_EXTRACT_DATE
) -> DataFrame:
    """Estimate daily rolling counts of distinct active people since the start of the prior year."""
    activity = Extract.from_folder(spark, sf_dir)["person_activity"]
    return estimates.estimate_rolling_reach(activity, date(as_of.year - 1, 1, 1), as_of)


def approx_task_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of task completion time per task type."""
    return estimates.estimate_completion_time_quantiles(
        Extract.from_folder(spark, sf_dir)["task"]
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent values that skew KPIs: catch-all families, shared accounts, top locations."""
    source = Extract.from_folder(spark, sf_dir)
    profiled_columns = [
        ("person", "fam_id"),
        ("person", "city"),
        ("person", "state"),
        ("task", "process_id"),
        ("task_assignee", "followup_user"),
    ]
    return estimates.estimate_frequent_values(
        {
            f"{table}.{column}": source[table].select(column)
            for table, column in profiled_columns
        }
    )
