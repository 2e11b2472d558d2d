"""Build the congregation's daily KPI snapshot. Each dimension is aggregated in a single pass."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import date_key, hours_between, month_day
from flockmart.functions.people import AGE_BANDS
from flockmart.operators.changes import latest_per_key
from flockmart.operators.conform import combine_summaries

IS_VISITOR = "user_type = 'Visitor'"

# Person dimension counts whose definitions are independent of the load date and grouping.
HEADCOUNT_KPIS = {
    "total_population": "count(*)",
    "no_of_males": "count_if(gender = 'Male')",
    "no_of_females": "count_if(gender = 'Female')",
    **{band.kpi: f"count_if(per_age_interval = '{band.label}')" for band in AGE_BANDS},
    "no_of_baptisms": "count_if(baptism_status)",
    "no_of_visitors": f"count_if({IS_VISITOR})",
    "no_of_active_members": "count_if(member_status = 'Active')",
    "no_of_inactive_members": "count_if(member_status = 'Inactive')",
    "no_of_exmembers": "count_if(member_status = 'Ex-Member')",
    "no_of_deceased_members": "count_if(member_status = 'Deceased')",
}

# Columns of the snapshot table, in order.
SNAPSHOT_COLUMNS = [
    "date_key",
    "total_population",
    "no_of_families",
    "no_of_males",
    "no_of_females",
    *[band.kpi for band in AGE_BANDS],
    "no_of_birthdays",
    "no_of_anniversaries",
    "no_of_baptisms",
    "no_of_new_members",
    "no_of_active_members",
    "no_of_inactive_members",
    "no_of_exmembers",
    "no_of_visitors",
    "no_of_deceased_members",
    "no_of_churned_members",
    "no_of_retained_members",
    "load_date",
]

# Columns added by the extended snapshot. The "vistors" misspelling matches the warehouse schema.
EXTENDED_COLUMNS = [
    "avg_fam_size",
    "no_of_volunteers",
    "followup_completion_time",
    "max_followup_time",
    "min_followup_time",
    "visitorconversion_rate",
    "no_of_tasks",
    "no_of_tasks_todo",
    "no_of_tasks_inprogress",
    "no_of_tasks_completed",
    "no_of_vistors_followedup",
    "avg_followup_duration",
]


@dataclass(frozen=True)
class TaskLabels:
    """Congregation-specific labels for the follow-up task type and task statuses."""

    followup: str = "Follow-up"
    todo: str = "To Do"
    in_progress: str = "In Progress"
    completed: str = "Completed"
    cancelled: str = "Cancelled"

    def is_followup(self) -> Column:
        return col("task_type") == self.followup

    def is_open(self) -> Column:
        return col("task_status").isin(self.todo, self.in_progress)

    def is_completed(self) -> Column:
        return col("task_status") == self.completed

    def is_completed_followup(self) -> Column:
        return self.is_followup() & self.is_completed()


DEFAULT_LABELS = TaskLabels()


def with_retention(headcounts: DataFrame) -> DataFrame:
    """Add churned and retained member counts to ``headcounts``.

    Churn here is the absolute difference between active and inactive members on a single date.
    For changes over time, see the member status transitions report.
    """
    churned = expr("abs(no_of_active_members - no_of_inactive_members)")
    retained = expr("total_population - no_of_deceased_members") - churned
    return headcounts.withColumns(
        {"no_of_churned_members": churned, "no_of_retained_members": retained}
    )


def church_fact(
    person_dim: DataFrame, fam_dim: DataFrame, load_date: date
) -> DataFrame:
    """Build the daily row of twenty membership KPIs, all zero if the dimensions are empty."""
    summaries = _aggregate_people_kpis(person_dim, load_date), _aggregate_family_kpis(
        fam_dim, load_date
    )
    return _build_snapshot(load_date, *summaries).select(*SNAPSHOT_COLUMNS)


def build_extended_church_fact(
    person_dim: DataFrame,
    fam_dim: DataFrame,
    process_task_dim: DataFrame,
    load_date: date,
    labels: TaskLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Build the daily row with twelve extra KPIs on family size, volunteers, tasks and visitors."""
    return _build_snapshot(
        load_date,
        _aggregate_people_kpis(person_dim, load_date),
        _aggregate_family_kpis(fam_dim, load_date),
        _aggregate_task_kpis(process_task_dim, labels),
        _count_followed_up_visitors(person_dim, process_task_dim, labels),
    ).select(*SNAPSHOT_COLUMNS, *EXTENDED_COLUMNS)


def _build_snapshot(load_date: date, *summaries: DataFrame) -> DataFrame:
    date_columns = {"date_key": date_key(load_date), "load_date": lit(load_date)}
    return with_retention(combine_summaries(*summaries)).withColumns(date_columns)


def _aggregate_people_kpis(person_dim: DataFrame, load_date: date) -> DataFrame:
    kpis = alias_columns(
        **HEADCOUNT_KPIS,
        no_of_birthdays=count_if(month_day("dob") == month_day(load_date)),
        no_of_new_members=count_if(col("per_join_date") == load_date),
        no_of_volunteers="count_if(volunteer_status)",
        visitorconversion_rate=f"avg(int(conversion_date IS NOT NULL)) FILTER (WHERE {IS_VISITOR})",
    )
    return person_dim.agg(*kpis)


def _aggregate_family_kpis(fam_dim: DataFrame, load_date: date) -> DataFrame:
    kpis = alias_columns(
        no_of_families="count(*)",
        no_of_anniversaries=count_if(
            month_day("fam_wedding_date") == month_day(load_date)
        ),
        avg_fam_size="avg(no_fam_members)",
    )
    return fam_dim.agg(*kpis)


def _aggregate_task_kpis(process_task_dim: DataFrame, labels: TaskLabels) -> DataFrame:
    # Rows for removed assignments retain stale task values, so use the latest row per task.
    tasks = latest_per_key(process_task_dim, ["task_id"], order="updated_at")
    status = col("task_status")
    is_completed_followup = labels.is_completed_followup()
    duration = when(is_completed_followup, col("task_duration"))
    completion_hours = when(
        is_completed_followup, hours_between("task_date_created", "task_date_completed")
    )
    kpis = alias_columns(
        no_of_tasks="count(*)",
        no_of_tasks_todo=count_if(status == labels.todo),
        no_of_tasks_inprogress=count_if(status == labels.in_progress),
        no_of_tasks_completed=count_if(status == labels.completed),
        followup_completion_time=avg(completion_hours),
        min_followup_time=F.min(duration),
        max_followup_time=F.max(duration),
        avg_followup_duration=avg(duration),
    )
    return tasks.agg(*kpis)


def _count_followed_up_visitors(
    person_dim: DataFrame, process_task_dim: DataFrame, labels: TaskLabels
) -> DataFrame:
    followups = process_task_dim.filter(labels.is_completed_followup())
    followed_up_ids = followups.selectExpr("followup_user AS id").distinct()
    visitors = person_dim.filter(IS_VISITOR).join(followed_up_ids, "id", "left_semi")
    return visitors.agg(*alias_columns(no_of_vistors_followedup="count(*)"))
