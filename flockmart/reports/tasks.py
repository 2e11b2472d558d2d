"""Reports on care task durations, workload, progress and backlog.

``tasks`` has one row per task, including its process columns; ``assignments`` has one row per task
and assignee.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import (
    MICROS_PER_HOUR,
    date_range,
    hours_between,
    micros_between,
)
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import find_hot_keys, lookup_join
from flockmart.operators.quantiles import aggregate_with_quantiles
from flockmart.operators.timeline import Timeline
from flockmart.plans.dimensions import deduplicate_assignments
from flockmart.plans.kpis import DEFAULT_LABELS, TaskLabels
from flockmart.scratch import checkpoint


def summarize_followup_times(
    tasks: DataFrame, labels: TaskLabels = DEFAULT_LABELS
) -> DataFrame:
    """Summarize work and completion times of completed follow-ups by process type and priority."""
    group_cols = ["process_type", "task_priority"]
    completion_hours = hours_between("task_date_created", "task_date_completed")
    followups = tasks.filter(labels.is_completed_followup())
    agg_exprs = alias_columns(
        followups="count(*)",
        min_duration="min(task_duration)",
        avg_duration="avg(task_duration)",
        max_duration="max(task_duration)",
        avg_completion="avg(completion)",
    )
    return aggregate_with_quantiles(
        followups.select(
            "task_id",
            *group_cols,
            "task_duration",
            completion_hours.alias("completion"),
        ),
        group_cols,
        agg_exprs,
        value="completion",
        quantiles={"median_completion": 0.5, "p90_completion": 0.9},
        row_id="task_id",
    )


def summarize_assignee_workload(
    assignments: DataFrame, labels: TaskLabels = DEFAULT_LABELS
) -> DataFrame:
    """Summarize each assignee's tasks by status and hours worked, ranked by open task count."""
    status = col("task_status")
    agg_exprs = alias_columns(
        tasks="count(*)",
        processes="count(DISTINCT process_id)",
        tasks_todo=count_if(status == labels.todo),
        tasks_inprogress=count_if(status == labels.in_progress),
        tasks_completed=count_if(labels.is_completed()),
        completion_rate=count_if(labels.is_completed()) / count("*"),
        hours_worked="sum(greatest(task_duration, 0))",
        open_tasks=count_if(labels.is_open()),
    )
    workloads = checkpoint(assignments.groupBy("followup_user").agg(*agg_exprs))
    # Rank the distinct open task counts. With n assignments there are at most sqrt(2n) + 1
    # of them, which bounds the size of both the unpartitioned window and the broadcast.
    rank_window = Window.orderBy(desc("open_tasks"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        workloads.groupBy("open_tasks")
        .count()
        .select("open_tasks", rank.alias("open_rank"))
    )
    return workloads.join(broadcast(ranks), "open_tasks").drop("open_tasks")


def compute_peak_overlap(assignments: DataFrame) -> DataFrame:
    """Compute each assignee's peak number of concurrent tasks and total busy hours.

    Uses a sweep line: starts are +1 and ends are -1, so the running total is the concurrency.
    """
    timed_assignments = assignments.filter(
        "task_actual_enddate > task_actual_startdate"
    )
    events_expr = (
        "stack(2, task_actual_startdate, 1, task_actual_enddate, -1) AS (instant, step)"
    )
    deltas = (
        timed_assignments.selectExpr("followup_user", events_expr)
        .groupBy("followup_user", "instant")
        .agg(*alias_columns(change="sum(step)", started="count_if(step = 1)"))
    )
    timeline = Timeline("followup_user", "instant")
    deltas = timeline.split(
        deltas, find_hot_keys(assignments, "followup_user", spread_by="task_id")
    )
    concurrency = timeline.running_total(deltas, col("change"), "level")
    # Busy time is the sum of the busy intervals' end times minus the sum of their start times.
    epoch_micros = micros_between(expr("TIMESTAMP_NTZ '1970-01-01'"), "instant").cast(
        "decimal(20, 0)"
    )
    busy_micros = F.sum(
        epoch_micros * expr("int(level = 0) - int(level = change)")
    ).cast("double")
    agg_exprs = alias_columns(
        timed_tasks="sum(started)",
        peak_tasks="max(level)",
        peak_at="min_by(instant, struct(-level, instant))",
        busy_hours=busy_micros / MICROS_PER_HOUR,
    )
    return concurrency.groupBy("followup_user").agg(*agg_exprs)


def summarize_process_progress(
    process: DataFrame,
    task: DataFrame,
    task_assignee: DataFrame,
    labels: TaskLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Summarize task completion per process, using source tables to include unassigned tasks."""
    is_completed = labels.is_completed()
    task_stats = task.groupBy("process_id").agg(
        *alias_columns(
            tasks="count(*)",
            tasks_completed=count_if(is_completed),
            tasks_open=count_if(labels.is_open()),
            last_completed=F.max(when(is_completed, col("task_date_completed"))),
        )
    )
    assignments = deduplicate_assignments(task_assignee)
    process_lookup = task.selectExpr("id AS task_id", "process_id")
    assignment_stats = (
        lookup_join(assignments, process_lookup, "task_id", spread_by="followup_user")
        .groupBy("process_id")
        .agg(
            *alias_columns(
                staffed="count(DISTINCT task_id)",
                people="count(DISTINCT followup_user)",
            )
        )
    )
    return (
        process.selectExpr("id AS process_id", "process_status")
        .join(task_stats, "process_id", "left")
        .join(assignment_stats, "process_id", "left")
        .fillna(0)
        .selectExpr(
            "process_id",
            "process_status",
            "tasks",
            "tasks_completed",
            "tasks_open",
            "tasks - staffed AS tasks_unassigned",
            "people",
            "try_divide(tasks_completed, tasks) AS completion_rate",
            "last_completed",
            "process_status <=> 'Closed' AND tasks_open > 0 AS closed_with_open_tasks",
        )
    )


def compute_daily_backlog(
    tasks: DataFrame,
    start_date: date,
    end_date: date,
    due_days: int = 7,
    labels: TaskLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Count opened, closed, still open and overdue tasks per day and task type.

    A task is overdue once it has been open for more than ``due_days``. Cancelled tasks are
    excluded. A task closes on its completion date, but never before its creation date. Each
    window partition has one row per day of the period.
    """
    eligible_tasks = tasks.filter("task_date_created IS NOT NULL").filter(
        ~col("task_status").eqNullSafe(labels.cancelled)
    )
    # For a task completed on time, `lapsed` equals `closed`, so it never counts as overdue.
    lifecycle_dates = eligible_tasks.selectExpr(
        "task_type",
        "date(task_date_created) AS opened",
        "nvl2(task_date_completed, greatest(date(task_date_completed), opened), NULL) AS closed",
        f"least(opened + {due_days + 1}, closed) AS lapsed",
    )
    # Clamp earlier events to the day before the period, and later or pending ones to the day after.
    lower_bound = lit(start_date - timedelta(1))
    upper_bound = lit(end_date + timedelta(1))
    clamped_date = greatest(least("day", upper_bound), lower_bound)
    event_cols = ["opened", "closed", "lapsed"]
    event_counts = checkpoint(
        lifecycle_dates.unpivot("task_type", event_cols, "event", "day")
        .groupBy("task_type", clamped_date.alias("date_actual"))
        .agg(
            *alias_columns(
                **{name: f"count_if(event = '{name}')" for name in event_cols}
            )
        )
    )
    calendar_date = explode(date_range(start_date, end_date))
    date_spine = (
        event_counts.select("task_type")
        .distinct()
        .withColumn("date_actual", calendar_date)
    )
    cumulative_window = Window.partitionBy("task_type").orderBy("date_actual")
    running_totals = alias_columns(
        backlog=F.sum(expr("opened - closed")).over(cumulative_window),
        overdue=F.sum(expr("lapsed - closed")).over(cumulative_window),
    )
    return (
        union_by_name(event_counts, date_spine)
        .groupBy("task_type", "date_actual")
        .agg(
            *alias_columns(**{name: f"coalesce(sum({name}), 0)" for name in event_cols})
        )
        .select("date_actual", "task_type", "opened", "closed", *running_totals)
        .filter(col("date_actual").between(start_date, end_date))
    )
