"""Visitor follow-up and conversion reports.

``people`` holds person dimension rows with ``fam_id``; ``assignments`` has one row per task
and assignee. On a follow-up task the assignee is the person being followed up.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, when

from flockmart.functions.columns import alias_columns
from flockmart.plans.kpis import DEFAULT_LABELS, IS_VISITOR, TaskLabels

_CONVERSION_COUNTS = {"visitors": "count(*)", "converted": "count(conversion_date)"}
_CONVERSION_RATE = "count(conversion_date) / count(*)"


def build_conversion_cohorts(people: DataFrame) -> DataFrame:
    """Compute visitor conversion rate and time to conversion by join month and channel."""
    days_to_convert = datediff("conversion_date", "per_join_date")
    agg_exprs = alias_columns(
        **_CONVERSION_COUNTS,
        conversion_rate=_CONVERSION_RATE,
        within_30_days="count_if(wait <= 30)",
        within_90_days="count_if(wait <= 90)",
        # The exact median stores one counter per distinct day count, regardless of cohort size.
        median_wait_days="median(wait)",
    )
    return (
        people.filter(IS_VISITOR)
        .withColumn("wait", when(days_to_convert >= 0, days_to_convert))
        .groupBy(*alias_columns(join_month="trunc(per_join_date, 'month')"), "how_join")
        .agg(*agg_exprs)
    )


def find_visitors_awaiting_followup(
    people: DataFrame,
    assignments: DataFrame,
    as_of: date,
    labels: TaskLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return visitors with no completed follow-up, along with their open follow-up counts."""
    followups_by_person = assignments.filter(labels.is_followup()).groupBy(
        *alias_columns(id="followup_user")
    )
    followup_stats = followups_by_person.agg(
        *alias_columns(
            completed=count_if(labels.is_completed()),
            still_open=count_if(labels.is_open()),
            oldest_open_created=F.min(when(labels.is_open(), col("task_date_created"))),
        )
    )
    output_cols = alias_columns(
        join_date="per_join_date",
        days_waiting=datediff(lit(as_of), "per_join_date"),
        open_followups="coalesce(still_open, 0)",
    )
    return (
        people.filter(IS_VISITOR)
        .join(followup_stats, "id", "left")
        .filter("coalesce(completed, 0) = 0")
        .select("id", "fam_id", *output_cols, "oldest_open_created")
    )


def compute_conversion_by_followup_delay(
    people: DataFrame, assignments: DataFrame, labels: TaskLabels = DEFAULT_LABELS
) -> DataFrame:
    """Compute visitor conversion, banded by days from join date to first completed follow-up."""
    # Deduplicate to one row per person and day so that a shared account cannot skew the join.
    followup_days = (
        assignments.filter(labels.is_completed_followup())
        .selectExpr("followup_user AS id", "date(task_date_completed) AS day")
        .distinct()
    )
    visitors = (
        people.filter(f"{IS_VISITOR} AND per_join_date IS NOT NULL")
        .join(followup_days, "id", "left")
        .groupBy("id", "per_join_date", "conversion_date")
        .agg(*alias_columns(first_day="min(day) FILTER (WHERE day >= per_join_date)"))
        .withColumn("delay", datediff("first_day", "per_join_date"))
    )
    band = """CASE WHEN delay <= 7 THEN '0-7' WHEN delay <= 30 THEN '8-30'
                   WHEN delay <= 90 THEN '31-90' WHEN delay > 90 THEN '91+' ELSE 'never' END"""
    agg_exprs = alias_columns(
        **_CONVERSION_COUNTS,
        converted_after="count_if(conversion_date >= first_day)",
        conversion_rate=_CONVERSION_RATE,
    )
    return visitors.groupBy(*alias_columns(delay_band=band)).agg(*agg_exprs)
