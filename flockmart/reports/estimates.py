"""Approximate aggregations using sketches whose size is independent of the input size."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import hours_between
from flockmart.functions.people import NOT_AVAILABLE
from flockmart.operators.conform import union_by_name
from flockmart.plans.calendar import build_date_spine
from flockmart.plans.facts import deduplicate_activities
from flockmart.plans.kpis import DEFAULT_LABELS, TaskLabels

# 2^14 registers give a standard error of 0.8%, and small sets are counted almost exactly.
_HLL_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# Tracking this many values bounds the frequency error to this fraction of the column's row count.
_MAX_TRACKED_VALUES = 6_000
_FREQUENCY_ERROR = 0.0005

# Merge per-partition sketches in salted buckets first, so no single task has to merge them all.
_PARTITION_SALT = "spark_partition_id() % 256"


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashed first because it skips empty strings."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _HLL_REGISTER_BITS)


def estimate_population_by_country(person_rows: DataFrame) -> DataFrame:
    """Estimate distinct people and families per country, with a grand total under a null country.

    A person may have any number of rows. The total merges the per-country sketches.
    """
    country_sketches = (
        person_rows.fillna({"country": NOT_AVAILABLE})
        .groupBy("country", *alias_columns(lane=_PARTITION_SALT))
        .agg(
            *alias_columns(
                rows="count(*)",
                ids=_distinct_sketch("id"),
                fams=_distinct_sketch("fam_id"),
            )
        )
    )
    agg_exprs = alias_columns(
        row_count="sum(rows)",
        people="hll_sketch_estimate(hll_union_agg(ids))",
        families="hll_sketch_estimate(hll_union_agg(fams))",
    )
    return country_sketches.rollup("country").agg(*agg_exprs)


def estimate_rolling_reach(
    person_activity: DataFrame,
    start_date: date,
    end_date: date,
    spans: Sequence[int] = (28, 365),
) -> DataFrame:
    """Return daily activity counts and estimated distinct active people per trailing window.

    ``spans`` holds the window lengths in days. Activities are scanned once to build daily
    sketches, from which all windows are computed.
    """
    lookback_start = start_date - timedelta(max(spans) - 1)
    activities = person_activity.filter("person_id IS NOT NULL").withColumn(
        "date_actual", col("occurred_at").cast("date")
    )
    activities_in_range = activities.filter(
        col("date_actual").between(lookback_start, end_date)
    )
    date_spine = build_date_spine(
        activities.sparkSession, lookback_start, (end_date - lookback_start).days + 1
    )
    daily_sketches = (
        union_by_name(
            deduplicate_activities(activities_in_range, "person_id", "date_actual"),
            date_spine,
        )
        .groupBy("date_actual")
        .agg(
            *alias_columns(
                entries="count(person_id)", sketch=_distinct_sketch("person_id")
            )
        )
    )
    for span in spans:
        daily_sketches = _with_trailing_estimate(
            daily_sketches, span, f"people_{span}_days"
        )
    return daily_sketches.filter(col("date_actual") >= start_date).drop("sketch")


def _with_trailing_estimate(
    daily_sketches: DataFrame, span: int, output_column: str
) -> DataFrame:
    """Add a distinct count estimate over each day and the preceding ``span - 1`` days.

    With dates partitioned into blocks of ``span`` days, each window is a suffix of one block plus
    a prefix of the next. Both are cumulative unions, so each day needs only three sketch merges.
    """
    block_window = Window.partitionBy(floor(unix_date("date_actual") / span))
    sketch_union = hll_union_agg("sketch")
    cumulative_sketches = daily_sketches.withColumns(
        {
            "beginning": sketch_union.over(block_window.orderBy("date_actual")),
            "end": sketch_union.over(block_window.orderBy(desc("date_actual"))),
        }
    )
    suffix_sketch = lag("end", span - 1).over(Window.orderBy("date_actual"))
    estimate = hll_sketch_estimate(hll_union(suffix_sketch, "beginning"))
    return cumulative_sketches.withColumn(output_column, estimate).drop(
        "beginning", "end"
    )


def estimate_completion_time_quantiles(
    task: DataFrame, labels: TaskLabels = DEFAULT_LABELS
) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from creation to completion for each task type."""
    hours = hours_between("task_date_created", "task_date_completed")
    completed_tasks = (
        task.filter(labels.is_completed())
        .withColumn("hours", hours)
        .dropna(subset=["hours"])
    )
    quantiles = percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        completed_tasks.groupBy("task_type")
        .agg(*alias_columns(tasks="count(*)", q=quantiles))
        .select(
            "task_type",
            "tasks",
            *alias_columns(p50_hours="q[0]", p90_hours="q[1]", p99_hours="q[2]"),
        )
    )


def estimate_frequent_values(
    columns: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find the values that make up more than ``min_share`` of a column's non-null values.

    There are no false negatives, but values less than 0.1 percentage points below the threshold
    may be included.

    Args:
        columns: Single-column string DataFrames, keyed by the name to report them under.
    """
    if min_share <= 2 * _FREQUENCY_ERROR:
        raise ValueError("shares of 0.1% or less are finer than the sketch can tell")
    top_k = min(int(1 / (min_share - 2 * _FREQUENCY_ERROR)) + 1, _MAX_TRACKED_VALUES)
    value_dfs = [
        df.toDF("value").withColumn("column_name", lit(name))
        for name, df in columns.items()
    ]
    partial_aggs = alias_columns(
        size="count(*)", sketch=f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})"
    )
    final_aggs = alias_columns(
        size="sum(size)", sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES})"
    )
    return (
        union_by_name(*value_dfs)
        .dropna()
        .groupBy("column_name", *alias_columns(lane=_PARTITION_SALT))
        .agg(*partial_aggs)
        .groupBy("column_name")
        .agg(*final_aggs)
        .selectExpr(
            "column_name", f"inline(approx_top_k_estimate(sketch, {top_k}))", "size"
        )
        .toDF("column_name", "frequent_value", "estimated_count", "column_total")
        .filter(
            col("estimated_count")
            >= (min_share - _FREQUENCY_ERROR) * col("column_total")
        )
    )
