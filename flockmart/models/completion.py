"""Task completion time prediction."""

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import hours_between
from flockmart.functions.text import normalise_text
from flockmart.models.training import (
    NUM_HASHED_FEATURES,
    ModelFolder,
    ModelResult,
    report_result,
    add_smoothing_rows,
)
from flockmart.operators.joins import lookup_join
from flockmart.plans.kpis import DEFAULT_LABELS, TaskLabels
from flockmart.scratch import checkpoint

# Default prediction when no task has been completed yet.
_PRIOR_HOURS = 24


def predict_completion_time(
    task: DataFrame,
    process: DataFrame,
    recent_from: date,
    model_store: ModelFolder,
    labels: TaskLabels = DEFAULT_LABELS,
) -> ModelResult:
    """Train on earlier tasks and predict hours to complete those created since ``recent_from``.

    Completion times are long-tailed and the effects are multiplicative, so the model is linear in
    ``ln(1 + hours)``. It uses only features known at task creation. The metric is the mean
    absolute error on the log scale, relative to a baseline that predicts the training median.
    """
    features = {
        "kind": normalise_text("task_type"),
        "priority": normalise_text("task_priority"),
        "process": normalise_text("process_type"),
        "weekday": "dayname(date(task_date_created))",
    }
    hours = hours_between("task_date_created", "task_date_completed")
    base_columns = alias_columns(
        task_id="id",
        actual_hours=when(labels.is_completed() & (hours >= 0), hours),
        is_recent=col("task_date_created").cast("date") >= recent_from,
    )
    process_types = process.selectExpr("id AS process_id", "process_type")
    dated_tasks = task.filter("task_date_created IS NOT NULL")
    tasks = lookup_join(
        dated_tasks, process_types, "process_id", "left", spread_by="id"
    )
    tasks = checkpoint(tasks.select(*base_columns, *alias_columns(**features)))
    tasks = tasks.withColumn("label", log1p("actual_hours"))

    train_df = tasks.filter("NOT is_recent AND label IS NOT NULL")
    stages = [
        FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LinearRegression(regParam=0.01, solver="l-bfgs", maxIter=25, tol=1e-4),
    ]
    model_store.fit(stages, add_smoothing_rows(train_df, [math.log1p(_PRIOR_HOURS)]))

    scored = model_store.score(tasks.filter("is_recent"))
    scored = scored.withColumn("prediction", greatest("prediction", lit(0.0)))
    median = train_df.agg(percentile_approx("label", 0.5)).scalar()
    errors = (
        F.sum(F.abs(col("label") - estimate))
        for estimate in (col("prediction"), median)
    )
    relative_mae = scored.agg(try_divide(*errors)).first()[0]
    predicted_hours = expm1("prediction").alias("predicted_hours")
    predictions = scored.select("task_id", "actual_hours", predicted_hours)
    return report_result(
        predictions, "error relative to the median for recent tasks", relative_mae
    )
