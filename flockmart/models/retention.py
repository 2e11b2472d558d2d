"""Visitor conversion and member lapse (churn) models.

``people`` holds rows of the person dimension.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, when

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import completed_years
from flockmart.functions.text import normalise_text
from flockmart.models.training import (
    ModelFolder,
    ModelResult,
    area_under_roc,
    fit_binary_classifier,
    report_result,
    with_probability,
)
from flockmart.plans.facts import deduplicate_activities
from flockmart.plans.kpis import IS_VISITOR
from flockmart.scratch import checkpoint

LAPSED_STATUSES = ("Inactive", "Ex-Member")


def predict_visitor_conversion(
    people: DataFrame, recent_from: date, model_store: ModelFolder
) -> ModelResult:
    """Predict conversion for visitors who arrived on or after ``recent_from``.

    The model is trained on earlier visitors, using only features known on the day of arrival.
    """
    features = {
        "channel": normalise_text("how_join"),
        "employment": normalise_text("employment_status"),
        "age_on_arrival": _scaled_age(completed_years("dob", "per_join_date")),
        "gave_address": "city <> 'NA' AND state <> 'NA'",
    }
    base_columns = alias_columns(
        converted="conversion_date IS NOT NULL",
        is_recent=col("per_join_date") >= recent_from,
    )
    visitors = people.filter(f"{IS_VISITOR} AND per_join_date IS NOT NULL")
    visitors = checkpoint(
        visitors.select("id", *base_columns, *alias_columns(**features))
    )

    fit_binary_classifier(
        model_store, visitors.filter("NOT is_recent"), list(features), "converted"
    )
    scored = with_probability(model_store, visitors.filter("is_recent"), "probability")
    auc = area_under_roc(scored, "converted", "probability")
    predictions = scored.select("id", "converted", "probability")
    return report_result(
        predictions, "area under the ROC curve for recent visitors", auc
    )


def predict_member_lapse(
    people: DataFrame,
    person_activity: DataFrame,
    as_of: date,
    is_held_out: Column,
    model_store: ModelFolder,
) -> ModelResult:
    """Score each current or former member's lapse risk by similarity to lapsed members.

    Members matching ``is_held_out`` are scored but excluded from training.
    """
    activity_counts = (
        deduplicate_activities(person_activity, "person_id", "kind")
        .groupBy(*alias_columns(id="person_id"))
        .agg(*alias_columns(entries="count(*)", pledges="count_if(kind = 'pledge')"))
    )
    features = {
        "channel": normalise_text("how_join"),
        "employment": normalise_text("employment_status"),
        "age": _scaled_age(col("per_age")),
        "tenure": log1p(greatest(completed_years("per_join_date", as_of), lit(0))),
        "volunteers": "volunteer_status",
        "is_baptised": "baptism_status",
        "activity": "log1p(coalesce(entries, 0))",
        "pledging": "log1p(coalesce(pledges, 0))",
    }
    status = col("member_status")
    members = checkpoint(
        people.filter(status.isin("Active", *LAPSED_STATUSES))
        .join(activity_counts, "id", "left")
        .select(
            "id",
            *alias_columns(
                lapsed=status.isin(*LAPSED_STATUSES), held_out=is_held_out, **features
            ),
        )
    )

    fit_binary_classifier(
        model_store, members.filter("NOT held_out"), list(features), "lapsed"
    )
    scored = with_probability(model_store, members, "risk")
    auc = area_under_roc(scored.filter("held_out"), "lapsed", "risk")
    predictions = scored.select("id", "lapsed", "held_out", "risk")
    return report_result(
        predictions, "area under the ROC curve for held-out members", auc
    )


def _scaled_age(years: Column) -> Column:
    """Centre age on 35 and scale it. Missing or invalid ages give null, which is modelled as 35."""
    return when(years.between(0, 100), (years - 35) / 20)
