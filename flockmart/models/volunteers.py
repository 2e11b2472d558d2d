"""Volunteer role recommendations."""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    trim,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.text import parse_list_items
from flockmart.models.training import (
    NUM_HASHED_FEATURES,
    ModelFolder,
    ModelResult,
    report_result,
    add_smoothing_rows,
)
from flockmart.scratch import checkpoint

ROLES = (
    "Choir",
    "Usher",
    "Media",
    "Children",
    "Catering",
    "Transport",
    "Welfare",
    "Grounds",
)


def suggest_roles(
    people: DataFrame,
    is_held_out: Column,
    model_store: ModelFolder,
    roles: Sequence[str] = ROLES,
) -> ModelResult:
    """Suggest one of ``roles`` per person, based on current volunteers' hobbies and professions.

    ``people`` holds rows of the person dimension that still have their ``volunteer_type``. People
    matching ``is_held_out`` get a suggestion but are excluded from training.
    """
    role = col("volunteer_type")
    role_names = lit(list(roles))
    profession = concat(lit("works as "), trim("per_profession"))
    columns = alias_columns(
        present_role=when(role.isin(*roles), role),
        held_out=is_held_out,
        traits=parse_list_items(concat_ws(",", "per_hobbies", profession)),
    )
    profiles = checkpoint(people.select("id", *columns))

    label = (array_position(role_names, col("present_role")) - 1).cast("double")
    volunteers = profiles.filter("present_role IS NOT NULL AND NOT held_out")
    train_df = add_smoothing_rows(
        volunteers.select("traits", label.alias("label")), range(len(roles))
    )
    stages = [
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=NUM_HASHED_FEATURES
        ),
        # Most hash buckets are empty, so full add-one smoothing would outweigh the observed counts.
        NaiveBayes(smoothing=0.02),
    ]
    model_store.fit(stages, train_df.withColumn("traits", coalesce("traits", array())))

    suggestion = role_names[col("prediction").cast("int")].alias("suggested_role")
    predictions = model_store.score(profiles).select(
        "id", "present_role", "held_out", suggestion
    )
    accuracy = predictions.filter("held_out").selectExpr(
        "avg(int(suggested_role = present_role))"
    )
    return report_result(
        predictions, "share of held-out volunteers matched", accuracy.first()[0]
    )
