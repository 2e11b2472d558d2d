"""Model jobs that run on the source tables in ``sf_dir``.

Each job logs its evaluation metric and returns the predictions. Fitted models are saved under
Spark's shared checkpoint directory, and the saved copy is used for scoring.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from flockmart.defaults import BASE_DATE
from flockmart.models import (
    completion,
    forecast,
    retention,
    segments,
    topics,
    volunteers,
)
from flockmart.models.training import ModelFolder
from flockmart.plans import views
from flockmart.plans.extract import Extract
from flockmart.scratch import create_scratch_dir


def visitor_conversion_model(
    spark: SparkSession, sf_dir: str, recent_from: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict each recent visitor's conversion probability, to help prioritise follow-up."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), BASE_DATE)
    return retention.predict_visitor_conversion(
        people, recent_from, _temp_model_folder(spark)
    ).predictions


def member_lapse_model(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Score each member's lapse risk by similarity to those who became inactive or left."""
    source = Extract.from_folder(spark, sf_dir)
    model_store = _temp_model_folder(spark)
    people = views.read_people(source, as_of)
    activity = source["person_activity"]
    return retention.predict_member_lapse(
        people, activity, as_of, _is_held_out(), model_store
    ).predictions


def task_completion_time_model(
    spark: SparkSession, sf_dir: str, recent_from: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the completion time in hours of each recently created task."""
    source = Extract.from_folder(spark, sf_dir)
    model_store = _temp_model_folder(spark)
    result = completion.predict_completion_time(
        source["task"], source["process"], recent_from, model_store
    )
    return result.predictions


def volunteer_role_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a volunteer role for each person based on their hobbies and profession."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), BASE_DATE)
    return volunteers.suggest_roles(
        people, _is_held_out(), _temp_model_folder(spark)
    ).predictions


def family_segments(
    spark: SparkSession, sf_dir: str, as_of: date = BASE_DATE
) -> DataFrame:
    """Cluster families into six segments by size, children and involvement."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), as_of)
    return segments.segment_families(people, _temp_model_folder(spark)).predictions


def new_member_forecast(
    spark: SparkSession, sf_dir: str, first_day: date = date(2023, 11, 20)
) -> DataFrame:
    """Forecast eight weeks of daily new members per country, alongside actuals."""
    people = views.read_people(Extract.from_folder(spark, sf_dir), BASE_DATE)
    return forecast.forecast_new_members(people, first_day).predictions


def spiritual_need_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each person's spiritual need from the theme of their challenge note."""
    person = Extract.from_folder(spark, sf_dir)["person"]
    return topics.assign_need_topics(person).predictions


def _temp_model_folder(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, create_scratch_dir(spark, "model").path)


def _is_held_out() -> Column:
    """Flag a deterministic 25% holdout set, using the last hexadecimal digit of the person id."""
    return substring("id", -1, 1).isin("0", "1", "2", "3")
