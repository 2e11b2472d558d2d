"""Tests for the models: holdout performance, label leakage and valid output on edge cases."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, year

from flockmart.defaults import BASE_DATE
from flockmart.models import (
    completion,
    forecast,
    jobs,
    retention,
    segments,
    topics,
    volunteers,
)
from flockmart.models.training import ModelFolder, area_under_roc
from flockmart.plans import views
from flockmart.plans.extract import Extract
from flockmart.plans.sql import LOADED_PEOPLE, PERSON_DIM, hours_between
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    rows_of,
    run_source_query,
)

HELD_OUT = "right(id, 1) IN ('0', '1', '2', '3') AS held_out"
ELAPSED_HOURS = hours_between("task_date_created", "task_date_completed")
ACTUAL_HOURS = f"CASE WHEN task_status = 'Completed' AND {ELAPSED_HOURS} >= 0 THEN {ELAPSED_HOURS} END"

# For each job: its prediction columns, a validity predicate, and reference SQL for the rest.
EXPECTATIONS = {
    jobs.visitor_conversion_model: (
        "probability",
        "probability BETWEEN 0 AND 1",
        f"""SELECT id, conversion_date IS NOT NULL AS converted FROM ({LOADED_PEOPLE})
            WHERE user_type = 'Visitor' AND join_date >= '2023-01-01'""",
    ),
    jobs.member_lapse_model: (
        "risk",
        "risk BETWEEN 0 AND 1",
        f"""SELECT id, member_status <> 'Active' AS lapsed, {HELD_OUT} FROM ({LOADED_PEOPLE})
            WHERE member_status IN ('Active', 'Inactive', 'Ex-Member')""",
    ),
    jobs.task_completion_time_model: (
        "predicted_hours",
        "predicted_hours BETWEEN 0 AND 1e12",
        f"""SELECT id AS task_id, {ACTUAL_HOURS} AS actual_hours FROM task
            WHERE task_date_created >= '2023-07-01'""",
    ),
    jobs.volunteer_role_suggestions: (
        "suggested_role",
        f"suggested_role IN {volunteers.ROLES}",
        f"""SELECT id, if(volunteer_type IN {volunteers.ROLES}, volunteer_type, NULL)
            AS present_role, {HELD_OUT} FROM ({LOADED_PEOPLE})""",
    ),
    jobs.family_segments: (
        "segment",
        "segment BETWEEN 0 AND 5",
        f"""SELECT fam_id, count(*) AS members,
                avg(if(per_age BETWEEN 0 AND 16, 1, 0)) AS child_share,
                avg(if(d.member_status = 'Active', 1, 0)) AS active_share,
                avg(if(user_type = 'Visitor', 1, 0)) AS visitor_share,
                avg(if(volunteer_status, 1, 0)) AS volunteer_share
            FROM ({PERSON_DIM}) d JOIN person USING (id) GROUP BY fam_id""",
    ),
    jobs.new_member_forecast: (
        "forecast",
        "forecast BETWEEN 0 AND 1e12",
        f"""SELECT day::DATE AS date_actual, coalesce(p.country, 'NA') AS country,
                count(*) FILTER (join_date = day) AS actual
            FROM ({LOADED_PEOPLE}) p,
                generate_series(DATE '2023-11-20', DATE '2024-01-14', INTERVAL 1 DAY) days(day)
            GROUP BY 1, 2 HAVING min(join_date) < '2023-11-20'""",
    ),
    jobs.spiritual_need_topics: (
        "spiritual_need basis confidence",
        "(spiritual_need IS NULL) = (basis IN ('unclear', 'no_note'))",
        "SELECT id FROM person",
    ),
}


@pytest.fixture
def models(spark, tmp_path):
    return ModelFolder(spark, tmp_path)


def get_validated_predictions(spark, job, folder) -> pd.DataFrame:
    prediction_columns, valid_predicate, expected_sql = EXPECTATIONS[job]
    result = job(spark, folder)
    assert_matches_sql(result.drop(*prediction_columns.split()), expected_sql, folder)
    assert result.where(f"({valid_predicate}) IS NOT TRUE").isEmpty()
    return result.toPandas()


def compute_exact_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
@pytest.mark.parametrize("job", EXPECTATIONS, ids=lambda job: job.__name__)
def test_every_row_has_valid_prediction(spark, request, job, folder):
    get_validated_predictions(spark, job, request.getfixturevalue(folder))


def test_conversion_model_meets_auc_threshold_on_later_visitors(spark, large_folder):
    scored = get_validated_predictions(
        spark, jobs.visitor_conversion_model, large_folder
    )
    assert compute_exact_roc_auc(scored.converted, scored.probability) >= 0.62


def test_lapse_model_meets_auc_threshold_on_holdout(spark, large_folder):
    scored = get_validated_predictions(
        spark, jobs.member_lapse_model, large_folder
    ).query("held_out")
    assert compute_exact_roc_auc(scored.lapsed, scored.risk) >= 0.63


def test_role_suggestions_meet_accuracy_threshold_on_holdout(spark, large_folder):
    scored = get_validated_predictions(
        spark, jobs.volunteer_role_suggestions, large_folder
    )
    scored = scored.query("held_out").dropna()
    assert (scored.suggested_role == scored.present_role).mean() >= 0.35


def test_completion_time_model_beats_median_baseline(spark, large_folder):
    scored = get_validated_predictions(
        spark, jobs.task_completion_time_model, large_folder
    ).dropna()
    baseline_sql = f"SELECT median({ACTUAL_HOURS}) FROM task WHERE task_date_created < '2023-07-01'"
    ((median,),) = run_source_query(baseline_sql, large_folder)
    log_actual = np.log1p(scored.actual_hours)
    log_mae = (log_actual - np.log1p(scored.predicted_hours)).abs().mean()
    assert log_mae <= 0.75 * (log_actual - math.log1p(median)).abs().mean()


def test_forecast_beats_recent_mean_baseline(spark, large_folder):
    scored = get_validated_predictions(spark, jobs.new_member_forecast, large_folder)
    daily = scored.groupby("date_actual")[["actual", "forecast"]].sum()
    baseline_sql = f"""SELECT count(*) / 56 FROM ({LOADED_PEOPLE})
        WHERE DATE '2023-11-20' - join_date BETWEEN 1 AND 56"""
    ((mean,),) = run_source_query(baseline_sql, large_folder)
    assert (daily.actual - daily.forecast).abs().sum() <= 0.7 * (
        daily.actual - mean
    ).abs().sum()


def test_segments_explain_most_of_the_variance(spark, sample_folder, models):
    people = views.read_people(Extract.from_folder(spark, sample_folder), BASE_DATE)
    result = segments.segment_families(people, models)
    scored = result.predictions.toPandas()
    points = scored.filter(like="_share").assign(size=np.log(scored.members))
    within_ss = (
        ((points - points.groupby(scored.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    total_ss = ((points - points.mean()) ** 2).to_numpy().sum()
    assert within_ss / total_ss <= 0.47
    assert result.quality == pytest.approx(within_ss / total_ss)
    assert len(models.load().stages[-1].clusterCenters()) == 6


def test_saved_model_scores_without_refitting(spark, sample_folder, tmp_path):
    people = views.read_people(Extract.from_folder(spark, sample_folder), BASE_DATE)
    model_store = ModelFolder(spark, tmp_path, refit=False)
    cutoff = date(2023, 1, 1)
    fitted = retention.predict_visitor_conversion(people, cutoff, model_store)
    holdout_df = people.where(col("per_join_date") >= cutoff)
    reused = retention.predict_visitor_conversion(holdout_df, cutoff, model_store)
    assert rows_of(reused.predictions) == rows_of(fitted.predictions)


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scored = spark.createDataFrame(rows, "label boolean, chance double")
    assert area_under_roc(scored, "label", "chance") == 0.875
    assert area_under_roc(scored.where("label"), "label", "chance") is None


def test_holdout_labels_do_not_leak_into_models(spark, sample_folder, models):
    source = Extract.from_folder(spark, sample_folder)
    people = views.read_people(source, BASE_DATE)
    activity = source["person_activity"]
    held_out = col("id") < "4"
    cutoff = date(2023, 1, 1)
    joined_later = col("per_join_date") >= cutoff
    created_later = year("task_date_created") >= cutoff.year

    def assert_no_label_leakage(predict, df, is_holdout, label, replacement):
        relabelled_df = df.withColumn(
            label, when(is_holdout, replacement).otherwise(col(label))
        )
        before, after = (
            predict(input_df).predictions for input_df in (df, relabelled_df)
        )
        assert rows_of(before) != rows_of(after)
        columns = before.columns[0], before.columns[-1]
        assert_same_rows(
            rows_of(before.select(*columns)), rows_of(after.select(*columns))
        )

    assert_no_label_leakage(
        lambda df: retention.predict_visitor_conversion(df, cutoff, models),
        *(people, joined_later, "conversion_date", cutoff),
    )
    assert_no_label_leakage(
        lambda df: retention.predict_member_lapse(
            df, activity, BASE_DATE, held_out, models
        ),
        *(
            people,
            held_out & (col("member_status") == "Active"),
            "member_status",
            "Inactive",
        ),
    )
    assert_no_label_leakage(
        lambda df: volunteers.suggest_roles(df, held_out, models),
        *(people, held_out, "volunteer_type", "Grounds"),
    )
    assert_no_label_leakage(
        lambda df: completion.predict_completion_time(
            df, source["process"], cutoff, models
        ),
        *(
            source["task"],
            created_later,
            "task_date_completed",
            col("task_date_created"),
        ),
    )
    assert_no_label_leakage(
        lambda df: forecast.forecast_new_members(df, cutoff),
        *(people, joined_later, "per_join_date", cutoff),
    )


def test_forecast_captures_weekly_seasonality(spark):
    monday = date(2023, 1, 2)
    sundays = [("A", monday - timedelta(1 + 7 * weeks)) for weeks in range(300)] * 10
    people = spark.createDataFrame(sundays, "country string, per_join_date date")
    forecast_rows = rows_of(
        forecast.forecast_new_members(people, monday, days=7).predictions
    )
    assert [row[-1] for row in forecast_rows] == pytest.approx(
        [0, 0, 0, 0, 0, 0, 10], abs=0.1
    )


def test_forecast_gives_old_join_dates_small_nonzero_weight(spark):
    monday = date(2023, 1, 2)
    rows = [("recent", monday - timedelta(days)) for days in range(1, 400)]
    rows += [("long ago", monday - timedelta(8 * 364))] * 50
    people = spark.createDataFrame(rows, "country string, per_join_date date")
    predictions = forecast.forecast_new_members(people, monday, days=1).predictions
    forecast_by_country = dict(predictions.select("country", "forecast").collect())
    assert 0 < forecast_by_country["long ago"] < forecast_by_country["recent"] / 100


def test_topics_are_detected_regardless_of_count_or_length(spark):
    topic_names = [f"worry {i}" for i in range(24)] + ["no time left to pray together"]
    notes = [*topic_names * 8, *["common"] * 2_000]
    person = spark.createDataFrame(
        list(enumerate(notes)), "id int, spiritual_challenge string"
    )
    assert [
        row[1] for row in rows_of(topics.assign_need_topics(person).predictions)
    ] == notes


def test_notes_are_assigned_named_or_inferred_topic(spark):
    # These notes are synthetic test data.
    templates = [
        "Grief: the funeral of my {} hurts",
        "Money worries: {} cannot pay rent or debts",
    ]
    notes = {
        f"{n} {note}": note.format(f"cousin{n}")
        for note in templates
        for n in range(30)
    }
    expected = {
        "MONEY  worries!": ("money worries", "named"),
        "filler " * 5_000 + "and at last grief": ("grief", "named"),
        "Behind on the rent, with debts": ("money worries", "inferred"),
        "It hurts since the funeral": ("grief", "inferred"),
        "zzz griefs": (None, "unclear"),
    } | dict.fromkeys([None, "", "Null", "🙏"], (None, "no_note"))
    notes |= {str(note): note for note in expected}
    person = spark.createDataFrame(
        list(notes.items()), "id string, spiritual_challenge string"
    )
    actual = {
        row[0]: row[1:3]
        for row in rows_of(topics.assign_need_topics(person).predictions)
    }
    assert {note: actual[str(note)] for note in expected} == expected
