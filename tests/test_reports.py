"""Tests for reports and data repair jobs on small synthetic inputs with hand-computed results."""

from datetime import date, datetime

from flockmart.quality import jobs
from flockmart.reports.membership import compute_maturity_levels
from tests import odd_source
from tests.support import rows_of


def test_maturity_points_and_levels(spark):
    people = [
        ("no join date", None, False, False),
        ("a day short of a year", date(2023, 1, 16), False, False),
        ("three years", date(2021, 1, 15), False, False),
        ("seven years, baptised", date(2017, 1, 15), True, False),
        ("active volunteer", date(2024, 1, 1), True, True),
    ]
    activities = [
        ("active volunteer", "testimony", None, datetime(2023, 1, 16)),
        ("active volunteer", "pledge", 10, datetime(2023, 5, 1)),
        ("active volunteer", "service_request", None, datetime(2024, 1, 15, 23)),
        # The testimony is too old, the pledge is reversed, and only two months of the past year are active.
        ("three years", "testimony", None, datetime(2023, 1, 15)),
        ("three years", "pledge", 10, datetime(2023, 5, 1)),
        ("three years", "pledge", -10, datetime(2023, 6, 1)),
    ]
    person_schema = "id string, per_join_date date, baptism_status boolean, volunteer_status boolean"
    activity_schema = (
        "person_id string, kind string, amount long, occurred_at timestamp_ntz"
    )
    activities_df = spark.createDataFrame(activities, activity_schema).selectExpr(
        "*", "xxhash64(*) AS activity_id", "occurred_at AS recorded_at"
    )
    maturity_df = compute_maturity_levels(
        spark.createDataFrame(people, person_schema), activities_df, date(2024, 1, 15)
    )
    assert rows_of(maturity_df) == [
        ("a day short of a year", 0, 0, 0, 0, 0, "New"),
        ("active volunteer", 0, 2, 2, 3, 7, "Matured"),
        ("no join date", 0, 0, 0, 0, 0, "New"),
        ("seven years, baptised", 3, 2, 0, 0, 5, "Established"),
        ("three years", 2, 0, 0, 0, 2, "Growing"),
    ]


def test_addresses_are_standardized_and_filled_by_majority_vote(spark, tmp_path, store):
    zip_city_pairs = zip("111222x", ["Östra", " ÖSTRA", "NA", "a", "b", "", "c"])
    people = [
        {"id": str(n), "zip": zip_code, "city": city}
        for n, (zip_code, city) in enumerate(zip_city_pairs)
    ]
    families = [{"id": "f", "fam_zip": "x"}, {"id": "g", "fam_city": "Östra"}]
    folder = odd_source.write(tmp_path / "source", {"person": people, "fam": families})
    repaired_df = jobs.address_repair(spark, folder, store).select(
        "id", "city", "filled", "respelled"
    )
    assert [row for row in rows_of(repaired_df) if row[0] in "125f"] == [
        ("1", "Östra", 0, 1),
        ("2", "Östra", 1, 0),
        ("5", None, 0, 0),
        ("f", None, 0, 0),
    ]
    assert store.read("person").filter("city = 'Östra'").count() == 3


def test_duplicate_merge_takes_address_from_single_record(spark, tmp_path, store):
    shared_fields = {"first_name": "Ada", "last_name": "Obi", "dob": "1990-01-01"}
    tables = {
        "person": [
            shared_fields | {"id": "a", "title": "Null", "race": "", "zip": "1"},
            shared_fields
            | {"id": "b", "title": "Dr", "city": "Town", "state": "North"},
        ],
        "task_assignee": [
            {"task_id": "t", "followup_user": user} for user in ("a", "b", "other")
        ],
    }
    folder = odd_source.write(tmp_path / "source", tables)
    merged_df = jobs.duplicate_person_merge(spark, folder, store)
    result_df = merged_df.select(
        "id", "title", "race", "zip", "city", "records", "tasks"
    )
    assert rows_of(result_df) == [("a", "Dr", "", None, "Town", 2, 1)]
    assignees_df = store.read("task_assignee").select("followup_user")
    assert rows_of(assignees_df) == [("a",), ("a",), ("other",)]
