"""Unit tests for column expressions."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, length, lit, struct

from flockmart.functions import dates, people, seeded, text


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on column ``x`` as ``{input: result}``."""

    def evaluate_expression(expression, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return dict(df.select("x", expression).collect())

    return evaluate_expression


def test_title_case_matches_python(evaluate):
    values = [
        "MALE",
        "non-binary",
        "",
        " a  b ",
        "o'neil",
        "FÉMININ",
        "1st",
        "a🙏b",
        "ж\nж",
        "a $1",
    ]
    assert evaluate(text.title_case("x"), "string", values) == {
        x: x.title() for x in values
    }


def test_full_name_propagates_null(evaluate):
    expected = {"Ada": "Ada Stone", "": " Stone", None: None}
    assert evaluate(text.full_name("x", lit("Stone")), "string", expected) == expected


def test_parse_list_items_splits_normalizes_and_deduplicates(evaluate):
    expected = {
        " Singing ;video games,SINGING,": ["singing", "video games"],
        "": [],
        None: [],
    }
    assert evaluate(text.parse_list_items("x"), "string", expected) == expected


def test_parse_iso_date_requires_valid_date_prefix(evaluate):
    invalid = [
        None,
        "",
        "Null",
        "2020",
        "2020-2-3",
        "2021-02-29",
        "0000-01-01",
        " 2020-02-03",
    ]
    expected = dict.fromkeys(invalid) | {"2020-02-03 10:00": date(2020, 2, 3)}
    assert evaluate(dates.parse_iso_date(col("x")), "string", expected) == expected


def test_parse_date_uses_first_format_that_yields_valid_date(evaluate):
    expected = {
        "2019-04-03T1\n": ("iso", date(2019, 4, 3)),
        "03/04/2019": ("month_first", date(2019, 3, 4)),
        "13/04/2019": ("day_first", date(2019, 4, 13)),
        "7 Dec 1999": ("named_month", date(1999, 12, 7)),
    } | dict.fromkeys(
        ["2019-04-03x", "2019-04-03\n", "3/4/2019", "7 DEC 1999", "30 Feb 2020"]
    )
    assert evaluate(dates.parse_date(col("x")), "string", expected) == expected


def test_parse_date_accepts_custom_formats(evaluate):
    dotted_format = dates.DateFormat("dotted", r"(\d+)\.(\d+)\.(\d{4})", "dmy")
    expected = {"3.4.2019": ("dotted", date(2019, 4, 3)), "2019-04-03": None}
    assert (
        evaluate(dates.parse_date(col("x"), [dotted_format]), "string", expected)
        == expected
    )


def test_age_and_age_band_and_tenure_change_on_anniversary(evaluate):
    today = date(2024, 1, 15)
    expected = {
        date(2024, 1, 16): (-1, "Other", -365),
        date(2023, 1, 16): (0, "Other", 0),
        date(2023, 1, 15): (1, "1 - 12", 365),
        date(2011, 1, 16): (12, "1 - 12", 4380),
        date(2011, 1, 15): (13, "13 - 16", 4745),
        date(2007, 1, 16): (16, "13 - 16", 5840),
        date(2007, 1, 15): (17, "17 - 40", 6205),
        date(1983, 1, 16): (40, "17 - 40", 14600),
        date(1983, 1, 15): (41, "41 - 64", 14965),
        date(1959, 1, 16): (64, "41 - 64", 23360),
        date(1959, 1, 15): (65, "65+", 23725),
        None: (None, "Other", None),
    }
    age = dates.completed_years("x", today)
    derived = struct(age, people.age_band(age), people.days_since_joined("x", today))
    assert evaluate(derived, "date", expected) == expected


def test_leap_day_birthday_increments_age_in_march_but_recurs_only_in_leap_years(
    evaluate,
):
    birth_date = date(2000, 2, 29)
    derived = struct(
        dates.completed_years("x", date(2023, 2, 28)),
        dates.completed_years("x", date(2023, 3, 1)),
        dates.anniversary("x", 23),
        dates.anniversaries_between("x", date(2020, 3, 1), date(2025, 12, 31)),
    )
    expected = (22, 23, date(2023, 3, 1), [date(2024, 2, 29)])
    assert evaluate(derived, "date", [birth_date]) == {birth_date: expected}


def test_flags_are_false_for_blanks(evaluate):
    flags = struct(people.baptism_flag(col("x")), people.volunteer_flag(col("x")))
    expected = {"Choir": (True, True), " ": (True, True), "false": (True, False)}
    expected |= dict.fromkeys(["", "Null", None], (False, False))
    assert evaluate(flags, "string", expected) == expected


def test_null_defaults_can_be_overridden(evaluate):
    derived = struct(
        people.baptism_flag(col("x"), null_is=True),
        people.volunteer_flag(col("x"), null_is=True),
        people.age_band(length("x"), other="65+"),
    )
    assert evaluate(derived, "string", [None]) == {None: (True, True, "65+")}


def test_hours_are_signed_and_ignore_daylight_saving(evaluate):
    start = expr("TIMESTAMP_NTZ '2023-03-12 01:00:00'")
    expected = {
        datetime(2023, 3, 12, 2, 30): 1.5,
        datetime(2023, 3, 12, 4): 3.0,
        datetime(2023, 3, 12, 0, 59, 59, 999999): -1 / 3.6e9,
        None: None,
    }
    assert (
        evaluate(dates.hours_between(start, "x"), "timestamp_ntz", expected) == expected
    )


def test_seeded_hash_matches_md5_prefix(evaluate):
    expected = {
        key: int(hashlib.md5(f"7:label:{key}".encode()).hexdigest()[:8], 16)
        for key in ["abc", "", "é"]
    }
    assert evaluate(seeded.seeded_hash("x", "label", 7), "string", expected) == expected


def test_weighted_choice_respects_weights(evaluate):
    choices = evaluate(
        seeded.weighted_choice(col("x"), {9: 2, 4: 1}), "bigint", range(6)
    )
    assert [choices[draw] for draw in range(6)] == [9, 9, 4, 9, 9, 4]


def test_rounded_amount_rounds_half_to_even_thousand(evaluate):
    expected = {2_500: 2_000, 3_500: 4_000, 329_500: 330_000, 330_499: 0}
    assert (
        evaluate(seeded.rounded_amount(col("x"), 330_000), "bigint", expected)
        == expected
    )
