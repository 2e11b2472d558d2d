"""Tests for the date dimension, compared day by day with Python's standard library."""

from calendar import monthrange
from datetime import date, timedelta

from flockmart.plans.calendar import build_date_dim


def build_expected_row(day: date) -> dict:
    iso = day.isocalendar()
    quarter = (day.month + 2) // 3
    quarter_start = date(day.year, 3 * quarter - 2, 1)
    suffix = (
        "th"
        if 10 < day.day < 14
        else {1: "st", 2: "nd", 3: "rd"}.get(day.day % 10, "th")
    )
    return {
        "date_key": int(f"{day:%Y%m%d}"),
        "date_actual": day,
        "epoch": (day - date(1970, 1, 1)).total_seconds(),
        "day_suffix": f"{day.day}{suffix}",
        "day_name": f"{day:%A}",
        "day_of_week": iso.weekday,
        "day_of_month": day.day,
        "day_of_quarter": (day - quarter_start).days + 1,
        "day_of_year": day.timetuple().tm_yday,
        "week_of_month": (day.day - 1) // 7 + 1,
        "week_of_year": iso.week,
        "week_of_year_iso": f"{iso.year}-W{iso.week:02}-{iso.weekday}",
        "month_actual": day.month,
        "month_name": f"{day:%B}",
        "month_name_abbreviated": f"{day:%b}",
        "quarter_actual": quarter,
        "quarter_name": ["First", "Second", "Third", "Fourth"][quarter - 1],
        "year_actual": day.year,
        "first_day_of_week": date.fromisocalendar(iso.year, iso.week, 1),
        "last_day_of_week": date.fromisocalendar(iso.year, iso.week, 7),
        "first_day_of_month": day.replace(day=1),
        "last_day_of_month": day.replace(day=monthrange(day.year, day.month)[1]),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": date(
            day.year, 3 * quarter, monthrange(day.year, 3 * quarter)[1]
        ),
        "first_day_of_year": date(day.year, 1, 1),
        "last_day_of_year": date(day.year, 12, 31),
        "mmyyyy": f"{day:%m%Y}",
        "mmddyyyy": f"{day:%m%d%Y}",
        "weekend_indr": iso.weekday > 5,
    }


def test_date_dim_matches_stdlib_from_2020_to_2099(spark):
    rows = build_date_dim(spark).orderBy("date_key").collect()
    assert rows[-1].date_actual == date(2099, 12, 31)
    for offset, row in enumerate(rows):
        expected = build_expected_row(date(2020, 1, 1) + timedelta(offset))
        assert list(row.asDict().items()) == list(expected.items())
