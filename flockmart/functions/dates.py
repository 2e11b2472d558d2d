"""Date parsing and arithmetic. Invalid input returns null instead of failing the job."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_add,
    expr,
    floor,
    lit,
    month,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    transform,
    trunc,
    try_subtract,
    when,
)

from flockmart.functions.columns import alias_columns

MICROS_PER_HOUR = 3_600_000_000

# Reject year 0000, which Spark accepts but the civil calendar does not have.
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def parse_iso_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    return when(text.rlike(f"^{_ISO_DATE}"), substring(text, 1, 10)).try_cast("date")


@dataclass(frozen=True)
class DateFormat:
    """A regex-based input date format.

    ``shape`` is a regular expression that must match the entire string. Its three capture groups
    are the year, month and day in the order given by ``parts``, such as ``"dmy"``. The month is
    a number or a three-letter English abbreviation.
    """

    name: str
    shape: str
    parts: str

    def parse(self, text: Column) -> Column:
        """Parse ``text``, returning null if it does not match the format or is an invalid date."""
        pattern = rf"(?s)\A{self.shape}\z"
        replacement = "-".join(f"${self.parts.index(part) + 1}" for part in "ymd")
        reordered = when(
            text.rlike(pattern), regexp_replace(text, pattern, replacement)
        )
        for month_number, month_name in enumerate(_MONTH_NAMES.split("|"), start=1):
            if month_name in self.shape:
                reordered = replace(reordered, lit(month_name), lit(str(month_number)))
        return reordered.try_cast("date")


INPUT_DATE_FORMATS = (
    DateFormat("iso", rf"({_YEAR})-(\d\d)-(\d\d)(?:[ T].*)?", "ymd"),
    DateFormat("month_first", rf"(\d\d)/(\d\d)/({_YEAR})", "mdy"),
    DateFormat("day_first", rf"(\d\d)/(\d\d)/({_YEAR})", "dmy"),
    DateFormat("named_month", rf"(\d\d?) ({_MONTH_NAMES}) ({_YEAR})", "dmy"),
)


def parse_date(
    text: Column, formats: Sequence[DateFormat] = INPUT_DATE_FORMATS
) -> Column:
    """Return a ``(format, date)`` struct for the first format that parses, or null if none does."""
    attempts = []
    for date_format in formats:
        parsed_date = date_format.parse(text)
        result = struct(*alias_columns(format=lit(date_format.name), date=parsed_date))
        attempts.append(when(parsed_date.isNotNull(), result))
    return coalesce(*attempts)


def _as_column(day: Column | str | date) -> Column | str:
    return lit(day) if isinstance(day, date) else day


def month_day(day: Column | str | date) -> Column:
    """Return the month and day as an ``mmdd`` integer, for matching birthdays and anniversaries."""
    day = _as_column(day)
    return month(day) * 100 + F.day(day)


def date_key(day: Column | str | date) -> Column:
    """Return the calendar dimension key for a date as a ``yyyymmdd`` integer."""
    day = _as_column(day)
    return F.year(day) * 10_000 + month_day(day)


def completed_years(start_date: Column | str, as_of: Column | str | date) -> Column:
    """Count full years elapsed by anniversary; negative if ``start_date`` is after ``as_of``."""
    return floor((date_key(as_of) - date_key(start_date)) / 10_000).cast("int")


def anniversary(day: Column | str, years: Column | int) -> Column:
    """Add ``years`` years to a date, rolling 29 February to 1 March in non-leap years."""
    return date_add(add_months(trunc(day, "month"), years * 12), F.day(day) - 1)


def anniversaries_between(day: Column | str, start: date, end: date) -> Column:
    """Return an array of the dates in ``[start, end]`` with the same month and day as ``day``."""
    years = sequence(lit(start.year), lit(end.year))
    candidates = transform(years, lambda year: anniversary(day, year - F.year(day)))
    return F.filter(
        candidates, lambda d: (F.day(d) == F.day(day)) & d.between(start, end)
    )


def date_range(start: date, end: date) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return sequence(lit(start), lit(end), expr("INTERVAL 1 DAY"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return signed microseconds between TIMESTAMP_NTZ values, regardless of session time zone."""
    seconds = try_subtract(end, start).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference in fractional hours, or null if either timestamp is null."""
    return micros_between(start, end) / MICROS_PER_HOUR
