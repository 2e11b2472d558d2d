"""Column expressions for derived person attributes."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from flockmart.functions.dates import completed_years

# Placeholders stored in the warehouse for missing labels.
NOT_AVAILABLE = "NA"
NOT_A_MEMBER = "Not Member"
NOT_A_KID = "Not a Kid"

# Values that the source system's forms write when a field is left blank.
BLANKS = ("", "Null")

# All sentinel strings that represent a missing value.
SENTINELS = (*BLANKS, NOT_AVAILABLE)

# Maximum age at which a family member counts as a child.
MAX_CHILD_AGE = 16


class AgeBand(NamedTuple):
    """An inclusive age range and the name of its headcount KPI."""

    label: str
    kpi: str
    youngest: int
    oldest: int | None


# The age bands of the person dimension, youngest first.
AGE_BANDS = (
    AgeBand("1 - 12", "no_of_kids", 1, 12),
    AgeBand("13 - 16", "no_of_teenagers", 13, 16),
    AgeBand("17 - 40", "no_of_youths", 17, 40),
    AgeBand("41 - 64", "no_of_adults", 41, 64),
    AgeBand("65+", "no_of_elders", 65, None),
)


def age_band(age: Column, other: str = "Other") -> Column:
    """Return the age band label, or ``other`` for infants and for negative or null ages."""
    labels = [when(age >= band.youngest, band.label) for band in reversed(AGE_BANDS)]
    return coalesce(*labels, lit(other))


def kid_class(band: Column, grade: Column) -> Column:
    """Return the school grade, even if null, for the youngest band and ``NOT_A_KID`` otherwise."""
    return when(band == AGE_BANDS[0].label, grade).otherwise(NOT_A_KID)


def member_status(status: Column | str) -> Column:
    """Return the member status, defaulting to ``NOT_A_MEMBER`` when null."""
    return coalesce(status, lit(NOT_A_MEMBER))


def baptism_flag(baptism_date: Column, null_is: bool = False) -> Column:
    """Return whether the baptism date is populated, even if it is not a valid date."""
    return coalesce(~baptism_date.isin(*BLANKS), lit(null_is))


def volunteer_flag(volunteer_type: Column, null_is: bool = False) -> Column:
    """Return whether a volunteer role was entered."""
    return coalesce(~volunteer_type.isin(*BLANKS, "false"), lit(null_is))


def days_since_joined(join_date: Column | str, as_of: date) -> Column:
    """Return tenure as 365 days per completed year, which is 0 throughout the first year."""
    return completed_years(join_date, as_of) * 365
