"""Default dates for the built-in jobs, fixed so that results never depend on the system clock."""

from datetime import date

# Start date of the calendar dimension, and therefore of every daily or monthly report.
CALENDAR_START = date(2020, 1, 1)

# Date of the end-of-day snapshot held in a source directory's base tables.
BASE_DATE = date(2024, 1, 15)

# Date of the latest extract in the change tables.
LAST_EXTRACT_DATE = date(2024, 1, 22)
