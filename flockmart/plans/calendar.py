"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from flockmart.defaults import CALENDAR_START
from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import date_key

# Eighty years, to the end of 2099.
CALENDAR_DAYS = 29_220

# Non-key columns of the dimension, as SQL expressions over the date ``d``. Weeks follow ISO 8601.
_DATE_ATTRIBUTES = {
    "date_actual": "d",
    "epoch": "unix_date(d) * 86400L",
    "day_suffix": "day(d) || decode(day(d) % 20, 1, 'st', 2, 'nd', 3, 'rd', "
    "if(day(d) = 31, 'st', 'th'))",
    "day_name": "date_format(d, 'EEEE')",
    "day_of_week": "weekday(d) + 1",
    "day_of_month": "day(d)",
    "day_of_quarter": "datediff(d, trunc(d, 'quarter')) + 1",
    "day_of_year": "dayofyear(d)",
    "week_of_month": "int(ceil(day(d) / 7))",
    "week_of_year": "weekofyear(d)",
    "week_of_year_iso": "format_string('%d-W%02d-%d', "
    "extract(YEAROFWEEK FROM d), weekofyear(d), weekday(d) + 1)",
    "month_actual": "month(d)",
    "month_name": "date_format(d, 'MMMM')",
    "month_name_abbreviated": "monthname(d)",
    "quarter_actual": "quarter(d)",
    "quarter_name": "elt(quarter(d), 'First', 'Second', 'Third', 'Fourth')",
    "year_actual": "year(d)",
    "first_day_of_week": "trunc(d, 'week')",
    "last_day_of_week": "date_add(trunc(d, 'week'), 6)",
    "first_day_of_month": "trunc(d, 'month')",
    "last_day_of_month": "last_day(d)",
    "first_day_of_quarter": "trunc(d, 'quarter')",
    "last_day_of_quarter": "last_day(add_months(trunc(d, 'quarter'), 2))",
    "first_day_of_year": "trunc(d, 'year')",
    "last_day_of_year": "make_date(year(d), 12, 31)",
    "mmyyyy": "date_format(d, 'MMyyyy')",
    "mmddyyyy": "date_format(d, 'MMddyyyy')",
    "weekend_indr": "weekday(d) >= 5",
}


def build_date_spine(spark: SparkSession, start: date, days: int) -> DataFrame:
    """Return ``days`` consecutive dates as ``date_actual``, beginning at ``start``."""
    date_col = date_add(lit(start), col("id").cast("int"))
    return spark.range(days, numPartitions=1).select(date_col.alias("date_actual"))


def build_date_dim(
    spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS
) -> DataFrame:
    """Build one row per day with 29 calendar attributes. Day and month names are in English."""
    spine = build_date_spine(spark, start, days).toDF("d")
    return spine.select(*alias_columns(date_key=date_key("d"), **_DATE_ATTRIBUTES))
