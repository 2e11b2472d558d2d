"""Data profiling for manually entered source columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, trim, when

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import INPUT_DATE_FORMATS, DateFormat, parse_date
from flockmart.functions.people import BLANKS, SENTINELS
from flockmart.functions.text import normalise_text
from flockmart.operators.conform import union_by_name


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per text column: nulls, sentinels, padding, max length and mode.

    Each table is scanned once. All metrics are derived from per-value counts, so they are exact
    and skewed values are pre-aggregated before the shuffle.
    """
    unpivoted = union_by_name(
        *[_unpivot_text_columns(name, df) for name, df in tables.items()]
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        *alias_columns(uses="sum(uses)")
    )
    value, frequency = col("value"), col("uses")
    agg_exprs = alias_columns(
        row_count="sum(uses)",
        null_count="sum(if(value IS NULL, uses, 0))",
        sentinel_count=F.sum(when(value.isin(*SENTINELS), frequency).otherwise(0)),
        padded_count="sum(if(value <> trim(value), uses, 0))",
        distinct_count="count(value)",
        max_length="max(length(value))",
        top_value="min_by(value, struct(-uses, value)) FILTER (WHERE value IS NOT NULL)",
        top_count="max(if(value IS NULL, 0, uses))",
    )
    return value_counts.groupBy("table_name", "column_name").agg(*agg_exprs)


def _unpivot_text_columns(table: str, df: DataFrame) -> DataFrame:
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted = df.unpivot([], text_columns, "column_name", "value").withColumn(
        "uses", lit(1)
    )
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(column_name=explode(lit(text_columns)), uses="0")
    )
    return union_by_name(unpivoted, placeholders).withColumn("table_name", lit(table))


def parse_date_columns(
    df: DataFrame,
    columns: list[str],
    formats: Sequence[DateFormat] = INPUT_DATE_FORMATS,
) -> DataFrame:
    """Return one row per ``id`` and column with the parsed date and the matching format.

    ``outcome`` is the format's name, ``missing`` for a blank, or ``invalid``.
    """
    unpivoted = df.unpivot("id", columns, "column_name", "text").withColumn(
        "text", trim("text")
    )
    text = col("text")
    missing = when(text.isNull() | text.isin(*BLANKS), "missing")
    outcome = coalesce(missing, col("parsed.format"), lit("invalid"))
    return unpivoted.withColumn("parsed", parse_date(text, formats)).select(
        "id", "column_name", *alias_columns(outcome=outcome, parsed_date="parsed.date")
    )


def find_geography_conflicts(addresses: DataFrame) -> DataFrame:
    """Find state names that have multiple spellings or appear in multiple countries.

    The geography dimension is keyed on the exact name alone, so it splits the former and merges
    the latter.
    """
    sentinels = [sentinel.lower() for sentinel in SENTINELS]
    state = normalise_text("state_province")
    country = normalise_text("country_name")
    location_counts = (
        addresses.groupBy("state_province", "country_name")
        .agg(*alias_columns(uses="count(*)"))
        .withColumns(
            {"state_name": state, "country": when(~country.isin(sentinels), country)}
        )
    )
    # The grouping sets give each state one row per spelling and a separate row per country.
    by_spelling = ["state_name", "state_province"]
    by_country = ["state_name", "country"]
    grouped = location_counts.groupingSets(
        [by_spelling, by_country], *by_spelling, "country"
    )
    agg_exprs = alias_columns(
        addresses="sum(uses) FILTER (WHERE state_province IS NOT NULL)",
        spellings="count(state_province)",
        countries="count(country)",
        main_country="min_by(country, struct(-in_country, country))",
        other_country_addresses="sum(in_country) - max(in_country)",
    )
    return (
        grouped.agg(*alias_columns(uses="sum(uses)"))
        .withColumn("in_country", expr("if(country IS NULL, 0, uses)"))
        .filter(~col("state_name").isin(sentinels))
        .groupBy("state_name")
        .agg(*agg_exprs)
        .filter("spellings > 1 OR countries > 1")
    )
