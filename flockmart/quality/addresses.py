"""Pre-load address cleansing: standardise location spellings and impute missing values by zip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, lower, struct, to_json, when

from flockmart.functions.columns import alias_columns
from flockmart.functions.text import normalise_text
from flockmart.operators.joins import lookup_join
from flockmart.scratch import SaveFn

LOCATION_COLUMNS = ("city", "state", "country")

# Placeholder values treated as missing, and the address column prefix for each table.
_MISSING_LOCATION_VALUES = ("", "na", "null")
COLUMN_PREFIXES = {"person": "", "fam": "fam_"}


def build_address_corrections(tables: dict[str, DataFrame], save: SaveFn) -> DataFrame:
    """Build a lookup of corrected locations per distinct ``address`` across ``person`` and ``fam``.

    Location names are normalised by trimming and lowercasing. A missing name is imputed with the
    strict majority of non-missing names for the same numeric zip, or set to null if there is none.
    Each name is standardised to its most frequent spelling, with ties going to the lexicographically
    smallest. Addresses are deduplicated first, so a dominant city or country does not cause skew.
    """
    person, fam = (
        df.select(_parts(COLUMN_PREFIXES[table])) for table, df in tables.items()
    )
    addresses = save(
        person.union(fam).groupBy("parts").agg(*alias_columns(uses="count(*)"))
    )
    stack_args = ", ".join(f"'{column}', parts.{column}" for column in LOCATION_COLUMNS)
    normalised_name = when(
        ~normalise_text("text").isin(*_MISSING_LOCATION_VALUES), normalise_text("text")
    )
    locations = addresses.selectExpr(
        "*", f"stack({len(LOCATION_COLUMNS)}, {stack_args}) AS (place, text)"
    )
    area_key = when(col("parts.zip").rlike(r"\A[0-9]+\z"), concat("place", "parts.zip"))
    location_exprs = alias_columns(
        area=area_key, spelling="trim(text)", name=normalised_name
    )
    locations = locations.select(
        to_json("parts").alias("address"), "uses", "place", *location_exprs
    )

    non_null = locations.filter("name IS NOT NULL")
    name_groups = non_null.filter("area IS NOT NULL").groupBy("area", "name")
    majority_exprs = alias_columns(
        usual="if(2 * max(uses) > sum(uses), max_by(name, uses), NULL)"
    )
    majority_names = save(
        name_groups.agg(*alias_columns(uses="sum(uses)"))
        .groupBy("area")
        .agg(*majority_exprs)
        .dropna()
    )
    spelling_counts = non_null.groupBy("place", "name", "spelling").agg(
        *alias_columns(uses="sum(uses)")
    )
    mode_exprs = alias_columns(best="min(struct(-uses, spelling)).spelling")
    spellings = save(
        spelling_counts.groupBy(*alias_columns(entry="place || ':' || name")).agg(
            *mode_exprs
        )
    )

    imputed = lookup_join(
        locations, majority_names, "area", "left", spread_by="address"
    )
    imputed = imputed.withColumn("entry", expr("place || ':' || coalesce(name, usual)"))
    standardised = lookup_join(imputed, spellings, "entry", "left", spread_by="address")
    pivot_exprs = alias_columns(
        **{
            column: f"max(if(place = '{column}', best, NULL))"
            for column in LOCATION_COLUMNS
        }
    )
    return save(
        standardised.groupBy("address").agg(struct(*pivot_exprs).alias("repaired"))
    )


def repair_addresses(df: DataFrame, prefix: str, corrections: DataFrame) -> DataFrame:
    """Apply address corrections and add per-row counts of ``filled`` and ``respelled`` values."""
    keyed = df.withColumn("address", to_json(_parts(prefix)))
    joined = lookup_join(keyed, corrections, "address", spread_by="id")
    filled_count = respelled_count = lit(0)
    for column in LOCATION_COLUMNS:
        old = col(prefix + column)
        new = col("repaired")[column]
        same_name = normalise_text(old).eqNullSafe(lower(new))
        filled_count += (new.isNotNull() & ~same_name).cast("int")
        respelled_count += (same_name & ~old.eqNullSafe(new)).cast("int")
    with_counts = joined.select(
        "*", *alias_columns(filled=filled_count, respelled=respelled_count)
    )
    repaired = with_counts.withColumns(
        {prefix + column: col("repaired")[column] for column in LOCATION_COLUMNS}
    )
    return repaired.select(*df.columns, "filled", "respelled")


def _parts(prefix: str) -> Column:
    """Return the address columns as a struct, whose JSON form serves as a null-safe join key."""
    fields = (
        col(prefix + column).alias(column) for column in (*LOCATION_COLUMNS, "zip")
    )
    return struct(*fields).alias("parts")
