"""Warehouse column constraints. Parquet does not enforce them, so loads can optionally validate them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import parse_iso_date
from flockmart.operators.keys import any_null
from flockmart.sources.base import Store, WriteReport


@dataclass(frozen=True)
class Rule:
    """A named validation rule for one column. A null result from ``violated`` counts as a pass."""

    name: str
    column: str
    violated: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return self.violated(col(self.column))


def required(column: str) -> Rule:
    """Require a non-null value. Empty strings are allowed."""
    return Rule(f"{column}_required", column, isnull)


def max_length(column: str, limit: int) -> Rule:
    """Require a string of at most ``limit`` code points."""
    return Rule(f"{column}_length", column, lambda value: length(value) > limit)


def numeric(column: str) -> Rule:
    """Require a string containing only ASCII digits."""
    return Rule(f"{column}_numeric", column, lambda value: ~value.rlike(r"\A[0-9]+\z"))


def valid_date(column: str) -> Rule:
    """Require a string that starts with a valid ``yyyy-MM-dd`` date."""
    return Rule(
        f"{column}_date",
        column,
        lambda value: value.isNotNull() & parse_iso_date(value).isNull(),
    )


PERSON_RULES = (
    required("country_code"),
    max_length("country_code", 5),
    numeric("zip"),
    required("gender"),
    valid_date("dob"),
)
FAMILY_RULES = (numeric("fam_zip"),)
SOURCE_RULES = {"person": PERSON_RULES, "fam": FAMILY_RULES}


def check_constraints(
    df: DataFrame, rules: Sequence[Rule], id_column: str = "id"
) -> DataFrame:
    """Return the violation count and smallest violating id for each rule, computed in one pass."""
    results = [
        struct(
            *alias_columns(
                rule_name=lit(rule.name),
                rows_checked="count(*)",
                violations=count_if(rule.is_broken()),
                first_id=F.min(when(rule.is_broken(), col(id_column))),
            )
        )
        for rule in rules
    ]
    return df.agg(array(*results).alias("results")).select(inline("results"))


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules``: the sorted, comma-separated names of violated rules, empty if none."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    failed_names = [when(rule.is_broken(), rule.name) for rule in sorted_rules]
    return df.withColumn("failed_rules", concat_ws(",", *failed_names))


def quarantine(
    df: DataFrame,
    rules: Sequence[Rule],
    store: Store,
    valid_table: str,
    quarantine_table: str,
) -> tuple[WriteReport, WriteReport]:
    """Write valid rows unchanged to one table, and invalid rows with their failed rules to another."""
    validated = with_failed_rules(df, rules)
    return (
        store.replace(
            valid_table, validated.filter("failed_rules = ''").drop("failed_rules")
        ),
        store.replace(quarantine_table, validated.filter("failed_rules <> ''")),
    )


def find_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return any null or duplicate keys that would cause a merge to reject ``df``.

    ``problem`` is ``null_key``, ``conflict`` (same key, different values) or ``exact_copy``.
    """
    row_counts = df.groupBy(*df.columns).agg(*alias_columns(_copies="count(*)"))
    key_counts = row_counts.groupBy(*keys).agg(
        *alias_columns(row_count="sum(_copies)", distinct_rows="count(*)")
    )
    violation_type = (
        when(any_null(keys), "null_key")
        .when(col("distinct_rows") > 1, "conflict")
        .when(col("row_count") > 1, "exact_copy")
    )
    return key_counts.withColumn("problem", violation_type).filter(
        "problem IS NOT NULL"
    )
