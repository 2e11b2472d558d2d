"""Merge duplicate person records into master records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from flockmart.operators.joins import lookup_join
from flockmart.schemas import ADDRESS_COLUMNS

_MISSING_VALUES = ("", "Null")


def merge_people(person: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one merged row per ``master_id`` in ``clusters``, with the columns of ``person``.

    All address columns come from the record with the most complete address. Every other column
    takes the populated value with the lowest id, falling back to the master's value. People with
    a single record pass through unchanged and are not aggregated.
    """
    duplicate_ids = clusters.filter("cluster_size > 1").select("id", "master_id")
    address_completeness = sum(
        _is_populated(name).cast("int") for name in ADDRESS_COLUMNS
    )

    def select_best_value(name: str) -> Column:
        sort_key = (
            -address_completeness if name in ADDRESS_COLUMNS else ~_is_populated(name)
        )
        return min_by(name, struct(sort_key, "id")).alias(name)

    agg_exprs = [select_best_value(name) for name in person.columns if name != "id"]
    merged = person.join(duplicate_ids, "id").groupBy("master_id").agg(*agg_exprs)
    singletons = person.join(duplicate_ids, "id", "left_anti")
    return singletons.unionByName(merged.withColumnRenamed("master_id", "id"))


def with_master_ids(
    df: DataFrame, column: str, clusters: DataFrame, spread_by: str
) -> DataFrame:
    """Replace person ids in ``column`` with their master ids, leaving unmatched ids unchanged."""
    id_mapping = clusters.filter("id <> master_id").select(
        col("id").alias(column), "master_id"
    )
    joined = lookup_join(df, id_mapping, column, "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("master_id", column)).select(df.columns)


def _is_populated(name: str) -> Column:
    return coalesce(~col(name).cast("string").isin(*_MISSING_VALUES), lit(False))
