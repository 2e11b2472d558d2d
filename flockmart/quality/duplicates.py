"""Duplicate detection for person records.

Two records match if they have the same birth date and their full names are within an edit
distance of one. Records with an identical date and name share a match key (``spelling``). Only
distinct keys are compared, so exact duplicates add no extra comparisons.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, nullif

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import parse_iso_date
from flockmart.functions.text import full_name, normalise_text
from flockmart.operators.graph import connected_components
from flockmart.operators.joins import lookup_join, skew_join
from flockmart.operators.similarity import find_one_edit_pairs
from flockmart.scratch import SaveFn, Scratch, checkpoint

# Sentinel value entered when the birth date is unknown.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def find_duplicate_pairs(person: DataFrame) -> DataFrame:
    """Return all matching record pairs (``id_a < id_b``) with the edit ``distance`` of their names.

    The output is quadratic in the number of duplicates per person, so skew joins spread hot match
    keys across tasks. See :func:`find_duplicate_clusters` for a result with one row per record.
    """
    records = checkpoint(_with_match_key(person).drop("fam_id")).filter(
        "spelling IS NOT NULL"
    )
    match_keys = records.groupBy("spelling").agg(*alias_columns(copies="count(*)"))
    exact_matches = match_keys.filter("copies > 1").selectExpr(
        "spelling AS a", "spelling AS b"
    )
    matches = _find_fuzzy_matches(match_keys, checkpoint).unionByName(exact_matches)
    left_matches = skew_join(
        records.toDF("id_a", "a"), matches, "a", spread_by=("id_a", "b")
    )
    pairs = skew_join(
        left_matches, records.toDF("id_b", "b"), "b", spread_by=("id_a", "id_b")
    )
    return pairs.filter("a <> b OR id_a < id_b").selectExpr(
        "least(id_a, id_b) AS id_a",
        "greatest(id_a, id_b) AS id_b",
        "date(left(a, 10)) AS birth_date",
        "int(a <> b) AS distance",
    )


def find_duplicate_clusters(person: DataFrame) -> DataFrame:
    """Assign each record a ``master_id``: the smallest id in its cluster of transitive matches."""
    with Scratch(person.sparkSession) as scratch:
        records = scratch.save(_with_match_key(person))
        match_keys = (
            records.select("spelling").filter("spelling IS NOT NULL").distinct()
        )
        components = connected_components(
            _find_fuzzy_matches(match_keys, scratch.save), scratch
        )
        components = components.withColumnRenamed("node", "spelling")
        joined = lookup_join(records, components, "spelling", "left", spread_by="id")
        clustered = joined.selectExpr(
            "id", "fam_id", "coalesce(component, spelling) AS cluster"
        )
        agg_exprs = alias_columns(
            master_id="min(id)", size="count(*)", families="count(DISTINCT fam_id)"
        )
        cluster_stats = (
            clustered.filter("cluster IS NOT NULL").groupBy("cluster").agg(*agg_exprs)
        )
        result = lookup_join(
            clustered, cluster_stats, "cluster", "left", spread_by="id"
        ).selectExpr(
            "id",
            "coalesce(master_id, id) AS master_id",
            "coalesce(size, 1) AS cluster_size",
            "coalesce(families, bigint(fam_id IS NOT NULL)) AS families",
            "coalesce(master_id, id) = id AS is_master",
        )
        return checkpoint(result)


def _with_match_key(person: DataFrame) -> DataFrame:
    """Build each record's match key from its birth date and name; null if either is unusable."""
    first, last = (
        nullif(normalise_text(column), lit(""))
        for column in ("first_name", "last_name")
    )
    birth_date = nullif(parse_iso_date(col("dob")), lit(PLACEHOLDER_BIRTH_DATE))
    match_key = concat(birth_date.cast("string"), full_name(first, last))
    return person.select("id", "fam_id", match_key.alias("spelling"))


def _find_fuzzy_matches(match_keys: DataFrame, save: SaveFn) -> DataFrame:
    """Return match key pairs ``a``, ``b`` with the same birth date and names one edit apart."""
    names = match_keys.selectExpr(
        "left(spelling, 10) AS born", "substr(spelling, 11) AS name"
    )
    pairs = find_one_edit_pairs(names, "born", "name", save=save)
    return pairs.selectExpr("born || text_a AS a", "born || text_b AS b")
