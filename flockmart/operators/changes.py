"""Change data capture (CDC): deduplicate changes, apply them to a table, and diff snapshots.

A change row has a monotonically increasing ``change_id`` and an ``is_deleted`` flag. The change
selected for a key is unaffected by out-of-order or duplicate delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc_nulls_last, struct, when

from flockmart.functions.columns import alias_columns
from flockmart.operators.merge import get_matched_rows
from flockmart.scratch import SaveFn


def first_per_key(df: DataFrame, keys: list[str], *order: Column | str) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies this filter before the shuffle as well as after it, so a hot key shuffles only
    one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_per_key(
    changes: DataFrame, keys: list[str], order: str = "change_id"
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, treating null as oldest."""
    return first_per_key(changes, keys, desc_nulls_last(order))


def filter_out_deletes(changes: DataFrame) -> DataFrame:
    """Drop deletes, keeping only the upserts, which carry a full row."""
    return changes.filter("NOT is_deleted")


def get_effective_changes(
    batch: DataFrame, existing: DataFrame, keys: list[str], save: SaveFn
) -> DataFrame:
    """Return each key's latest change in ``batch`` if it is newer than all its ``existing`` rows.

    The latest existing row is attached as ``before``. Only existing rows that match the batch's
    keys are shuffled, unless the batch is large.
    """
    latest_changes = save(latest_per_key(batch, keys))
    current = latest_per_key(get_matched_rows(existing, latest_changes, keys), keys)
    joined = latest_changes.join(
        current.select(*keys, struct("*").alias("before")), keys, "left"
    )
    return save(
        joined.filter("before.change_id IS NULL OR before.change_id < change_id")
    )


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: list[str], *tiebreakers: Column
) -> DataFrame:
    """Apply the latest change for each key to ``base``, as an upsert or a delete.

    The result has one row per key. Duplicate keys in ``base`` are resolved by ``tiebreakers``.
    """
    versions = base.unionByName(changes, allowMissingColumns=True)
    return resolve_latest_versions(versions, keys, *tiebreakers).select(*base.columns)


def resolve_latest_versions(
    versions: DataFrame, keys: list[str], *tiebreakers: Column
) -> DataFrame:
    """Like :func:`apply_changes`, for base rows and changes that are already in one table."""
    latest_versions = first_per_key(
        versions, keys, desc_nulls_last("change_id"), *tiebreakers
    )
    return latest_versions.filter("is_deleted IS NOT TRUE")


def diff_snapshots(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``changed`` between two snapshots.

    ``changed_columns`` lists the differing columns of a changed row. Comparisons are null-safe.
    """
    value_cols = [name for name in before.columns if name not in keys]
    old_rows = before.select(*keys, struct(*value_cols).alias("old"))
    new_rows = after.select(*keys, struct(*value_cols).alias("new"))
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    column_diffs = [when(~old[name].eqNullSafe(new[name]), name) for name in value_cols]
    changed_columns = when(change_kind == "changed", concat_ws(",", *column_diffs))
    return (
        old_rows.join(new_rows, keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *keys,
            *alias_columns(change_kind=change_kind, changed_columns=changed_columns)
        )
    )
