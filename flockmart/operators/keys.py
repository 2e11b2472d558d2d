"""Natural key validation and generation of dense, stable surrogate keys."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from flockmart.errors import KeyViolationError
from flockmart.functions.columns import alias_columns, quoted
from flockmart.operators.joins import BucketLayout, is_small
from flockmart.scratch import SaveFn, checkpoint

# ``monotonically_increasing_id`` stores the row number in these low bits, below the partition id.
_ROW_BITS = 33


def any_null(keys: list[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return expr(" OR ".join(f"{quoted(key)} IS NULL" for key in keys))


def count_key_violations(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row of counts: ``batch_rows``, ``null_key_rows`` and non-null ``repeated_keys``."""
    row_count = alias_columns(batch_rows="coalesce(sum(_rows), 0)")
    return _count_rows_per_key(rows, keys).agg(*row_count, *_key_violation_counts(keys))


def require_unique_keys(rows: DataFrame, keys: list[str]) -> None:
    """Raise :class:`KeyViolationError` if any key is null or duplicated."""
    _raise_on_key_violations(keys, count_key_violations(rows, keys).first().asDict())


def add_row_numbers(
    rows: DataFrame,
    order_by: list[str],
    output_col: str,
    *,
    start: int = 1,
    save: SaveFn = checkpoint,
) -> DataFrame:
    """Add consecutive row numbers, sorted by ``order_by``, without using a single partition.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of the
    preceding partitions. Spark picks range boundaries by sampling, so ``save`` must materialise
    the partitions first. Ties in ``order_by`` are broken arbitrarily.
    """
    partition_id_expr = f"CAST(shiftright(_place, {_ROW_BITS}) AS INT)"
    observation = Observation()
    partitioned = save(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id())
        .observe(
            observation,
            *alias_columns(last_range=f"coalesce(max({partition_id_expr}), 0)"),
        )
    )
    last_partition = observation.get["last_range"]
    sizes = (
        dict(partitioned.groupBy(expr(partition_id_expr)).count().collect())
        if last_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(last_partition)), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    row_number = expr(f"{offset_expr} + _place % {1 << _ROW_BITS}")
    return partitioned.withColumn(output_col, row_number).drop("_place")


def generate_surrogate_keys(
    rows: DataFrame,
    natural_key: list[str],
    surrogate_key: str,
    existing: DataFrame | None = None,
    *,
    taken: int = 0,
    save: SaveFn = checkpoint,
) -> DataFrame:
    """Generate surrogate keys for the natural keys of ``rows`` that are not in ``existing``.

    New keys are consecutive, ordered by natural key, and start after the existing maximum or
    ``taken``, whichever is higher. The same pass validates ``rows`` and raises
    :class:`KeyViolationError` for a null or duplicate natural key.
    """
    new_keys = _count_rows_per_key(rows, natural_key)
    if existing is not None:
        taken = max(taken, existing.agg(F.max(surrogate_key)).first()[0] or 0)
        joined = new_keys.join(
            existing.select(*natural_key, surrogate_key), natural_key, "left"
        )
        new_keys = joined.filter(f"{quoted(surrogate_key)} IS NULL OR _rows > 1").drop(
            surrogate_key
        )

    def save_and_validate(partitioned: DataFrame) -> DataFrame:
        violations = Observation()
        saved = save(
            partitioned.observe(violations, *_key_violation_counts(natural_key)).drop(
                "_rows"
            )
        )
        _raise_on_key_violations(natural_key, violations.get)
        return saved

    return add_row_numbers(
        new_keys, natural_key, surrogate_key, start=taken + 1, save=save_and_validate
    )


def assign_surrogate_keys(
    rows: DataFrame,
    natural_key: list[str],
    surrogate_key: str,
    existing: DataFrame | None = None,
    *,
    taken: int = 0,
    save: SaveFn = checkpoint,
    layout: BucketLayout = BucketLayout(),
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a surrogate key to ``rows``, reusing existing keys and generating the rest.

    Only the new natural keys are sorted and saved; the other columns are joined to them.

    Args:
        layout: The layout used to bucket ``rows`` by natural key. The surrogate keys are bucketed
            the same way for the join.
        complete: Applies lookups on other keys, which may drop rows. Existing keys are joined
            beforehand and the remaining new rows are sorted with all their columns, which avoids
            a second join on the natural key.
    """
    if existing is not None:
        existing = layout.arrange(
            existing.select(*natural_key, surrogate_key), natural_key
        )
    if complete:
        enriched = complete(
            rows if existing is None else rows.join(existing, natural_key, "left")
        )
        return _fill_missing_keys(
            enriched, natural_key, surrogate_key, existing, taken, save
        )
    new_keys = generate_surrogate_keys(
        rows, natural_key, surrogate_key, existing, taken=taken, save=save
    )
    new_keys = new_keys if is_small(new_keys) else layout.arrange(new_keys, natural_key)
    keyed = rows.join(new_keys, natural_key, "left")
    if existing is None:
        return keyed
    keyed = keyed.join(
        existing.withColumnRenamed(surrogate_key, "_stored"), natural_key, "left"
    )
    resolved_key = coalesce("_stored", quoted(surrogate_key))
    return keyed.withColumn(surrogate_key, resolved_key).drop("_stored")


def _fill_missing_keys(
    rows: DataFrame,
    natural_key: list[str],
    surrogate_key: str,
    existing: DataFrame | None,
    taken: int,
    save: SaveFn,
) -> DataFrame:
    require_unique_keys(rows, natural_key)
    if existing is None:
        return add_row_numbers(
            rows, natural_key, surrogate_key, start=taken + 1, save=save
        )
    taken = max(taken, existing.agg(F.max(surrogate_key)).first()[0] or 0)
    is_new = col(quoted(surrogate_key)).isNull()
    new_rows = add_row_numbers(
        rows.filter(is_new), natural_key, surrogate_key, start=taken + 1, save=save
    )
    return rows.filter(~is_new).unionByName(new_rows)


def _count_rows_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*alias_columns(_rows="count(*)"))


def _key_violation_counts(keys: list[str]) -> list[Column]:
    is_null = any_null(keys)
    row_count = col("_rows")
    return alias_columns(
        null_key_rows=coalesce(F.sum(when(is_null, row_count)), lit(0)),
        repeated_keys=count(when(~is_null & (row_count > 1), True)),
    )


def _raise_on_key_violations(keys: list[str], violations: dict[str, int]) -> None:
    if violations["null_key_rows"] or violations["repeated_keys"]:
        raise KeyViolationError(
            keys, violations["null_key_rows"], violations["repeated_keys"]
        )
