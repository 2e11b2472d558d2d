"""Exact quantiles for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from flockmart.functions.columns import alias_columns
from flockmart.operators.keys import add_row_numbers


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    *,
    value: str,
    quantiles: dict[str, float],
    row_id: str,
) -> DataFrame:
    """Compute ``rows.groupBy(keys).agg(aggregates)`` along with exact quantiles of ``value``.

    Spark's built-in ``percentile`` collects all values of a group in one task. This function
    instead sorts and numbers the rows across the cluster, then joins on row number to look up the
    two rows that bound each quantile.

    Args:
        quantiles: Maps each output column to its fraction ``q``. The quantile is interpolated at
            position ``q * (n - 1)`` of the ``n`` non-null values, and is null if there are none.
        row_id: A unique column used as a tiebreaker, so that a long run of equal values can be
            split across partitions.
    """
    ordered = add_row_numbers(rows, [*keys, value, row_id], "_number")
    # Nulls sort first, so the non-null values are a group's last rows. All-null groups yield null.
    max_offset = greatest(count(value) - 1, lit(0))
    groups = ordered.groupBy(*keys).agg(
        *alias_columns(
            _figures=struct(*aggregates),
            _steps=max_offset,
            _first=F.max("_number") - max_offset,
        )
    )

    row_numbers, quantile_exprs = [], {}
    for name, fraction in quantiles.items():
        position = fraction * col("_steps")
        bounds = [col("_first") + floor(position), col("_first") + ceil(position)]
        lower, upper = (
            F.max(when(col("_number") == bound, col("_value"))) for bound in bounds
        )
        quantile_exprs[name] = lower + (upper - lower) * F.max(
            position - floor(position)
        )
        row_numbers += bounds

    values = ordered.select("_number", col(value).cast("double").alias("_value"))
    return (
        groups.withColumn("_number", explode(array(*row_numbers)))
        .join(values, "_number")
        .groupBy(*keys)
        .agg(*alias_columns(_figures=first("_figures"), **quantile_exprs))
        .select(*keys, "_figures.*", *quantiles)
    )
