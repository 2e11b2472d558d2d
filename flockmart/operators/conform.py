"""Conform DataFrames to a declared table schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from flockmart.errors import SchemaError
from flockmart.functions.columns import quoted


def project(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Missing columns raise ``SchemaError``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_cols = [name for name in schema.names if name not in actual_types]
    if missing_cols:
        raise SchemaError(f"missing columns: {', '.join(missing_cols)}")
    if list(actual_types.items()) == [(field.name, field.dataType) for field in schema]:
        return df
    return _select_typed(df, schema)


def project_partial(df: DataFrame, schema: StructType) -> DataFrame:
    """Like :func:`project`, for a subset of the columns. Extra columns raise ``SchemaError``."""
    input_cols = df.columns
    extra_cols = [name for name in input_cols if name not in schema.names]
    if extra_cols:
        raise SchemaError(f"the table has no columns named: {', '.join(extra_cols)}")
    return project(
        df, StructType([field for field in schema if field.name in input_cols])
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return all columns of ``schema``, filling those missing from ``df`` with null."""
    return df if df.columns == schema.names else _select_typed(df, schema)


def _select_typed(df: DataFrame, schema: StructType) -> DataFrame:
    input_cols = set(df.columns)
    select_exprs = []
    for field in schema:
        value = quoted(field.name) if field.name in input_cols else "NULL"
        select_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries with different columns into one row."""
    unioned = union_by_name(*summaries)
    return unioned.selectExpr(
        *[f"max({name}) AS {name}" for name in map(quoted, unioned.columns)]
    )
