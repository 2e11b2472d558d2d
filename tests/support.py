"""Helpers that the tests share."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from flockmart.operators import graph, joins
from flockmart.schemas import SOURCE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def data_folder(scale: str) -> str:
    """The folder with the sample source at one scale, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def rows_of(result: DataFrame) -> list[tuple]:
    """All rows as plain tuples, in an order that does not depend on the run."""
    return sort_rows(map(tuple, result.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Rows sorted with nulls first. Fractions come last, so that their noise moves no row."""

    def place(row: tuple) -> tuple:
        exact = [() if isinstance(value, float | None) else (value,) for value in row]
        return exact, [(value,) if isinstance(value, float) else () for value in row]

    return sorted(rows, key=place)


def assert_same_rows(found: list[tuple], expected: Iterable[tuple]) -> None:
    """Compare two bags of rows, allowing fractions the error of a different summation order."""
    found = sort_rows(found)
    expected = sort_rows(expected)
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, wanted in zip(found, expected):
        assert row == wanted or all(
            map(_values_match, row, wanted)
        ), f"{row} instead of {wanted}"


def run_source_query(sql: str, folder: str) -> list[tuple]:
    """The result of a DuckDB query over the source tables in ``folder``."""
    with duckdb.connect() as database:
        for table in SOURCE_SCHEMAS:
            database.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return database.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Compare the names, types and rows of a result with those of a DuckDB query."""
    described = run_source_query(f"DESCRIBE FROM ({sql})", folder)
    columns = [(name, _SPARK_TYPES.get(kind, kind)) for name, kind, *_ in described]
    assert result.dtypes == columns, f"{result.dtypes} instead of {columns}"
    assert_same_rows(rows_of(result), run_source_query(sql, folder))


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Change session settings for the length of a ``with`` block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def like_a_huge_source(spark: SparkSession) -> Iterator[None]:
    """Make a few rows take the paths of huge tables: no broadcasts, hot keys and many ranges."""
    shuffle_everything = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 4,
    }
    with (
        settings(spark, shuffle_everything),
        patch.multiple(joins, SAMPLE_FRACTION=1.0, HOT_ROWS_IN_PAIRING=3),
        patch.multiple(graph, TIES_PER_SLICE=4),
    ):
        yield


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected
