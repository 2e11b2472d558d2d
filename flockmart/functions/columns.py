"""Helpers for quoting and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword, for use in ``select`` and ``agg``."""
    return [
        (expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in expressions.items()
    ]
