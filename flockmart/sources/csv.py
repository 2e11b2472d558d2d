"""Lossless CSV exports: every value round-trips unchanged."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from flockmart.errors import MissingTableError
from flockmart.folders import Folder, OwnedFolder

# The marker file for a complete export, and the naming pattern of Spark's part files.
_SUCCESS_MARKER = "_SUCCESS"
_PART_FILE_PATTERN = re.compile(r"part-\d+-[0-9a-f-]{36}-c\d+\.csv")

# Standard CSV: quotes are escaped by doubling; whitespace and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Write ``df`` to ``export_dir`` as CSV files with headers, and return the directory path.

    Nulls are written as unquoted empty fields and empty strings as quoted ones. The files are
    staged and then replace the previous export; ``_SUCCESS`` is absent during the swap. The old
    files move to a ``_superseded`` subdirectory, which readers skip. Other files are untouched.
    """
    target = Folder(df.sparkSession, export_dir)
    staging = OwnedFolder(target, "_staging")
    superseded = OwnedFolder(target, "_superseded")
    try:
        df.write.options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(
            staging.path
        )
        for name in filter(target.has, [_SUCCESS_MARKER, *_parts(target)]):
            target.move(name, superseded)
        for name in _parts(staging):
            staging.move(name, target)
        target.create_empty_file(_SUCCESS_MARKER)
    finally:
        staging.remove()
    return target.path


def export_matching(df: DataFrame, column: str, value: object, export_dir: str) -> str:
    """Export the rows whose ``column`` equals ``value`` exactly. Nulls never match."""
    return export_csv(df.filter(col(column) == lit(value)), export_dir)


def read_export(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    """Read the current export in ``export_dir``, failing on a header mismatch or malformed row."""
    export = Folder(spark, export_dir)
    if not export.has(_SUCCESS_MARKER):
        raise MissingTableError(f"there is no complete export in {export_dir}")
    # Spark also reads quoted empty strings as null, unless nullValue is a sentinel not in the data.
    null_sentinel = uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(export.path, pathGlobFilter="part-*.csv")


def _parts(folder: Folder) -> list[str]:
    return list(filter(_PART_FILE_PATTERN.fullmatch, folder.names()))
