"""Tests for CSV exports."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flockmart.sources.csv import export_csv, export_matching, read_export
from tests.support import rows_of


def test_round_trips_edge_case_text(spark, tmp_path):
    # Synthetic text that exercises CSV parser edge cases.
    fragments = [
        "",
        " ",
        "\t",
        "\r",
        "\n",
        '"',
        ",",
        "\\",
        "#",
        "\0",
        "\ufeff",
        "a",
        "🙏",
    ]
    texts = [
        None,
        "Null",
        "007",
        "x" * 50_000,
        *map("".join, product(fragments, repeat=3)),
    ]
    df = spark.createDataFrame(
        [(text, 1, text) for text in texts], "a string, n int, z string"
    )
    export_csv(df, tmp_path)
    assert rows_of(read_export(spark, tmp_path, df.schema)) == rows_of(df)


def test_export_writes_standard_csv(spark, tmp_path):
    row = (
        None,
        "",
        'say "hi", twice',
        date(2024, 1, 5),
        datetime(2023, 3, 12, 2, 30, 0, 7),
    )
    df = spark.createDataFrame(
        [row], "a string, b string, c string, d date, e timestamp_ntz"
    )
    (file,) = Path(export_csv(df.coalesce(1), tmp_path)).glob("*.csv")
    assert file.read_text().splitlines() == [
        "a,b,c,d,e",
        ',"","say ""hi"", twice",2024-01-05,2023-03-12 02:30:00.000007',
    ]


def test_filtered_export_overwrites_previous_export(spark, tmp_path):
    statuses = [(1, "Active"), (2, "active"), (3, "Active "), (4, None)]
    df = spark.createDataFrame(statuses, "id int, status string")
    export_csv(df, tmp_path)
    export_matching(df, "status", "Active", tmp_path)
    for recursive in (False, True):
        reader = spark.read.options(header=True, recursiveFileLookup=recursive)
        result_df = reader.csv(str(tmp_path), df.schema)
        assert rows_of(result_df) == [(1, "Active")]


def test_preserves_unrelated_files_and_keeps_previous_export_on_failure(
    spark, tmp_path
):
    df = spark.range(2)
    unrelated_file = tmp_path / "someone-elses.csv"
    unrelated_file.write_text("not ours")
    export_csv(df, tmp_path)
    files_before = sorted(tmp_path.iterdir())
    with pytest.raises((PySparkException, Py4JJavaError), match="on purpose"):
        export_csv(df.selectExpr("string(raise_error('on purpose'))"), tmp_path)
    assert (
        sorted(tmp_path.iterdir()) == files_before
        and unrelated_file.read_text() == "not ours"
    )
    assert rows_of(read_export(spark, tmp_path, df.schema)) == [(0,), (1,)]
