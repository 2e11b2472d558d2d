"""Tests for the common store contract on Parquet and JDBC, and for backend-specific behavior."""

from pathlib import Path

import pytest
from flockmart.errors import (
    ConcurrentWriteError,
    MissingTableError,
)
from flockmart.sources.catalog import CatalogSource
from flockmart.sources.parquet import ParquetStore
from tests.support import rows_of


@pytest.fixture(params=["store", "jdbc"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id string, v string")


def test_staged_rows_are_audited_before_becoming_visible_to_readers(
    spark, tmp_path, pairs
):
    reader = ParquetStore(spark, tmp_path)
    audit_snapshots = []
    reader.append("t", pairs(("1", "old")))

    def audit(table, staged_df):
        audit_snapshots.append((rows_of(staged_df), rows_of(reader.read(table))))

    ParquetStore(spark, tmp_path, audit).upsert("t", pairs(("1", "new")), ["id"])
    assert audit_snapshots == [([("1", "new")], [("1", "old")])]
    assert rows_of(reader.read("t")) == [("1", "new")]


def test_uncommitted_write_is_ignored_and_listed_as_unused(store, pairs):
    store.append("t", pairs(("1", "a")))
    uncommitted_path = Path(store.folder("t").current()[0]).with_name(
        f"000000002-whole-{'f' * 32}"
    )
    pairs(("1", "half")).write.parquet(str(uncommitted_path))
    store.append("t", pairs(("2", "b")))
    assert rows_of(store.read("t")) == [("1", "a"), ("2", "b")]
    assert store.folder("t").unused() == [str(uncommitted_path)]


def test_run_removes_only_its_own_outdated_versions(spark, tmp_path, pairs):
    ParquetStore(spark, tmp_path).replace("t", pairs(("1", "earlier run")))
    store = ParquetStore(spark, tmp_path)
    for value in "abcd":
        store.replace("t", pairs(("1", value)))
    unused_df = spark.read.parquet(*store.folder("t").unused())
    assert rows_of(unused_df) == [("1", "c"), ("1", "earlier run")]


def test_write_is_rejected_when_concurrent_writer_commits_first(spark, tmp_path, pairs):
    concurrent_writer = ParquetStore(spark, tmp_path)
    slow_writer = ParquetStore(
        spark,
        tmp_path,
        lambda table, _: concurrent_writer.append(table, pairs(("1", "a"))),
    )
    with pytest.raises(ConcurrentWriteError):
        slow_writer.append("t", pairs(("2", "b")))
    assert rows_of(slow_writer.read("t")) == [("1", "a")]


def test_catalog_source_reads_registered_tables(spark, pairs):
    pairs(("1", "a")).createOrReplaceGlobalTempView("listed")
    source = CatalogSource(spark).within("global_temp")
    assert rows_of(source.read("listed")) == [("1", "a")]
    with pytest.raises(MissingTableError):
        source.read("unlisted")
