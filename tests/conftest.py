"""Shared fixtures for the Spark session and source data folders."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from flockmart.session import build_session
from flockmart.sources.parquet import ParquetStore
from tests import odd_source
from tests.support import data_folder, like_a_huge_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks, as on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """The sample source with 3,000 people."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """The sample source with 30,000 people."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """A small source in which nearly every value is an edge case."""
    return odd_source.write(tmp_path_factory.mktemp("odd"), odd_source.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    """A source whose tables have no rows."""
    return odd_source.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with like_a_huge_source(spark):
        yield
