"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flockmart.errors import FlockmartError
from flockmart.folders import Folder, OwnedFolder

# A function that materializes a DataFrame: ``checkpoint`` or ``Scratch.save``.
SaveFn = Callable[[DataFrame], DataFrame]

# String keys account for most of a table's size, and Spark's default codec compresses them poorly.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise FlockmartError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flockmart-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a uniquely named directory under the shared root."""
    return OwnedFolder(Folder(spark, shared_root(spark)), prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, for results needed after their job ends."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


class Scratch:
    """Temporary Parquet tables that are removed when the ``with`` block exits.

    Unlike a checkpoint, a saved table supports column pruning and has size statistics, which
    Spark uses to choose the strategy for downstream joins.

    Args:
        compact: Use slower but stronger compression than the session's default codec.
    """

    def __init__(self, spark: SparkSession, *, compact: bool = False):
        self._compression = COMPRESSION if compact else None
        self._folder = create_scratch_dir(spark, "scratch")
        self._numbers = count(1)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        path = self._folder.path_of(f"table-{next(self._numbers)}")
        rows.write.parquet(path, compression=self._compression)
        return self._folder.spark.read.schema(rows.schema).parquet(path)

    def save_in_buckets(
        self, rows: DataFrame, keys: list[str], num_buckets: int
    ) -> DataFrame:
        """Like :meth:`save`, but bucketed so joins and aggregations on ``keys`` avoid a shuffle.

        Spark reads bucketing metadata only from its catalog, so the files are briefly registered
        as an external table with a random name.
        """
        spark = rows.sparkSession
        table_number = next(self._numbers)
        table_name = f"{self._folder.name}_{table_number}".replace("-", "_")
        path = self._folder.address_of(f"table-{table_number}")
        writer = rows.write.bucketBy(num_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=COMPRESSION
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def save_and_count(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`save`, but also return the row count, computed in the same pass."""
        observation = Observation()
        saved_df = self.save(rows.observe(observation, F.count("*").alias("rows")))
        return saved_df, observation.get["rows"]

    def together(self, saved_dfs: list[DataFrame]) -> DataFrame:
        """Union saved tables that share a schema by reading their files in a single scan."""
        files = [unquote(uri) for df in saved_dfs for uri in df.inputFiles()]
        return self._folder.spark.read.schema(saved_dfs[0].schema).parquet(*files)
