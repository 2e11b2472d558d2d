"""Replay a stored log as a stream to backfill or test a job."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from flockmart.operators.joins import is_small, get_shuffle_partitions
from flockmart.scratch import create_scratch_dir
from flockmart.streaming.runner import read_extracts


class ExtractReplayer:
    """Replays one source table via a landing directory under Spark's shared checkpoint folder."""

    def __init__(self, spark: SparkSession, table: str):
        self._table = table
        self._inbox = create_scratch_dir(spark, "inbox")

    def deliver(self, df: DataFrame, order_by: list[str], batches: int) -> DataFrame:
        """Append ``df`` as files and return a stream that reads them ordered by ``order_by``."""
        spark = self._inbox.spark
        existing_files = set(self._inbox.names())
        files_per_batch = 1 if is_small(df) else get_shuffle_partitions(spark)
        # The input partition ID breaks ties, so that duplicate rows can be split across partitions.
        tagged_df = df.withColumn("_origin", spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            batches * files_per_batch, *order_by, "_origin"
        )
        partitioned_df.drop("_origin").write.mode("append").parquet(self._inbox.path)

        # The file source orders by modification time, but a write finishes its files in any order.
        new_files = sorted(set(self._inbox.names()) - existing_files)
        for mtime_ms, name in enumerate(new_files, start=time.time_ns() // 1_000_000):
            self._inbox.set_modified(name, mtime_ms)
        return read_extracts(spark, self._table, self._inbox.path, files_per_batch)
