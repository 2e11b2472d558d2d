"""Streaming reader for extract files and the base class for micro-batch jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flockmart.folders import Folder
from flockmart.operators.conform import project
from flockmart.schemas import SOURCE_SCHEMAS


def read_extracts(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source table's declared schema.

    Spark reads a missing column as null, which a merge would treat as an update. If files already
    exist, the schema of one is therefore validated first, and a missing column raises an error.
    """
    if any(name[0] not in "._" for name in Folder(spark, folder).names()):
        project(spark.read.parquet(folder), SOURCE_SCHEMAS[table])
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for jobs that update their state one micro-batch at a time."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter and project the stream. Unlike per-batch work, this is pushed down to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Process a prepared micro-batch. A failed batch is replayed with the same name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the state after the batches processed so far."""

    def start(
        self, stream: DataFrame, checkpoint_dir: str, **trigger: object
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in ``checkpoint_dir``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(batch, f"{query_id or checkpoint_dir}/{batch_id}")

        writer = self.prepare(stream).writeStream.option(
            "checkpointLocation", checkpoint_dir
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(process_batch)
            .start()
        )

    def run(self, stream: DataFrame, checkpoint_dir: str) -> None:
        """Process all available data, then stop."""
        self.start(stream, checkpoint_dir, availableNow=True).awaitTermination()
