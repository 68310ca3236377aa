"""Shared helpers for reading a table as a stream and starting checkpointed queries."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lapframe.session import setting
from lapframe.sources import files

# Feed records compress 10x or more in a shuffle, so partitions of the usual advisory size decompress to gigabytes.
BATCH_TASK_BYTES = "16m"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run indefinitely at an ``interval`` such as ``"1 minute"``, or stop once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        reader = spark.readStream
        return (
            reader
            if self.files_per_batch is None
            else reader.option("maxFilesPerTrigger", self.files_per_batch)
        )

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start the query, resuming from its checkpoint in ``output_dir`` if one exists."""
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, cadence: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    files.require(spark, path)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only itself.
    glob_pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    source_path = path if files.is_directory(spark, path) else glob_pattern
    return (
        cadence.reader(spark)
        .schema(schema)
        .parquet(source_path)
        .selectExpr(*schema.names)
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    cadence: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. An interrupted batch is replayed unchanged on restart."""

    def process_with_small_partitions(batch_df: DataFrame, batch_id: int) -> None:
        with setting(
            batch_df.sparkSession,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            BATCH_TASK_BYTES,
        ):
            process_batch(batch_df, batch_id)

    return cadence.start(
        stream.writeStream.foreachBatch(process_with_small_partitions), output_dir
    )
