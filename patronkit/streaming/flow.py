"""Shared streaming utilities: a checkpointed pipeline base class and table replay for backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from patronkit.operators.sizing import estimate_size_bytes
from patronkit.sources.schemas import SCHEMAS
from patronkit.sources.shop import table_path
from patronkit.storage.tables import Table
from patronkit.storage.workspace import temporary_steps

REPLAY_BATCHES = 3
REPLAY_FILE_BYTES = 4 * 1024 * 1024


class MicroBatchPipeline(ABC):
    """Base class for streaming pipelines that update tables in `folder` on each micro-batch.

    Batch n writes version n + 1 of each table and reads only earlier versions; version 0 holds the
    initial state. Spark retries an interrupted batch with the same batch ID and committed versions
    are never rewritten, so a restart neither loses nor duplicates rows.
    """

    output_mode = "append"

    def __init__(self, folder: str, stream: DataFrame):
        self.folder = folder
        self.spark = stream.sparkSession
        self._stream = stream

    def seed(self) -> None:
        """Write version 0. Override in pipelines that have an initial state."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write the changes from one micro-batch as `version` of the pipeline's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the pipeline's main table."""

    def writer(self) -> DataStreamWriter:
        """Seed the tables and return a configured stream writer. The caller sets the trigger."""
        self.seed()
        return (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._run_batch)
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.writer().trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(self.spark):
            self.apply(batch_df, batch_id + 1)


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as about `num_batches` micro-batches to backfill a pipeline.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into more
    files and staged under `folder`.
    """
    path = table_path(data_dir, table)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    if len(df.inputFiles()) < num_batches:
        staging_table = Table(spark, f"{folder}/replayed/{table}")
        if not staging_table.exists():
            files_per_batch = 1 + estimate_size_bytes(df) // (
                num_batches * REPLAY_FILE_BYTES
            )
            staging_table.publish(df.repartition(num_batches * files_per_batch))
        path = staging_table.latest()
        df = staging_table.read(SCHEMAS[table])
    return read_parquet_stream(
        spark, path, table, ceil(len(df.inputFiles()) / num_batches)
    )
