"""Shared streaming utilities: the file source, the append and upsert sinks, and the job runner.

No stream sets a watermark, because rows arrive months late and must still be included. Each job checkpoints
to its own folder, and both sinks are idempotent, so a restart causes no data loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rostermark.sources import schemas
from rostermark.sources.filesystem import get_file_size
from rostermark.sources.inputs import Inputs
from rostermark.sources.keyed_table import KeyedTable
from rostermark.sources.scratch import create_scratch_path

# Limits the micro-batch size when processing a backlog.
FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a callable that reads their output."""

    writers: list[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start all queries, using ``every`` as the processing-time trigger interval."""
        return [writer.trigger(processingTime=every).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Run the queries sequentially on the files that arrived since the last run, and return the result."""
        for writer in self.writers:
            streaming_query = writer.trigger(availableNow=True).start()
            try:
                streaming_query.awaitTermination()
            finally:
                streaming_query.stop()
        return self.result()


def resolve_job_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a job's checkpoint and output folder. Without ``output_dir``, each run gets a new scratch path."""
    return f"{output_dir or create_scratch_path(spark, 'warehouse')}/streams/{name}"


def read_input_stream(
    inputs: Inputs, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an input table's Parquet files as a stream, using its declared schema."""
    path = f"{inputs.folder}/{table}.parquet"
    if get_file_size(inputs.spark, path) is not None:
        # The file source treats a plain path as a directory, so use a glob pattern for a single file.
        path = f"{inputs.folder}/{{{table}.parquet}}"
    reader = inputs.spark.readStream.schema(schemas.INPUTS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def build_foreach_batch_writer(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes new or updated rows to ``process_batch``. A retried batch keeps its batch ID."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/progress/result")


def build_append_job(
    stream_df: DataFrame, folder: str, name: str, *partition_by: str
) -> StreamJob:
    """Build a job that appends each row exactly once to the Parquet folder ``name``."""
    path = f"{folder}/{name}"
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/progress/{name}"
    )
    writer = writer.partitionBy(*partition_by)
    return StreamJob(
        [writer],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def build_upsert_job(
    aggregated_df: DataFrame, keys: list[str], folder: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into the ``result`` table, writing only changed rows."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/result", aggregated_df.schema, keys
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, batch_id)
        table.expire()

    return StreamJob(
        [build_foreach_batch_writer(aggregated_df, folder, upsert_batch)], table.read
    )
