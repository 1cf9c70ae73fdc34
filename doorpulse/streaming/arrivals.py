"""Streaming file sources and helpers for writing streams to stored tables."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from doorpulse.sources.filesystem import HadoopPath


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder as files arrive. A single file's path is converted to a glob matching only that file."""
    if HadoopPath(spark, path).is_file():
        path = re.sub(r"(.)\Z", r"[\1]", path)
    return _create_stream_reader(spark, schema, files_per_batch).parquet(path)


def stream_ticks(spark: SparkSession) -> DataFrame:
    """Emit one micro-batch per trigger, for jobs that poll for new work."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


@dataclass(frozen=True)
class StreamSink:
    """Output path, checkpoint location and trigger settings for a stream.

    Without an ``interval`` such as ``"1 minute"``, the stream processes all available data and stops. The
    checkpoint is stored alongside the tables, so they are retained, moved or deleted together.
    """

    path: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.path}/_progress").start()


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def batch_tag(batch_id: int) -> str:
    return f"batch{batch_id}"
