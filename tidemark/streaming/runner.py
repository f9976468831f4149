"""Running a streaming query to the end of its available input, and closing its last windows.

Each query reads a file or topic source as a stream, writes to a sink folder and keeps
its progress in a checkpoint folder, so a stopped query restarted with the same
checkpoint neither loses nor repeats rows. ``availableNow`` processes everything present
at start, in micro-batches, and stops.

Append-mode window aggregations emit a window only once the watermark has passed its end,
so the last windows of a bounded input are still open when the input ends. A job that is
told its input has ended sends an end-of-input marker through a control stream of its own
(:class:`EndOfInput`): the marker's event time lies past every window, so the next
micro-batches move the watermark beyond all of them and emit the rest, exactly once and
without reading the input again. The marker's own window never closes, so it never
reaches the output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint folders of one streaming job."""

    sink: str
    checkpoint: str


def paths(root: str, name: str) -> StreamPaths:
    return StreamPaths(sink=f"{root}/{name}/table", checkpoint=f"{root}/{name}/checkpoint")


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files of a folder (those matching ``glob`` when given) read as a stream with a fixed schema.

    New files landing in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """An input table as a stream, whether ``<folder>/<table>.parquet`` is one file or a folder of files.

    The path is a pattern, which Spark resolves to either.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}.parque[t]")


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A topic read as a stream with its metadata columns (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process all available input, wait for it to stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def run_until(writer: DataStreamWriter, checkpoint: str, passed: Callable[[dict], bool], wait_s: float = 0.1) -> StreamingQuery:
    """Like :func:`run_available`, but stop early once ``passed`` is true of a micro-batch's observed metrics."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    while not query.awaitTermination(wait_s):
        progress = query.lastProgress
        if progress and passed(progress.observedMetrics):
            query.stop()
            break
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_folder(stream: DataFrame, p: StreamPaths, fmt: str = "parquet", output_mode: str = "append") -> StreamingQuery:
    """Write a stream to a folder sink, exactly once per micro-batch through the checkpoint."""
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("path", p.sink)
    return run_available(writer, p.checkpoint)


@dataclass(frozen=True)
class EndOfInput:
    """A control folder streamed beside the input; one marker row in it closes every window."""

    folder: str
    schema: T.StructType

    def prepare(self, spark: SparkSession) -> None:
        """Create the (empty) control folder, so the stream can be defined before any marker."""
        spark.createDataFrame([], self.schema).write.mode("append").parquet(self.folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        return file_stream(spark, self.folder, self.schema)

    def send(self, spark: SparkSession, row: tuple) -> None:
        """Land the marker row as a new file of the control folder."""
        spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(self.folder)


def with_end_marker(stream: DataFrame, control: DataFrame, flag: str = "_end") -> DataFrame:
    """The input stream and the control stream as one, rows flagged by origin."""
    return stream.withColumn(flag, F.lit(False)).unionByName(control.withColumn(flag, F.lit(True)))
