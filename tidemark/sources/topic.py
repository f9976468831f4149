"""Message topics as tables: read with metadata columns, publish rows as messages.

Offline a topic is a folder of files holding ``key, value, topic, partition, offset,
timestamp, timestampType``; with the Kafka connector on the class path the same columns
come from the broker. Publishing writes ``key, value`` (and optionally ``partition``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import TOPIC_SCHEMA


def topic_scan(spark: SparkSession, path: str | None = None, *, kafka: Mapping[str, str] | None = None) -> DataFrame:
    """A topic read in batch: from a folder of topic files, or from Kafka with the given options."""
    if kafka is not None:
        reader = spark.read.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    if path is None:
        raise ValueError("give a folder or Kafka options")
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def publish(messages: DataFrame, path: str | None = None, *, kafka: Mapping[str, str] | None = None) -> None:
    """Publish ``key, value`` rows: one Parquet message folder append, or one Kafka record each."""
    if kafka is not None:
        writer = messages.select("key", "value").write.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if path is None:
        raise ValueError("give a folder or Kafka options")
    messages.write.mode("append").parquet(path)
