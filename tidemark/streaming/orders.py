"""Streaming jobs over the order-book topic: typed ingest and stream-static enrichment.

Offline, the topic is a folder of files with the topic's columns; with the Kafka
connector present, :func:`tidemark.streaming.runner.kafka_stream` gives the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import orders
from tidemark.plans.orders import EVENT_COLUMNS, message_types
from tidemark.schemas import TOPIC_SCHEMA
from tidemark.session import run_dir, utc_session
from tidemark.streaming import runner


def topic_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return runner.table_stream(spark, sf_dir, "order_topic", TOPIC_SCHEMA)


def ingest_job(stream: DataFrame, p: runner.StreamPaths) -> DataFrame:
    """Append every topic row decoded into the events table; returns the table."""
    runner.append_to_folder(orders.decode_events(stream), p)
    return stream.sparkSession.read.parquet(p.sink).select(*EVENT_COLUMNS)


def ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every topic row into the events table, exactly once through the checkpoint."""
    utc_session(spark)
    return ingest_job(topic_stream(spark, sf_dir), runner.paths(run_dir(spark, "order_ingest"), "events"))


def enrich_job(stream: DataFrame, lookup: DataFrame, p: runner.StreamPaths) -> DataFrame:
    """Join each micro-batch of decoded JSON-object events with the static lookup and append."""
    raw = orders.decode_events(stream, keep_raw=True).where(F.col("_is_object"))
    enriched = orders.enrich_events(raw.select(*EVENT_COLUMNS), lookup)
    runner.append_to_folder(enriched, p)
    return stream.sparkSession.read.parquet(p.sink)


def enrich_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich streaming order events with the static message-type lookup as they arrive."""
    utc_session(spark)
    return enrich_job(topic_stream(spark, sf_dir), message_types(spark, sf_dir), runner.paths(run_dir(spark, "order_enrich"), "enriched"))
