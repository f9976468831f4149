"""Database sources and sinks over JDBC.

A database table is read in parallel chunks by key range (``partitionColumn``,
``lowerBound``, ``upperBound``, ``numPartitions``); every row lands in exactly one chunk,
as the bounds only decide the stride. No driver is bundled: the URL and driver class are
parameters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, *, table: str | None = None, query: str | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a table or the result of a query."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def partitioned_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    *,
    fetch_size: int = 10_000,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table in ``partitions`` key-range chunks of ``column`` in parallel."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append", *, batch_size: int = 10_000, properties: Mapping[str, str] | None = None) -> None:
    """Write rows to a database table; ``overwrite`` drops and recreates it, ``append`` inserts."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
