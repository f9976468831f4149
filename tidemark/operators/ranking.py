"""Exact positions in an order, and gap-free row numbers, without funnelling rows into one task.

Both deal rows out by ranges of the sort key and add up how many rows the earlier ranges hold, so no
task ever works on more than its own range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_LOCAL_BITS = (1 << 33) - 1


def _default_buckets(df: DataFrame) -> int:
    """Range buckets: at least the shuffle partitions, and as many as the input has splits."""
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        splits = 1
    return max(1, configured, splits)


def row_ordinal(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "ordinal",
    start: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` with no gap or repeat.

    Rows tied on every sort key get distinct consecutive numbers in an unspecified order.
    The numbered buckets are stored once in the shared folder: a second evaluation could sample
    other range borders.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n_buckets = buckets or _default_buckets(df)
    ranged = (
        df.repartitionByRange(n_buckets, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_tm_bucket", F.spark_partition_id())
        .withColumn("_tm_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .checkpoint()
    )
    sizes = ranged.groupBy("_tm_bucket").agg(F.count(F.lit(1)).alias("_tm_size"))
    offsets = sizes.select(
        "_tm_bucket",
        (F.sum("_tm_size").over(Window.orderBy("_tm_bucket")) - F.col("_tm_size")).alias("_tm_offset"),
    )
    # One row per bucket: the bucket count is fixed by the caller, not by the data.
    numbered = ranged.join(F.broadcast(offsets), "_tm_bucket").withColumn(
        name, F.col("_tm_offset") + F.col("_tm_local") + F.lit(start)
    )
    return numbered.drop("_tm_bucket", "_tm_local", "_tm_offset")


def rank_for_confidence(n: int, confidence: float) -> int:
    """Zero-based position ``floor((1 - c) * n)`` of historical VaR, in double arithmetic."""
    if not 0.0 <= confidence <= 1.0:
        raise ValueError(f"confidence must lie in [0, 1], got {confidence}")
    return int(math.floor((1.0 - confidence) * n))


def values_at(
    values: DataFrame, keys: Sequence[str], column: str, positions: Mapping[str, Callable[[Column], Column]], copies: str | None = None
) -> DataFrame:
    """Per group of ``keys``: its number of rows ``n``, and the value of ``column`` at each of ``positions``.

    A position is given as a function of ``n``, counts from 0 in ascending order and gives a column of its
    own name, null where the group has no such position. With ``copies`` a row stands for so many equal ones.

    Equal values are counted first, so neither a hot group nor a frequent value is ever sorted row by row. The
    distinct ones are dealt out by ranges, the ranges' sums tell which range holds a position, and only
    those ranges are added up value by value. A null key is a group like any other.
    """
    shared_dir(values.sparkSession)
    group = F.struct(*[F.col(k) for k in keys]).alias("group")
    counts = values.groupBy(group, F.col(column).alias("value")).agg(F.sum(copies or F.lit(1)).cast("long").alias("copies"))
    ranged = counts.repartitionByRange("group", "value").withColumn("range", F.spark_partition_id()).checkpoint()

    whole = Window.partitionBy("group")
    spans = ranged.groupBy("group", "range").agg(F.sum("copies").alias("rows"))
    spans = spans.select("group", "range", "rows", F.sum("rows").over(whole).alias("n"), (F.sum("rows").over(whole.orderBy("range")) - F.col("rows")).alias("before"))
    # The first position is always looked up, so that every group has a row.
    wanted = F.array(F.lit(0).cast("long"), *[position(F.col("n")).cast("long") for position in positions.values()])
    held = spans.where(F.exists(wanted, lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("rows"))))

    upto = F.col("before") + F.sum("copies").over(Window.partitionBy("group", "range").orderBy("value"))
    placed = ranged.join(held.select("group", "range", "n", "before"), ["group", "range"]).withColumn("upto", upto)
    at = lambda k: F.max(F.when((k >= F.col("upto") - F.col("copies")) & (k < F.col("upto")), F.col("value")))
    found = placed.groupBy("group", "n").agg(*[at(position(F.col("n"))).alias(name) for name, position in positions.items()])
    return found.select(*[F.col(f"group.{k}").alias(k) for k in keys], "n", *positions)


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused intermediate result in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
