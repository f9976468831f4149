"""Sharding by jump consistent hashing: a stable key picks its shard, without a table of ring positions.

Adding a shard moves only the rows that land in the new shard; every other row stays where it was.
All steps are built-in Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> tuple[Column, Column]:
    """The shard of ``key`` among ``shards`` shards, and among one shard more.

    A key jumps from shard to shard by a chain of draws that depends on the key alone; the last
    stop below the number of shards is its place. A null key is a key like any other.
    """
    draw = lambda at: (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(2.0**31)

    def step(state: Column, _: Column) -> Column:
        there = F.floor((state["at"] + 1) / draw(state["at"])).cast("long")
        moves = there <= shards
        return F.struct(F.when(moves, there).otherwise(state["at"]).alias("at"), F.when(moves, state["at"]).otherwise(state["before"]).alias("before"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("before"))
    chain = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)
    grown = chain["at"].cast("int")
    return F.when(grown == shards, chain["before"].cast("int")).otherwise(grown), grown


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", rows_per_bucket: int = 100_000) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard`` to every row.

    Slots are numbered in buckets of about ``rows_per_bucket`` rows, each shifted by the sizes of
    the buckets before it, so no task holds a whole shard. Rows that repeat a key share its shard
    and get a slot each. An empty table gives an empty result. Columns of these three names in the
    input are replaced.
    """
    buckets = max(1, math.ceil(docs.count() / shards / rows_per_bucket))
    keyed = docs.drop("shard", "slot", "grown_shard")
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets))
    places = F.inline(F.array(F.struct(*[c.alias(n) for c, n in zip(jump_shard(F.col(key), shards), ("shard", "grown_shard"))], bucket.alias("__bucket"))))
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.select(places).groupBy("shard", "__bucket").count().select("shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy("shard", "__bucket").orderBy(key)
    return (
        keyed.select("*", places)
        .join(offsets, ["shard", "__bucket"])
        .withColumn("slot", F.row_number().over(inside) - 1 + F.col("__offset"))
        .select(*keyed.columns, "shard", "slot", "grown_shard")
    )
