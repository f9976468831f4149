"""The state of every order after all its events, and the book that the open orders make.

The events of an order must apply one after another. Their effects can be put together first, though:
what a run of events does to an order is again an effect. So runs are folded where they lie, and an order
with very many events is folded by many tasks before one puts its few remaining effects together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECT = "order string, run int, always boolean, stock string, shares long, need long, taken long"
ADDS, REPLACES, REDUCES, REMOVES = ("A", "F"), "U", ("X", "E", "C"), "D"


def order_effects(events: DataFrame) -> DataFrame:
    """What each event does to its order; events that do nothing are left out.

    An open order that holds more than ``need`` shares gives up ``taken`` of them, or is set to ``stock``
    and ``shares`` where these are given; holding less, it is closed. With ``always`` a closed order is set too.
    """
    kind, shares = F.col("message_type"), F.col("shares").cast("long")
    sets, reduces = kind.isin(*ADDS, REPLACES), kind.isin(*REDUCES)
    usable = (sets & F.col("stock").isNotNull() & shares.isNotNull()) | (reduces & shares.isNotNull()) | (kind == REMOVES)
    known = events.where(usable & F.col("order_reference_number").isNotNull() & F.col("timestamp").isNotNull())
    return known.select(
        F.col("order_reference_number").alias("order"),
        kind.isin(*ADDS, REMOVES).alias("always"),
        F.when(sets, F.col("stock")).alias("stock"),
        F.when(sets, shares).when(kind == REMOVES, 0).alias("shares"),
        F.when(reduces, F.greatest(shares, F.lit(0))).otherwise(0).alias("need"),
        F.when(reduces, shares).otherwise(0).alias("taken"),
        *["timestamp", "broker_time", "partition", "offset"],
    )


def followed_by(first: tuple, then: tuple) -> tuple:
    """The one effect (always, stock, shares, need, taken) of two in a row."""
    always, stock, shares, need, taken = first
    if then[0]:
        return then
    if shares is None:
        return (False, then[1], then[2], max(need, taken + then[3]), taken + then[4])
    if shares <= then[3]:
        return (always, None, 0, need, taken)
    if then[2] is None:
        return (always, stock, shares - then[4], need, taken)
    return (always, then[1], then[2], need, taken)


def fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One effect per order for effects sorted by order and time."""
    names = ["order", "run", "always", "stock", "shares", "need", "taken"]
    kinds = [pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    order, run, effect = None, 0, None
    for batch in batches:
        done = []
        for name, number, *step in zip(*[batch.column(n).to_pylist() for n in names]):
            if name == order:
                effect = followed_by(effect, tuple(step))
                continue
            if effect:
                done.append((order, run, *effect))
            order, run, effect = name, number, tuple(step)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names)
    if effect:
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((order, run, *effect), kinds)], names)


def open_orders(events: DataFrame) -> DataFrame:
    """``order``, ``stock`` and ``shares`` of every order that holds shares after all ``events``.

    Events apply by ``timestamp``, then ``broker_time``, ``partition`` and ``offset``, however they are stored.
    """
    by_time = ["order", "timestamp", "broker_time", "partition", "offset"]
    ranged = order_effects(events).repartitionByRange(*by_time).sortWithinPartitions(*by_time).withColumn("run", F.spark_partition_id())
    runs = ranged.select("order", "run", "always", "stock", "shares", "need", "taken").mapInArrow(fold_runs, EFFECT)
    final = runs.repartition("order").sortWithinPartitions("order", "run").mapInArrow(fold_runs, EFFECT)
    return final.where("always AND shares > 0").select("order", "stock", "shares")


def book_by_stock(orders: DataFrame) -> DataFrame:
    """Open orders and resting shares of every stock that has any."""
    return orders.groupBy("stock").agg(F.count("*").alias("open_orders"), F.sum("shares").alias("resting_shares"))
