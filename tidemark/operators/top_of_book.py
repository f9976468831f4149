"""The best bid and ask of every stock over time, rebuilt from order events.

1. Events are dealt out by ranges of order and time. Each range tells what it does to the order it ends with, so
   that the next one knows how that order stands. This gives every rest: a price at which an order rests for a while.
2. Time is cut into slices, so a busy stock is worked on by many tasks. A rest goes only to the slices in which it
   starts and ends. Those it spans need just the best price of all rests that span them: it is kept per span of
   1, 2, 4 ... slices, of which a long rest takes few.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.order_book import ADDS, REPLACES, followed_by, order_effects
from tidemark.session import shared_dir

CLOSED = (True, None, 0, 0, 0)
FIRST_MICROS = -62_135_596_800_000_000  # the start of year 1
LAST_MICROS = 253_402_300_800_000_000  # the end of year 9999


def priced_effects(events: DataFrame) -> DataFrame:
    """What events do to their orders, where an order also has a side and a price; sorted into numbered ranges."""
    sets = F.col("message_type").isin(*ADDS, REPLACES)
    usable = events.where(~sets | (F.col("price").isNotNull() & F.col("buy_sell_indicator").isin("B", "S")))
    # An ask is worth more the lower it is.
    worth = F.when(F.col("buy_sell_indicator") == "B", F.col("price")).otherwise(-F.col("price"))
    placed = F.struct("stock", F.col("buy_sell_indicator").alias("side"), worth.alias("worth"))
    effects = order_effects(usable.withColumn("stock", F.when(F.col("stock").isNotNull(), placed)))
    by_time = ["order", "timestamp", "broker_time", "partition", "offset"]
    ranged = effects.repartitionByRange(*by_time).sortWithinPartitions(*by_time).withColumn("run", F.spark_partition_id())
    micros = F.unix_micros(F.col("timestamp").cast("timestamp")).alias("time")
    return ranged.select("run", "order", micros, "always", "stock.stock", "stock.side", "stock.worth", "shares", "need", "taken")


def steps(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Order, time and effect of each row; what an effect sets is a tuple of stock, side, worth and time."""
    for _, order, time, always, stock, side, worth, shares, need, taken in zip(*[c.to_pylist() for c in batch.columns]):
        yield order, time, (always, None if stock is None else (stock, side, worth, time), shares, need, taken)


def last_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per range: its first and last order, and what the range does to the last one."""
    run = first = last = effect = None
    for batch in batches:
        if batch.num_rows and run is None:
            run = batch.column(0)[0].as_py()
        for order, _, step in steps(batch):
            first = order if effect is None else first
            effect = followed_by(effect, step) if effect and order == last else step
            last = order
    if effect:
        always, placed, shares, need, taken = effect
        stock, side, worth, since = placed or (None,) * 4
        row = dict(run=run, first=first, last=last, always=always, stock=stock, side=side, worth=worth, since=since, shares=shares, need=need, taken=taken)
        kinds = dict(zip(row, [pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.float64(), *[pa.int64()] * 4]))
        yield pa.RecordBatch.from_pylist([row], pa.schema(list(kinds.items())))


def rests(events: DataFrame) -> DataFrame:
    """Every time span in which an open order rests at one price: ``stock, side, worth, since, until``.

    ``until`` is null for an order that is never closed.
    """
    shared_dir(events.sparkSession)
    effects = priced_effects(events).checkpoint()
    ends = "run int, first string, last string, always boolean, stock string, side string, worth double, since long, shares long, need long, taken long"
    # One row per range, whatever the number of events.
    runs = effects.mapInArrow(last_orders, ends).orderBy("run").collect()
    runs_first = {run["run"]: run["first"] for run in runs}
    opening, goes_on, order, state = {}, set(), None, CLOSED
    for before, run in zip([None, *runs], runs):
        if before and before["last"] == run["first"]:
            goes_on.add(before["run"])
        opening[run["run"]] = (order, state)
        placed = None if run["stock"] is None else (run["stock"], run["side"], run["worth"], run["since"])
        state = followed_by(state if run["last"] == order else CLOSED, (run["always"], placed, run["shares"], run["need"], run["taken"]))
        order = run["last"]

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["stock", "side", "worth", "since", "until"], [pa.string(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
        rest = lambda state: state[1] if state[2] > 0 else None
        run, order, state = None, None, CLOSED
        for batch in batches:
            done = []
            if batch.num_rows and run is None:
                run = batch.column(0)[0].as_py()
                order, state = opening[run]
                if order != runs_first[run]:
                    order, state = None, CLOSED
            for name, time, step in steps(batch):
                if name != order:
                    if rest(state):
                        done.append((*rest(state), None))
                    order, state = name, CLOSED
                before, state = rest(state), followed_by(state, step)
                if before and before != rest(state) and before[3] < time:
                    done.append((*before, time))
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names)
        if rest(state) and run not in goes_on:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*rest(state), None), kinds)], names)

    return effects.mapInArrow(replay, "stock string, side string, worth double, since long, until long")


def best_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best bid and ask after each moment that changes one, for changes sorted by stock, slice and time.

    Changes without a time tell how a slice begins.
    """
    names, kinds = ["stock", "time", "best_bid", "best_ask"], [pa.string(), pa.int64(), pa.float64(), pa.float64()]
    place = moment = None
    heaps, resting, shown = {}, {}, (None, None)

    def best(side: str) -> float | None:
        heap = heaps[side]
        while heap and not resting.get((side, -heap[0])):
            resting.pop((side, -heappop(heap)), None)
        return -heap[0] if heap else None

    def settle() -> Iterator[tuple]:
        nonlocal shown
        bid, ask = best("B"), best("S")
        now = (bid, None if ask is None else -ask)
        if moment is not None and now != shown:
            yield (place[0], moment, *now)
        shown = now

    for batch in batches:
        found = []
        for stock, part, time, side, worth, change in zip(*[c.to_pylist() for c in batch.columns]):
            if place != (stock, part) or moment != time:
                if place:
                    found += settle()
                if place != (stock, part):
                    place, heaps, resting, shown = (stock, part), {"B": [], "S": []}, {}, (None, None)
                moment = time
            if (side, worth) not in resting:
                heappush(heaps[side], -worth)
            resting[side, worth] = resting.get((side, worth), 0) + change
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names)
    if place:
        found = list(settle())
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], k) for i, k in enumerate(kinds)], names)


def top_of_book(events: DataFrame, slice_seconds: int = 600) -> DataFrame:
    """``stock, timestamp, best_bid, best_ask`` at every event time that changes a best price.

    ``events`` are decoded order events without retries, in any order. Events of one time take effect together.
    Orders are not matched, so a bid may exceed the ask.
    """
    length = slice_seconds * 1_000_000
    levels = ((LAST_MICROS - FIRST_MICROS) // length).bit_length()
    part = lambda time: F.expr(f"({time} - {FIRST_MICROS}L) div {length}L")
    spans = rests(events).withColumn("first", part("since")).withColumn("last", F.coalesce(part("until"), F.lit(1 << levels))).checkpoint()

    change = lambda part, time, by: F.struct(F.col(part).alias("part"), time.alias("time"), F.lit(by).alias("change"))
    start, end, carried = change("first", F.col("since"), 1), change("last", F.col("until"), -1), change("last", F.lit(None).cast("long"), 1)
    moves = F.when(F.col("until").isNull(), F.array(start)).when(F.col("first") == F.col("last"), F.array(start, end)).otherwise(F.array(start, carried, end))
    changes = spans.select("stock", "side", "worth", F.inline(moves))

    # Of the slices in between, a level's first one is taken if odd, and its last one if even; pairs go to the next level.
    sizes = F.sequence(F.lit(0), F.lit(levels))
    between = spans.where("last - first > 1").select("stock", "side", "worth", "first", "last", F.explode(sizes).alias("level"))
    between = between.selectExpr("stock", "side", "worth", "level", "shiftright(first, level) + 1 AS low", "shiftright(last, level) AS high").where("low < high")
    taken = F.array_compact(F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1)))
    covers = between.select("stock", "side", "worth", "level", F.explode(taken).alias("node")).groupBy("stock", "side", "level", "node").agg(F.max("worth").alias("worth"))
    active = changes.select("stock", "part").distinct().select("stock", "part", F.explode(sizes).alias("level")).withColumn("node", F.expr("shiftright(part, level)"))
    held = active.join(covers, ["stock", "level", "node"]).groupBy("stock", "part", "side").agg(F.max("worth").alias("worth"))

    columns = ["stock", "part", "time", "side", "worth", "change"]
    every = changes.select(*columns).union(held.select("stock", "part", F.lit(None).cast("long"), "side", "worth", F.lit(1)))
    swept = every.repartition("stock", "part").sortWithinPartitions("stock", "part", "time")
    found = swept.mapInArrow(best_prices, "stock string, time long, best_bid double, best_ask double")
    return found.select("stock", F.timestamp_micros("time").cast("timestamp_ntz").alias("timestamp"), "best_bid", "best_ask")
