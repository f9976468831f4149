"""Backtest of historical VaR: each day's P&L against the VaR of all days before it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LowTail:
    """The value at position ``floor(share * n)`` of ``n`` values, kept up as values come in.

    Two heaps part the values at that position, so a new one costs no sorting.
    """

    def __init__(self, share: float) -> None:
        self.share, self.low, self.high = share, [], []  # low holds negated values, its greatest on top

    def __len__(self) -> int:
        return len(self.low) + len(self.high)

    def add(self, value) -> None:
        if self.low and value < -self.low[0]:
            heappush(self.low, -value)
        else:
            heappush(self.high, value)
        wanted = min(math.floor(self.share * len(self)) + 1, len(self))
        while len(self.low) > wanted:
            heappush(self.high, -heappop(self.low))
        while len(self.low) < wanted:
            heappush(self.low, -heappop(self.high))

    def value(self):
        return -self.low[0] if self.low else None


def var_backtest(daily: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add ``days_before``, ``var`` and ``breach`` to P&L totals (``portfolio_id``, ``business_date``, ``total_pnl``).

    ``daily`` has one row per book and day, so a book has no more rows than the calendar has days. ``var`` is
    the historical VaR of the book's earlier days, null on the first; a total below it is a breach.
    """
    tail = 1.0 - confidence

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, seen = None, LowTail(tail)
        for batch in batches:
            before, limits, breaches = [], [], []
            for name, total in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if name != book:
                    book, seen = name, LowTail(tail)
                limit = seen.value()
                before.append(len(seen))
                limits.append(limit)
                breaches.append(None if limit is None else total < limit)
                seen.add(total)
            added = [pa.array(before, pa.int64()), pa.array(limits, batch.column(2).type), pa.array(breaches, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "days_before", "var", "breach"])

    columns = daily.select("portfolio_id", "business_date", F.col("total_pnl").cast("decimal(38,2)"))
    by_day = columns.repartition("portfolio_id").sortWithinPartitions("portfolio_id", "business_date")
    return by_day.mapInArrow(replay, "portfolio_id long, business_date date, total_pnl decimal(38,2), days_before long, var decimal(38,2), breach boolean")
