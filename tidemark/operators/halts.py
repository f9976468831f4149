"""A circuit breaker on a stream of prices: a symbol that jumps too far is halted for a while."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

NEVER = -(2**63)
HALT_COLUMNS = ["seq", "symbol", "halted_at", "halted_until", "reference_price", "price"]


def price_halts(ticks: DataFrame, threshold: float, length: dt.timedelta) -> DataFrame:
    """One row per halt of a stream of priced ticks (``symbol, seq, received_at, timestamp_ms, price``).

    A tick counts if it is newer than the last that did and its symbol isn't halted. A counted price further than
    the share ``threshold`` from the one before halts the symbol for ``length`` from the tick's receipt; after a halt
    the first price is taken as it is. Ticks of a micro-batch may come in any order, micro-batches in order of receipt.
    What is kept between them is one row per symbol.
    """
    pause = length // dt.timedelta(microseconds=1)

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        reference, counted, until = state.get if state.exists else (0.0, NEVER, NEVER)  # a reference of 0 is none
        ticks, halts = pd.concat(list(frames)).sort_values(["received", "seq"]), []
        for seq, received, time, price in zip(*[ticks[c].tolist() for c in ("seq", "received", "timestamp_ms", "price")]):
            if received < until or time <= counted:
                continue
            counted = time
            if reference and abs(price - reference) > threshold * reference:
                halts.append((seq, key[0], received, received + pause, reference, price))
                reference, until = 0.0, received + pause
            else:
                reference = price
        state.update((reference, counted, until))
        if halts:
            yield pd.DataFrame(halts, columns=HALT_COLUMNS)

    columns = ticks.select("symbol", "seq", F.unix_micros("received_at").alias("received"), "timestamp_ms", "price")
    found = columns.groupBy("symbol").applyInPandasWithState(
        watch,
        "seq long, symbol string, halted_at long, halted_until long, reference_price double, price double",
        "reference double, counted long, until long",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return found.withColumns({c: F.timestamp_micros(c) for c in ("halted_at", "halted_until")})
