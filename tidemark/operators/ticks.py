"""Tick-feed messages: parse, classify, normalise, deduplicate, sample and roll up.

A feed row is ``seq, feed, received_at, message`` with ``message`` raw JSON text. A
message is a *tick* when it is a JSON object with a non-empty text ``s`` (symbol) and a
whole-number ``t`` (epoch milliseconds). Values are read from a parsed VARIANT so their
JSON kind is known: a price may be a JSON number or text holding a decimal number.
Every operator here is row-wise or a grouped aggregate, so each serves batch and stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import epoch_millis_to_instant, epoch_millis_to_wall
from tidemark.functions.numbers import is_json_object, json_boolean, json_number_or_text, json_text, json_whole_number, json_whole_numbers, stable_sum, whole_json
from tidemark.operators.asof import as_of_join
from tidemark.operators.ranking import values_at
from tidemark.operators.relational import compute_once
from tidemark.session import shared_dir

# Short keys of each feed and their names.
FEED_KEYS = {
    "crypto": {"p": "price", "q": "quantity", "dc": "daily_change_pct", "dd": "daily_diff", "ppms": "ppms"},
    "forex": {"a": "ask", "b": "bid", "dc": "daily_change_pct", "dd": "daily_diff", "ppms": "ppms"},
    "us": {"p": "price", "v": "volume", "c": "condition", "dp": "dark_pool", "ms": "market_status"},
    "us-quote": {"ap": "ask_price", "as": "ask_size", "bp": "bid_price", "bs": "bid_size"},
}
BAR_FEEDS = ("crypto", "us")


# Every member any feed uses, pulled out of the parsed message in one pass.
MEMBER_KEYS = ("s", "t", "p", "q", "v", "a", "b", "ap", "as", "bp", "bs", "c", "dc", "dd", "dp", "ms", "ppms")
_MEMBERS = "struct<" + ", ".join(f"`{k}`: variant" for k in MEMBER_KEYS) + ">"


def _member(key: str) -> Column:
    return F.col("_m").getField(key)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Feed rows with ``_m`` (the message's members), ``symbol``, ``timestamp_ms`` and ``reason``.

    ``reason`` is null for a tick, else ``unparseable``, ``no_symbol`` or ``no_time``.
    """
    # One parse per message, kept below the classification filters.
    whole = compute_once(feed, whole_json(F.col("message")).alias("_whole"))
    members = F.when(is_json_object(F.col("_whole")), F.try_variant_get("_whole", "$[0]", _MEMBERS))
    parsed = compute_once(whole, members.alias("_m"))
    is_object = F.col("_m").isNotNull()
    symbol = json_text(_member("s"))
    t = json_whole_number(_member("t"), "bigint")
    reason = (
        F.when(~is_object, F.lit("unparseable"))
        .when(symbol.isNull() | (symbol == ""), F.lit("no_symbol"))
        .when(t.isNull(), F.lit("no_time"))
    )
    return parsed.select(*feed.columns, "_m", symbol.alias("symbol"), t.alias("timestamp_ms"), reason.alias("reason"))


def ticks(feed: DataFrame) -> DataFrame:
    """Only the rows whose message is a tick, with ``_m``, ``symbol`` and ``timestamp_ms``."""
    return parse_messages(feed).where(F.col("reason").isNull()).drop("reason")


def quarantine(feed: DataFrame) -> DataFrame:
    """Rows whose message is not a tick, copied whole, with the reason."""
    return parse_messages(feed).where(F.col("reason").isNotNull()).select(*feed.columns, "reason")


def number(key: str) -> Column:
    """A tick member that is a JSON number or decimal text, as a double."""
    return json_number_or_text(_member(key), "double")


def decoded(ticks_df: DataFrame) -> DataFrame:
    """Common typed columns of every feed: price, size, ask and bid, null where a feed has none."""
    feed = F.col("feed")
    price = F.when(feed.isin("crypto", "us"), number("p"))
    size = F.when(feed == "crypto", number("q")).when(feed == "us", number("v"))
    ask = F.when(feed == "forex", number("a")).when(feed == "us-quote", number("ap"))
    bid = F.when(feed == "forex", number("b")).when(feed == "us-quote", number("bp"))
    return ticks_df.select(
        "seq", "feed", "received_at", "symbol", "timestamp_ms",
        price.alias("price"), size.alias("size"), ask.alias("ask"), bid.alias("bid"),
    )


def normalize_feed(ticks_df: DataFrame, feed: str) -> DataFrame:
    """Ticks of one feed with its short keys named, plus UTC time columns.

    Numeric members read as doubles (numbers or decimal text). An unknown feed only gets its symbol and
    time columns.
    """
    read = {"c": json_whole_numbers, "dp": json_boolean, "ms": json_text, "ppms": json_boolean}
    named = [(read[key](_member(key)) if key in read else number(key)).alias(name) for key, name in FEED_KEYS.get(feed, {}).items()]
    return ticks_df.where(F.col("feed") == feed).select(
        "seq",
        F.date_format(epoch_millis_to_wall(F.col("timestamp_ms")), "yyyy-MM-dd HH:mm:ss").alias("datetime_str"),
        epoch_millis_to_instant(F.col("timestamp_ms")).alias("datetime"),
        "symbol",
        *named,
        "timestamp_ms",
    )


def filter_symbols(ticks_df: DataFrame, symbols: DataFrame | list[str]) -> DataFrame:
    """Ticks of subscribed symbols only: a list literal, or a semi join with a symbol table."""
    if isinstance(symbols, list):
        return ticks_df.where(F.col("symbol").isin(symbols))
    return ticks_df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def first_receipts(feed: DataFrame) -> DataFrame:
    """One row per ``(feed, message)`` text: the row with the smallest ``seq``."""
    first = feed.groupBy("feed", "message").agg(F.min("seq").alias("first_seq"), F.min_by("received_at", "seq").alias("first_time"))
    return first.select(F.col("first_seq").alias("seq"), "feed", F.col("first_time").alias("received_at"), "message")


def trades_with_quotes(ticks_df: DataFrame, slice_ms: int = 15 * 60 * 1000) -> DataFrame:
    """Every US trade with the quote of its symbol in force at its event time; nulls where there was none yet."""
    typed = lambda feed, names: ticks_df.where(F.col("feed") == feed).select("seq", "symbol", "timestamp_ms", *[number(k).alias(name) for k, name in names.items()])
    trades = typed("us", {"p": "price", "v": "volume"})
    quotes = typed("us-quote", {"bp": "bid_price", "bs": "bid_size", "ap": "ask_price", "as": "ask_size"})
    joined = as_of_join(trades, quotes, "symbol", "timestamp_ms", "seq", slice_ms)
    return joined.select(*trades.columns, F.col("match.timestamp_ms").alias("quote_ms"), *[f"match.{c}" for c in quotes.columns[3:]])


def feed_latency(ticks_df: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per feed and hour of receipt: ticks, median and 99th percentile of their delay, and the share over ``late_ms``.

    Both quantiles are delays that occur: the smallest that so many ticks don't exceed.
    """
    shared_dir(ticks_df.sparkSession)
    delay = F.try_subtract(F.unix_millis("received_at"), F.col("timestamp_ms")).alias("delay")
    counts = ticks_df.groupBy("feed", F.date_trunc("hour", "received_at").alias("hour"), delay).agg(F.count("*").alias("ticks")).checkpoint()
    keys = ["feed", "hour"]
    at_share = lambda percent: lambda n: F.floor((n * percent + 99) / 100) - 1
    found = values_at(counts, keys, "delay", {"median_ms": at_share(50), "p99_ms": at_share(99)}, copies="ticks")
    late = counts.groupBy(*keys).agg(F.sum(F.when(F.col("delay") > late_ms, F.col("ticks")).otherwise(0)).alias("late"))
    return found.join(late, keys).select(*keys, F.col("n").alias("messages"), "median_ms", "p99_ms", (F.col("late") / F.col("n")).alias("late_share"))


def latest_per_symbol(ticks_df: DataFrame) -> DataFrame:
    """Last tick of each ``(feed, symbol)`` by event time, ties to the larger ``seq``."""
    best = ticks_df.groupBy("feed", "symbol").agg(F.max(F.struct("timestamp_ms", "seq", "message")).alias("b"))
    return best.select("feed", "symbol", "b.seq", "b.timestamp_ms", "b.message")


def priced(ticks_df: DataFrame, feeds: Sequence[str] = ("crypto",)) -> DataFrame:
    """Ticks of ``feeds`` with a price and a time that a calendar can hold, with their event instant ``event_time``."""
    return (
        ticks_df.where(F.col("feed").isin(*feeds))
        .withColumn("price", number("p"))
        .where(F.col("price").isNotNull())
        .withColumn("event_time", epoch_millis_to_instant(F.col("timestamp_ms")))
        .where(F.col("event_time").isNotNull())
    )


def window_start(millis: Column, size_ms: int) -> Column:
    """Start instant of the epoch-aligned window of ``size_ms`` holding ``millis``."""
    return epoch_millis_to_instant(F.floor(millis / F.lit(size_ms)).cast("bigint") * F.lit(size_ms))


def last_price_per_window(priced_df: DataFrame, size_ms: int = 1000) -> DataFrame:
    """Last tick of each symbol in each window: price rounded half-even to 2 places, its time."""
    ws = window_start(F.col("timestamp_ms"), size_ms)
    best = priced_df.groupBy("symbol", ws.alias("window_start")).agg(F.max(F.struct("timestamp_ms", "seq", "price")).alias("b"))
    return best.select(
        "symbol",
        "window_start",
        F.bround(F.col("b.price"), 2).alias("price"),
        F.col("b.timestamp_ms").alias("timestamp_ms"),
        F.date_format(epoch_millis_to_wall(F.col("b.timestamp_ms")), "yyyy-MM-dd HH:mm:ss").alias("datetime"),
    )


def carry_forward(last_per_window: DataFrame, final_window: Column, size_seconds: int) -> DataFrame:
    """Every window from each symbol's first to ``final_window``, repeating the last known tick.

    The grid per symbol grows with the time span, not with the number of ticks.
    """
    first = last_per_window.groupBy("symbol").agg(F.min("window_start").alias("_first"))
    grid = first.select(
        "symbol",
        F.explode(F.sequence(F.col("_first"), final_window, F.expr(f"INTERVAL {size_seconds} SECONDS"))).alias("window_start"),
    )
    joined = grid.join(last_per_window, ["symbol", "window_start"], "left")
    w = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.select(
        "symbol",
        "window_start",
        F.last(F.when(F.col("timestamp_ms").isNotNull(), F.struct("price", "timestamp_ms")), ignorenulls=True).over(w).alias("k"),
    )
    return filled.select("symbol", "window_start", "k.price", "k.timestamp_ms")


def ohlcv_bars(priced_df: DataFrame, size_ms: int = 15 * 60 * 1000) -> DataFrame:
    """OHLCV per ``(feed, symbol, window)``: open/close by event time (ties by ``seq``), size summed."""
    volume = F.when(F.col("feed") == "crypto", number("q")).when(F.col("feed") == "us", number("v"))
    rows = priced_df.withColumn("_size", volume).withColumn("window_start", window_start(F.col("timestamp_ms"), size_ms))
    agg = rows.groupBy("feed", "symbol", "window_start").agg(
        F.min(F.struct("timestamp_ms", "seq", "price")).alias("_o"),
        F.max(F.struct("timestamp_ms", "seq", "price")).alias("_c"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.coalesce(stable_sum(F.col("_size")), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    return agg.select("feed", "symbol", "window_start", F.col("_o.price").alias("open"), "high", "low", F.col("_c.price").alias("close"), "volume", "tick_count")
