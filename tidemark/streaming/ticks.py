"""Streaming jobs over the tick feed.

The feed folder is read as a stream; each job writes to its own sink folder with a
checkpoint. Window jobs use an event-time watermark of one hour: a tick more than an hour
behind the newest event time seen may be dropped, every other tick counts. A job that is
told its input has ended closes the remaining windows with an end-of-input marker
(:class:`tidemark.streaming.runner.EndOfInput`).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numbers import stable_sum
from tidemark.functions.dates import epoch_millis_to_instant, epoch_millis_to_wall
from tidemark.operators import ticks
from tidemark.operators.halts import price_halts
from tidemark.schemas import TICK_FEED_SCHEMA
from tidemark.session import run_dir, utc_session
from tidemark.streaming import runner

LATENESS = "1 hour"
CAPTURE_START = dt.datetime(2025, 4, 29, tzinfo=dt.timezone.utc)
CAPTURE_END = dt.datetime(2025, 4, 30, tzinfo=dt.timezone.utc)


def feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return runner.table_stream(spark, sf_dir, "tick_feed", TICK_FEED_SCHEMA)


def capture_job(stream: DataFrame, p: runner.StreamPaths, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Write the feed rows received in ``[start, end)`` unchanged; returns the captured table.

    The stream comes in the order of receipt. The job stops once a whole micro-batch lies past the end.
    """
    seen = stream.observe("capture", F.min(F.unix_micros("received_at")).alias("earliest"))
    period = seen.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    end_micros = (end - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)

    def past_end(metrics: dict) -> bool:
        earliest = metrics["capture"]["earliest"] if "capture" in metrics else None
        return earliest is not None and earliest >= end_micros

    runner.run_until(period.writeStream.format("parquet").option("path", p.sink), p.checkpoint, past_end)
    return stream.sparkSession.read.schema(TICK_FEED_SCHEMA).parquet(p.sink)


def capture(spark: SparkSession, sf_dir: str, start: dt.datetime = CAPTURE_START, end: dt.datetime = CAPTURE_END) -> DataFrame:
    """Record the raw feed received in ``[start, end)`` unchanged; count captured rows per feed."""
    utc_session(spark)
    p = runner.paths(run_dir(spark, "tick_capture"), "capture")
    captured = capture_job(feed_stream(spark, sf_dir), p, start, end)
    return captured.groupBy("feed").agg(F.count(F.lit(1)).alias("messages"))


def decode_job(stream: DataFrame, p: runner.StreamPaths) -> DataFrame:
    """Append every tick decoded into common typed columns; returns the table."""
    runner.append_to_folder(ticks.decoded(ticks.ticks(stream)), p)
    return stream.sparkSession.read.parquet(p.sink)


def decode_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four feeds decoded into common typed columns, continuously appended to a table."""
    utc_session(spark)
    return decode_job(feed_stream(spark, sf_dir), runner.paths(run_dir(spark, "tick_decode"), "decoded"))


SUBSCRIBED_FEED, SUBSCRIBED_SYMBOLS = "crypto", ["VLTX-USD", "ABAY-USD"]


def subscription_job(stream: DataFrame, p: runner.StreamPaths, feed: str, symbols: list[str] | DataFrame) -> DataFrame:
    """Append one feed's messages of the chosen symbols unchanged; returns the table.

    ``symbols`` may be a table with a ``symbol`` column. A message counts by its symbol alone, timed or not.
    """
    messages = ticks.parse_messages(stream.where(F.col("feed") == feed))
    runner.append_to_folder(ticks.filter_symbols(messages, symbols).select("seq", "received_at", "symbol", "message"), p)
    return stream.sparkSession.read.schema("seq long, received_at timestamp, symbol string, message string").parquet(p.sink)


def subscribe(spark: SparkSession, sf_dir: str, feed: str = SUBSCRIBED_FEED, symbols: list[str] | DataFrame = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Record the messages of chosen symbols on one feed, continuously appended to a table."""
    utc_session(spark)
    return subscription_job(feed_stream(spark, sf_dir), runner.paths(run_dir(spark, "subscription"), "messages"), feed, symbols)


# Event time of the end-of-input marker: the last millisecond of year 9999.
END_OF_INPUT_MS = 253402300799999


def _marker(feed: str = "crypto") -> tuple:
    """A feed row that parses as a priced tick, far past any real event.

    It moves the watermark past every real window. Its own window ends after the
    watermark it sets, so it stays in the state and is never emitted; it is not filtered
    out earlier, since a filter could be moved below the watermark and hide the marker.
    """
    body = json.dumps({"s": "~end-of-input", "p": 0, "q": 0, "v": 0, "t": END_OF_INPUT_MS})
    return (-1, feed, dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc), body)


def _run_and_close(rows: DataFrame, p: runner.StreamPaths, end: runner.EndOfInput, close: bool) -> None:
    """Process all available input; when ``close``, then send the marker and process it too."""
    spark = rows.sparkSession
    runner.append_to_folder(rows, p)
    if close:
        end.send(spark, _marker())
        runner.append_to_folder(rows, p)


def _feed_with_end(stream: DataFrame, end: runner.EndOfInput) -> DataFrame:
    # The control stream is always part of the query, so its checkpoint stays valid.
    return runner.with_end_marker(stream, end.stream(stream.sparkSession))


def end_of_input(spark: SparkSession, root: str) -> runner.EndOfInput:
    """A prepared control folder under ``root`` for the end-of-input marker."""
    end = runner.EndOfInput(folder=f"{root}/end_of_input", schema=TICK_FEED_SCHEMA)
    end.prepare(spark)
    return end


def last_price_job(stream: DataFrame, p: runner.StreamPaths, end: runner.EndOfInput, size_ms: int = 1000, close: bool = True) -> DataFrame:
    """Last crypto price per symbol and interval; closed windows are appended to the table.

    With ``close`` the input is treated as finished once read, and every window is closed.
    """
    spark = stream.sparkSession
    watermarked = ticks.priced(ticks.ticks(_feed_with_end(stream, end))).withWatermark("event_time", LATENESS)
    windowed = watermarked.groupBy("symbol", F.window("event_time", f"{size_ms} milliseconds").alias("w")).agg(
        F.max(F.struct("timestamp_ms", "seq", "price")).alias("b")
    )
    rows = windowed.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.bround(F.col("b.price"), 2).alias("price"),
        F.col("b.timestamp_ms").alias("timestamp_ms"),
        F.date_format(epoch_millis_to_wall(F.col("b.timestamp_ms")), "yyyy-MM-dd HH:mm:ss").alias("datetime"),
    )
    _run_and_close(rows, p, end, close)
    return spark.read.parquet(p.sink)


def last_price(spark: SparkSession, sf_dir: str, size_ms: int = 1000) -> DataFrame:
    """One last crypto price per symbol per interval, closed windows appended, then the tail."""
    utc_session(spark)
    root = run_dir(spark, "tick_last_price")
    return last_price_job(feed_stream(spark, sf_dir), runner.paths(root, "samples"), end_of_input(spark, root), size_ms)


def price_snapshots(spark: SparkSession, sf_dir: str, size_s: int = 60) -> DataFrame:
    """At every interval, each crypto symbol's latest known price, repeated while it is silent.

    The stream keeps, per symbol and interval, the last tick (state bounded by the
    watermark); the carry-forward over intervals is then a per-symbol window over the
    interval grid, whose size follows the time span and not the tick count.
    """
    last = last_price(spark, sf_dir, size_s * 1000).select("symbol", "window_start", "price", "timestamp_ms")
    return snapshots_from_samples(last, size_s)


def snapshots_from_samples(last: DataFrame, size_s: int) -> DataFrame:
    """Carry each symbol's last sample forward to the last interval of the whole feed."""
    final = last.agg(F.max("window_start")).first()[0]
    if final is None:
        return last
    return ticks.carry_forward(last, F.lit(final), size_s)


def latest_price_job(stream: DataFrame, p: runner.StreamPaths) -> DataFrame:
    """Upsert the newest crypto tick of each symbol every micro-batch; returns the final table."""
    spark = stream.sparkSession
    best = ticks.priced(ticks.ticks(stream)).groupBy("symbol").agg(F.max(F.struct("timestamp_ms", "seq", "price")).alias("b")).select(
        "symbol", F.col("b.price").alias("price"), F.col("b.timestamp_ms").alias("timestamp_ms"), F.col("b.seq").alias("seq")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch, p.sink, batch_id)

    runner.run_available(best.writeStream.outputMode("update").foreachBatch(upsert), p.checkpoint)
    return read_latest(spark, p.sink)


def latest_price_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A latest-price table per crypto symbol, upserted every micro-batch; returns the final table."""
    utc_session(spark)
    return latest_price_job(feed_stream(spark, sf_dir), runner.paths(run_dir(spark, "tick_latest_price"), "latest"))


def halt_job(stream: DataFrame, p: runner.StreamPaths, threshold: float, length: dt.timedelta) -> DataFrame:
    """Append every halt of a crypto symbol to a table; returns the table."""
    priced = ticks.priced(ticks.ticks(stream)).where("price > 0")
    runner.append_to_folder(price_halts(priced, threshold, length), p)
    schema = "seq long, symbol string, halted_at timestamp, halted_until timestamp, reference_price double, price double"
    return stream.sparkSession.read.schema(schema).parquet(p.sink)


def circuit_breaker(spark: SparkSession, sf_dir: str, threshold: float = 0.005, length: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Halts of crypto symbols whose price jumps by more than the share ``threshold``."""
    utc_session(spark)
    return halt_job(feed_stream(spark, sf_dir), runner.paths(run_dir(spark, "circuit_breaker"), "halts"), threshold, length)


def _versions(spark: SparkSession, table: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    return sorted(n for n in names if n.startswith("version="))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a versioned latest-price table."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], "symbol string, price double, timestamp_ms bigint, seq bigint")
    return spark.read.parquet(f"{table}/{versions[-1]}")


def upsert_latest(batch: DataFrame, table: str, batch_id: int) -> None:
    """Merge a batch of per-symbol latest ticks into a new version of the table.

    A newer tick (greater ``timestamp_ms``, then ``seq``) wins; an older one never replaces
    it. Writing version ``batch_id`` again after a restart gives the same version.
    """
    spark = batch.sparkSession
    current = [v for v in _versions(spark, table) if v < f"version={batch_id:012d}"]
    merged = batch
    if current:
        merged = spark.read.parquet(f"{table}/{current[-1]}").unionByName(batch)
    out = merged.groupBy("symbol").agg(F.max(F.struct("timestamp_ms", "seq", "price")).alias("b")).select(
        "symbol", F.col("b.price").alias("price"), F.col("b.timestamp_ms").alias("timestamp_ms"), F.col("b.seq").alias("seq")
    )
    out.write.mode("overwrite").parquet(f"{table}/version={batch_id:012d}")


def ohlcv_job(stream: DataFrame, p: runner.StreamPaths, end: runner.EndOfInput, size_ms: int = 15 * 60 * 1000, close: bool = True) -> DataFrame:
    """Bars of crypto and US ticks per window, each message counted once with its smallest ``seq``.

    With ``close`` the input is treated as finished once read, and every window is closed.
    """
    spark = stream.sparkSession
    volume = F.when(F.col("feed") == "crypto", ticks.number("q")).when(F.col("feed") == "us", ticks.number("v"))
    priced = ticks.priced(ticks.ticks(_feed_with_end(stream, end)), ticks.BAR_FEEDS).withColumn("_size", volume).withWatermark("event_time", LATENESS)
    size = f"{size_ms // 1000} seconds"
    # A redelivery has the text of the first message and so its event time: both meet in one window, where the smallest seq counts.
    same = priced.groupBy("feed", "message", F.window("event_time", size).alias("w0"))
    first = same.agg(F.min("seq").alias("seq"), *[F.first(c).alias(c) for c in ("symbol", "timestamp_ms", "price", "_size")])
    windowed = first.groupBy("feed", "symbol", F.window(F.window_time("w0"), size).alias("w")).agg(
        F.min(F.struct("timestamp_ms", "seq", "price")).alias("_o"),
        F.max(F.struct("timestamp_ms", "seq", "price")).alias("_c"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.coalesce(stable_sum(F.col("_size")), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
    )
    bars = windowed.select("feed", "symbol", F.col("w.start").alias("window_start"), F.col("_o.price").alias("open"), "high", "low", F.col("_c.price").alias("close"), "volume", "tick_count")
    _run_and_close(bars, p, end, close)
    return spark.read.parquet(p.sink)


def ohlcv_stream(spark: SparkSession, sf_dir: str, size_ms: int = 15 * 60 * 1000) -> DataFrame:
    """Fifteen-minute bars from crypto and US ticks, redeliveries dropped within the stream."""
    utc_session(spark)
    root = run_dir(spark, "tick_ohlcv")
    return ohlcv_job(feed_stream(spark, sf_dir), runner.paths(root, "bars"), end_of_input(spark, root), size_ms)
