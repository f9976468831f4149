"""Streams equal their batch form across several micro-batches and after a restart."""

import datetime as dt
import json
import random
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from tidemark.operators import orders, ticks
from tidemark.schemas import TICK_FEED_SCHEMA, TOPIC_SCHEMA
from tidemark.streaming import orders as stream_orders
from tidemark.streaming import runner
from tidemark.streaming import ticks as stream_ticks
from tidemark.plans.orders import EVENT_COLUMNS

T0 = dt.datetime(2025, 4, 28, tzinfo=dt.timezone.utc)


def _made_up_feed(n=600, seed=1):
    # Made-up feed messages: several symbols, redeliveries, late ticks and broken rows.
    rng = random.Random(seed)
    rows, sent = [], []
    base = int(T0.timestamp() * 1000)
    for seq in range(1, n + 1):
        t = base + seq * 7000 + rng.randint(0, 500)
        if seq % 50 == 0:
            t -= 20 * 60 * 1000
        feed = rng.choice(["crypto", "us", "forex"])
        if seq % 37 == 0 and sent:
            feed, msg = rng.choice(sent)
        elif seq % 41 == 0:
            msg = '{"ping": 1}'
        else:
            sym = rng.choice(["AAA", "BBB", "CCC"])
            p = round(rng.uniform(10, 20), 4)
            body = {"s": sym, "t": t, "p": str(p) if rng.random() < 0.3 else p, "q": rng.randint(1, 5), "v": rng.randint(1, 9), "a": p, "b": p}
            msg = json.dumps(body)
            sent.append((feed, msg))
        rows.append((seq, feed, T0 + dt.timedelta(milliseconds=seq * 7000), msg))
    return rows


def _write_chunks(spark, rows, folder, chunks, schema):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_tick_streams_equal_batch_after_restart(spark):
    rows = _made_up_feed()
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_chunks(spark, rows[:400], src, 4, TICK_FEED_SCHEMA)

    def stream():
        return runner.file_stream(spark, src, TICK_FEED_SCHEMA, max_files_per_trigger=1)

    def batch():
        return spark.read.schema(TICK_FEED_SCHEMA).parquet(src)

    size = 60_000
    end_last = stream_ticks.end_of_input(spark, f"{work}/last")
    end_bars = stream_ticks.end_of_input(spark, f"{work}/bars")
    stream_ticks.last_price_job(stream(), runner.paths(work, "last"), end_last, size, close=False).count()
    stream_ticks.ohlcv_job(stream(), runner.paths(work, "bars"), end_bars, size, close=False).count()
    stream_ticks.decode_job(stream(), runner.paths(work, "decode")).count()
    stream_ticks.latest_price_job(stream(), runner.paths(work, "latest")).count()
    # More input lands; the same checkpoints resume where they stopped.
    _write_chunks(spark, rows[400:], src, 2, TICK_FEED_SCHEMA)
    # The input has now ended: each job closes its remaining windows.
    last = stream_ticks.last_price_job(stream(), runner.paths(work, "last"), end_last, size)
    bars = stream_ticks.ohlcv_job(stream(), runner.paths(work, "bars"), end_bars, size)
    decoded = stream_ticks.decode_job(stream(), runner.paths(work, "decode"))
    latest = stream_ticks.latest_price_job(stream(), runner.paths(work, "latest"))

    full = batch()
    assert _sorted(last) == _sorted(ticks.last_price_per_window(ticks.priced(ticks.ticks(full)), size))
    assert _sorted(bars) == _sorted(ticks.ohlcv_bars(ticks.priced(ticks.ticks(ticks.first_receipts(full)), ticks.BAR_FEEDS), size))
    assert _sorted(decoded) == _sorted(ticks.decoded(ticks.ticks(full)))
    expected_latest = ticks.priced(ticks.ticks(full)).groupBy("symbol").agg(F.max(F.struct("timestamp_ms", "seq", "price")).alias("b")).select(
        "symbol", "b.price", "b.timestamp_ms", "b.seq"
    )
    assert _sorted(latest) == _sorted(expected_latest)


def test_topic_ingest_and_enrich_survive_restart(spark):
    src = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    # Made-up order messages, one of them cut off.
    values = [json.dumps({"message_type": c, "tracking_number": f"t{i}", "timestamp": "2025-04-28 00:00:52.243", "order_reference_number": f"ORD{i}",
                          "buy_sell_indicator": "B", "stock": "QMBR", "shares": i, "price": 1.5, "attribution": 1}).encode() for i, c in enumerate("ADZAXQ" * 20)]
    values[7] = b'{"message_type": "A"'
    rows = [(None, v, "orders", i % 3, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    lookup = spark.createDataFrame([("A", "adds"), ("D", "removes"), ("X", "cancels"), ("Q", "cross")], "message_type string, order_book_impact string")
    _write_chunks(spark, rows[:60], src, 3, TOPIC_SCHEMA)

    def stream():
        return runner.file_stream(spark, src, TOPIC_SCHEMA, max_files_per_trigger=1)

    stream_orders.ingest_job(stream(), runner.paths(work, "ingest")).count()
    stream_orders.enrich_job(stream(), lookup, runner.paths(work, "enrich")).count()
    _write_chunks(spark, rows[60:], src, 2, TOPIC_SCHEMA)
    ingested = stream_orders.ingest_job(stream(), runner.paths(work, "ingest"))
    enriched = stream_orders.enrich_job(stream(), lookup, runner.paths(work, "enrich"))
    full = spark.read.schema(TOPIC_SCHEMA).parquet(src)
    assert _sorted(ingested) == _sorted(orders.decode_events(full).select(*EVENT_COLUMNS))
    raw = orders.decode_events(full, keep_raw=True).where("_is_object").select(*EVENT_COLUMNS)
    assert _sorted(enriched) == _sorted(orders.enrich_events(raw, lookup))
    assert ingested.count() == len(rows)


def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path):
    spark.read.parquet(f"{small}/tick_feed.parquet").repartition(3).write.parquet(str(tmp_path / "tick_feed.parquet"))
    assert sorted(stream_ticks.capture(spark, str(tmp_path)).collect()) == sorted(stream_ticks.capture(spark, small).collect()) != []


def test_subscription_records_chosen_symbols_once_across_a_restart(spark):
    # Made-up messages: another case, another feed, no time, a broken one and a redelivery.
    bodies = [{"s": "A", "t": 1}, {"s": "a", "t": 1}, {"s": "A"}, {"s": "B", "t": "x"}, {"s": "C", "t": 3}, {"t": 4}, {"s": "A", "t": 1}, {"s": " A"}]
    rows = [(i, "forex" if i == 11 else "crypto", T0, json.dumps(bodies[i % len(bodies)]) + ("," if i == 8 else "")) for i in range(24)]
    expected = sorted((seq, t, json.loads(m)["s"], m) for seq, feed, t, m in rows if feed == "crypto" and seq != 8 and json.loads(m).get("s") in ("A", "B"))
    for symbols in (["A", "B"], spark.createDataFrame([("A",), ("B",), ("A",)], "symbol string")):
        src, work = tempfile.mkdtemp(prefix="feed-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
        for part in (rows[:10], rows[10:]):
            _write_chunks(spark, part, src, 3, TICK_FEED_SCHEMA)
            stream = runner.file_stream(spark, src, TICK_FEED_SCHEMA, max_files_per_trigger=1)
            got = stream_ticks.subscription_job(stream, runner.paths(work, "chosen"), "crypto", symbols)
        assert sorted((r[0], r[1].astimezone(dt.timezone.utc), r[2], r[3]) for r in got.collect()) == expected


def test_streamed_bars_count_the_first_of_redelivered_and_tied_ticks(spark):
    # Made-up ticks of one moment: the stream meets the later copy of a message before the first one.
    tick = lambda p, t=1000: json.dumps({"s": "A", "t": t, "p": p, "q": 1})
    rows = [(7, tick(3)), (5, tick(2)), (2, tick(3)), (6, tick(2)), (9, tick(4, 2000)), (8, tick(5, 2000)), (3, tick(4, 2000))]
    src, work = tempfile.mkdtemp(prefix="feed-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write_chunks(spark, [(seq, "crypto", T0, m) for seq, m in rows], src, len(rows), TICK_FEED_SCHEMA)
    stream = runner.file_stream(spark, src, TICK_FEED_SCHEMA, max_files_per_trigger=1)
    got = stream_ticks.ohlcv_job(stream, runner.paths(work, "bars"), stream_ticks.end_of_input(spark, work))
    full = spark.read.schema(TICK_FEED_SCHEMA).parquet(src)
    expected = ticks.ohlcv_bars(ticks.priced(ticks.ticks(ticks.first_receipts(full)), ticks.BAR_FEEDS))
    assert _sorted(got) == _sorted(expected)
    assert [(r["open"], r["close"], r["tick_count"]) for r in got.collect()] == [(3.0, 5.0, 4)]


def test_capture_stops_after_its_period(spark):
    src, work = tempfile.mkdtemp(prefix="feed-", dir="/tmp"), tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    rows = [(i, "crypto", T0 + dt.timedelta(minutes=i), "{}") for i in range(40)]
    _write_chunks(spark, rows, src, 40, TICK_FEED_SCHEMA)
    p = runner.paths(work, "capture")
    for _ in range(2):  # run again after the stop
        stream = runner.file_stream(spark, src, TICK_FEED_SCHEMA, max_files_per_trigger=1)
        captured = stream_ticks.capture_job(stream, p, T0 + dt.timedelta(minutes=2), T0 + dt.timedelta(minutes=5))
        assert sorted(r["seq"] for r in captured.collect()) == [2, 3, 4]
        assert len(list(Path(p.checkpoint, "commits").glob("[0-9]*"))) < 40
