import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators import orders, ticks
from tidemark.schemas import ORDER_EVENT_FIELDS

FEED = "seq bigint, feed string, received_at timestamp, message string"
T0 = dt.datetime(2025, 4, 28, tzinfo=dt.timezone.utc)


def _feed(spark, messages):
    return spark.createDataFrame([(i + 1, f, T0 + dt.timedelta(seconds=i), m) for i, (f, m) in enumerate(messages)], FEED)


def test_tick_classification(spark):
    # Made-up feed messages, some deliberately broken.
    msgs = [
        ("crypto", '{"s":"AAA-USD","p":"1.5","q":2,"t":1000}'),
        ("crypto", '{"ping":1}'),
        ("crypto", '{"s":"","t":1000}'),
        ("crypto", '{"s":5,"t":1000}'),
        ("us", '{"s":"AAA","p":1,"t":"1000"}'),
        ("us", '{"s":"AAA","p":1,"t":1000.5}'),
        ("us", '{"s":"AAA","p":1,'),
        ("forex", "[1,2]"),
    ]
    df = _feed(spark, msgs)
    got = [r["reason"] for r in ticks.parse_messages(df).orderBy("seq").collect()]
    assert got == [None, "no_symbol", "no_symbol", "no_symbol", "no_time", "no_time", "unparseable", "unparseable"]
    assert ticks.ticks(df).count() + ticks.quarantine(df).count() == df.count()


def test_numbers_from_numbers_or_text(spark):
    msgs = [("crypto", json.dumps({"s": "A", "t": 1, "p": p, "q": "0.5", "dc": True, "dd": "1,2", "ppms": b})) for p, b in [(1.25, False), ("2.5", True), ("abc", "true"), (None, None)]]
    got = [(r["price"], r["quantity"], r["daily_change_pct"], r["daily_diff"], r["ppms"]) for r in ticks.normalize_feed(ticks.ticks(_feed(spark, msgs)), "crypto").orderBy("seq").collect()]
    assert got == [(1.25, 0.5, None, None, False), (2.5, 0.5, None, None, True), (None, 0.5, None, None, None), (None, 0.5, None, None, None)]


def test_last_price_sampling_and_carry_forward(spark):
    base = 1_700_000_000_000
    msgs = [("crypto", json.dumps({"s": "AAA", "p": p, "t": base + ms})) for p, ms in [(100.126, 100), (101.004, 900), (99.5, 2200)]]
    priced = ticks.priced(ticks.ticks(_feed(spark, msgs)))
    last = ticks.last_price_per_window(priced, 1000)
    got = [(r["window_start"], r["price"]) for r in last.orderBy("window_start").collect()]
    start = dt.datetime.fromtimestamp(base / 1000, dt.timezone.utc).replace(tzinfo=None)
    assert got == [(start, 101.0), (start + dt.timedelta(seconds=2), 99.5)]
    final = last.agg(F.max("window_start")).first()[0]
    filled = [(r["window_start"], r["price"]) for r in ticks.carry_forward(last, F.lit(final), 1).orderBy("window_start").collect()]
    assert filled == [(start, 101.0), (start + dt.timedelta(seconds=1), 101.0), (start + dt.timedelta(seconds=2), 99.5)]


def test_half_even_rounding_of_shortest_text(spark):
    msgs = [("crypto", json.dumps({"s": s, "p": p, "t": 1000})) for s, p in [("A", 2.675), ("B", 0.125), ("C", 2.665)]]
    got = {r["symbol"]: r["price"] for r in ticks.last_price_per_window(ticks.priced(ticks.ticks(_feed(spark, msgs)))).collect()}
    assert got == {"A": 2.68, "B": 0.12, "C": 2.66}


def test_ohlcv_counts_redeliveries_once(spark):
    m1 = json.dumps({"s": "AAA", "p": 10, "v": 5, "t": 1000})
    m2 = json.dumps({"s": "AAA", "p": 12, "v": 1, "t": 2000})
    m3 = json.dumps({"s": "AAA", "p": 11, "v": 2, "t": 2000})
    df = _feed(spark, [("us", m1), ("us", m2), ("us", m1), ("us", m3)])
    bar = ticks.ohlcv_bars(ticks.priced(ticks.ticks(ticks.first_receipts(df)), ticks.BAR_FEEDS)).first()
    assert (bar["open"], bar["high"], bar["low"], bar["close"], bar["volume"], bar["tick_count"]) == (10.0, 12.0, 10.0, 11.0, 8.0, 3)


def test_dedup_is_idempotent(spark):
    df = _feed(spark, [("us", "a"), ("us", "a"), ("crypto", "a"), ("us", "b")])
    once = ticks.first_receipts(df)
    assert sorted(r["seq"] for r in once.collect()) == [1, 3, 4]
    assert sorted(r["seq"] for r in ticks.first_receipts(once).collect()) == [1, 3, 4]


TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _event(**kw):
    base = {"message_type": "A", "tracking_number": "t1", "timestamp": "2025-04-28 00:00:52.243", "order_reference_number": "ORD1",
            "buy_sell_indicator": "B", "stock": "QMBR", "shares": 100, "price": 500.5, "attribution": 7}
    base.update(kw)
    return json.dumps(base).encode()


def _topic(spark, values):
    return spark.createDataFrame([(None, v, "orders", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)], TOPIC)


def test_order_decode_types(spark):
    # Made-up topic messages, some deliberately corrupted.
    topic = _topic(spark, [_event(), _event(shares="100", price=None), _event(shares=1.5, timestamp="bad"), b'{"message_type": "A", "tra', b"\xff\xfe"])
    got = {r["offset"]: r for r in orders.decode_events(topic).collect()}
    assert got[0]["timestamp"] == dt.datetime(2025, 4, 28, 0, 0, 52, 243000) and got[0]["shares"] == 100 and got[0]["price"] == 500.5
    assert got[1]["shares"] is None and got[1]["price"] is None and got[1]["stock"] == "QMBR"
    assert got[2]["shares"] is None and got[2]["timestamp"] is None
    assert all(got[3][f] is None for f in ORDER_EVENT_FIELDS)
    assert all(got[4][f] is None for f in ORDER_EVENT_FIELDS)


def test_encode_decode_round_trip(spark):
    decoded = orders.decode_events(_topic(spark, [_event(), _event(tracking_number="t2", price=100)]))
    again = orders.decode_events(orders.encode_events(decoded).withColumn("topic", F.lit("o")).withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)))
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, again.collect()))


def test_enrich_dedup_quarantine(spark):
    lookup = spark.createDataFrame([("A", "adds"), ("D", "removes")], "message_type string, order_book_impact string")
    topic = _topic(spark, [_event(), _event(message_type="Z", tracking_number="t2"), _event(), _event(message_type="a", tracking_number="t3", stock=None), b"{"])
    raw = orders.decode_events(topic, keep_raw=True)
    enriched = {r["offset"]: r["order_book_impact"] for r in orders.enrich_events(raw.where("_is_object").select("partition", "offset", *ORDER_EVENT_FIELDS), lookup).collect()}
    assert enriched == {0: "adds", 1: None, 2: "adds", 3: None}
    firsts = {r["tracking_number"]: r["offset"] for r in orders.first_copies(raw).collect()}
    assert firsts == {"t1": 0, "t2": 1, "t3": 3}
    bad = {r["offset"]: r["reason"] for r in orders.quarantine(raw, lookup).collect()}
    assert bad == {1: "unknown_type", 3: "unknown_type", 4: "unparseable"}


def test_lookup_validation(spark):
    good = spark.createDataFrame([("A", "x"), ("D", "y")], "message_type string, order_book_impact string")
    assert not any(orders.validate_lookup(good).values())
    bad = spark.createDataFrame([("A", "x"), ("A", None), ("AB", "z"), (None, "w")], "message_type string, order_book_impact string")
    assert orders.validate_lookup(bad) == {"null_code": 1, "bad_length": 1, "repeats": 2, "null_impact": 1}


def test_each_feed_names_its_keys(spark):
    msgs = [
        ("forex", json.dumps({"s": "EURUSD", "a": 1.1, "b": "1.0", "dc": 0.1, "dd": 0.01, "t": 5})),
        ("us", json.dumps({"s": "AAA", "p": 10, "v": 3, "c": [12, 37], "dp": False, "ms": "open", "t": 6})),
        ("us-quote", json.dumps({"s": "AAA", "ap": 10.5, "as": 2, "bp": 10.4, "bs": 1, "t": 7})),
    ]
    t = ticks.ticks(_feed(spark, msgs))
    fx = ticks.normalize_feed(t, "forex").first()
    assert (fx["ask"], fx["bid"], fx["daily_change_pct"]) == (1.1, 1.0, 0.1)
    us = ticks.normalize_feed(t, "us").first()
    assert (us["price"], us["volume"], us["condition"], us["market_status"]) == (10.0, 3.0, [12, 37], "open")
    q = ticks.normalize_feed(t, "us-quote").first()
    assert (q["ask_price"], q["ask_size"], q["bid_price"], q["bid_size"]) == (10.5, 2.0, 10.4, 1.0)
    assert ticks.filter_symbols(t, ["EURUSD"]).count() == 1
    assert ticks.filter_symbols(t, spark.createDataFrame([("AAA",)], "symbol string")).count() == 2


def test_trade_conditions_are_arrays_of_whole_numbers(spark):
    conditions = [[], [3, 1], [1.5], ["1"], [None], [1, None], "1", None, {"a": 1}]
    rows = _feed(spark, [("us", json.dumps({"s": "A", "t": i, "c": c})) for i, c in enumerate(conditions)])
    got = [r["condition"] for r in ticks.normalize_feed(ticks.ticks(rows), "us").orderBy("timestamp_ms").collect()]
    assert got == [[], [3, 1]] + [None] * 7


def test_topic_folder_round_trip(spark):
    import tempfile

    from tidemark.sources.topic import publish, topic_scan

    folder = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    decoded = orders.decode_events(_topic(spark, [_event(), _event(tracking_number="t2")]))
    messages = orders.encode_events(decoded).withColumn("topic", F.lit("orders")).withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    publish(messages.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"), folder)
    back = orders.decode_events(topic_scan(spark, folder))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, decoded.collect()))


def test_order_fields_of_another_json_kind_are_null(spark):
    # Made-up messages: a number where text belongs, and text where numbers belong.
    values = ['{"stock": 77, "price": "NaN", "shares": "5", "message_type": "A"}', '{"stock": "QQ", "price": 5, "shares": 7}']
    topic = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset long, value binary")
    rows = orders.decode_events(topic.withColumn("timestamp", F.current_timestamp())).orderBy("offset").collect()
    assert [(r.stock, r.price, r.shares, r.message_type) for r in rows] == [(None, None, None, "A"), ("QQ", 5.0, 7, None)]


def test_text_after_a_json_object_makes_a_message_unparseable(spark):
    # Messages corrupted for this test.
    bad = ['{"s":"A","t":1} trailing', '{"s":"A","t":1},{"s":"B","t":1}', '[{"s":"A","t":1}]', '{"s":"A","t":1},1', '{"s":"A","t":1},null', '{"s":"A","t":1},1,1']
    assert [r["reason"] for r in ticks.quarantine(_feed(spark, [("crypto", m) for m in bad])).collect()] == ["unparseable"] * 6
    assert orders.decode_events(_topic(spark, [m.encode() for m in bad]), keep_raw=True).where("_is_object").count() == 0


def test_bars_survive_extreme_quantities_and_times(spark):
    messages = [{"s": "A", "t": 1, "p": 2, "q": 1e30}, {"s": "B", "t": 1, "p": 2, "q": 4e-13}, {"s": "C", "t": 9 * 10**18, "p": 2, "q": 1}]
    rows = ticks.ticks(_feed(spark, [("crypto", json.dumps(m)) for m in messages]))
    assert {r["symbol"]: r["volume"] for r in ticks.ohlcv_bars(ticks.priced(rows)).collect()} == {"A": 1e30, "B": 4e-13}
    assert {r["symbol"]: r["datetime"] is None for r in ticks.normalize_feed(rows, "crypto").collect()} == {"A": False, "B": False, "C": True}
