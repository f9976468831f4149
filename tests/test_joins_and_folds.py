"""As-of join, order book, VaR backtest and landed responses against plain Python on made-up rows."""

import collections
import datetime as dt
import json
import math
import random
from decimal import Decimal

import pytest

from tidemark.operators import order_book, ticks
from tidemark.operators.asof import as_of_join
from tidemark.operators.backtest import LowTail, var_backtest
from tidemark.operators.orders import decode_events, first_copies
from tidemark.schemas import TICK_FEED_SCHEMA, TOPIC_SCHEMA
from tidemark.sources import landing

T0 = dt.datetime(2025, 4, 28, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("slice_length", [1, 7, 10_000])
def test_as_of_join_matches_brute_force(spark, slice_length):
    rng = random.Random(4)
    key = lambda: "hot" if rng.random() < 0.7 else rng.choice(["a", "b", "", None])
    moment = lambda: None if rng.random() < 0.02 else rng.randint(-40, 60)
    left = [(i, key(), moment(), f"l{i}") for i in range(300)]
    right = [(i, key(), moment(), rng.choice([None, i])) for i in range(300, 500)] + [(900, "late", 50, 1), (901, "only", 1, 1)]
    left += [(800, "late", 49, "before"), (801, "none", 0, "alone")]
    schema = "seq long, key string, time long, value "
    got = as_of_join(spark.createDataFrame(left, schema + "string").repartition(5), spark.createDataFrame(right, schema + "long").repartition(3), "key", "time", "seq", slice_length)
    found = {r["seq"]: r["match"] and tuple(r["match"]) for r in got.collect()}
    for seq, name, time, _ in left:
        fits = [r for r in right if name is not None and time is not None and r[1] == name and r[2] is not None and r[2] <= time]
        assert found.pop(seq) == max(fits, key=lambda r: (r[2], r[0]), default=None)
    assert not found


def test_trades_meet_the_quote_in_force(spark):
    # Made-up messages: a redelivered quote must not count as the newer one of its moment.
    quote = lambda t, price: json.dumps({"s": "AAA", "t": t, "bp": price, "bs": "2", "ap": price + 1, "as": 3})
    trade = lambda t: json.dumps({"s": "AAA", "t": t, "p": "5.5", "v": 7})
    messages = [("us-quote", quote(10, 1)), ("us-quote", quote(10, 2)), ("us-quote", quote(10, 1)), ("us", trade(9)), ("us", trade(10)), ("us", trade(10**7)), ("us", trade(10**7))]
    feed = spark.createDataFrame([(i, f, T0, m) for i, (f, m) in enumerate(messages)], TICK_FEED_SCHEMA)
    got = ticks.trades_with_quotes(ticks.ticks(ticks.first_receipts(feed))).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [
        (3, "AAA", 9, 5.5, 7.0, None, None, None, None, None),
        (4, "AAA", 10, 5.5, 7.0, 10, 2.0, 2.0, 3.0, 3.0),
        (5, "AAA", 10**7, 5.5, 7.0, 10, 2.0, 2.0, 3.0, 3.0),
    ]


def replayed(events):
    """Open orders after applying made-up events one by one."""
    book = {}
    for e in sorted(events, key=lambda e: e["when"]):
        order, kind, stock, shares = e["order_reference_number"], e["message_type"], e["stock"], e["shares"]
        if order is None or kind is None:
            continue
        if kind in "AF" or (kind == "U" and order in book):
            if stock is not None and shares is not None:
                book[order] = (stock, shares)
        elif kind in "XEC" and order in book and shares is not None:
            book[order] = (book[order][0], book[order][1] - shares)
        elif kind == "D":
            book.pop(order, None)
        if order in book and book[order][1] <= 0:
            del book[order]
    return book


@pytest.mark.parametrize("seed", range(4))
def test_order_book_equals_a_replay_one_by_one(spark, seed):
    rng = random.Random(seed)
    events = []
    for i in range(900):
        order = "hot" if rng.random() < 0.4 else rng.choice([None, *(f"o{j}" for j in range(60))])
        shares = None if rng.random() < 0.03 else rng.choice([-5, 0, *range(1, 60)])
        events.append({
            "message_type": rng.choice("AFUUUXXXXECDZa"), "tracking_number": f"t{i}", "timestamp": f"2025-04-28 00:00:{rng.randint(0, 40):02d}.000",
            "order_reference_number": order, "buy_sell_indicator": "B", "stock": rng.choice(["Q", "R", None]), "shares": shares, "price": 1.5, "attribution": 1,
        })
    rows = []
    for i, e in enumerate(events):
        broker = rng.randint(0, 3)
        rows.append((None, json.dumps(e).encode(), "orders", i % 3, i, T0 + dt.timedelta(seconds=broker), 0))
        e["when"] = (e["timestamp"], broker, i % 3, i)
        if i % 10 == 0:  # a producer retry: the same event at a later offset
            rows.append((None, rows[-1][1], "orders", i % 3, 10_000 + i, T0 + dt.timedelta(seconds=9), 0))
    rng.shuffle(rows)
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(7)
    orders = order_book.open_orders(first_copies(decode_events(topic, keep_raw=True)))
    expected = replayed(events)
    assert {r["order"]: (r["stock"], r["shares"]) for r in orders.collect()} == expected
    stocks = collections.defaultdict(list)
    for stock, shares in expected.values():
        stocks[stock].append(shares)
    assert {r["stock"]: (r["open_orders"], r["resting_shares"]) for r in order_book.book_by_stock(orders).collect()} == {s: (len(v), sum(v)) for s, v in stocks.items()}


def test_effects_put_together_in_any_grouping(spark):
    rng = random.Random(9)
    for _ in range(3000):
        steps = []
        for _ in range(6):
            n = rng.randint(-2, 6)
            steps.append(rng.choice([(True, "A", n, 0, 0), (False, "U", n, 0, 0), (False, None, None, max(n, 0), n), (True, None, 0, 0, 0)]))
        cut = rng.randint(1, 5)
        fold = lambda part: part[0] if len(part) == 1 else order_book.followed_by(fold(part[:-1]), part[-1])
        whole, halves = fold(steps), order_book.followed_by(fold(steps[:cut]), fold(steps[cut:]))
        held = lambda effect: effect[1:3] if effect[0] and effect[2] > 0 else None
        assert held(whole) == held(halves)


def test_running_low_tail_equals_sorting():
    rng = random.Random(1)
    for share in (1.0 - 0.95, 0.5, 0.0, 1.0):
        tail, seen = LowTail(share), []
        for _ in range(300):
            assert tail.value() == (sorted(seen)[min(math.floor(share * len(seen)), len(seen) - 1)] if seen else None)
            seen.append(rng.randint(-20, 20))
            tail.add(seen[-1])


def test_later_days_never_change_an_earlier_backtest_row(spark):
    rng = random.Random(6)
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    rows = [(book, day, Decimal(rng.randint(-300, 300)) / 100) for book in (1, 2, 3) for day in days if rng.random() < 0.9]
    schema = "portfolio_id long, business_date date, total_pnl decimal(38,2)"
    full = set(map(tuple, var_backtest(spark.createDataFrame(rows, schema).repartition(4)).collect()))
    early = set(map(tuple, var_backtest(spark.createDataFrame([r for r in rows if r[1] < days[50]], schema)).collect()))
    assert early == {r for r in full if r[1] < days[50]}
    for book, day, total, before, limit, breach in full:
        earlier = sorted(r[2] for r in rows if r[0] == book and r[1] < day)
        expected = earlier[math.floor((1.0 - 0.95) * len(earlier))] if earlier else None
        assert (before, limit, breach) == (len(earlier), expected, None if expected is None else total < expected)


def test_landed_responses_come_back_exactly(spark, tmp_path):
    symbols = ["KRVO.US", "a/b", "..", ".", "", "007", "2025-01-01", "A B+C*%~=", "é日", "_x", ",".join(f"SYM{i}.US" for i in range(150)), "." * 650]
    texts = ['{"a": 1}', "", "two\nlines\r\n\n", " é日\t  ", "x" * 300_000]
    rows = [(s, "eod" if i % 2 else "a=b/c", T0 + dt.timedelta(microseconds=i), texts[i % 5]) for i, s in enumerate(symbols)]
    rows += rows[:3]  # landed twice
    frame = spark.createDataFrame(rows, "symbol string, endpoint string, requested_at timestamp, payload string").repartition(4)
    folder = str(tmp_path / "landing")
    assert landing.land_responses(frame, folder) == len(rows)
    files = [p for p in (tmp_path / "landing").rglob("*.json")]
    assert sorted(p.read_bytes() for p in files) == sorted(r[3].encode() for r in rows)
    assert sorted(map(tuple, landing.landed_responses(spark, folder).collect())) == sorted(map(tuple, frame.collect()))
