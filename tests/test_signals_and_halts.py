"""Strategy backtest, return forecast, price halts and best-price history against plain Python on made-up rows."""

import datetime as dt
import json
import random
from decimal import Decimal

import numpy as np
import pytest

from tidemark.operators import signals
from tidemark.operators.orders import decode_events, first_copies
from tidemark.operators.top_of_book import top_of_book
from tidemark.plans import market, orders
from tidemark.schemas import TICK_FEED_SCHEMA
from tidemark.streaming import runner
from tidemark.streaming import ticks as stream_ticks

T0 = dt.datetime(2025, 4, 28, tzinfo=dt.timezone.utc)
DAY = dt.datetime(2025, 3, 3, 9, 30)
BARS = "ticker string, datetime timestamp_ntz, close decimal(10,4), high decimal(10,4), low decimal(10,4)"


def made_up_bars(seed=3, days=12):
    rng, rows = random.Random(seed), []
    for ticker, share in (("HOT", 1.0), ("b", 0.6), ("", 0.2), ("late", 0.02)):
        close = 100.0
        for day in range(days):
            for i in range(27):
                if rng.random() < share:
                    close = round(max(1.0, close * (1 + rng.gauss(0, 0.01))), 2)
                    wide = lambda: Decimal(str(round(close * rng.random() / 100, 2)))
                    rows.append((ticker, DAY + dt.timedelta(days=day, minutes=15 * i), Decimal(str(close)), Decimal(str(close)) + wide(), Decimal(str(close)) - wide()))
    return rows


@pytest.mark.parametrize("block", [9, 50, 100_000])
def test_crossover_equals_a_walk_bar_by_bar(spark, block):
    rows = made_up_bars()
    got = signals.crossover_backtest(spark.createDataFrame(rows, BARS).repartition(5), (2, 3), (5, 8), block)
    found = {(r["ticker"], r["fast"], r["slow"]): tuple(r)[3:] for r in got.collect()}
    for ticker in {r[0] for r in rows}:
        closes = [r[2] for r in sorted(rows, key=lambda r: r[1]) if r[0] == ticker]
        for fast in (2, 3):
            for slow in (5, 8):
                equity, peak, fall, entries, held = 1.0, 1.0, 1.0, 0, False
                for i, close in enumerate(closes):
                    if held:
                        equity *= float(close) / float(closes[i - 1])
                    peak, was = max(peak, equity), held
                    fall = min(fall, equity / peak)
                    held = i + 1 >= slow and sum(closes[i + 1 - fast:i + 1]) * slow > sum(closes[i + 1 - slow:i + 1]) * fast
                    entries += held and not was
                bars, entered, final, drawdown = found.pop((ticker, fast, slow))
                assert (bars, entered) == (len(closes), entries)
                assert (final, drawdown) == pytest.approx((equity, fall - 1))
    assert not found


def test_forecast_equals_least_squares_over_earlier_days(spark):
    rows = made_up_bars()
    got = {(r["ticker"], r["datetime"]): r for r in signals.return_forecast(spark.createDataFrame(rows, BARS).repartition(4)).collect()}
    known = []
    for day in sorted({r[1].date() for r in rows}):
        learnt, today = list(known), []
        for ticker in {r[0] for r in rows}:
            bars = sorted(r for r in rows if r[0] == ticker and r[1].date() == day)
            close = [float(b[2]) for b in bars]
            change = [None] + [b / a - 1 for a, b in zip(close, close[1:])]
            for i in range(2, len(bars)):
                actual = change[i + 1] if i + 1 < len(bars) else None
                today.append((bars[i][:2], [1.0, change[i], change[i - 1], float(bars[i][3] - bars[i][4]) / close[i]], actual))
        for key, features, actual in today:
            row = got.pop(key)
            assert row["train_rows"] == len(learnt) and row["actual"] == (None if actual is None else pytest.approx(actual, abs=1e-12))
            if len(learnt) < 50:
                assert row["forecast"] is None
            else:
                weights = np.linalg.lstsq(np.array([k[0] for k in learnt]), np.array([k[1] for k in learnt]), rcond=None)[0]
                assert row["forecast"] == pytest.approx(float(weights @ features), abs=1e-10)
        known += [(f, a) for _, f, a in today if a is not None]
    assert not got


def test_no_forecast_where_the_model_is_not_unique(spark):
    flat = [("A", DAY + dt.timedelta(days=d, minutes=15 * i), Decimal(7), Decimal(8), Decimal(6)) for d in range(5) for i in range(27)]
    assert {r["forecast"] for r in signals.return_forecast(spark.createDataFrame(flat, BARS)).collect()} == {None}


def test_gap_fill_run_again_appends_nothing(spark, small, tmp_path):
    store = market.seed_store(spark, market.stored_bars(spark, small), str(tmp_path))
    landed = market.payloads(spark, small)
    before = store.read(spark).count()
    added = market.fill_gaps(spark, landed, store, market.LOAD_RUN_TS, "first").count()
    assert market.fill_gaps(spark, landed.union(landed), store, market.LOAD_RUN_TS, "second").isEmpty()
    assert store.read(spark).count() == before + added


def test_halts_survive_a_restart_and_equal_a_walk_tick_by_tick(spark, tmp_path):
    # Made-up ticks: late ones, equal times of receipt, prices of zero and jumps.
    rng, rows, millis = random.Random(5), [], int(T0.timestamp() * 1000)
    for seq in range(900):
        received = T0 + dt.timedelta(seconds=20 * (seq // 2))
        body = {"s": rng.choice(["A", "A", "a"]), "t": millis + 10_000 * seq - rng.choice([0, 0, 60_000]), "p": rng.choice(["100", 100.4, 100.5, 101, 0])}
        rows.append((seq, "crypto", received, json.dumps(body)))
    expected, length = [], dt.timedelta(minutes=5)
    for symbol in "Aa":
        reference = counted = until = None
        for seq, _, received, message in rows:
            tick = json.loads(message)
            price = float(tick["p"])
            if tick["s"] != symbol or price <= 0 or (until and received < until) or (counted and tick["t"] <= counted):
                continue
            counted = tick["t"]
            if reference and abs(price - reference) > 0.005 * reference:
                until = received + length
                expected.append((seq, symbol, received.replace(tzinfo=None), until.replace(tzinfo=None), reference, price))
                reference = None
            else:
                reference = price
    folder, p = str(tmp_path / "feed"), runner.paths(str(tmp_path), "halts")
    stream = lambda: runner.file_stream(spark, folder, TICK_FEED_SCHEMA, max_files_per_trigger=1)
    for part in (rows[:400], rows[400:500], rows[500:]):
        spark.createDataFrame(part[::-1], TICK_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        table = stream_ticks.halt_job(stream(), p, 0.005, length)
    found = table.selectExpr("seq", "symbol", "cast(halted_at as timestamp_ntz)", "cast(halted_until as timestamp_ntz)", "reference_price", "price")
    assert len(expected) > 5 and sorted(map(tuple, found.collect())) == sorted(expected)


EVENTS = (
    "message_type string, timestamp timestamp_ntz, order_reference_number string, buy_sell_indicator string, stock string, "
    "shares int, price double, broker_time timestamp, partition int, offset long"
)


def best_prices_one_by_one(events):
    """Best bid and ask per stock after every time that changes one, looking at the whole book each time."""
    book, shown, found = {}, {}, []
    for moment in sorted({e[1] for e in events if e[1]}):
        for kind, _, order, side, stock, shares, price, *_ in sorted((e for e in events if e[1] == moment), key=lambda e: e[7:]):
            if order is None or kind is None:
                continue
            if kind in "AF" or (kind == "U" and order in book):
                if None not in (stock, shares, price) and side in ("B", "S"):
                    book[order] = (stock, side, price, shares)
            elif kind in "XEC" and order in book and shares is not None:
                book[order] = (*book[order][:3], book[order][3] - shares)
            elif kind == "D":
                book.pop(order, None)
            if order in book and book[order][3] <= 0:
                del book[order]
        for stock in {*shown, *(o[0] for o in book.values())}:
            prices = lambda side: [o[2] for o in book.values() if o[:2] == (stock, side)]
            now = (max(prices("B"), default=None), min(prices("S"), default=None))
            if now != shown.get(stock, (None, None)):
                found.append((stock, moment, *now))
            shown[stock] = now
    return found


@pytest.mark.parametrize("seed,slice_seconds", [(0, 1), (1, 7), (2, 600), (3, 3)])
def test_best_prices_equal_a_replay_one_by_one(spark, seed, slice_seconds):
    rng, events = random.Random(seed), []
    for i in range(1200):
        order = "hot" if rng.random() < 0.3 else rng.choice([None, *(f"o{j}" for j in range(25))])
        moment = None if rng.random() < 0.01 else T0.replace(tzinfo=None) + dt.timedelta(seconds=rng.randint(0, 300) * 0.5)
        events.append((
            rng.choice(["A", "F", "U", "U", "X", "X", "E", "C", "D", "D", "D", "Z", None]), moment, order, rng.choice(["B", "B", "S", "S", "b", None]), rng.choice(["Q", "Q", "R", None]),
            rng.choice([None, -5, 0, *range(1, 60)]), 0.0 if i % 400 == 7 else rng.choice([None, *(100 + j / 2 for j in range(400))]), T0 + dt.timedelta(seconds=rng.randint(0, 2)), i % 3, i,
        ))
    expected = best_prices_one_by_one(events)
    rng.shuffle(events)
    got = top_of_book(spark.createDataFrame(events, EVENTS).repartition(6), slice_seconds)
    assert len(expected) > 50 and sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_best_price_history_of_the_topic(spark, request, which):
    folder = request.getfixturevalue(which)
    columns = [column.split()[0] for column in EVENTS.split(", ")]
    events = first_copies(decode_events(orders.topic(spark, folder), keep_raw=True)).select(*columns)
    expected = best_prices_one_by_one([tuple(r) for r in events.collect()])
    assert expected and sorted(map(tuple, orders.best_price_history(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
