import datetime as dt
import json
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import bars
from tidemark.operators.balances import month_end_totals
from tidemark.plans import market
from tidemark.schemas import STORED_BARS_SCHEMA
from tidemark.session import run_dir

PAYLOADS = "symbol string, endpoint string, requested_at timestamp, payload string"


def _series(entries):
    return json.dumps({"Meta Data": {}, "Time Series (15min)": {k: {"1. open": o, "2. high": o, "3. low": o, "4. close": o, "5. volume": v} for k, (o, v) in entries.items()}})


def test_flatten_and_rejects(spark):
    rows = [
        ("AAA", "intraday_15min", dt.datetime(2025, 3, 3, 10), _series({"2025-02-28 09:30:00": ("10.5", "100"), "2025-02-28 19:45:00": ("n/a", "1.5")})),
        ("AAA", "intraday_15min", dt.datetime(2025, 3, 3, 11), json.dumps({"Note": "limit"})),
        ("BBB", "intraday_15min", dt.datetime(2025, 3, 3, 11), json.dumps({"Information": 5})),
        ("BBB", "intraday_15min", dt.datetime(2025, 3, 3, 12), "{cut"),
        ("CCC", "eod", dt.datetime(2025, 3, 3, 12), "[]"),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    flat = {r["datetime"]: r for r in bars.flatten_intraday(df).collect()}
    assert set(flat) == {dt.datetime(2025, 2, 28, 9, 30), dt.datetime(2025, 2, 28, 19, 45)}
    assert float(flat[dt.datetime(2025, 2, 28, 9, 30)]["open"]) == 10.5
    assert flat[dt.datetime(2025, 2, 28, 19, 45)]["open"] is None and flat[dt.datetime(2025, 2, 28, 19, 45)]["volume"] is None
    rejects = sorted((r["symbol"], r["reason"], r["message"]) for r in bars.intraday_rejects(df).collect())
    assert rejects == [("AAA", "Note", "limit"), ("BBB", "Information", None), ("BBB", "no_series", None)]


def test_new_dates_only_and_latest_response_wins(spark):
    fetched = [
        ("AAA", "intraday_15min", dt.datetime(2025, 1, 3, 6), _series({"2025-01-01 10:00:00": ("1", "1"), "2025-01-02 10:00:00": ("2", "1")})),
        ("AAA", "intraday_15min", dt.datetime(2025, 1, 3, 7), _series({"2025-01-02 10:00:00": ("3", "1")})),
        ("BBB", "intraday_15min", dt.datetime(2025, 1, 3, 6), _series({"2025-01-01 10:00:00": ("4", "1"), "2025-01-02 10:00:00": ("5", "1"), "2025-01-02 08:00:00": ("6", "1")})),
    ]
    stored = spark.createDataFrame([("AAA", dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 9, 30))], "ticker string, date date, datetime timestamp_ntz")
    cand = bars.candidate_bars(spark.createDataFrame(fetched, PAYLOADS))
    got = sorted((r["ticker"], r["date"], float(r["open"])) for r in bars.new_dates_only(cand, stored).collect())
    assert got == [("AAA", dt.date(2025, 1, 2), 3.0), ("BBB", dt.date(2025, 1, 1), 4.0), ("BBB", dt.date(2025, 1, 2), 5.0)]


def test_second_load_appends_nothing(spark, small):
    from tidemark.session import run_dir

    store = market.seed_store(spark, market.stored_bars(spark, small), run_dir(spark, "test_load"))
    landed = market.payloads(spark, small)
    first = market.incremental_load(spark, landed, store, dt.datetime(2025, 5, 1, 6), run_name="one").count()
    second = market.incremental_load(spark, landed, store, dt.datetime(2025, 5, 2, 6), run_name="two").count()
    assert first > 0 and second == 0


def test_replay_resumes_and_adds_nothing_twice(spark, small):
    from tidemark.session import run_dir

    stored = market.stored_bars(spark, small)
    landed = market.payloads(spark, small)
    whole = market.seed_store(spark, stored, run_dir(spark, "test_replay"))
    full = sorted(map(tuple, market.replay(spark, landed, whole).collect()), key=repr)
    assert market.replay(spark, landed, whole).count() == 0
    assert whole.read(spark).count() == stored.count() + len(full)
    # A replay stopped after the first half of the days, then started again.
    days = sorted(r[0] for r in landed.select(F.to_date("requested_at")).distinct().collect())
    cut = days[len(days) // 2]
    halted = market.seed_store(spark, stored, run_dir(spark, "test_replay_halted"))
    first = market.replay(spark, landed.where(F.to_date("requested_at") < F.lit(cut)), halted).collect()
    rest = market.replay(spark, landed, halted).collect()
    assert sorted(map(tuple, first + rest), key=repr) == full


def test_coverage_and_rollup(spark):
    day = dt.date(2025, 1, 2)
    full = [("AAA", day, dt.datetime(2025, 1, 2, 9, 30) + dt.timedelta(minutes=15 * i)) for i in range(27)]
    rows = [(t, d, ts, 1.0 + i, 2.0 + i, 0.5, 1.5 + i, 10) for i, (t, d, ts) in enumerate(full)]
    rows.append(("AAA", day, dt.datetime(2025, 1, 2, 9, 30), 0.5, 9.0, 0.1, 1.0, 5))
    rows.append(("BBB", day, dt.datetime(2025, 1, 2, 9, 30), 3.0, 3.0, 3.0, 3.0, 1))
    schema = "ticker string, date date, datetime timestamp_ntz, open double, high double, low double, close double, volume int"
    df = spark.createDataFrame(rows, schema)
    cov = {r["ticker"]: (r["bar_rows"], r["distinct_bars"], r["complete"]) for r in bars.day_coverage(df).collect()}
    assert cov == {"AAA": (28, 27, True), "BBB": (1, 1, False)}
    roll = {r["ticker"]: r for r in bars.daily_rollup(df).collect()}
    assert roll["AAA"]["open"] == 0.5 and roll["AAA"]["close"] == 27.5 and roll["AAA"]["high"] == 28.0 and roll["AAA"]["volume"] == 275


def test_constraint_rules(spark):
    rows = [("AAAAAAAAAAAB", "intraday_15min", dt.datetime(2025, 1, 3), _series({"2025-01-02 10:00:00": ("1234567.5", "2147483648"), "2025-01-02 10:15:00": ("1.12345", "1")})),
            ("AAA", "intraday_15min", dt.datetime(2025, 1, 3), json.dumps({"Time Series (15min)": {"2025-01-02 10:00:00": {"1. open": "1"}}}))]
    got = {r["rule"]: r["violations"] for r in bars.constraint_violations(bars.market_hours_entries(spark.createDataFrame(rows, PAYLOADS))).collect()}
    assert got == {"not_null": 1, "ticker_length": 2, "price_precision": 3, "volume_range": 2}


@pytest.mark.parametrize(("ticker", "price"), [("ABCDEFGHIJKL", "1"), ("ABCD", "1.234567")])
def test_load_refuses_bars_breaking_constraints(spark, small, ticker, price):
    store = market.seed_store(spark, market.stored_bars(spark, small), run_dir(spark, "test_refuse"))
    before = store.read(spark).count()
    landed = spark.createDataFrame(
        [(ticker, "intraday_15min", dt.datetime(2025, 1, 3), _series({"2025-01-02 10:00:00": (price, "1")}))], PAYLOADS
    )
    with pytest.raises(market.ConstraintViolation):
        market.incremental_load(spark, landed, store, dt.datetime(2025, 1, 3, 6))
    assert store.read(spark).count() == before


def _stored(spark, rows):
    """Made-up stored bars from (ticker, datetime, price)."""
    full = [(t, at.date(), at, *[Decimal(p)] * 4, 5, at) for t, at, p in rows]
    return spark.createDataFrame(full, STORED_BARS_SCHEMA)


def test_a_day_is_in_the_gap_report_unless_it_holds_all_quarter_hours(spark):
    opening = dt.datetime(2025, 3, 3, 9, 30)
    grid = [opening + dt.timedelta(minutes=15 * i) for i in range(27)]
    rows = [("FULL", at, 1) for at in grid + grid[:3]] + [("GAP", at, 1) for at in grid if at.hour != 12]
    rows += [("OFF", at + dt.timedelta(seconds=1), 1) for at in grid] + [("OFF", at, 1) for at in grid[1:]] + [("OFF", opening - dt.timedelta(minutes=15), 1)]
    got = sorted(tuple(r) for r in bars.missing_bars(_stored(spark, rows)).collect())
    assert got == [("GAP", opening.date(), at) for at in grid if at.hour == 12] + [("OFF", opening.date(), opening)]


def test_an_append_that_repeats_a_key_is_stopped(spark):
    at = [dt.datetime(2025, 3, 3, 10, 15 * i) for i in range(4)]
    store = market.seed_store(spark, _stored(spark, [("A", at[0], 1), ("A", at[1], 1), ("B", at[2], 1), ("B", at[2], 2)]), run_dir(spark, "test_keys"))
    fetched = lambda *rows: _stored(spark, rows).drop("date", "inserted_at")
    with pytest.raises(market.RepeatedKeys) as stopped:
        market.append_unique(spark, fetched(("A", at[0], 1), ("a", at[1], 1), ("C", at[3], 1), ("C", at[3], 1)), store, at[0], "first")
    assert sorted(map(tuple, stopped.value.report.collect())) == [("A", at[0], 1, 1, True), ("B", at[2], 2, 0, False), ("C", at[3], 0, 2, True)]
    assert store.read(spark).count() == 4
    clean = market.seed_store(spark, _stored(spark, [("A", at[0], 1)]), run_dir(spark, "test_keys"))
    assert market.append_unique(spark, fetched(("A", at[1], 1), ("B", at[0], 1)), clean, at[3]).isEmpty()
    assert {(r["ticker"], r["date"], r["datetime"], r["inserted_at"]) for r in clean.read(spark).collect()} == {("A", at[0].date(), at[0], at[0]), ("A", at[1].date(), at[1], at[3]), ("B", at[0].date(), at[0], at[3])}


def test_balances_carry_on_to_later_month_ends(spark):
    at = lambda month, day, hour=0: dt.datetime(2025, month, day, hour)
    rows = [
        (at(1, 31, 18), "A", "cash", "1", 5.0, "USD"),
        (at(1, 31, 9), "A", "cash", "1", 9.0, "USD"),
        (at(3, 1), "A", "cash", "1", 7.0, "USD"),
        (at(3, 1), "A", "cash", "1", 8.0, "USD"),
        (at(2, 10), "A", "cash", "2", 1.0, "USD"),
        (at(2, 10), "A", "cash", "2", 1.0, None),
        (at(4, 1), "A", "cash", "2", None, "USD"),
    ]
    entries = spark.createDataFrame(rows, "AS_OF_DATE timestamp_ntz, COMPANY_CODE string, ACCOUNT_NAME string, ACCOUNT_NUMBER string, BALANCE float, CURRENCY_CODE string")
    found = {(r["month_end"].month, r["month_end"].day, r["currency_code"]): (r["accounts"], r["carried"], r["total_balance"]) for r in month_end_totals(entries).collect()}
    assert found == {(1, 31, "USD"): (1, 0, 5.0), (2, 28, "USD"): (2, 1, 6.0), (2, 28, None): (1, 0, 1.0), (3, 31, "USD"): (2, 1, 9.0), (3, 31, None): (1, 1, 1.0)}
    assert month_end_totals(entries.limit(0)).collect() == []
