"""Tick-feed jobs in batch form: normalise, deduplicate, quarantine, latest and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ticks
from tidemark.session import run_dir, spread, table_path, utc_session
from tidemark.sources import files, tables


def feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(files.parquet_scan(spark, table_path(sf_dir, "tick_feed")))


def _normalized(spark: SparkSession, sf_dir: str, name: str, symbols: list[str] | None) -> DataFrame:
    utc_session(spark)
    rows = ticks.normalize_feed(ticks.ticks(feed(spark, sf_dir)), name)
    return rows if symbols is None else ticks.filter_symbols(rows, symbols)


def normalize(spark: SparkSession, sf_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Crypto ticks with named keys and UTC time columns, of all symbols unless some are given."""
    return _normalized(spark, sf_dir, "crypto", symbols)


def normalize_forex(spark: SparkSession, sf_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Forex ticks with named keys and UTC time columns, of all symbols unless some are given."""
    return _normalized(spark, sf_dir, "forex", symbols)


def normalize_us_trades(spark: SparkSession, sf_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """US trades with named keys and UTC time columns, of all symbols unless some are given."""
    return _normalized(spark, sf_dir, "us", symbols)


def normalize_us_quotes(spark: SparkSession, sf_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """US quotes with named keys and UTC time columns, of all symbols unless some are given."""
    return _normalized(spark, sf_dir, "us-quote", symbols)


def us_trades_with_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every US trade with the quote in force at that moment, redeliveries counted once."""
    utc_session(spark)
    us = feed(spark, sf_dir).where(F.col("feed").isin("us", "us-quote"))
    return ticks.trades_with_quotes(ticks.ticks(ticks.first_receipts(us)))


def latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivery delay of every feed by hour: median, 99th percentile and share over one minute."""
    utc_session(spark)
    return ticks.feed_latency(ticks.ticks(ticks.first_receipts(feed(spark, sf_dir))))


def dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redelivered messages dropped, keeping each message's first receipt."""
    utc_session(spark)
    return ticks.first_receipts(feed(spark, sf_dir))


def quarantined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages that are not usable ticks, with the reason, written to their own table."""
    utc_session(spark)
    path = f"{run_dir(spark, 'tick_quarantine')}/quarantine"
    tables.write_parquet(ticks.quarantine(feed(spark, sf_dir)), path)
    return spark.read.parquet(path)


def latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last message of every symbol on every feed, by event time."""
    utc_session(spark)
    return ticks.latest_per_symbol(ticks.ticks(feed(spark, sf_dir)))


def ohlcv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fifteen-minute OHLCV bars from crypto and US trade ticks, redeliveries counted once."""
    utc_session(spark)
    unique = ticks.first_receipts(feed(spark, sf_dir))
    return ticks.ohlcv_bars(ticks.priced(ticks.ticks(unique), ticks.BAR_FEEDS))


# DuckDB statement: first receipt of every (feed, message) text.
DEDUP_SQL = """
SELECT seq, feed, received_at, message FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, message ORDER BY seq) AS r FROM tick_feed) WHERE r = 1
"""

# The feed parsed in DuckDB: ``j`` the message when it is valid JSON, ``s`` and ``t`` when typed right.
_PARSED_FEED_SQL = r"""
parsed AS (
  SELECT *, CASE WHEN json_valid(message) THEN CAST(message AS JSON) END AS j FROM tick_feed
),
typed AS (
  SELECT *,
    CASE WHEN json_type(j, '$.s') = 'VARCHAR' THEN j->>'$.s' END AS sym,
    CASE WHEN json_type(j, '$.t') IN ('BIGINT', 'UBIGINT') THEN CAST(j->>'$.t' AS BIGINT) END AS t
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparseable'
         WHEN sym IS NULL OR sym = '' THEN 'no_symbol'
         WHEN t IS NULL THEN 'no_time' END AS reason
  FROM typed
)"""


def _duckdb_number(key: str) -> str:
    """DuckDB: a member that is a JSON number, or text holding a plain decimal, as a double."""
    return (
        f"CASE WHEN json_type(j, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.{key}' AS DOUBLE) "
        f"WHEN json_type(j, '$.{key}') = 'VARCHAR' AND regexp_full_match(j->>'$.{key}', '-?[0-9]+(\\.[0-9]+)?') THEN CAST(j->>'$.{key}' AS DOUBLE) END"
    )


# Rows that are not ticks, with the reason.
QUARANTINE_SQL = "WITH " + _PARSED_FEED_SQL + "\nSELECT seq, feed, received_at, message, reason FROM classified WHERE reason IS NOT NULL\n"

# Last tick of each feed and symbol.
LATEST_SQL = (
    "WITH " + _PARSED_FEED_SQL + ",\nranked AS (SELECT *, row_number() OVER (PARTITION BY feed, sym ORDER BY t DESC, seq DESC) AS r "
    "FROM classified WHERE reason IS NULL)\nSELECT feed, sym AS symbol, seq, t AS timestamp_ms, message FROM ranked WHERE r = 1\n"
)

# Crypto ticks with named keys.
NORMALIZE_SQL = (
    "WITH " + _PARSED_FEED_SQL + "\nSELECT seq, strftime(make_timestamp(t * 1000), '%Y-%m-%d %H:%M:%S') AS datetime_str, make_timestamp(t * 1000) AS datetime, "
    "sym AS symbol, " + _duckdb_number("p") + " AS price, " + _duckdb_number("q") + " AS quantity, " + _duckdb_number("dc") + " AS daily_change_pct, "
    + _duckdb_number("dd") + " AS daily_diff, CASE WHEN json_type(j, '$.ppms') = 'BOOLEAN' THEN CAST(j->>'$.ppms' AS BOOLEAN) END AS ppms, t AS timestamp_ms\n"
    "FROM classified WHERE reason IS NULL AND feed = 'crypto'\n"
)



def _duckdb_named(feed: str, columns: str) -> str:
    """DuckDB: ticks of one feed with the given typed columns between symbol and time."""
    return (
        "WITH " + _PARSED_FEED_SQL + "\nSELECT seq, strftime(make_timestamp(t * 1000), '%Y-%m-%d %H:%M:%S') AS datetime_str, make_timestamp(t * 1000) AS datetime, "
        f"sym AS symbol, {columns}, t AS timestamp_ms\nFROM classified WHERE reason IS NULL AND feed = '{feed}'\n"
    )


def _duckdb_boolean(key: str) -> str:
    return f"CASE WHEN json_type(j, '$.{key}') = 'BOOLEAN' THEN CAST(j->>'$.{key}' AS BOOLEAN) END"


# Ticks of the other feeds with named keys.
FOREX_SQL = _duckdb_named("forex", ", ".join(_duckdb_number(k) for k in ("a", "b", "dc", "dd")) + ", " + _duckdb_boolean("ppms"))
US_QUOTES_SQL = _duckdb_named("us-quote", ", ".join(_duckdb_number(k) for k in ("ap", "as", "bp", "bs")))
US_TRADES_SQL = _duckdb_named(
    "us",
    _duckdb_number("p") + ", " + _duckdb_number("v") + ", CASE WHEN json_type(j, '$.c') = 'ARRAY' THEN CAST(j->'$.c' AS BIGINT[]) END, "
    + _duckdb_boolean("dp") + ", CASE WHEN json_type(j, '$.ms') = 'VARCHAR' THEN j->>'$.ms' END",
)

_FIRSTS_SQL = "firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, message ORDER BY seq) AS r0 FROM tick_feed) WHERE r0 = 1),\n" + _PARSED_FEED_SQL.replace("FROM tick_feed", "FROM firsts")

# Every US trade with the last quote of its symbol that isn't later, by the quotes of each moment with the greatest seq.
TRADES_WITH_QUOTES_SQL = (
    "WITH " + _FIRSTS_SQL + ",\nquotes AS (SELECT * FROM (SELECT sym, t, " + ", ".join(f"{_duckdb_number(k)} AS {k}_" for k in ("bp", "bs", "ap", "as"))
    + ", row_number() OVER (PARTITION BY sym, t ORDER BY seq DESC) AS r FROM classified WHERE reason IS NULL AND feed = 'us-quote') WHERE r = 1),\n"
    "trades AS (SELECT seq, sym, t, " + _duckdb_number("p") + " AS price, " + _duckdb_number("v") + " AS volume FROM classified WHERE reason IS NULL AND feed = 'us')\n"
    "SELECT seq, sym AS symbol, t AS timestamp_ms, price, volume, q.t, bp_, bs_, ap_, as_ FROM trades ASOF LEFT JOIN quotes q USING (sym, t)\n"
).replace("USING (sym, t)", "ON trades.sym = q.sym AND trades.t >= q.t").replace("SELECT seq, sym AS symbol, t AS timestamp_ms", "SELECT seq, trades.sym AS symbol, trades.t AS timestamp_ms")

# Delay of every feed by hour of receipt.
LATENCY_SQL = (
    "WITH " + _FIRSTS_SQL + ",\ndelays AS (SELECT feed, date_trunc('hour', received_at) AS hour, epoch_us(received_at) // 1000 - t AS delay FROM classified WHERE reason IS NULL)\n"
    "SELECT feed, hour, count(*) AS messages, quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.99) AS p99_ms, avg(CAST(delay > 60000 AS INT)) AS late_share\n"
    "FROM delays GROUP BY feed, hour\n"
)

# Common typed columns of every tick.
DECODE_SQL = (
    "WITH " + _PARSED_FEED_SQL + "\nSELECT seq, feed, received_at, sym AS symbol, t AS timestamp_ms,\n"
    "  CASE WHEN feed IN ('crypto', 'us') THEN " + _duckdb_number("p") + " END AS price,\n"
    "  CASE WHEN feed = 'crypto' THEN " + _duckdb_number("q") + " WHEN feed = 'us' THEN " + _duckdb_number("v") + " END AS size,\n"
    "  CASE WHEN feed = 'forex' THEN " + _duckdb_number("a") + " WHEN feed = 'us-quote' THEN " + _duckdb_number("ap") + " END AS ask,\n"
    "  CASE WHEN feed = 'forex' THEN " + _duckdb_number("b") + " WHEN feed = 'us-quote' THEN " + _duckdb_number("bp") + " END AS bid\n"
    "FROM classified WHERE reason IS NULL\n"
)

# Fifteen-minute bars from crypto and US ticks, redeliveries counted once.
OHLCV_SQL = (
    "WITH firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed, message ORDER BY seq) AS r0 FROM tick_feed) WHERE r0 = 1),\n"
    + _PARSED_FEED_SQL.replace("FROM tick_feed", "FROM firsts")
    + ",\npriced AS (SELECT *, " + _duckdb_number("p") + " AS price, CASE WHEN feed = 'crypto' THEN " + _duckdb_number("q") + " ELSE " + _duckdb_number("v") + " END AS size,\n"
    "  make_timestamp((t // 900000) * 900000 * 1000) AS window_start FROM classified WHERE reason IS NULL AND feed IN ('crypto', 'us')),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY feed, sym, window_start ORDER BY t, seq) AS up,\n"
    "  row_number() OVER (PARTITION BY feed, sym, window_start ORDER BY t DESC, seq DESC) AS down FROM priced WHERE price IS NOT NULL)\n"
    "SELECT feed, sym AS symbol, window_start, max(CASE WHEN up = 1 THEN price END) AS open, max(price) AS high, min(price) AS low,\n"
    "  max(CASE WHEN down = 1 THEN price END) AS close, coalesce(sum(size), 0) AS volume, count(*) AS tick_count\n"
    "FROM ranked GROUP BY feed, sym, window_start\n"
)

# Priced crypto ticks in DuckDB, with the interval number ``iv`` for a given interval in ms.
_PRICED_SQL = (
    _PARSED_FEED_SQL + ",\npriced AS (SELECT *, " + _duckdb_number("p") + " AS price FROM classified WHERE reason IS NULL AND feed = 'crypto'),\n"
    "last_in AS (SELECT *, row_number() OVER (PARTITION BY sym, t // {ms} ORDER BY t DESC, seq DESC) AS r FROM priced WHERE price IS NOT NULL)"
)


def _duckdb_half_even(col: str) -> str:
    return f"CAST(round_even(CAST(CAST({col} AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE)"


# One last price per symbol per one-second interval.
LAST_PRICE_SQL = (
    "WITH " + _PRICED_SQL.format(ms=1000) + "\nSELECT sym AS symbol, make_timestamp((t // 1000) * 1000000) AS window_start, "
    + _duckdb_half_even("price") + " AS price, t AS timestamp_ms, strftime(make_timestamp(t * 1000), '%Y-%m-%d %H:%M:%S') AS datetime\n"
    "FROM last_in WHERE r = 1\n"
)

# Each symbol's latest known price at every 60-second interval, carried forward while silent.
SNAPSHOTS_SQL = (
    "WITH " + _PRICED_SQL.format(ms=60000) + ",\nlast_per AS (SELECT sym, t // 60000 AS iv, price, t FROM last_in WHERE r = 1),\n"
    "bounds AS (SELECT sym, min(iv) AS first_iv FROM last_per GROUP BY sym),\n"
    "grid AS (SELECT b.sym, unnest(generate_series(b.first_iv, (SELECT max(iv) FROM last_per))) AS iv FROM bounds b),\n"
    "joined AS (SELECT g.sym, g.iv, l.price, l.t FROM grid g LEFT JOIN last_per l ON l.sym = g.sym AND l.iv = g.iv),\n"
    "filled AS (SELECT sym, iv, last_value(price IGNORE NULLS) OVER w AS price, last_value(t IGNORE NULLS) OVER w AS t FROM joined\n"
    "  WINDOW w AS (PARTITION BY sym ORDER BY iv ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))\n"
    "SELECT sym AS symbol, make_timestamp(iv * 60000 * 1000) AS window_start, " + _duckdb_half_even("price") + " AS price, t AS timestamp_ms FROM filled\n"
)

# The newest crypto tick of each symbol, unrounded.
LATEST_PRICE_SQL = (
    "WITH " + _PARSED_FEED_SQL + ",\npriced AS (SELECT *, " + _duckdb_number("p") + " AS price FROM classified WHERE reason IS NULL AND feed = 'crypto'),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY sym ORDER BY t DESC, seq DESC) AS r FROM priced WHERE price IS NOT NULL)\n"
    "SELECT sym AS symbol, price, t AS timestamp_ms, seq FROM ranked WHERE r = 1\n"
)

# Rows received on 2025-04-29 (UTC), counted per feed.
CAPTURE_SQL = """
SELECT feed, count(*) AS messages FROM tick_feed
WHERE received_at >= TIMESTAMPTZ '2025-04-29 00:00:00+00' AND received_at < TIMESTAMPTZ '2025-04-30 00:00:00+00'
GROUP BY feed
"""
