"""Market-data jobs: the incremental 15-minute bar load and its replay, bar and quote
normalisation, and views of the stored bar table.

The load flattens every landed response in one plan, keeps market hours, keeps only
``(ticker, date)`` pairs not yet stored, checks the table's constraints and appends. New
rows are staged in their own folder before the append, so the rows appended are fixed
before the target table changes. One writer at a time is assumed, as with any
read-compare-append load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import parse_wall_time
from tidemark.operators import bars, quotes, signals
from tidemark.operators.ranking import row_ordinal
from tidemark.schemas import BAR_COLUMNS, STORED_BARS_SCHEMA
from tidemark.session import run_dir, table_path, utc_session
from tidemark.sources import files, landing, tables

LOAD_RUN_TS = dt.datetime(2025, 5, 1, 6, 0, 0)
FAST_WINDOWS, SLOW_WINDOWS = (2, 4, 8), (12, 24, 48)
STAGED_REPLAY_SCHEMA = T.StructType([*STORED_BARS_SCHEMA.fields, T.StructField("run_day", T.DateType())])


class ConstraintViolation(ValueError):
    """Raised when bars about to be appended break the stored table's constraints."""


def payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.parquet_scan(spark, table_path(sf_dir, "vendor_payloads"))


def stored_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.parquet_scan(spark, table_path(sf_dir, "stored_bars"))


class RepeatedKeys(ValueError):
    """Raised when an append would store a ticker and time more than once; ``report`` holds these keys."""

    def __init__(self, report: DataFrame):
        super().__init__("bars to be appended repeat a ticker and time")
        self.report = report


@dataclass(frozen=True)
class BarStore:
    """The stored bar table (a Parquet folder) and a folder for staged appends and rejects."""

    table: str
    work: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(STORED_BARS_SCHEMA).parquet(self.table)


def seed_store(spark: SparkSession, stored: DataFrame, root: str) -> BarStore:
    """A bar table under ``root`` holding a copy of ``stored``."""
    store = BarStore(table=f"{root}/stored_bars", work=f"{root}/work")
    tables.write_parquet(stored.select(*BAR_COLUMNS), store.table, mode="overwrite")
    return store


def constraint_counts() -> list:
    """Aggregates counting rows that break NOT NULL or the ticker length of the bar table."""
    not_null = F.lit(False)
    for c in BAR_COLUMNS:
        not_null = not_null | F.col(c).isNull()
    return [F.count_if(not_null).alias("not_null"), F.count_if(F.length("ticker") > 10).alias("ticker_length")]


def stage_checked(rows: DataFrame, path: str, name: str, **write_options) -> None:
    """Write rows to a staging folder, counting constraint breaches while writing; fail on any.

    Prices that do not fit ``DECIMAL(10,4)`` are already null here, so NOT NULL covers them.
    """
    seen = Observation(name)
    tables.write_parquet(rows.observe(seen, *constraint_counts()), path, mode="overwrite", **write_options)
    broken = {k: int(v) for k, v in seen.get.items()}
    if any(broken.values()):
        raise ConstraintViolation(f"bars break the table constraints: {broken}")


def require_storable(landed: DataFrame) -> None:
    """Fail when a landed market-hours bar breaks a constraint of the bar table, judged on its text before any cast rounds it."""
    broken = {r["rule"]: r["violations"] for r in bars.constraint_violations(bars.market_hours_entries(landed)).collect()}
    if any(broken.values()):
        raise ConstraintViolation(f"landed bars break the table constraints: {broken}")


def incremental_load(spark: SparkSession, landed: DataFrame, store: BarStore, run_ts: dt.datetime, run_name: str = "run") -> DataFrame:
    """One daily load: stage the new bars, check them, append them; returns the appended rows.

    Responses without a series are written to the rejects folder beside the load.
    """
    tables.write_parquet(bars.intraday_rejects(landed), f"{store.work}/rejects/{run_name}", mode="overwrite")
    require_storable(landed)
    candidates = bars.candidate_bars(landed)
    fresh = bars.stamp(bars.new_dates_only(candidates, bars.stored_dates(store.read(spark))), run_ts).select(*BAR_COLUMNS)
    staged = f"{store.work}/staged/{run_name}"
    stage_checked(fresh, staged, f"bar_load_{run_name}")
    new_rows = spark.read.schema(STORED_BARS_SCHEMA).parquet(staged)
    tables.write_parquet(new_rows, store.table, mode="append")
    return new_rows


def fill_gaps(spark: SparkSession, landed: DataFrame, store: BarStore, run_ts: dt.datetime, run_name: str = "run") -> DataFrame:
    """Append landed bars that are missing from partly stored days; returns the appended rows.

    Days without any stored bar are left to the daily load. Stored bars stay as they are, and a second run appends nothing.
    """
    require_storable(landed)
    stored = store.read(spark)
    begun = bars.candidate_bars(landed).join(bars.stored_dates(stored), ["ticker", "date"], "left_semi")
    missing = bars.stamp(bars.new_dates_only(begun, stored, ("ticker", "datetime")), run_ts).select(*BAR_COLUMNS)
    staged = f"{store.work}/filled/{run_name}"
    stage_checked(missing, staged, f"bar_fill_{run_name}")
    new_rows = spark.read.schema(STORED_BARS_SCHEMA).parquet(staged)
    tables.write_parquet(new_rows, store.table, mode="append")
    return new_rows


def append_unique(spark: SparkSession, fetched: DataFrame, store: BarStore, run_ts: dt.datetime, run_name: str = "run") -> DataFrame:
    """Append typed bars unless a ticker and time would then be stored twice; returns the (empty) report of repeated keys.

    Fails with :class:`RepeatedKeys` before the stored table is touched.
    """
    path = f"{store.work}/repeated_keys/{run_name}"
    tables.write_parquet(bars.repeated_keys(store.read(spark), fetched), path)
    report = spark.read.parquet(path)
    if not report.isEmpty():
        raise RepeatedKeys(report)
    rows = bars.stamp(fetched.withColumn("date", F.to_date("datetime")), run_ts)
    tables.write_parquet(rows.select(*BAR_COLUMNS), store.table, mode="append")
    return report


def key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append all fetched bars if no key repeats; returns the keys that stopped the load."""
    utc_session(spark)
    store = seed_store(spark, stored_bars(spark, sf_dir), run_dir(spark, "bars_key_check"))
    fetched = bars.typed_entries(bars.market_hours_entries(payloads(spark, sf_dir)), volume_type="int")
    try:
        return append_unique(spark, fetched, store, LOAD_RUN_TS)
    except RepeatedKeys as stopped:
        return stopped.report


def gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarter hours missing from every stored trading day of every ticker."""
    utc_session(spark)
    return bars.missing_bars(stored_bars(spark, sf_dir))


def daily_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, moving average, volatility and drawdown per qualified symbol and day."""
    utc_session(spark)
    history = quotes.normalize_daily(payloads(spark, sf_dir), keep_request=True)
    return quotes.daily_risk_metrics(history.withColumn("symbol", quotes.qualify_symbol(F.col("symbol"))))


def daily_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily incremental load of 15-minute bars; returns the rows appended."""
    utc_session(spark)
    store = seed_store(spark, stored_bars(spark, sf_dir), run_dir(spark, "intraday_load"))
    return incremental_load(spark, payloads(spark, sf_dir), store, LOAD_RUN_TS)


def gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bars that landed responses add to partly stored days."""
    utc_session(spark)
    store = seed_store(spark, stored_bars(spark, sf_dir), run_dir(spark, "bar_gap_fill"))
    return fill_gaps(spark, payloads(spark, sf_dir), store, LOAD_RUN_TS)


def crossover(spark: SparkSession, sf_dir: str, fast: Sequence[int] = FAST_WINDOWS, slow: Sequence[int] = SLOW_WINDOWS) -> DataFrame:
    """Backtest of a moving-average crossover strategy on every ticker, for each pair of window lengths."""
    utc_session(spark)
    return signals.crossover_backtest(signals.single_bars(stored_bars(spark, sf_dir)), fast, slow)


def forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The return after every stored bar, and its forecast by a linear model of all earlier days."""
    utc_session(spark)
    return signals.return_forecast(signals.single_bars(stored_bars(spark, sf_dir)))


def landed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses landed one file each, read back from the landing folder as a table."""
    utc_session(spark)
    folder = f"{run_dir(spark, 'landed_responses')}/landing"
    landing.land_responses(payloads(spark, sf_dir), folder)
    return landing.landed_responses(spark, folder)


def load_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed 15-minute responses without a series, with the vendor's reason."""
    utc_session(spark)
    root = run_dir(spark, "intraday_rejects")
    tables.write_parquet(bars.intraday_rejects(payloads(spark, sf_dir)), f"{root}/rejects", mode="overwrite")
    return spark.read.parquet(f"{root}/rejects")


def replay_candidates(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows each run day of a replay appends, computed for all days in one plan.

    A run appends a ``(ticker, date)`` pair only if no stored row and no earlier run has it,
    and then appends every candidate bar of that pair from its own responses. So a pair
    is appended exactly by the first run day whose candidates hold it, which one grouped
    minimum finds without running the days one after another.
    """
    intraday = landed.where(F.col("endpoint") == "intraday_15min").withColumn("_day", F.to_date("requested_at"))
    entries = intraday.select(
        F.col("symbol").alias("ticker"),
        "requested_at",
        "_day",
        F.explode(F.from_json("payload", bars.INTRADAY_RESPONSE).getField(bars.SERIES_KEY)).alias("key", "_v"),
    )
    typed = entries.select(
        "ticker",
        "requested_at",
        "_day",
        parse_wall_time(F.col("key")).alias("datetime"),
        *[F.col("_v").getField(src).try_cast(bars.PRICE_TYPE).alias(name) for name, src in bars.VALUE_KEYS],
        F.col("_v").getField(bars.VOLUME_KEY).try_cast("int").alias("volume"),
    ).where(bars.in_market_hours(F.col("datetime")))
    values = F.struct(*[F.col(c) for c in (*bars.PRICE_FIELDS, "volume")])
    per_day = typed.groupBy("_day", "ticker", "datetime").agg(F.max_by(values, F.col("requested_at")).alias("_v")).select(
        "_day", "ticker", F.to_date("datetime").alias("date"), "datetime", *[F.col(f"_v.{c}").alias(c) for c in (*bars.PRICE_FIELDS, "volume")]
    )
    fresh = bars.new_dates_only(per_day, stored)
    first = fresh.groupBy("ticker", "date").agg(F.min("_day").alias("_day"))
    chosen = fresh.join(first, ["ticker", "date", "_day"], "inner")
    return chosen.withColumn("inserted_at", F.date_add(F.col("_day"), 1).cast("timestamp_ntz"))


def replay(spark: SparkSession, landed: DataFrame, store: BarStore) -> DataFrame:
    """Replay the daily load over every landed UTC day in order; returns all appended rows.

    The rows of every run day are staged in one job against the table as it stands, then
    appended one day at a time in date order. Days already appended contribute nothing
    when staged again, so a stopped replay resumes at the first day not yet appended and a
    finished replay run again appends nothing.
    """
    require_storable(landed)
    staged = f"{store.work}/staged_replay"
    candidates = replay_candidates(landed, stored_dates_of(store.read(spark)))
    stage_checked(candidates.select(*BAR_COLUMNS, F.col("_day").alias("run_day")), staged, "bar_replay", partition_by=["run_day"])
    written = spark.read.schema(STAGED_REPLAY_SCHEMA).parquet(staged)
    for (day,) in written.select("run_day").distinct().orderBy("run_day").collect():
        rows = spark.read.schema(STORED_BARS_SCHEMA).parquet(f"{staged}/run_day={day.isoformat()}")
        tables.write_parquet(rows, store.table, mode="append")
    return written.select(*BAR_COLUMNS)


def stored_dates_of(stored: DataFrame) -> DataFrame:
    """Distinct ``(ticker, date)`` of the bar table before the replay starts."""
    return stored.select("ticker", "date").distinct()


def load_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill by replaying the daily load over every landed day in order."""
    utc_session(spark)
    store = seed_store(spark, stored_bars(spark, sf_dir), run_dir(spark, "intraday_replay"))
    return replay(spark, payloads(spark, sf_dir), store)


def flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed 15-minute entry as a typed bar, all hours."""
    utc_session(spark)
    return bars.flatten_intraday(payloads(spark, sf_dir))


def bar_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct stored dates per ticker."""
    utc_session(spark)
    return bars.stored_dates(stored_bars(spark, sf_dir))


def coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bars per ticker and day, with completeness of the trading day."""
    utc_session(spark)
    return bars.day_coverage(stored_bars(spark, sf_dir))


def daily_from_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily OHLCV rolled up from stored 15-minute bars."""
    utc_session(spark)
    return bars.daily_rollup(stored_bars(spark, sf_dir))


def reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored 15-minute bars rolled up to days against the other vendor's end-of-day bars, by qualified symbol."""
    utc_session(spark)
    stored = bars.daily_rollup(stored_bars(spark, sf_dir).withColumn("ticker", quotes.qualify_symbol(F.col("ticker"))))
    landed = quotes.normalize_daily(payloads(spark, sf_dir), keep_request=True)
    vendor = quotes.latest_daily(landed.withColumn("symbol", quotes.qualify_symbol(F.col("symbol"))))
    return bars.reconcile_daily(stored.withColumnRenamed("ticker", "symbol"), vendor)


def sorted_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stored bars in load order (ticker up, time down) with a 1-based position."""
    utc_session(spark)
    order = [
        F.col("ticker").asc(),
        F.col("datetime").desc(),
        F.col("inserted_at").desc(),
        *[F.col(c).asc() for c in ("open", "high", "low", "close", "volume")],
    ]
    numbered = row_ordinal(stored_bars(spark, sf_dir), order, name="position", start=1)
    return numbered.select("position", *BAR_COLUMNS)


def latest_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five latest stored bars of each ticker."""
    utc_session(spark)
    return bars.last_bars(stored_bars(spark, sf_dir))


def union_with_fetched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored bars and fetched market-hours bars in one frame, by column name, repeats kept."""
    utc_session(spark)
    stored = stored_bars(spark, sf_dir).select(*BAR_COLUMNS).withColumn("source", F.lit("stored"))
    fetched = bars.candidate_bars(payloads(spark, sf_dir)).withColumn("source", F.lit("fetched"))
    return stored.unionByName(fetched, allowMissingColumns=True).select(*BAR_COLUMNS, "source")


def constraint_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations per constraint rule among fetched market-hours entries."""
    utc_session(spark)
    return bars.constraint_violations(bars.market_hours_entries(payloads(spark, sf_dir)))


def daily_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed end-of-day responses as typed daily bars."""
    utc_session(spark)
    return quotes.normalize_daily(payloads(spark, sf_dir))


def intraday_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed 5-minute responses as typed bars."""
    utc_session(spark)
    return quotes.normalize_intraday(payloads(spark, sf_dir))


def live_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed live quotes with New York wall time labelled EST or EDT."""
    utc_session(spark)
    return quotes.normalize_live(payloads(spark, sf_dir))


def latest_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest live quote of every symbol code."""
    utc_session(spark)
    return quotes.latest_quotes(quotes.normalize_live(payloads(spark, sf_dir), keep_request=True))


def qualified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exchange-qualified form of each symbol requested for bars."""
    utc_session(spark)
    symbols = payloads(spark, sf_dir).where(F.col("endpoint").isin("eod", "intraday_5m")).select("symbol").distinct()
    return symbols.select("symbol", quotes.qualify_symbol(F.col("symbol")).alias("qualified"))


def lookback(spark: SparkSession, sf_dir: str, days_back: int = 7) -> DataFrame:
    """5-minute bars inside each request's lookback window, with the bounds as epoch seconds."""
    utc_session(spark)
    return quotes.lookback_window(quotes.normalize_intraday(payloads(spark, sf_dir), keep_request=True), days_back)


# DuckDB statements stating what the stored-bar jobs return, over views named like the inputs.

# Quarter hours from 09:30 to 16:00 without a bar, on every day that has any.
GAP_SQL = """
SELECT d.ticker, d.date, CAST(d.date AS TIMESTAMP) + INTERVAL (570 + 15 * i) MINUTE AS missing_bar
FROM (SELECT DISTINCT ticker, date FROM stored_bars) d CROSS JOIN range(27) g(i)
WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = d.ticker AND s.date = d.date AND s.datetime = CAST(d.date AS TIMESTAMP) + INTERVAL (570 + 15 * i) MINUTE)
"""

# Landed responses come back as they were.
PAYLOADS_SQL = "SELECT symbol, endpoint, requested_at, payload FROM vendor_payloads"

STORED_DATES_SQL = "SELECT DISTINCT ticker, date FROM stored_bars"

DAY_COVERAGE_SQL = """
SELECT ticker, date, count(*) AS bar_rows, count(DISTINCT datetime) AS distinct_bars,
       min(datetime) AS first_bar, max(datetime) AS last_bar,
       count(DISTINCT datetime) = 27 AND count(*) FILTER (WHERE NOT (
           CAST(datetime AS DATE) = date AND extract(minute FROM datetime) % 15 = 0
           AND extract(microsecond FROM datetime) % 60000000 = 0
           AND strftime(datetime, '%H:%M:%S') BETWEEN '09:30:00' AND '16:00:00')) = 0 AS complete
FROM stored_bars GROUP BY ticker, date
"""

DAILY_ROLLUP_SQL = """
SELECT ticker, date,
       min(open) FILTER (WHERE datetime = first_dt) AS open, max(high) AS high, min(low) AS low,
       min(close) FILTER (WHERE datetime = last_dt) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_rows
FROM (SELECT *, min(datetime) OVER (PARTITION BY ticker, date) AS first_dt, max(datetime) OVER (PARTITION BY ticker, date) AS last_dt
      FROM stored_bars)
GROUP BY ticker, date
"""

SORTED_BARS_SQL = """
SELECT row_number() OVER (ORDER BY ticker, datetime DESC, inserted_at DESC, open, high, low, close, volume) AS position,
       ticker, date, datetime, open, high, low, close, volume, inserted_at
FROM stored_bars
"""

LAST_BARS_SQL = """
SELECT ticker, CAST(recency AS INT) AS recency, datetime, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY datetime DESC, inserted_at DESC, close DESC) AS recency FROM stored_bars)
WHERE recency <= 5
"""

# Long after a bar whose fast mean lies above the slow one; equity follows the closes after long bars.
CROSSOVER_SQL = """
WITH bars AS (
  SELECT ticker, datetime, close FROM stored_bars WHERE close > 0
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY inserted_at DESC, close DESC) = 1),
numbered AS (
  SELECT *, row_number() OVER w AS i, CAST(close AS DOUBLE) / lag(close) OVER w AS growth, sum(close) OVER w AS upto
  FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY datetime)),
signals AS (
  SELECT n.*, fast, slow, n.i >= slow AND (n.upto - coalesce(f.upto, 0)) * slow > (n.upto - coalesce(s.upto, 0)) * fast AS long
  FROM numbered n CROSS JOIN (VALUES (2), (4), (8)) a(fast) CROSS JOIN (VALUES (12), (24), (48)) b(slow)
  LEFT JOIN numbered f ON f.ticker = n.ticker AND f.i = n.i - fast LEFT JOIN numbered s ON s.ticker = n.ticker AND s.i = n.i - slow),
held AS (SELECT *, coalesce(lag(long) OVER (PARTITION BY ticker, fast, slow ORDER BY i), false) AS held FROM signals),
equity AS (SELECT *, product(CASE WHEN held THEN growth ELSE 1 END) OVER (PARTITION BY ticker, fast, slow ORDER BY i) AS equity FROM held),
peaks AS (SELECT *, max(equity) OVER (PARTITION BY ticker, fast, slow ORDER BY i) AS peak FROM equity)
SELECT ticker, fast, slow, count(*) AS bars, count(*) FILTER (long AND NOT held) AS entries,
  arg_max(equity, i) AS final_equity, min(equity / peak) - 1 AS max_drawdown
FROM peaks GROUP BY ticker, fast, slow
"""

QUALIFIED_SQL = """
SELECT DISTINCT symbol, CASE WHEN contains(symbol, '.') THEN symbol ELSE symbol || '.US' END AS qualified
FROM vendor_payloads WHERE endpoint IN ('eod', 'intraday_5m')
"""


# DuckDB statements for the landed-response jobs.
_SERIES_SQL = r"""
src AS (SELECT symbol, requested_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
        FROM vendor_payloads WHERE endpoint = 'intraday_15min'),
series AS (SELECT symbol, requested_at, j->'$."Time Series (15min)"' AS s FROM src
           WHERE json_type(j) = 'OBJECT' AND json_type(j, '$."Time Series (15min)"') = 'OBJECT'),
entries AS (SELECT symbol, requested_at, s, unnest(json_keys(s)) AS k FROM series),
typed AS (
  SELECT symbol AS ticker, requested_at,
    CASE WHEN regexp_full_match(k, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]') THEN try_strptime(k, '%Y-%m-%d %H:%M:%S') END AS datetime,
    json_extract_string(s, '$."' || k || '"."1. open"') AS open_t,
    json_extract_string(s, '$."' || k || '"."2. high"') AS high_t,
    json_extract_string(s, '$."' || k || '"."3. low"') AS low_t,
    json_extract_string(s, '$."' || k || '"."4. close"') AS close_t,
    json_extract_string(s, '$."' || k || '"."5. volume"') AS volume_t
  FROM entries
)"""

FLATTEN_SQL = (
    "WITH " + _SERIES_SQL + "\nSELECT ticker, requested_at, datetime, TRY_CAST(open_t AS DECIMAL(10,4)) AS open, TRY_CAST(high_t AS DECIMAL(10,4)) AS high,\n"
    "  TRY_CAST(low_t AS DECIMAL(10,4)) AS low, TRY_CAST(close_t AS DECIMAL(10,4)) AS close, TRY_CAST(volume_t AS BIGINT) AS volume FROM typed\n"
)

_CANDIDATES_SQL = (
    _SERIES_SQL + ",\nhours AS (SELECT * FROM typed WHERE strftime(datetime, '%H:%M:%S') BETWEEN '09:30:00' AND '16:00:00'),\n"
    "latest AS (SELECT *, row_number() OVER (PARTITION BY ticker, datetime ORDER BY requested_at DESC) AS r FROM hours),\n"
    "candidates AS (SELECT ticker, CAST(datetime AS DATE) AS date, datetime, TRY_CAST(open_t AS DECIMAL(10,4)) AS open,\n"
    "  TRY_CAST(high_t AS DECIMAL(10,4)) AS high, TRY_CAST(low_t AS DECIMAL(10,4)) AS low, TRY_CAST(close_t AS DECIMAL(10,4)) AS close,\n"
    "  TRY_CAST(volume_t AS INTEGER) AS volume FROM latest WHERE r = 1)"
)

INCREMENTAL_LOAD_SQL = (
    "WITH " + _CANDIDATES_SQL + "\nSELECT c.*, TIMESTAMP '2025-05-01 06:00:00' AS inserted_at FROM candidates c\n"
    "WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = c.ticker AND s.date = c.date)\n"
)

GAP_FILL_SQL = (
    "WITH " + _CANDIDATES_SQL + "\nSELECT c.*, TIMESTAMP '2025-05-01 06:00:00' AS inserted_at FROM candidates c\n"
    "WHERE EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = c.ticker AND s.date = c.date)\n"
    "  AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = c.ticker AND s.datetime = c.datetime)\n"
)

BARS_UNION_SQL = (
    "WITH " + _CANDIDATES_SQL + "\nSELECT ticker, date, datetime, open, high, low, close, volume, inserted_at, 'stored' AS source FROM stored_bars\n"
    "UNION ALL SELECT ticker, date, datetime, open, high, low, close, volume, CAST(NULL AS TIMESTAMP), 'fetched' FROM candidates\n"
)

REJECTS_SQL = r"""
WITH src AS (SELECT symbol, requested_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j
             FROM vendor_payloads WHERE endpoint = 'intraday_15min'),
flagged AS (SELECT *, coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$."Time Series (15min)"') = 'OBJECT', false) AS has_series,
                  CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) END AS keys FROM src),
reasons AS (SELECT *, CASE WHEN list_contains(keys, 'Error Message') THEN 'Error Message' WHEN list_contains(keys, 'Note') THEN 'Note'
                           WHEN list_contains(keys, 'Information') THEN 'Information' ELSE 'no_series' END AS reason FROM flagged WHERE NOT has_series)
SELECT symbol, requested_at, reason,
  CASE WHEN reason <> 'no_series' AND json_type(j, '$."' || reason || '"') = 'VARCHAR' THEN j->>('$."' || reason || '"') END AS message
FROM reasons
"""

_RECORDS_SQL = r"""
src AS (SELECT symbol, requested_at, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM vendor_payloads WHERE endpoint = '{endpoint}'),
arrays AS (SELECT row_number() OVER () AS rid, symbol, requested_at,
                  CASE WHEN json_type(j) = 'ARRAY' THEN CAST(j AS JSON[]) WHEN json_type(j) = 'OBJECT' THEN [j] END AS elems FROM src),
recs AS (SELECT rid, symbol, requested_at, unnest(elems) AS e FROM arrays WHERE elems IS NOT NULL),
flags AS (SELECT rid, bool_or(json_type(e, '$.{text_key}') = 'VARCHAR') AS has_text FROM recs GROUP BY rid)"""

DAILY_NORMALIZE_SQL = (
    "WITH " + _RECORDS_SQL.format(endpoint="eod", text_key="date") + "\n"
    "SELECT r.symbol, CASE WHEN f.has_text THEN TRY_CAST(r.e->>'$.date' AS DATE) ELSE CAST(to_timestamp(TRY_CAST(r.e->>'$.timestamp' AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) END AS date,\n"
    "  TRY_CAST(r.e->>'$.open' AS DOUBLE) AS open, TRY_CAST(r.e->>'$.high' AS DOUBLE) AS high, TRY_CAST(r.e->>'$.low' AS DOUBLE) AS low,\n"
    "  TRY_CAST(r.e->>'$.close' AS DOUBLE) AS close, TRY_CAST(r.e->>'$.adjusted_close' AS DOUBLE) AS adjusted_close, TRY_CAST(r.e->>'$.volume' AS BIGINT) AS volume\n"
    "FROM recs r JOIN flags f USING (rid)\n"
)

# Both vendors' daily bars by qualified symbol, joined; the latest request's bar counts.
RECONCILIATION_SQL = (
    "WITH landed AS (" + DAILY_NORMALIZE_SQL.replace("SELECT r.symbol, CASE", "SELECT r.requested_at, r.symbol, CASE") + "),\n"
    "v AS (SELECT CASE WHEN contains(symbol, '.') THEN symbol ELSE symbol || '.US' END AS symbol, date, requested_at,\n"
    "  max(open) AS open, max(high) AS high, max(low) AS low, max(close) AS close, max(volume) AS volume\n"
    "  FROM landed WHERE date IS NOT NULL GROUP BY 1, 2, 3),\n"
    "latest AS (SELECT * FROM v QUALIFY requested_at = max(requested_at) OVER (PARTITION BY symbol, date)),\n"
    "s AS (" + DAILY_ROLLUP_SQL.replace("FROM stored_bars", "FROM (SELECT * REPLACE (CASE WHEN contains(ticker, '.') THEN ticker ELSE ticker || '.US' END AS ticker) FROM stored_bars)") + "),\n"
    "pairs AS (SELECT coalesce(s.ticker, v.symbol) AS symbol, coalesce(s.date, v.date) AS date, s.ticker IS NULL AS no_s, v.symbol IS NULL AS no_v,\n"
    "  list_filter([CASE WHEN abs(s.open::DOUBLE - v.open) <= 0.00005 THEN NULL ELSE 'open' END, CASE WHEN abs(s.high::DOUBLE - v.high) <= 0.00005 THEN NULL ELSE 'high' END,\n"
    "    CASE WHEN abs(s.low::DOUBLE - v.low) <= 0.00005 THEN NULL ELSE 'low' END, CASE WHEN abs(s.close::DOUBLE - v.close) <= 0.00005 THEN NULL ELSE 'close' END,\n"
    "    CASE WHEN s.volume = v.volume THEN NULL ELSE 'volume' END], lambda c: c IS NOT NULL) AS differing\n"
    "  FROM s FULL JOIN latest v ON s.ticker = v.symbol AND s.date = v.date)\n"
    "SELECT symbol, date, CASE WHEN no_v THEN 'only_stored' WHEN no_s THEN 'only_eod' WHEN len(differing) = 0 THEN 'match' ELSE 'differs' END AS status,\n"
    "  CASE WHEN NOT (no_s OR no_v) THEN differing END AS differing FROM pairs\n"
)

INTRADAY_NORMALIZE_SQL = (
    "WITH " + _RECORDS_SQL.format(endpoint="intraday_5m", text_key="datetime") + "\n"
    "SELECT r.symbol, CASE WHEN f.has_text THEN try_strptime(r.e->>'$.datetime', '%Y-%m-%d %H:%M:%S') ELSE make_timestamp(TRY_CAST(r.e->>'$.timestamp' AS BIGINT) * 1000000) END AS ts,\n"
    "  TRY_CAST(r.e->>'$.timestamp' AS BIGINT) AS timestamp, TRY_CAST(r.e->>'$.open' AS DOUBLE) AS open, TRY_CAST(r.e->>'$.high' AS DOUBLE) AS high,\n"
    "  TRY_CAST(r.e->>'$.low' AS DOUBLE) AS low, TRY_CAST(r.e->>'$.close' AS DOUBLE) AS close, TRY_CAST(r.e->>'$.volume' AS BIGINT) AS volume\n"
    "FROM recs r JOIN flags f USING (rid)\n"
)

LOOKBACK_SQL = (
    "WITH " + _RECORDS_SQL.format(endpoint="intraday_5m", text_key="datetime") + ",\n"
    "bars AS (SELECT r.symbol, r.requested_at, CASE WHEN f.has_text THEN try_strptime(r.e->>'$.datetime', '%Y-%m-%d %H:%M:%S') ELSE make_timestamp(TRY_CAST(r.e->>'$.timestamp' AS BIGINT) * 1000000) END AS ts,\n"
    "  TRY_CAST(r.e->>'$.timestamp' AS BIGINT) AS timestamp, TRY_CAST(r.e->>'$.open' AS DOUBLE) AS open, TRY_CAST(r.e->>'$.high' AS DOUBLE) AS high,\n"
    "  TRY_CAST(r.e->>'$.low' AS DOUBLE) AS low, TRY_CAST(r.e->>'$.close' AS DOUBLE) AS close, TRY_CAST(r.e->>'$.volume' AS BIGINT) AS volume,\n"
    "  CAST(floor(epoch(r.requested_at)) AS BIGINT) AS to_epoch FROM recs r JOIN flags f USING (rid))\n"
    "SELECT symbol, ts, timestamp, open, high, low, close, volume, to_epoch - 7 * 86400 AS from_epoch, to_epoch FROM bars\n"
    "WHERE timestamp BETWEEN to_epoch - 7 * 86400 AND to_epoch\n"
)

LIVE_NORMALIZE_SQL = (
    "WITH " + _RECORDS_SQL.format(endpoint="live", text_key="code") + ",\n"
    "q AS (SELECT r.*, TRY_CAST(r.e->>'$.timestamp' AS BIGINT) AS ts FROM recs r),\n"
    "z AS (SELECT *, timezone('America/New_York', to_timestamp(ts)) AS local FROM q)\n"
    "SELECT e->>'$.code' AS code,\n"
    "  strftime(local, '%Y-%m-%d %H:%M:%S') || ' ' || CASE CAST(epoch(local) AS BIGINT) - ts WHEN -14400 THEN 'EDT' WHEN -18000 THEN 'EST' END AS datetime_str,\n"
    "  to_timestamp(ts) AS datetime, ts AS timestamp, TRY_CAST(e->>'$.open' AS DOUBLE) AS open, TRY_CAST(e->>'$.high' AS DOUBLE) AS high,\n"
    "  TRY_CAST(e->>'$.low' AS DOUBLE) AS low, TRY_CAST(e->>'$.close' AS DOUBLE) AS close, TRY_CAST(e->>'$.volume' AS BIGINT) AS volume,\n"
    "  TRY_CAST(e->>'$.previousClose' AS DOUBLE) AS previousClose, TRY_CAST(e->>'$.change' AS DOUBLE) AS change, TRY_CAST(e->>'$.change_p' AS DOUBLE) AS change_p\n"
    "FROM z\n"
)

# The latest live quote of every code.
LATEST_LIVE_SQL = (
    "WITH live AS (" + LIVE_NORMALIZE_SQL.replace("SELECT e->>'$.code' AS code,", "SELECT requested_at, e->>'$.code' AS code,") + "),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY timestamp DESC, requested_at DESC, close DESC NULLS LAST, datetime_str DESC, change_p DESC NULLS LAST) AS r\n"
    "  FROM live WHERE code IS NOT NULL AND timestamp IS NOT NULL)\n"
    "SELECT code, timestamp, datetime_str, close, change_p FROM ranked WHERE r = 1\n"
)

# Replay: a (ticker, date) pair is appended by the first UTC request day whose candidates hold it.
REPLAY_SQL = (
    "WITH " + _SERIES_SQL.replace("SELECT symbol, requested_at, j->", "SELECT symbol, requested_at, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, j->")
    .replace("SELECT symbol, requested_at, s, unnest", "SELECT symbol, requested_at, day, s, unnest")
    .replace("SELECT symbol AS ticker, requested_at,\n", "SELECT symbol AS ticker, requested_at, day,\n")
    + ",\nhours AS (SELECT * FROM typed WHERE strftime(datetime, '%H:%M:%S') BETWEEN '09:30:00' AND '16:00:00'),\n"
    "latest AS (SELECT *, row_number() OVER (PARTITION BY day, ticker, datetime ORDER BY requested_at DESC) AS r FROM hours),\n"
    "cand AS (SELECT day, ticker, CAST(datetime AS DATE) AS date, datetime, TRY_CAST(open_t AS DECIMAL(10,4)) AS open, TRY_CAST(high_t AS DECIMAL(10,4)) AS high,\n"
    "  TRY_CAST(low_t AS DECIMAL(10,4)) AS low, TRY_CAST(close_t AS DECIMAL(10,4)) AS close, TRY_CAST(volume_t AS INTEGER) AS volume FROM latest WHERE r = 1),\n"
    "fresh AS (SELECT c.* FROM cand c WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = c.ticker AND s.date = c.date)),\n"
    "firsts AS (SELECT ticker, date, min(day) AS day FROM fresh GROUP BY ticker, date)\n"
    "SELECT f.ticker, f.date, f.datetime, f.open, f.high, f.low, f.close, f.volume, CAST(f.day + INTERVAL 1 DAY AS TIMESTAMP) AS inserted_at\n"
    "FROM fresh f JOIN firsts USING (ticker, date, day)\n"
)

# Violations per rule among market-hours entries of the landed 15-minute responses.
CONSTRAINT_SQL = (
    "WITH " + _SERIES_SQL + ",\nhours AS (SELECT * FROM typed WHERE strftime(datetime, '%H:%M:%S') BETWEEN '09:30:00' AND '16:00:00'),\n"
    "flags AS (SELECT\n"
    "  (ticker IS NULL OR datetime IS NULL OR open_t IS NULL OR high_t IS NULL OR low_t IS NULL OR close_t IS NULL OR volume_t IS NULL) AS not_null,\n"
    "  coalesce(length(ticker) > 10, false) AS ticker_length,\n"
    "  NOT (coalesce(regexp_full_match(open_t, '-?[0-9]{1,6}(\\.[0-9]{1,4})?'), false) AND coalesce(regexp_full_match(high_t, '-?[0-9]{1,6}(\\.[0-9]{1,4})?'), false)\n"
    "       AND coalesce(regexp_full_match(low_t, '-?[0-9]{1,6}(\\.[0-9]{1,4})?'), false) AND coalesce(regexp_full_match(close_t, '-?[0-9]{1,6}(\\.[0-9]{1,4})?'), false)) AS price_precision,\n"
    "  NOT coalesce(regexp_full_match(volume_t, '-?[0-9]+') AND TRY_CAST(volume_t AS INTEGER) IS NOT NULL, false) AS volume_range\n"
    "  FROM hours)\n"
    "SELECT 'not_null' AS rule, count(*) FILTER (WHERE not_null) AS violations FROM flags\n"
    "UNION ALL SELECT 'ticker_length', count(*) FILTER (WHERE ticker_length) FROM flags\n"
    "UNION ALL SELECT 'price_precision', count(*) FILTER (WHERE price_precision) FROM flags\n"
    "UNION ALL SELECT 'volume_range', count(*) FILTER (WHERE volume_range) FROM flags\n"
)
