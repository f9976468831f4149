"""Trade jobs: bronze, silver and gold layers, the VaR report and trade profiles.

Each job takes a session and the folder holding ``trade_rows.parquet`` (raw trade lines
with text columns ``TradeID, PortfolioId, businessDate, PnL``). Layer tables are catalog
tables stored in a fresh folder under the shared checkpoint folder, and each layer reads
the table written before it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import risk
from tidemark.operators.backtest import var_backtest
from tidemark.session import run_dir, table_path, utc_session
from tidemark.sources.files import csv_scan, parquet_scan, write_csv
from tidemark.sources.tables import replace_table, table_scan

# Run time stamped on silver rows by the daily job unless another is given.
RUN_TS = dt.datetime(2025, 6, 1, 12, 0, 0)
RAW_COLUMNS = ("TradeID", "PortfolioId", "businessDate", "PnL")


@dataclass(frozen=True)
class LayerTables:
    """Catalog names of the three layers and the folder their files go to."""

    root: str
    bronze: str = "trades_bronze"
    silver: str = "trades_silver"
    gold: str = "trades_gold"
    rejects: str = "trades_rejects"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"


def raw_trades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw trade lines by header name, every column as text."""
    raw = parquet_scan(spark, table_path(sf_dir, "trade_rows"))
    return raw.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def write_bronze(raw: DataFrame, tables: LayerTables) -> int:
    return replace_table(risk.bronze_trades(raw), tables.bronze, tables.location(tables.bronze))


def write_silver(spark: SparkSession, tables: LayerTables, run_ts: dt.datetime = RUN_TS) -> int:
    bronze = table_scan(spark, tables.bronze)
    return replace_table(risk.silver_trades(bronze, run_ts), tables.silver, tables.location(tables.silver))


def write_gold(spark: SparkSession, tables: LayerTables) -> int:
    silver = table_scan(spark, tables.silver)
    return replace_table(risk.gold_var(silver).coalesce(1), tables.gold, tables.location(tables.gold))


def trade_run(spark: SparkSession, raw: DataFrame, tables: LayerTables, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Raw lines to bronze, silver and gold tables in order; returns the gold rows."""
    write_bronze(raw, tables)
    write_silver(spark, tables, run_ts)
    write_gold(spark, tables)
    return spark.table(tables.gold)


def _layers(spark: SparkSession) -> LayerTables:
    return LayerTables(root=run_dir(spark, "trades"))


def bronze_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze layer: typed trade lines, replacing the bronze table."""
    utc_session(spark)
    tables = _layers(spark)
    write_bronze(raw_trades(spark, sf_dir), tables)
    return spark.table(tables.bronze)


#: Columns of the trade export, in the order in which it has them.
EXPORT_COLUMNS = ("PnL", "businessDate", "TradeID", "PortfolioId")


def csv_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze layer from the CSV export: written with a header line, read by header name, typed."""
    utc_session(spark)
    tables = _layers(spark)
    export = f"{tables.root}/export"
    write_csv(raw_trades(spark, sf_dir).select(*EXPORT_COLUMNS), export)
    write_bronze(csv_scan(spark, export, RAW_COLUMNS), tables)
    return spark.table(tables.bronze)


def silver_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver layer: parsed business times and the run stamp, replacing the silver table."""
    utc_session(spark)
    tables = _layers(spark)
    write_bronze(raw_trades(spark, sf_dir), tables)
    write_silver(spark, tables)
    return spark.table(tables.silver)


def silver_text_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver layer in text form (times as text, P&L as double), replacing the silver table."""
    utc_session(spark)
    tables = _layers(spark)
    silver = risk.silver_trades(risk.bronze_trades(raw_trades(spark, sf_dir)), RUN_TS)
    replace_table(risk.silver_as_text(silver), tables.silver, tables.location(tables.silver))
    return spark.table(tables.silver)


def gold_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold layer: the four VaR figures from the silver table, replacing the gold table."""
    utc_session(spark)
    tables = _layers(spark)
    write_bronze(raw_trades(spark, sf_dir), tables)
    write_silver(spark, tables)
    write_gold(spark, tables)
    return spark.table(tables.gold)


def var_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily trade run: bronze, silver and gold in one go, returning the four VaR rows."""
    utc_session(spark)
    return trade_run(spark, raw_trades(spark, sf_dir), _layers(spark))


def _silver_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    return risk.silver_trades(risk.bronze_trades(raw_trades(spark, sf_dir)), RUN_TS)


def quality_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw lines whose book, date or P&L cannot be typed, written to a quarantine table."""
    utc_session(spark)
    tables = _layers(spark)
    rejects = risk.trade_quality_rejects(raw_trades(spark, sf_dir))
    replace_table(rejects, tables.rejects, tables.location(tables.rejects))
    return spark.table(tables.rejects)


def date_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each business-date layout parsed; layout 0 counts lines none fits."""
    utc_session(spark)
    return risk.date_layout_profile(raw_trades(spark, sf_dir))


def trade_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per trade: line count, total P&L and number of distinct books."""
    utc_session(spark)
    bronze = risk.bronze_trades(raw_trades(spark, sf_dir))
    return bronze.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("pnl"), F.lit(0).cast(risk.TOTAL_TYPE)).alias("total_pnl"),
        F.countDistinct("portfolio_id").alias("book_count"),
    )


def portfolio_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per book and business date: line count, total P&L and distinct trades."""
    utc_session(spark)
    silver = _silver_frame(spark, sf_dir)
    return silver.groupBy("portfolio_id", "business_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.sum("pnl"), F.lit(0).cast(risk.TOTAL_TYPE)).alias("total_pnl"),
        F.countDistinct("trade_id").alias("trade_count"),
    )


def confidence_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Historical VaR at five confidence levels for trade, date and book totals."""
    utc_session(spark)
    return risk.var_sweep(_silver_frame(spark, sf_dir))


def var_per_book(spark: SparkSession, sf_dir: str) -> DataFrame:
    """95% VaR of trade totals inside each book."""
    utc_session(spark)
    totals = risk.pnl_totals(_silver_frame(spark, sf_dir), ["portfolio_id", "trade_id"])
    return risk.historical_var(totals, ["portfolio_id"], [0.95]).select("portfolio_id", "n", F.col("var_0").cast("double").alias("var_95"))


def backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every book's daily P&L against the 95% VaR of the days before it, with breaches flagged."""
    utc_session(spark)
    silver = _silver_frame(spark, sf_dir).where("portfolio_id IS NOT NULL AND business_date IS NOT NULL")
    daily = risk.pnl_totals(silver, ["portfolio_id", "business_date"]).withColumnRenamed("total", "total_pnl")
    return var_backtest(daily, 0.95).withColumnRenamed("var", "var_95")


def approx_trade_var(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-trade VaR at 95% and 97.5% from a quantile sketch, for very many trades."""
    utc_session(spark)
    return risk.approx_var(_silver_frame(spark, sf_dir))


# DuckDB statements stating what the trade jobs return, over views named like the input tables.


def _duckdb_layout(col: str, pattern: str, order: tuple[str, ...]) -> str:
    """DuckDB expression: the wall time of ``col`` under one layout, or null."""
    extract = {name: f"regexp_extract({col}, '{pattern}', {i + 1})::INT" for i, name in enumerate(order)}
    fields = [extract["year"], extract["month"], extract["day"], extract.get("hour", "0"), extract.get("minute", "0"), extract.get("second", "0")]
    text = "printf('%04d-%02d-%02d %02d:%02d:%02d', " + ", ".join(fields) + ")"
    return f"CASE WHEN regexp_full_match({col}, '{pattern}') THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"


def _duckdb_cascade(col: str) -> str:
    from tidemark.functions.dates import TRADE_DATE_LAYOUTS

    return "coalesce(" + ", ".join(_duckdb_layout(col, l.pattern.strip("^$"), l.order) for l in TRADE_DATE_LAYOUTS) + ")"


def _duckdb_layout_number(col: str) -> str:
    from tidemark.functions.dates import TRADE_DATE_LAYOUTS

    whens = " ".join(
        f"WHEN {_duckdb_layout(col, l.pattern.strip('^$'), l.order)} IS NOT NULL THEN {i}" for i, l in enumerate(TRADE_DATE_LAYOUTS, start=1)
    )
    return f"CASE {whens} ELSE 0 END"


# Bronze typing: whole-number books, plain-decimal P&L rounded half up to cents.
BRONZE_SQL = r"""
SELECT TradeID AS trade_id,
       CASE WHEN regexp_full_match(PortfolioId, '-?[0-9]+') THEN TRY_CAST(PortfolioId AS BIGINT) END AS portfolio_id,
       businessDate AS business_date,
       CASE WHEN regexp_full_match(PnL, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(PnL AS DECIMAL(35,2)) END AS pnl
FROM trade_rows
"""

# Silver: the first layout that fits the whole date text and names a real time; the run stamp.
SILVER_SQL = (
    "WITH bronze AS (" + BRONZE_SQL + ")\n"
    "SELECT trade_id, portfolio_id, " + _duckdb_cascade("business_date") + " AS business_ts,\n"
    "       CAST(" + _duckdb_cascade("business_date") + " AS DATE) AS business_date,\n"
    "       pnl, TIMESTAMP '2025-06-01 12:00:00' AS processed_at\nFROM bronze\n"
)

# Silver in text form.
SILVER_TEXT_SQL = (
    "WITH silver AS (" + SILVER_SQL + ")\n"
    "SELECT trade_id, portfolio_id, strftime(business_ts, '%Y-%m-%d %H:%M:%S') AS business_ts,\n"
    "       strftime(business_date, '%Y-%m-%d') AS business_date, CAST(pnl AS DOUBLE) AS pnl,\n"
    "       '2025-06-01 12:00:00' AS processed_at\nFROM silver\n"
)

# Historical VaR: the total at zero-based position floor((1 - c) * n), computed in doubles.
GOLD_VAR_SQL = (
    "WITH silver AS (" + SILVER_SQL + r"""),
specs(ord, label, grp, c) AS (VALUES
  (0, 'VaR 95% per trade', 'trade', 0.95::DOUBLE),
  (1, 'VaR 97.5% per trade', 'trade', 0.975::DOUBLE),
  (2, 'VaR 95% across all trades', 'date', 0.95::DOUBLE),
  (3, 'VaR 99% per book', 'book', 0.99::DOUBLE)),
totals AS (
  SELECT 'trade' AS grp, coalesce(sum(pnl), 0) AS total FROM silver GROUP BY trade_id
  UNION ALL SELECT 'date', coalesce(sum(pnl), 0) FROM silver GROUP BY business_date
  UNION ALL SELECT 'book', coalesce(sum(pnl), 0) FROM silver GROUP BY portfolio_id),
ranked AS (
  SELECT grp, total, row_number() OVER (PARTITION BY grp ORDER BY total) - 1 AS pos, count(*) OVER (PARTITION BY grp) AS n
  FROM totals)
SELECT s.label AS VaR_Type, CAST(r.total AS DOUBLE) AS Value
FROM specs s LEFT JOIN ranked r ON r.grp = s.grp AND r.pos = floor((1.0::DOUBLE - s.c) * r.n)
ORDER BY s.ord
"""
)

# Five confidence levels per grouping, with n and k.
VAR_SWEEP_SQL = (
    "WITH silver AS (" + SILVER_SQL + r"""),
levels(c) AS (VALUES (0.9::DOUBLE), (0.95::DOUBLE), (0.975::DOUBLE), (0.99::DOUBLE), (0.995::DOUBLE)),
totals AS (
  SELECT 'trade' AS grouping, coalesce(sum(pnl), 0) AS total FROM silver GROUP BY trade_id
  UNION ALL SELECT 'business_date', coalesce(sum(pnl), 0) FROM silver GROUP BY business_date
  UNION ALL SELECT 'portfolio', coalesce(sum(pnl), 0) FROM silver GROUP BY portfolio_id),
ranked AS (
  SELECT grouping, total, row_number() OVER (PARTITION BY grouping ORDER BY total) - 1 AS pos, count(*) OVER (PARTITION BY grouping) AS n
  FROM totals),
sizes AS (SELECT grouping, count(*) AS n FROM totals GROUP BY grouping),
targets AS (SELECT grouping, c, n, CAST(floor((1.0::DOUBLE - c) * n) AS BIGINT) AS k FROM sizes CROSS JOIN levels)
SELECT t.grouping, t.c AS confidence, t.n, t.k, CAST(r.total AS DOUBLE) AS value
FROM targets t LEFT JOIN ranked r ON r.grouping = t.grouping AND r.pos = t.k
"""
)

# 95% VaR of trade totals inside each book.
VAR_PER_BOOK_SQL = (
    "WITH silver AS (" + SILVER_SQL + r"""),
totals AS (SELECT portfolio_id, trade_id, coalesce(sum(pnl), 0) AS total FROM silver GROUP BY portfolio_id, trade_id),
ranked AS (
  SELECT portfolio_id, total, row_number() OVER (PARTITION BY portfolio_id ORDER BY total) - 1 AS pos,
         count(*) OVER (PARTITION BY portfolio_id) AS n
  FROM totals)
SELECT portfolio_id, any_value(n) AS n,
       CAST(max(CASE WHEN pos = floor((1.0::DOUBLE - 0.95::DOUBLE) * n) THEN total END) AS DOUBLE) AS var_95
FROM ranked GROUP BY portfolio_id
"""
)

# Per book and day: the total at position floor(0.05 * n) among the n days before.
BACKTEST_SQL = (
    "WITH silver AS (" + SILVER_SQL + r"""),
daily AS (SELECT portfolio_id, business_date, CAST(coalesce(sum(pnl), 0) AS DECIMAL(38,2)) AS total_pnl FROM silver
  WHERE portfolio_id IS NOT NULL AND business_date IS NOT NULL GROUP BY ALL),
history AS (SELECT *, coalesce(list(total_pnl) OVER (PARTITION BY portfolio_id ORDER BY business_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS earlier FROM daily),
limits AS (SELECT *, list_sort(earlier)[1 + CAST(floor((1.0::DOUBLE - 0.95::DOUBLE) * len(earlier)) AS BIGINT)] AS var_95 FROM history)
SELECT portfolio_id, business_date, total_pnl, len(earlier) AS days_before, var_95, total_pnl < var_95 AS breach FROM limits
"""
)

# Per trade: lines, total P&L and distinct books.
TRADE_TOTALS_SQL = (
    "WITH bronze AS (" + BRONZE_SQL + ")\n"
    "SELECT trade_id, count(*) AS line_count, CAST(coalesce(sum(pnl), 0) AS DECIMAL(38,2)) AS total_pnl,\n"
    "       count(DISTINCT portfolio_id) AS book_count\nFROM bronze GROUP BY trade_id\n"
)

# Per book and business date: lines, total P&L and distinct trades.
PORTFOLIO_DAILY_SQL = (
    "WITH silver AS (" + SILVER_SQL + ")\n"
    "SELECT portfolio_id, business_date, count(*) AS line_count, CAST(coalesce(sum(pnl), 0) AS DECIMAL(38,2)) AS total_pnl,\n"
    "       count(DISTINCT trade_id) AS trade_count\nFROM silver GROUP BY portfolio_id, business_date\n"
)

# Lines whose book, date or P&L cannot be typed, naming the failing checks in order.
QUALITY_REJECTS_SQL = (
    "WITH checked AS (SELECT TradeID, PortfolioId, businessDate, PnL, concat_ws(',',\n"
    "  CASE WHEN NOT coalesce(regexp_full_match(PortfolioId, '-?[0-9]+'), false) THEN 'portfolio_id' END,\n"
    "  CASE WHEN " + _duckdb_cascade("businessDate") + " IS NULL THEN 'business_date' END,\n"
    "  CASE WHEN NOT coalesce(regexp_full_match(PnL, '-?[0-9]+(\\.[0-9]+)?'), false) OR TRY_CAST(PnL AS DECIMAL(35,2)) IS NULL THEN 'pnl' END\n"
    ") AS reasons FROM trade_rows)\nSELECT * FROM checked WHERE reasons <> ''\n"
)

# Rows parsed by each date layout; 0 for none.
DATE_LAYOUTS_SQL = (
    "WITH numbered AS (SELECT " + _duckdb_layout_number("businessDate") + " AS layout FROM trade_rows),\n"
    "layouts(layout) AS (VALUES (0), (1), (2), (3), (4), (5))\n"
    "SELECT l.layout::INT AS layout, count(n.layout) AS row_count,\n"
    "       CAST(count(n.layout) AS DOUBLE) / (SELECT count(*) FROM trade_rows) AS share\n"
    "FROM layouts l LEFT JOIN numbered n ON n.layout = l.layout GROUP BY l.layout\n"
)
