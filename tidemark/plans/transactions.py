"""Bank transaction jobs: chunked export, daily product summary, id repeats, distinct users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import TRANSACTION_COLUMNS
from tidemark.session import run_dir, table_path, utc_session
from tidemark.sources import files, tables

EXPORT_ROWS_PER_FILE = 1_000_000


def transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.parquet_scan(spark, table_path(sf_dir, "account_txns"))


def export_table(source: DataFrame, path: str, rows_per_file: int = EXPORT_ROWS_PER_FILE) -> None:
    """Append a table to gzip Parquet; each source chunk is written by its own task."""
    tables.write_parquet(source, path, mode="append", compression="gzip", max_records_per_file=rows_per_file)


def database_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the transactions table in parallel chunks to gzip Parquet (append); read back one run.

    The table is exposed through the catalog; its scan is split into file chunks read by
    parallel tasks, as a database source is split into key ranges by
    :func:`tidemark.sources.jdbc.partitioned_scan`. No chunk passes through the driver.
    """
    utc_session(spark)
    root = run_dir(spark, "database_export")
    tables.register_parquet_table(spark, "account_txns", table_path(sf_dir, "account_txns"))
    source = spark.table("account_txns")
    out = f"{root}/export"
    export_table(source, out)
    return spark.read.parquet(out).select(*TRANSACTION_COLUMNS)


def product_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day and product: count, total, mean, extremes and distinct users."""
    utc_session(spark)
    txns = transactions(spark, sf_dir)
    return txns.groupBy("transaction_date", "product_name").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum("amount_gbp"), F.lit(0).cast("decimal(38,2)")).alias("total_gbp"),
        F.avg("amount_gbp").cast("double").alias("avg_gbp"),
        F.min("amount_gbp").alias("min_gbp"),
        F.max("amount_gbp").alias("max_gbp"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


def id_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transaction ids on two or more rows: rows, distinct full rows and distinct users."""
    utc_session(spark)
    txns = transactions(spark, sf_dir)
    whole_row = F.struct(*[F.col(c) for c in TRANSACTION_COLUMNS])
    return (
        txns.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(whole_row).alias("distinct_rows"),
            F.countDistinct("user_id").alias("users"),
        )
        .where(F.col("row_count") >= 2)
    )


def approx_users(spark: SparkSession, sf_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct users per day and product from a mergeable sketch."""
    utc_session(spark)
    txns = transactions(spark, sf_dir)
    return txns.groupBy("transaction_date", "product_name").agg(
        F.approx_count_distinct("user_id", relative_sd).alias("approx_users")
    )


def table_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count of every input table."""
    utc_session(spark)
    names = ("trade_rows", "gl_balances", "account_txns", "people_pii", "vendor_payloads", "stored_bars", "tick_feed", "order_topic", "message_types")
    return tables.row_counts({name: spark.read.parquet(table_path(sf_dir, name)) for name in names})


# DuckDB statements stating what the transaction jobs return, over views named like the inputs.

# Daily product summary.
PRODUCT_DAILY_SQL = """
SELECT transaction_date, product_name, count(*) AS txn_count,
       CAST(coalesce(sum(amount_gbp), 0) AS DECIMAL(38,2)) AS total_gbp, CAST(avg(amount_gbp) AS DOUBLE) AS avg_gbp,
       min(amount_gbp) AS min_gbp, max(amount_gbp) AS max_gbp, count(DISTINCT user_id) AS distinct_users
FROM account_txns GROUP BY transaction_date, product_name
"""

# Transaction ids on two or more rows.
ID_REPEATS_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (transaction_id, user_id, product_name, transaction_date, amount_gbp)) AS distinct_rows,
       count(DISTINCT user_id) AS users
FROM account_txns GROUP BY transaction_id HAVING count(*) >= 2
"""

# The export read back equals the table.
EXPORT_SQL = "SELECT transaction_id, user_id, product_name, transaction_date, amount_gbp FROM account_txns"

# Row count of every input table.
TABLE_COUNTS_SQL = """
SELECT 'trade_rows' AS table_name, count(*) AS row_count FROM trade_rows
UNION ALL SELECT 'gl_balances', count(*) FROM gl_balances
UNION ALL SELECT 'account_txns', count(*) FROM account_txns
UNION ALL SELECT 'people_pii', count(*) FROM people_pii
UNION ALL SELECT 'vendor_payloads', count(*) FROM vendor_payloads
UNION ALL SELECT 'stored_bars', count(*) FROM stored_bars
UNION ALL SELECT 'tick_feed', count(*) FROM tick_feed
UNION ALL SELECT 'order_topic', count(*) FROM order_topic
UNION ALL SELECT 'message_types', count(*) FROM message_types
"""
