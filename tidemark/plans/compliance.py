"""Compliance jobs: mask personal data, audit the masked rows, verify and summarise.

The daily run reads the raw people table, replaces the clear-data table with masked rows
and replaces the audit table with one entry per masked row, read back from the table it
just wrote. Every job refuses to start when its source table is missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import compliance
from tidemark.operators.ranking import row_ordinal
from tidemark.session import run_dir, table_path, utc_session
from tidemark.sources.tables import register_parquet_table, replace_table, table_scan

RUN_TS = dt.datetime(2025, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
OPERATION_TYPE = "mask_pii"
SERVICE_USER = "af_service_user"


@dataclass(frozen=True)
class ComplianceTables:
    root: str
    raw: str = "trx_pii_data"
    clear: str = "trx_clear_data"
    audit: str = "trx_audit_log"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"


def _tables(spark: SparkSession, sf_dir: str) -> ComplianceTables:
    tables = ComplianceTables(root=run_dir(spark, "compliance"))
    register_parquet_table(spark, tables.raw, table_path(sf_dir, "people_pii"))
    return tables


def write_masked(spark: SparkSession, tables: ComplianceTables) -> int:
    """Mask the raw table into the clear-data table; returns the stored row count."""
    raw = table_scan(spark, tables.raw)
    return replace_table(compliance.mask_pii(raw), tables.clear, tables.location(tables.clear))


def write_audit(spark: SparkSession, tables: ComplianceTables, run_ts: dt.datetime = RUN_TS) -> int:
    """Audit the clear-data table into the audit table; returns the stored row count."""
    masked = table_scan(spark, tables.clear)
    log = compliance.audit_log(masked, run_ts, operation_type=OPERATION_TYPE, user_id=SERVICE_USER)
    return replace_table(log, tables.audit, tables.location(tables.audit))


def daily_run(spark: SparkSession, tables: ComplianceTables, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Raw table -> masked table -> audit table of the masked rows; returns the audit rows."""
    table_scan(spark, tables.raw)
    write_masked(spark, tables)
    write_audit(spark, tables, run_ts)
    return spark.table(tables.audit)


def mask_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise names and e-mails, replacing the clear-data table."""
    utc_session(spark)
    tables = _tables(spark, sf_dir)
    write_masked(spark, tables)
    return spark.table(tables.clear)


def reidentification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many masked people can be singled out by each combination of columns that someone may know.

    Masked columns count too: whoever knows a name or an e-mail can hash it.
    """
    people = mask_people(spark, sf_dir)
    return compliance.singling_out(people, [c for c in people.columns if c != "id"])


def audit_masked_people(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit log of a masking run, replacing the audit table."""
    utc_session(spark)
    tables = _tables(spark, sf_dir)
    write_masked(spark, tables)
    write_audit(spark, tables)
    return spark.table(tables.audit)


def compliance_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily compliance run, returning the audit rows."""
    utc_session(spark)
    return daily_run(spark, _tables(spark, sf_dir))


def verify_against_audit(current: DataFrame, audit: DataFrame) -> DataFrame:
    """Status per record of a masked table against its audit log."""
    return compliance.verify_checksums(current, audit)


def people_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, largest and smallest amount over the masked people."""
    utc_session(spark)
    people = spark.read.parquet(table_path(sf_dir, "people_pii"))
    return compliance.amount_summary(compliance.mask_pii(people))


def people_ordinals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gap-free zero-based ordinal of every person in id order."""
    utc_session(spark)
    people = spark.read.parquet(table_path(sf_dir, "people_pii")).select("id")
    return row_ordinal(people, ["id"], name="ordinal").select("id", "ordinal")


def first_people(spark: SparkSession, sf_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` masked people by id, with a 1-based position."""
    utc_session(spark)
    people = compliance.mask_pii(spark.read.parquet(table_path(sf_dir, "people_pii")))
    top = people.orderBy("id").limit(n)
    numbered = row_ordinal(top, ["id"], name="position", start=1, buckets=1)
    return numbered.select(F.col("position").cast("int").alias("position"), "id", "full_name", "email", "signup_date", "transaction_amount")


# DuckDB statements stating what the compliance jobs return, over views named like the inputs.

# Masked people: SHA-256 hex of names and e-mails, other columns unchanged.
MASK_SQL = """
SELECT id, sha256(full_name) AS full_name, sha256(email) AS email, signup_date, transaction_amount
FROM people_pii
"""

# Groups of people with equal values per combination of columns; masking keeps equal values equal.
REIDENTIFICATION_SQL = """
WITH people AS (
  SELECT concat_ws(',', CASE WHEN grouping(full_name) = 0 THEN 'full_name' END, CASE WHEN grouping(email) = 0 THEN 'email' END,
                   CASE WHEN grouping(signup_date) = 0 THEN 'signup_date' END,
                   CASE WHEN grouping(transaction_amount) = 0 THEN 'transaction_amount' END) AS known_columns, count(*) AS n
  FROM people_pii GROUP BY CUBE (full_name, email, signup_date, transaction_amount)
)
SELECT known_columns, count(*) AS groups, min(n) AS smallest_group, count(*) FILTER (n = 1) AS unique_people
FROM people WHERE known_columns <> '' GROUP BY known_columns
"""

# Amount summary over the people table.
AMOUNT_SUMMARY_SQL = """
SELECT count(*) AS total_records, avg(transaction_amount) AS avg_amount,
       max(transaction_amount) AS max_amount, min(transaction_amount) AS min_amount
FROM people_pii
"""

# Zero-based rank of every person by id.
ORDINAL_SQL = "SELECT id, row_number() OVER (ORDER BY id) - 1 AS ordinal FROM people_pii"

# The ten smallest ids, masked, with a 1-based position.
FIRST_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INT) AS position, id, sha256(full_name) AS full_name,
       sha256(email) AS email, signup_date, transaction_amount
FROM people_pii ORDER BY id LIMIT 10
"""

# The audit log of the masked people, run at 2025-06-01 12:00:00 UTC by the service user.
AUDIT_SQL = """
WITH masked AS (SELECT id, sha256(full_name) AS full_name, sha256(email) AS email, signup_date, transaction_amount FROM people_pii),
n AS (SELECT count(*) AS n FROM masked),
batch AS (SELECT substr(sha256('2025-06-01T12:00:00+00:00' || CAST(n AS VARCHAR)), 1, 16) AS b, n FROM n)
SELECT 'AUD-' || b || '-' || printf('%06d', row_number() OVER (ORDER BY id) - 1) AS audit_id, id AS record_id,
       '2025-06-01T12:00:00+00:00' AS operation_time, 'mask_pii' AS operation_type, 'af_service_user' AS user_id, b AS batch_id,
       n AS record_count, 1748779200.0::DOUBLE AS timestamp_utc,
       substr(sha256(CAST(id AS VARCHAR) || coalesce(full_name, 'None') || coalesce(email, 'None')
              || coalesce(strftime(signup_date, '%Y-%m-%d %H:%M:%S'), 'None') || coalesce(CAST(transaction_amount AS VARCHAR), 'None')), 1, 16) AS row_checksum,
       'id,full_name,email,signup_date,transaction_amount' AS columns_accessed
FROM masked, batch
"""
