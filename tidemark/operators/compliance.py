"""Pseudonymisation and row-level audit logs.

Masking replaces chosen text columns with the unsalted SHA-256 of their UTF-8 bytes:
pseudonymisation, so anyone able to guess a value can confirm it. The audit log gives each
masked row a batch id, a gap-free audit id and a checksum of its values, so a later run
can tell unchanged, changed, missing and new records apart.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import stable_avg
from tidemark.functions.hashing import row_checksum, sha256_hex
from tidemark.operators.ranking import row_ordinal

PII_COLUMNS = ("full_name", "email")
DEFAULT_USER = "system"


def mask_pii(df: DataFrame, columns: Sequence[str] = PII_COLUMNS) -> DataFrame:
    """Replace each of ``columns`` with its lower-case hex SHA-256; other columns pass through."""
    masked = set(columns)
    return df.select(*[sha256_hex(F.col(c)).alias(c) if c in masked else F.col(c) for c in df.columns])


def singling_out(people: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many people each combination of known ``columns`` singles out; one row per combination.

    People with equal values form a group, where a missing value equals another. ``unique_people`` are alone
    in theirs. Every person is counted once per combination, so the work doubles with each further column.
    A table without rows gives none.
    """
    sets = [known for n in range(1, len(columns) + 1) for known in combinations(columns, n)]
    groups = people.groupingSets(sets, *columns).agg(F.grouping_id().alias("left_out"), F.count("*").alias("people"))
    known = [F.when(F.col("left_out").bitwiseAND(1 << place) == 0, F.lit(c)) for place, c in zip(reversed(range(len(columns))), columns)]
    return (
        groups.groupBy("left_out")
        .agg(F.count("*").alias("groups"), F.min("people").alias("smallest_group"), F.count_if(F.col("people") == 1).alias("unique_people"))
        .select(F.concat_ws(",", *known).alias("known_columns"), "groups", "smallest_group", "unique_people")
    )


def operation_time_text(run_ts: dt.datetime) -> str:
    """ISO text of a UTC run time, as Python's ``isoformat`` gives it (``+00:00``, no zero fraction)."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc).isoformat()


def batch_id(operation_time: str, row_count: int) -> str:
    """First 16 hex digits of SHA-256 of the run time text followed by the row count."""
    return hashlib.sha256(f"{operation_time}{row_count}".encode("utf-8")).hexdigest()[:16]


def audit_log(
    df: DataFrame,
    run_ts: dt.datetime,
    *,
    operation_type: str = "update",
    user_id: str | None = None,
    id_column: str = "id",
    include_checksums: bool = True,
) -> DataFrame:
    """One audit row per input row.

    ``audit_id`` is ``AUD-<batch>-<n>`` with ``n`` the row's zero-based rank by
    ``id_column``, zero-padded to at least six digits; the checksum covers the row's
    values in column order.
    """
    columns = df.columns
    n = df.count()
    op_time = operation_time_text(run_ts)
    batch = batch_id(op_time, n)
    epoch = (run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)).timestamp()
    user = user_id if user_id else DEFAULT_USER
    base = df.select(
        F.col(id_column).alias("record_id"),
        (row_checksum(df, columns) if include_checksums else F.lit(None).cast("string")).alias("row_checksum"),
    )
    numbered = row_ordinal(base, [F.col("record_id")], name="_ordinal")
    return numbered.select(
        F.concat(F.lit(f"AUD-{batch}-"), F.format_string("%06d", F.col("_ordinal"))).alias("audit_id"),
        F.col("record_id").cast("bigint").alias("record_id"),
        F.lit(op_time).alias("operation_time"),
        F.lit(operation_type).alias("operation_type"),
        F.lit(user).alias("user_id"),
        F.lit(batch).alias("batch_id"),
        F.lit(n).cast("bigint").alias("record_count"),
        F.lit(float(epoch)).cast("double").alias("timestamp_utc"),
        "row_checksum",
        F.lit(",".join(columns)).alias("columns_accessed"),
    )


def verify_checksums(current: DataFrame, audit: DataFrame, id_column: str = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """Status of each record against an audit log: ``ok``, ``changed``, ``missing`` or ``new``."""
    cols = list(columns) if columns is not None else current.columns
    now = current.select(F.col(id_column).alias("record_id"), row_checksum(current, cols).alias("_now"))
    logged = audit.select("record_id", F.col("row_checksum").alias("_then"), F.lit(True).alias("_logged"))
    joined = now.withColumn("_current", F.lit(True)).join(logged, "record_id", "full_outer")
    status = (
        F.when(F.col("_current").isNull(), F.lit("missing"))
        .when(F.col("_logged").isNull(), F.lit("new"))
        .when(F.col("_now") == F.col("_then"), F.lit("ok"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("record_id", status.alias("status"))


def amount_summary(df: DataFrame, column: str = "transaction_amount") -> DataFrame:
    """Row count with the mean, largest and smallest of ``column`` (nulls skipped)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_records"),
        stable_avg(F.col(column)).alias("avg_amount"),
        F.max(column).cast("double").alias("max_amount"),
        F.min(column).cast("double").alias("min_amount"),
    )
