"""Catalog tables and Parquet folders: read, replace, append, create, list.

Tables are external: their files live at a location the caller gives, so a job's output
sits in the shared folder and replacing a table never touches another job's files.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class MissingTableError(ValueError):
    """Raised when a job's source table does not exist."""


def require_table(spark: SparkSession, name: str) -> None:
    """Fail with :class:`MissingTableError` unless ``name`` exists in the catalog."""
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"table {name!r} does not exist")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table, failing when it is missing."""
    require_table(spark, name)
    return spark.table(name)


def register_parquet_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Expose a Parquet folder or file as a catalog table (replacing an older definition)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def replace_table(df: DataFrame, name: str, location: str, fmt: str = "parquet", compression: str | None = None) -> int:
    """Replace table ``name`` with the rows of ``df``, stored in a new folder below ``location``; return the stored row count.

    The rows are written before the table points to them, so a failed write leaves the old table as it was.
    The count is observed while writing, not by a second scan.
    """
    spark = df.sparkSession
    seen = Observation(f"stored_{name}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    folder = f"{location}/{uuid.uuid4().hex[:12]}"
    writer.save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source=fmt)
    stored = int(seen.get["rows"])
    log.info("replaced table %s with %d rows", name, stored)
    return stored


def append_table(df: DataFrame, name: str, location: str, fmt: str = "parquet") -> None:
    """Append ``df`` to table ``name``, creating it at ``location`` when absent."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df.write.mode("append").insertInto(name)
    else:
        df.write.mode("append").format(fmt).option("path", location).saveAsTable(name)


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a namespace only if absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")


def create_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    *,
    provider: str = "parquet",
    location: str | None = None,
    replace: bool = False,
) -> None:
    """Create an empty typed table, only if absent unless ``replace``.

    ``replace`` drops and creates, since the session catalog has no atomic replace.
    """
    where = f" LOCATION '{location}'" if location else ""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING {provider}{where}")


def table_list(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace, as ``SHOW TABLES`` reports them."""
    return spark.sql(f"SHOW TABLES IN {namespace}")


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table as the catalog reports them: position, name, type in SQL spelling, nullable."""
    rows = []
    table = spark.table(name)
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {name}").collect()}
    for i, field in enumerate(table.schema.fields, start=1):
        rows.append((i, field.name, described.get(field.name, field.dataType.simpleString()), field.nullable))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame: ``table_name`` and ``row_count``."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Write Parquet with the given save mode, codec, partition columns and file size cap."""
    writer = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sorted_parquet(df: DataFrame, path: str, keys: Sequence[str], compression: str = "snappy", files: int | None = None) -> None:
    """Write rows sorted by ``keys`` within and across files (file names follow key order)."""
    if files is None:
        configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        try:
            splits = df.rdd.getNumPartitions()
        except Exception:  # a remote session has no RDD view
            splits = 1
        files = max(configured, splits)
    n = files
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ordered.write.mode("overwrite").option("compression", compression).parquet(path)
