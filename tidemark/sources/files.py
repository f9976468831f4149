"""File sources: CSV, Parquet, JSON lines, SQL over files, and file listings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Quotes are doubled, so a backslash is a letter like any other; blanks and line breaks in a text stay.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write text columns as CSV files with a header line; null is left out and empty text is quoted, so both survive."""
    df.write.options(**CSV_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read CSV files with a header line, every column as text, selecting by header name.

    All files need the same header; a file with another one fails instead of shifting its columns.
    """
    # Stands for absent text while reading. U+FFFF is no character, so no text equals it; the default would make empty text null.
    absent = "\uffff"
    df = spark.read.options(**CSV_OPTIONS, nullValue=absent, multiLine=True, inferSchema=False, enforceSchema=False).csv(path)
    return df.select(*columns) if columns else df


def parquet_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a Parquet file or folder (filters and projections reach the scan)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def sql_on_files(spark: SparkSession, sql: str, views: Mapping[str, DataFrame], args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run parameterised SQL over frames exposed as temporary views under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args or {}))


def write_jsonl(df: DataFrame, path: str, timestamp_ntz_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> None:
    """Write newline-delimited JSON records, one object per row, keeping microseconds."""
    (
        df.write.mode("overwrite")
        .option("timestampNTZFormat", timestamp_ntz_format)
        .option("ignoreNullFields", False)
        .json(path)
    )


def jsonl_scan(spark: SparkSession, path: str, schema: T.StructType | str, timestamp_ntz_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") -> DataFrame:
    """Read newline-delimited JSON records with a fixed schema."""
    return spark.read.schema(schema).option("timestampNTZFormat", timestamp_ntz_format).json(path)


def file_inventory(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Data files under ``root``: relative ``key``, ``size_bytes`` and ``size_mb`` (bytes / 1024², 2 places).

    Reads file metadata only; file contents are never loaded.
    """
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", glob)
        .load(base)
        .select("path", "length")
    )
    # Everything up to and including the root folder, matched literally whatever its characters.
    prefix = r"^.*?\Q" + base.lstrip("/") + r"\E/"
    return files.select(
        F.regexp_replace("path", prefix, "").alias("key"),
        F.col("length").alias("size_bytes"),
        F.round(F.col("length") / F.lit(1024 * 1024), 2).alias("size_mb"),
    )


def file_presence(expected: DataFrame, inventory: DataFrame, key: str = "key") -> DataFrame:
    """Flag each expected key (a file or a folder prefix) as present in the inventory or not.

    Every listed file contributes itself and each of its parent folders as a key, so the
    match is an equi-join on the key text rather than a prefix comparison of all pairs.
    """
    parts = F.split(F.col("key"), "/")
    prefixes = inventory.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias(key)
    )
    present = prefixes.groupBy(key).agg(F.count(F.lit(1)).alias("files"))
    return (
        expected.select(key)
        .distinct()
        .join(present, key, "left")
        .select(key, F.col("files").isNotNull().alias("exists"), F.coalesce("files", F.lit(0)).alias("files"))
    )
