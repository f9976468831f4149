"""Hashing for pseudonymisation and row checksums, plus the value-to-text rules they use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "None"


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``; null stays null."""
    return F.sha2(text, 256)


def double_text(value: Column) -> Column:
    """Shortest decimal text of a double in plain notation, at least one digit after the point.

    ``12.5`` -> ``12.5``, ``300`` -> ``300.0``, ``1e7`` -> ``10000000.0``, ``1e-4`` -> ``0.0001``.
    Spark renders doubles with the shortest digits but switches to ``d.dddE±n`` outside
    [1e-3, 1e7); that form is rewritten here into plain notation.
    """
    raw = value.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(raw, sci, 1)
    digits = F.concat(F.regexp_extract(raw, sci, 2), F.regexp_replace(F.regexp_extract(raw, sci, 3), "0+$", ""))
    point = F.regexp_extract(raw, sci, 4).cast("int") + F.lit(1)
    ndig = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    big = F.concat(sign, F.rpad(digits, point, "0"), F.lit(".0"))
    mid = F.concat(sign, F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + F.lit(1), F.lit(400)))
    plain = F.when(point <= 0, small).when(point >= ndig, big).otherwise(mid)
    special = raw.isin("NaN", "Infinity", "-Infinity")
    return F.when(raw.rlike(sci) & ~special, plain).otherwise(raw)


def python_text(col: Column, data_type: T.DataType) -> Column:
    """Text of a value as Python's ``str()`` gives it for the matching Python type; null as ``None``."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = double_text(col.cast("double"))
    elif isinstance(data_type, T.TimestampNTZType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, T.TimestampType):
        text = F.concat(F.date_format(col, "yyyy-MM-dd HH:mm:ss"), F.lit("+00:00"))
    elif isinstance(data_type, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(data_type, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def row_checksum(df: DataFrame, columns: Sequence[str] | None = None, digits: int = 16) -> Column:
    """First ``digits`` hex digits of SHA-256 over the row's values as text, joined with no separator.

    Values render as :func:`python_text`; the missing separator means ``('1', '23')`` and
    ``('12', '3')`` give the same checksum, kept for parity with stored audit logs.
    """
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [python_text(F.col(f"`{name}`"), types[name]) for name in names]
    return F.substring(F.sha2(F.concat(*parts), 256), 1, digits)
