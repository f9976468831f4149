"""Keeping costly expressions computed once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` so that later references read them instead of re-evaluating them.

    The optimizer may copy an expression into every place that uses it, and push filters
    below it; for a parse of a whole JSON document that multiplies the work. Producing the
    values from a one-row generator keeps them computed once per row.
    """
    return df.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(F.struct(*columns))))
