"""As-of join: for every row the latest earlier row of another table with the same key.

Time is cut into slices, so a key with very many rows is worked on by many tasks. Within a slice the
last match is carried along the rows; across slices only one row per key and slice is carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, tie: str, slice_length: int) -> DataFrame:
    """Every row of ``left`` with ``match``, a struct of the row of ``right`` in force at its ``time``, or null.

    In force is the row with the same ``key`` and the greatest ``time`` that isn't later; of several at
    that time, the one with the greatest ``tie``. ``time`` is a whole number and may lie any distance
    back. ``slice_length`` is in its units and only deals out the work. A null ``key`` or ``time`` never matches.
    """
    shared_dir(left.sparkSession)

    def events(side: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[F.col(f"`{c}`") for c in side.columns])
        return side.select(F.col(key).alias("key"), F.col(time).alias("time"), F.col(tie).alias("tie"), row.alias(name))

    known = events(right, "match").where("key IS NOT NULL AND time IS NOT NULL")
    both = events(left, "row").unionByName(known, allowMissingColumns=True)
    # Read twice below; stored, so that neither input is computed a second time.
    both = both.withColumn("slice", F.floor(F.col("time") / slice_length)).checkpoint()

    def latest(match: str | Column, window) -> Column:
        return F.last(match, ignorenulls=True).over(window)

    ends = both.groupBy("key", "slice").agg(F.max_by("match", F.when(F.col("match").isNotNull(), F.struct("time", "tie"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "slice", latest("end", earlier).alias("carried"))
    # A match at the very time of a row counts for it, so matches come first.
    within = Window.partitionBy("key", "slice").orderBy("time", F.col("row").isNotNull(), "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = both.withColumn("match", latest("match", within)).where(F.col("row").isNotNull()).join(carried, ["key", "slice"], "left")
    return joined.select("row.*", F.coalesce("match", "carried").alias("match"))
