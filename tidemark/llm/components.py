"""Connected components of links between ids, found by repeated joins; nothing is gathered on the driver."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b): the smallest id that its links reach, as (id, component).

    Each pass takes the smallest component among the neighbours and then follows that component's own
    one, so long chains shorten quickly. Passes are written as tables in the shared folder: a checkpoint
    would keep Spark's size estimate, which every join multiplies until planning takes minutes.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    either = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where("a <> b").select(F.inline(either)).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")).withColumn("old", F.col("component"))
    for step in count():
        labels.write.parquet(f"{folder}/{step}")
        stored = spark.read.schema("id long, component long, old long").parquet(f"{folder}/{step}")
        labels = stored.select("id", "component")
        if step and stored.where("old <> component").isEmpty():
            return labels
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        labels = lower.join(roots, "component", "left").select("id", F.least("component", "root").alias("component"), "old")
