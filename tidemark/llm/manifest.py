"""A Merkle manifest of a table: one digest for the whole, and for every row the proof that it belongs to it.

The rows of a part (say, a source), in order of their ids, are the leaves of a tree in which ``FAN``
neighbours share a parent. The tops of all parts are joined into one root in the same way.

A row's rank, written in base ``FAN``, is its way down the tree. Blocks of ``FAN ** LEVELS`` leaves are
rolled up by grouping one digit after the other away, which nests the children in their parent; one
transform then reads all proofs of a block off the nested structure. Blocks are the leaves of the next
tier, so no row ever holds more than one block, however large a part is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

FAN = 3
LEVELS = 6
#: One entry per level, lowest first: the digests left and right of the path, each run together.
PROOF = "array<struct<left string, right string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record: each value as its length in UTF-8, a colon and itself, or ``-`` when null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _ranked(nodes: DataFrame, *order: Column) -> DataFrame:
    """Add each node's ``rank`` in its ``part`` and the part's ``size``; a large part is spread over many ranges."""
    order = (F.col("part").asc_nulls_first(), *order)
    placed = (
        nodes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    part = Window.partitionBy("part")
    runs = placed.groupBy("part", "range").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(
        F.col("part").alias("run_part"),
        F.col("range").alias("run_range"),
        (F.sum("rows").over(part.orderBy("range")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(part).alias("size"),
    )
    same = (F.col("range") == F.col("run_range")) & F.col("part").eqNullSafe(F.col("run_part"))
    return placed.join(runs, same).select("part", "size", (F.col("place") + F.col("shift")).alias("rank"), "digest", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes as (part, size, block, node), every node holding its children."""
    digits = [F.expr(f"rank div {FAN**i} % {FAN}").alias(f"digit{i}") for i in range(LEVELS)]
    rows = nodes.select("part", "size", F.expr(f"rank div {FAN**LEVELS}").alias("block"), *digits, F.struct("digest", "item").alias("node"))
    rows = rows.repartition("part", "block")
    for i in range(LEVELS):
        left = [f"digit{j}" for j in range(i + 1, LEVELS)]
        grouped = rows.groupBy("part", "size", "block", *left).agg(F.array_sort(F.collect_list(F.struct(f"digit{i}", "node"))).alias("children"))
        children = F.transform("children", lambda c: c["node"])
        digests = F.transform(children, lambda c: c["digest"])
        # A part whose nodes have met in one is complete: its top stays as it is.
        digest = F.when(F.col("size") > FAN**i, F.sha2(F.array_join(digests, ""), 256)).otherwise(digests[0])
        rows = grouped.select("part", "size", "block", *left, F.struct(digest.alias("digest"), children.alias("children")).alias("node"))
    return rows


def _leaves(node: Column, size: Column, level: int = LEVELS) -> Column:
    """The leaves below ``node`` with their proofs up to it."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), F.array().cast(PROOF).alias("proof")))
    digests = F.transform(node["children"], lambda c: c["digest"])

    def below(child: Column, i: Column) -> Column:
        beside = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("left"), F.array_join(F.slice(digests, i + 2, F.lit(FAN)), "").alias("right"))
        step = F.when(size > FAN ** (level - 1), F.array(beside)).otherwise(F.array().cast(PROOF))
        return F.transform(_leaves(child, size, level - 1), lambda leaf: F.struct(leaf["item"].alias("item"), leaf["digest"].alias("digest"), F.concat(leaf["proof"], step).alias("proof")))

    return F.flatten(F.transform(node["children"], below))


def _proofs(nodes: DataFrame, parts: bool) -> DataFrame:
    """For every node (part, size, rank, digest, item): its item, digest, ``proof``, ``subroot`` and ``root``.

    With ``parts`` the parts' tops are joined in turn, else the only part's top is the root.
    """
    largest = nodes.agg(F.max("size")).first()[0] or 0
    blocks = _blocks(nodes)
    if largest <= FAN**LEVELS and not parts:
        placed = blocks.select("size", "node", F.struct(F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("node.digest").alias("root")).alias("above"))
    else:
        blocks = blocks.checkpoint()
        place = F.struct("part", "block").alias("item")
        if largest > FAN**LEVELS:
            above = _proofs(blocks.select("part", F.ceil(F.col("size") / FAN**LEVELS).alias("size"), F.col("block").alias("rank"), "node.digest", place), parts)
        else:
            tops = _ranked(blocks.select(F.lit("").alias("part"), "node.digest", place), F.col("item.part").asc_nulls_first())
            above = _proofs(tops, False).withColumn("subroot", F.col("digest"))
        # Each block meets what lies above it by grouping: two rows per block, so no block is a hot key.
        known = above.select("item.part", "item.block", F.struct("proof", "subroot", "root").alias("above"))
        met = blocks.unionByName(known, allowMissingColumns=True).groupBy("part", "block")
        placed = met.agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "above")])
    return placed.select("above", F.inline(_leaves(F.col("node"), F.col("size")))).select(
        "item", "digest", F.concat("proof", "above.proof").alias("proof"), "above.subroot", "above.root"
    )


def merkle_manifest(rows: DataFrame, columns: Sequence[str], part_col: str = "source", id_col: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: its id, the ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A leaf is the :func:`record_digest` of ``columns``. Null is a part of its own and comes first, as do
    null ids within a part; rows that repeat an id follow each other by digest, so the root doesn't
    depend on how the rows are stored. An empty table gives no rows.
    """
    shared_dir(rows.sparkSession)
    kept = F.struct(F.col(f"`{id_col}`").alias("id"), *[F.col(f"`{c}`").alias(f"carry{i}") for i, c in enumerate(carry)])
    digest = record_digest(*[F.col(f"`{c}`") for c in columns])
    # Stored first, since finding the ranges would otherwise hash every text a second time.
    leaves = rows.select(F.col(f"`{part_col}`").cast("string").alias("part"), digest.alias("digest"), kept.alias("item")).checkpoint()
    proven = _proofs(_ranked(leaves, F.col("item.id").asc_nulls_first(), F.col("digest")), True)
    carried = [F.col(f"item.carry{i}").alias(c) for i, c in enumerate(carry)]
    return proven.select(F.col("item.id").alias(id_col), *carried, F.col("digest").alias("leaf"), "subroot", "root", "proof")
