"""Mixing of sources to target weights, by budgets that flow down a tree of domains, languages and sources.

At every node the budget is shared among the children by weight. A child that holds less than its
share gives the rest to its siblings; only what all of them can't hold goes back up. All tables here
have one row per leaf or per stretch of a leaf, never one task per leaf.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], total: float, weights: Mapping[str, float], max_epochs: float) -> DataFrame:
    """Add ``budget`` to leaves (levels, ``tokens``): the tokens to take from each.

    ``weights`` maps values of any level to their weight among siblings, 1 where absent. No leaf
    gives more than ``max_epochs`` times its tokens. Null is a value like any other.
    """
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    parents = leaves.agg((F.sum("tokens") * max_epochs).alias("room")).select(F.least(F.lit(float(total)), "room").alias("budget"))
    for depth in range(len(levels)):
        above, level = list(levels[:depth]), levels[depth]
        weight = F.coalesce(F.try_element_at(given, F.col(level)), F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*above, level).agg((F.sum("tokens") * max_epochs).alias("room")).withColumn("weight", weight)
        same = F.lit(True)
        for name in above:
            same = same & nodes[name].eqNullSafe(parents[name])
        shared = nodes.join(parents, same).select(*[nodes[c] for c in nodes.columns], "budget")
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        order = siblings.orderBy(F.col("room") / F.col("weight"), level)
        full_before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # The level of water rises while children fill up and is highest where the first stays open.
        filled = shared.withColumn("water", (F.col("budget") - full_before) / open_weight).withColumn("water", F.max("water").over(siblings))
        parents = filled.select(*above, level, F.least("room", F.col("weight") * F.greatest("water", F.lit(0.0))).alias("budget"))
    return parents


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], tokens: Column, share: float, weights: Mapping[str, float], max_epochs: int = 1, seed: int = 17, id_col: str = "doc_id", rows_per_stretch: int = 100_000
) -> DataFrame:
    """Documents that make up ``share`` of all tokens at the target weights, with ``epoch`` and ``n_tokens``.

    Every epoch puts the documents of a leaf in a new order by hash; whole epochs are taken while the
    budget lasts, then the longest prefix that fits. ``levels`` names the columns of the tree, root
    first. Rows that repeat an id are taken or left together. Empty texts cost ``tokens`` as given.
    """
    shared_dir(docs.sparkSession)
    names, mine = list(levels), [f"__level{i}" for i in range(len(levels))]
    marked = docs.withColumns({**dict(zip(mine, levels.values())), "__tokens": tokens.cast("long")})
    narrow = marked.select(F.col(id_col).alias("id"), *mine, F.col("__tokens").alias("tokens")).checkpoint()
    leaves = narrow.groupBy(*mine).agg(F.sum("tokens").cast("double").alias("tokens"), F.count("*").alias("rows")).checkpoint()
    size = leaves.agg(F.sum("tokens"), F.sum("rows")).first()
    budgets = leaf_budgets(leaves, mine, share * (size[0] or 0), weights, max_epochs)
    a, b = leaves.alias("a"), budgets.alias("b")
    same = F.lit(True)
    for name in mine:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    whole = F.floor(F.when(F.col("a.tokens") > 0, F.col("budget") / F.col("a.tokens")).otherwise(0) + 1e-9)
    plan = a.join(b, same).select(*[f"a.{n}" for n in mine], whole.cast("int").alias("whole"), (F.col("budget") - whole * F.col("a.tokens")).alias("rest")).checkpoint()
    plan = plan.withColumnsRenamed({n: f"p{n}" for n in mine})
    on_plan = F.lit(True)
    for name in mine:
        on_plan = on_plan & F.col(name).eqNullSafe(F.col(f"p{name}"))

    # A leaf's last, partial epoch: stretches of its order are summed first, then only the one that uses up the budget is read row by row.
    place = lambda key: F.xxhash64(F.lit(seed), F.col("whole"), key)
    bits = max(1, math.ceil(math.log2(max(1, size[1] or 0) / rows_per_stretch + 1)))
    rows = narrow.join(plan, on_plan).withColumn("place", place(F.col("id"))).withColumn("stretch", F.shiftright("place", 64 - bits))
    keys = [f"p{n}" for n in mine]
    through = F.sum("sum").over(Window.partitionBy(*keys).orderBy("stretch"))
    stretches = rows.groupBy(*keys, "rest", "stretch").agg(F.sum("tokens").alias("sum")).withColumn("before", through - F.col("sum"))
    last = stretches.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest"))).select(*[F.col(k).alias(f"s{k}") for k in keys], F.col("stretch").alias("s_stretch"), "before")
    on_last = F.col("stretch") == F.col("s_stretch")
    for k in keys:
        on_last = on_last & F.col(k).eqNullSafe(F.col(f"s{k}"))
    running = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    ends = rows.join(last, on_last).withColumn("total", F.col("before") + running).where(F.col("total") > F.col("rest")).groupBy(*keys).agg(F.min("place").alias("stop"))
    on_end = F.lit(True)
    for k in keys:
        on_end = on_end & F.col(k).eqNullSafe(F.col(f"e{k}"))
    limits = plan.join(ends.withColumnsRenamed({k: f"e{k}" for k in keys}), on_end, "left").select(*keys, F.struct("whole", "rest", "stop").alias("__limit"))

    whole, rest, stop = (F.col(f"__limit.{c}") for c in ("whole", "rest", "stop"))
    partly = (rest > 0) & (stop.isNull() | (F.xxhash64(F.lit(seed), whole, F.col(id_col)) < stop))
    times = whole + F.when(partly, 1).otherwise(0)
    taken = marked.join(limits, on_plan).where(times > 0)
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("epoch", "n_tokens", *names)]
    return taken.select(*own, *[F.col(m).alias(n) for m, n in zip(mine, names)], F.col("__tokens").alias("n_tokens"), F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch"))
