"""Trees grown level by level over the cluster, for inputs with many cells.

An input such as a postcode has about as many cells as policies. No task can
then hold a tree's cells, nor an indicator's sums for all nodes. Here the cells
stay spread out: every level of all trees is one pass that adds up claims,
exposure and rows per node and position, chooses each node's split from these
sums, and sends the cells to the next level's nodes. The trees are those that
:func:`claimrate.operators.forest.grow_tree` grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrate.sources.storage import cut_lineage

# Most splits of one level that are sent to every task; more are joined by node.
SENT_SPLITS = 500_000


def grow_by_level(sums: DataFrame, pcols: list[str], max_depth: int, tie: float) -> DataFrame:
    """Grow every tree of ``sums`` (tree, cell, S, W, N) to ``max_depth``; one row per node.

    Splits whose scores differ by less than a share of ``tie`` are equal, and the
    lowest position wins.
    """
    measures = [F.sum(name).alias(name) for name in ("S", "W", "N")]
    cells = cut_lineage(sums.select("tree", F.lit(1).cast("long").alias("node"), F.array(*pcols).alias("at"), "S", "W", "N"))
    levels = []
    for depth in range(max_depth + 1):
        nodes = cut_lineage(cells.groupBy("tree", "node").agg(*measures))
        splits = cut_lineage(_best_splits(cells, nodes, tie)) if depth < max_depth else None
        found = splits.count() if splits is not None else 0
        placed = nodes.join(splits, ["tree", "node"], "left") if found else nodes.withColumn("split", F.lit(None))
        levels.append(
            placed.select(
                F.col("tree").cast("int"), "node", F.lit(depth).alias("depth"),
                F.coalesce(F.col("split").cast("int"), F.lit(-1)).alias("split_position"), (F.col("S") / F.col("W")).alias("prediction"),
                F.col("S").alias("claims"), F.col("W").alias("exposure"), F.col("N").alias("rows"),
            )
        )
        if not found:
            break
        # few splits belong to large nodes, whose cells then stay where they are
        sent = F.broadcast(splits) if found <= SENT_SPLITS else splits
        below = 2 * F.col("node") + F.array_contains("at", F.col("split")).cast("long")
        cells = cut_lineage(cells.join(sent, ["tree", "node"]).select("tree", below.alias("node"), "at", "S", "W", "N"))
    grown = levels[0]
    for level in levels[1:]:
        grown = grown.unionByName(level)
    return grown


def _best_splits(cells: DataFrame, nodes: DataFrame, tie: float) -> DataFrame:
    """The position that splits each node best, where one improves on no split: tree, node, split."""
    ones = cells.select("tree", "node", F.explode("at").alias("split"), "S", "W", "N").groupBy("tree", "node", "split")
    ones = ones.agg(F.sum("S").alias("S1"), F.sum("W").alias("W1"), F.sum("N").alias("N1")).join(nodes, ["tree", "node"])
    ones = ones.where((F.col("N1") > 0.5) & (F.col("N") - F.col("N1") > 0.5))
    rest = F.col("S") - F.col("S1")
    score = F.col("S1") * F.col("S1") / F.col("W1") + rest * rest / (F.col("W") - F.col("W1"))
    scored = cut_lineage(ones.select("tree", "node", "split", score.alias("score"), (F.col("S") * F.col("S") / F.col("W")).alias("whole")))
    best = scored.groupBy("tree", "node").agg(F.max("score").alias("best"), F.max("whole").alias("whole"))
    best = best.where(F.col("best") > F.col("whole") * (1 + tie)).drop("whole")
    near = scored.join(best, ["tree", "node"]).where(F.col("score") >= F.col("best") * (1 - tie))
    return near.groupBy("tree", "node").agg(F.min("split").alias("split"))
