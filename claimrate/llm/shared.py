"""Steps that several jobs share: links to components, and columns looked up by a skewed key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrate.sources.storage import cut_lineage, stored


def held_out(id_column: str, folds: int, fold: int) -> F.Column:
    """True for rows whose labels or texts a model must not learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def star_pairs(buckets: DataFrame, key: str, node: str, spread: int = 64) -> DataFrame:
    """Join the members of every bucket by a few pairs: at most one per member and bucket.

    Members are dealt into ``spread`` parts of a bucket; each pairs with the
    smallest of its part, and the smallest of each part with the smallest of
    the bucket. So no node of a bucket that holds a third of all rows meets
    more than a small share of it. Returns distinct pairs ``a < b``.
    """
    parts = Window.partitionBy(key, F.pmod(F.xxhash64(node), F.lit(spread)))
    whole = Window.partitionBy(key)
    led = buckets.select(key, node, F.min(node).over(parts).alias("_head"))
    inner = led.where(F.col("_head") < F.col(node)).select(F.col("_head").alias("a"), F.col(node).alias("b"))
    heads = led.where(F.col("_head") == F.col(node)).select("_head", F.min("_head").over(whole).alias("_top"))
    outer = heads.where(F.col("_top") < F.col("_head")).select(F.col("_top").alias("a"), F.col("_head").alias("b"))
    return inner.unionAll(outer).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: (node, component).

    ``links`` has columns a and b. Every round takes the smallest label among a
    node and its neighbours, then the label of that label, so labels travel
    twice as far each time. Rounds end when no label changes.
    """
    both = cut_lineage(links.select("a", "b").unionAll(links.select("b", "a")))
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("_n"))
            .agg(F.min("component").alias("_near"))
        )
        moved = labels.join(near, labels.node == near._n).select(
            "node", F.col("component").alias("_old"), F.least("component", "_near").alias("_new")
        )
        jump = labels.select(F.col("node").alias("_new"), F.col("component").alias("_far"))
        step = cut_lineage(
            moved.join(jump, "_new", "left").select(
                "node", F.coalesce(F.least("_new", "_far"), "_new").alias("component"), "_old"
            )
        )
        labels = step.select("node", "component")
        if step.where("component <> _old").isEmpty():
            return labels


def spread_join(rows: DataFrame, facts: DataFrame, key: str, spread_by: str, copies: int = 16) -> DataFrame:
    """Left join of ``rows`` to one fact per key, with each key's rows dealt over several tasks.

    ``facts`` holds far fewer rows than ``rows`` does, so its copies stay small
    while no task gets more than a share of a key that many rows have.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(copies))
    copied = facts.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return rows.withColumn("_part", part).join(copied, [key, "_part"], "left").drop("_part")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: F.Column, rows: int) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents outside the held-out part: text, label.

    Which ones depends on a hash of their ids alone. Null labels don't count; a
    document with two labels has the larger one. The sample's bounded list of
    ids goes to every task, so the texts don't move.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).where(~held_out)
    known = known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")


def linked_groups(
    buckets: DataFrame, key: str, confirm: Callable[[DataFrame], DataFrame], compare: Callable[[DataFrame], DataFrame], few: int = 16
) -> DataFrame:
    """Components of the true links among nodes that share a bucket: (node, component).

    ``buckets`` has a key and an id column; ``confirm`` keeps the true links
    of candidate pairs (a, b). A few pairs per node connect what is alike. Then
    only nodes of one bucket that are still in different components are
    compared: pair by pair in buckets of up to ``few`` nodes, while larger ones
    join into families, within which ``compare`` finds links from (id, family)
    block by block. So no link is missed, and large groups never become pairs.
    """
    links = cut_lineage(confirm(cut_lineage(star_pairs(buckets, key, "id"))))
    groups = components(links)
    placed = buckets.join(groups, buckets.id == groups.node, "left").select(
        key, "id", F.coalesce("component", "id").alias("component")
    )
    mixed = placed.groupBy(key).agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.count("*").alias("_n"))
    placed = cut_lineage(placed.join(mixed.where("_low < _high").select(key, "_n"), key))
    small = placed.where(F.col("_n") <= few).drop("_n")
    pairs = small.toDF(key, "a", "_of_a").join(small.toDF(key, "b", "_of_b"), key).where("a < b and _of_a <> _of_b")
    late = cut_lineage(confirm(cut_lineage(pairs.select("a", "b").distinct())))
    large = placed.where(F.col("_n") > few)
    if not large.isEmpty():
        # what is connected already acts as one node
        joined = components(star_pairs(large.select(key, F.col("component").alias("id")).distinct(), key, "id"))
        members = large.select("id", "component").distinct()
        families = members.join(joined.toDF("component", "family"), "component").select("id", "family")
        late = cut_lineage(late.unionByName(compare(families)))
    return groups if late.isEmpty() else merged_groups(groups, late)


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links (a, b) between nodes, most of which may be in ``groups`` (node, component)."""
    new = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node", "left_anti")
    nodes = cut_lineage(groups.unionByName(new.withColumn("component", F.col("node"))))
    a, b = nodes.toDF("a", "_of_a"), nodes.toDF("b", "_of_b")
    between = links.join(a, "a").join(b, "b").where("_of_a <> _of_b")
    between = between.select(F.least("_of_a", "_of_b").alias("a"), F.greatest("_of_a", "_of_b").alias("b")).distinct()
    merged = components(between).toDF("component", "_merged")
    return cut_lineage(nodes.join(merged, "component", "left").select("node", F.coalesce("_merged", "component").alias("component")))


def deal_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """Spread groups over tasks so that every two members of a group meet: adds task, part and other.

    ``members`` has an id and a group. Groups beyond ``block`` members are cut
    into parts, and every two parts share a task of their own; smaller groups
    share tasks whole. Where part and other differ, pairs across the two are due,
    else all pairs.
    """
    sizes = cut_lineage(members.groupBy(group).agg(F.count("*").alias("_size")))
    in_small = sizes.where(F.col("_size") <= block).agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    dealt = spread_join(members, stored(sizes.where(F.col("_size") > block)), group, "id")
    parts = F.coalesce(F.ceil(F.col("_size") / block), F.lit(1)).cast("long")
    dealt = dealt.withColumn("_parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("_parts")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    own = F.when(F.col("_parts") > 1, F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other")))
    task = F.coalesce(own, F.pmod(F.xxhash64(group), F.lit(256 + in_small // block)))
    return dealt.withColumn("task", task).drop("_size", "_parts")


def spanning_links(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what a symmetric matrix of links does: each node's to the smallest one it reaches."""
    label = np.arange(len(ids))
    while True:
        near = np.where(linked, label, len(ids)).min(axis=1, initial=len(ids))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(ids))
            return ids[label[moved]], ids[moved]
        label = new
