"""Exposure-weighted random forest over one-hot categorical inputs.

The model inputs are one-hot indicators of categorical columns, so two rows
with the same levels (a *cell*) are indistinguishable to every tree. A tree
only needs, per cell, the resampled claims ``S``, exposure ``W`` and row count
``N``; a node's best split is the indicator that maximises
``S1^2/W1 + S0^2/W0`` (the weighted squared-error criterion with label
``claims / exposure`` and weight ``exposure``), and a leaf predicts ``S / W``.

How it runs on Spark:

1. Bootstrap. Each row enters tree ``t``'s resample ``m`` times, ``m`` drawn
   from Poisson(1) by a hash of ``(seed, t, key)``: the same forest for the
   same seed and rows, however the input is partitioned. One pass over the
   rows sums ``m * claims``, ``m * exposure`` and ``m`` per (tree, cell). Each
   task draws its rows' counts for all trees at once (vectorised NumPy) and
   combines them per (cell, tree) before the shuffle, so the shuffle carries
   cell sums, never rows times trees.
2. Growth. Trees are grouped into blocks; each block's cell sums (bounded by
   trees per block x cells, not by rows) are grown level by level with
   vectorised NumPy inside ``applyInPandas``. Where a tree has too many cells
   or positions for one task, :mod:`claimrate.operators.growth` grows it over
   the cluster.
3. Scoring. Distinct cells of the input are routed through the forest, one
   block of trees of bounded size at a time, and the predictions are joined
   back to the rows. The cell table is broadcast only
   when the vocabulary bounds its size.

Because resamples depend on ``(seed, t, key)`` only, the first ``k`` trees of
a forest are exactly the ``k``-tree forest with the same seed, and a tree cut
at depth ``d`` is exactly the tree grown to depth ``d``. Cross-validation uses
this to score a whole grid from one growth per fold.
"""

from __future__ import annotations

import json
import uuid
import math
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrate.config import DEFAULT_COLUMNS, PolicyColumns
from claimrate.operators.growth import grow_by_level
from claimrate.operators.levels import join_positions
from claimrate.operators.vocabulary import PLAN_LEVELS, UNSEEN, Vocabulary
from claimrate.sources.storage import cut_lineage, join_path, path_exists
from claimrate.workers import ship_package_code

# Two split scores closer than this (relative) are a tie, won by the lower position.
TIE_RTOL = 1e-12
# Deepest tree supported (heap node ids must fit in 64 bits).
MAX_TREE_DEPTH = 30
# Most nodes that a scoring task holds at a time; larger forests are scored in blocks of trees.
NODES_PER_BLOCK = 5_000_000
# Largest cell table (product of block sizes + 1) joined by broadcast.
MAX_BROADCAST_CELLS = 2_000_000
# Trees per growth task.
TREES_PER_BLOCK = 10
# Most cells of a tree, and most positions, for which one task grows the tree.
MAX_TASK_CELLS = 1_000_000
MAX_TASK_POSITIONS = 2_000

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("split_position", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("claims", T.DoubleType()),
        T.StructField("exposure", T.DoubleType()),
        T.StructField("rows", T.DoubleType()),
    ]
)


class TrainingDataError(ValueError):
    """Training rows break a precondition (label or weight)."""


def cell_columns(n_blocks: int) -> list[str]:
    return [f"_p{b}" for b in range(n_blocks)]


# --------------------------------------------------------------------------
# Growth and routing of one tree (NumPy, run inside Spark tasks)
# --------------------------------------------------------------------------


def grow_tree(pos: np.ndarray, S: np.ndarray, W: np.ndarray, N: np.ndarray, max_depth: int, n_pos: int):
    """Grow one tree on cell sums; returns node arrays sorted by heap id.

    ``pos`` holds each cell's active position per block (shape cells x blocks).
    Heap ids: the root is 1 and node ``i`` has children ``2i`` (indicator 0)
    and ``2i + 1`` (indicator 1). Every node keeps its ``S / W`` prediction,
    so a tree can be cut at any depth. Levels are grown breadth first; each
    live cell carries the dense index of its node within the level, so the
    per-level sums are plain ``bincount`` calls.
    """
    m, n_blocks = pos.shape
    live = np.arange(m)
    slot = np.zeros(m, dtype=np.int64)
    ids = np.ones(1, dtype=np.int64)
    ids_out, depth_out, split_out, s_out, w_out, n_out = [], [], [], [], [], []
    for depth in range(max_depth + 1):
        k = ids.size
        s_live, w_live, n_live = S[live], W[live], N[live]
        Sn = np.bincount(slot, weights=s_live, minlength=k)
        Wn = np.bincount(slot, weights=w_live, minlength=k)
        Nn = np.bincount(slot, weights=n_live, minlength=k)
        split = np.full(k, -1, dtype=np.int64)
        if depth < max_depth:
            flat = (slot[:, None] * n_pos + pos[live]).ravel()
            size = k * n_pos
            S1 = np.bincount(flat, weights=np.repeat(s_live, n_blocks), minlength=size).reshape(k, n_pos)
            W1 = np.bincount(flat, weights=np.repeat(w_live, n_blocks), minlength=size).reshape(k, n_pos)
            N1 = np.bincount(flat, weights=np.repeat(n_live, n_blocks), minlength=size).reshape(k, n_pos)
            S0, W0, N0 = Sn[:, None] - S1, Wn[:, None] - W1, Nn[:, None] - N1
            valid = (N1 > 0.5) & (N0 > 0.5)
            with np.errstate(divide="ignore", invalid="ignore"):
                score = np.where(valid, S1 * S1 / W1 + S0 * S0 / W0, -np.inf)
                parent = Sn * Sn / Wn
            best_val = score.max(axis=1)
            near = score >= (best_val - TIE_RTOL * np.abs(best_val))[:, None]
            best = np.argmax(near, axis=1)
            can = np.isfinite(best_val) & (best_val > parent + TIE_RTOL * np.abs(parent))
            split = np.where(can, best, -1)
        ids_out.append(ids)
        depth_out.append(np.full(k, depth))
        split_out.append(split)
        s_out.append(Sn)
        w_out.append(Wn)
        n_out.append(Nn)
        is_split = split >= 0
        if not is_split.any():
            break
        # Children of the j-th splitting node take dense slots 2r and 2r + 1 (r = its rank).
        rank = np.cumsum(is_split) - 1
        sp = split[slot]
        go = sp >= 0
        right = (pos[live[go]] == sp[go][:, None]).any(axis=1)
        slot = 2 * rank[slot[go]] + right
        live = live[go]
        parents = ids[is_split]
        ids = np.stack([2 * parents, 2 * parents + 1], axis=1).ravel()
    S_all, W_all = np.concatenate(s_out), np.concatenate(w_out)
    return {
        "node": np.concatenate(ids_out),
        "depth": np.concatenate(depth_out),
        "split_position": np.concatenate(split_out),
        "prediction": S_all / W_all,
        "claims": S_all,
        "exposure": W_all,
        "rows": np.concatenate(n_out),
    }


def route(node_ids: np.ndarray, split: np.ndarray, pred: np.ndarray, cell_pos: np.ndarray, depths) -> np.ndarray:
    """Predictions of one tree for each cell, cut at each depth in ``depths``.

    A cell with no position in a block (a level the vocabulary lacks) has a 0
    indicator at every position of that block.
    """
    q = cell_pos.shape[0]
    node = np.ones(q, dtype=np.int64)
    out = np.empty((q, len(depths)))
    top = max(depths)
    for level in range(top + 1):
        idx = np.searchsorted(node_ids, node)
        here_pred, here_split = pred[idx], split[idx]
        for di, d in enumerate(depths):
            if d == level:
                out[:, di] = here_pred
        if level == top:
            break
        go = here_split >= 0
        right = (cell_pos == here_split[:, None]).any(axis=1)
        node = np.where(go, 2 * node + right, node)
    return out


def route_leaf(node_ids: np.ndarray, split: np.ndarray, cell_pos: np.ndarray) -> np.ndarray:
    """Heap id of the leaf each cell reaches in one tree."""
    node = np.ones(cell_pos.shape[0], dtype=np.int64)
    while True:
        sp = split[np.searchsorted(node_ids, node)]
        go = sp >= 0
        if not go.any():
            return node
        right = (cell_pos == sp[:, None]).any(axis=1)
        node = np.where(go, 2 * node + right, node)


def leaf_path(node_id: int) -> str:
    """'L'/'R' path of a heap id from the root ('' for the root itself)."""
    bits = bin(int(node_id))[3:]
    return bits.replace("0", "L").replace("1", "R")


def unique_cells(pos: np.ndarray, n_pos: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``pos`` (cells x blocks) and each row's index among them.

    Positions (-1 to n_pos - 1) are packed into one 64-bit number per row when
    they fit, which makes this a one-dimensional sort.
    """
    radix = n_pos + 1
    if pos.shape[1] * math.log2(radix) < 62:
        packed = np.zeros(pos.shape[0], dtype=np.int64)
        for b in range(pos.shape[1]):
            packed = packed * radix + (pos[:, b] + 1)
        keys, first, inv = np.unique(packed, return_index=True, return_inverse=True)
        return pos[first], inv.reshape(-1)
    cells, inv = np.unique(pos, axis=0, return_inverse=True)
    return cells, inv.reshape(-1)


def _cells_of(pdf: pd.DataFrame, pcols: list[str], n_pos: int):
    return unique_cells(pdf[pcols].to_numpy(dtype=np.int64), n_pos)


# --------------------------------------------------------------------------
# Spark plans
# --------------------------------------------------------------------------


def encode_cells(df: DataFrame, vocab: Vocabulary, strict: bool) -> DataFrame:
    """``df`` with one position column per categorical block.

    Long vocabularies are joined to the rows instead of written into the plan.
    """
    if vocab.size <= PLAN_LEVELS:
        return df.select("*", *vocab.position_columns(strict=strict))
    for name, feature, levels, offset in zip(cell_columns(len(vocab.features)), vocab.features, vocab.levels, vocab.offsets):
        block = pd.DataFrame({"level": pd.Series(levels, dtype=object), "position": np.arange(offset, offset + len(levels))})
        df = join_positions(df, feature, df.sparkSession.createDataFrame(block, "level string, position long"), name, strict)
    return df


def with_unseen_flag(df: DataFrame, vocab: Vocabulary, name: str) -> DataFrame:
    """``df`` with ``name``: true where the vocabulary lacks the level of any categorical input."""
    pcols = cell_columns(len(vocab.features))
    flag = F.least(F.lit(0), *pcols) == UNSEEN
    return encode_cells(df, vocab, strict=False).withColumn(name, flag).drop(*pcols)


def require_trainable(rows: DataFrame, cols: PolicyColumns = DEFAULT_COLUMNS) -> None:
    """Raise, with the count, if any training row has a bad label or weight."""
    claims, exposure = F.col(cols.claims), F.col(cols.exposure)
    bad = claims.isNull() | (claims < 0) | exposure.isNull() | (exposure <= 0) | F.isnan(exposure)
    n_bad = rows.where(bad).count()
    if n_bad:
        raise TrainingDataError(
            f"{n_bad} training rows have a NULL or negative {cols.claims} or a {cols.exposure} that is not positive"
        )


def _poisson_one_cdf() -> np.ndarray:
    """Poisson(1) cumulative probabilities, from the formula, until they reach 1 in double precision."""
    out, cdf, k = [], 0.0, 0
    while True:
        cdf += math.exp(-1.0) / math.factorial(k)
        if cdf >= 1.0 - 2.0**-53 or k >= 20:
            return np.array(out)
        out.append(cdf)
        k += 1


_POISSON_ONE_CDF = _poisson_one_cdf()

# SplitMix64 finaliser constants and the 64-bit golden-ratio increment.
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix64(z: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, applied in place."""
    shifted = np.empty_like(z)
    for bits, factor in ((30, _MIX1), (27, _MIX2), (31, None)):
        np.right_shift(z, np.uint64(bits), out=shifted)
        np.bitwise_xor(z, shifted, out=z)
        if factor is not None:
            np.multiply(z, factor, out=z)
    return z


def _count_table() -> np.ndarray:
    """The Poisson(1) count for each value of a number's first 16 bits; -1 where the later bits decide."""
    edges = np.arange(2**16 + 1) / 2**16
    low = np.searchsorted(_POISSON_ONE_CDF, edges[:-1], side="right")
    high = np.searchsorted(_POISSON_ONE_CDF, edges[1:] - 2.0**-53, side="right")
    return np.where(low == high, low, -1).astype(np.float64)


_COUNT_TABLE = _count_table()


def bootstrap_counts(keys: np.ndarray, num_trees: int, seed: int) -> np.ndarray:
    """Poisson(1) resample counts, one row per key and one column per tree.

    Each count is a function of ``(seed, tree, key)`` alone: a SplitMix64 hash
    gives a uniform number, and the Poisson(1) inverse CDF turns it into a count.
    A table of the number's first bits gives almost all counts without a search.
    """
    with np.errstate(over="ignore"):
        base = _mix64(keys.astype(np.int64).view(np.uint64) ^ _mix64(np.array([seed], dtype=np.int64).view(np.uint64)))
        steps = np.arange(1, num_trees + 1, dtype=np.uint64) * _GOLDEN
        h = _mix64(steps[:, None] + base[None, :])
    counts = _COUNT_TABLE.take((h >> np.uint64(48)).view(np.int64))
    open_ = counts < 0
    if open_.any():
        u = (h[open_] >> np.uint64(11)).astype(np.float64) / float(2**53)
        counts[open_] = np.searchsorted(_POISSON_ONE_CDF, u, side="right")
    return counts.T


# Resample counts drawn at a time; they stay in a core's cache until they are summed.
COUNTS_AT_A_TIME = 1 << 17
# Rows per cell from which a matrix product for each cell is faster than sums over all cells at once.
ROWS_PER_PRODUCT = 4


def _bootstrap_partition(batches, key_cols: list[str], key: str, claims: str, exposure: str, num_trees: int, seed: int):
    """Resampled sums per (group, cell, tree) over one task's rows (map-side combine).

    The rows must be sorted by ``key_cols``.
    """
    index: dict[tuple, int] = {}
    totals = np.zeros((64, num_trees, 3))
    step = max(1, COUNTS_AT_A_TIME // num_trees)
    for pdf in batches:
        cells, keys = pdf[key_cols].to_numpy(np.int64), pdf[key].to_numpy(np.int64)
        measures = np.ones((len(pdf), 3))
        measures[:, 0], measures[:, 1] = pdf[claims], pdf[exposure]
        is_first = np.ones(len(pdf), dtype=bool)
        is_first[1:] = (cells[1:] != cells[:-1]).any(axis=1)
        gids = np.array([index.setdefault(row, len(index)) for row in map(tuple, cells[is_first].tolist())], dtype=np.int64)
        if len(index) > len(totals):
            grown = np.zeros((2 * len(index), num_trees, 3))
            grown[: len(totals)] = totals
            totals = grown
        owner = gids[np.cumsum(is_first) - 1]
        for low in range(0, len(pdf), step):
            counts, here, part = bootstrap_counts(keys[low : low + step], num_trees, seed).T, owner[low : low + step], measures[low : low + step]
            starts = np.flatnonzero(np.diff(here, prepend=-1))
            if len(starts) * ROWS_PER_PRODUCT > len(here):
                for i, measure in enumerate(part.T):
                    totals[here[starts], :, i] += np.add.reduceat(counts * measure, starts, axis=1).T
                continue
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(here)]):
                totals[here[start]] += counts[:, start:end] @ part[start:end]
    if not index:
        return
    g_idx, t_idx = np.nonzero(totals[: len(index), :, 2] > 0.5)
    keys_arr = np.array(list(index), dtype=np.int64)[g_idx]
    out = pd.DataFrame({c: keys_arr[:, j].astype(np.int32) for j, c in enumerate(key_cols)})
    out["tree"] = t_idx.astype(np.int32)
    for i, name in enumerate(("S", "W", "N")):
        out[name] = totals[g_idx, t_idx, i]
    yield out


def task_partitions(spark: SparkSession) -> int:
    """Partitions for Python-heavy stages: the configured shuffle width, at least the core count."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(width, spark.sparkContext.defaultParallelism)


def bootstrap_sums(
    rows: DataFrame,
    pcols: list[str],
    num_trees: int,
    seed: int,
    bootstrap: bool,
    group_cols: tuple[str, ...] = (),
    cols: PolicyColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Per (group, tree, cell): resampled claims ``S``, exposure ``W`` and rows ``N``.

    With resampling, rows are first rebalanced by (group, cell) so each task
    holds whole cells (adaptive execution splits a hot cell across tasks);
    each task draws its rows' counts for all trees at once
    (vectorised) and sums them per (group, cell, tree); Spark then adds the
    tasks' sums. Without resampling it is one aggregate.
    """
    claims = F.col(cols.claims).cast("double")
    exposure = F.col(cols.exposure).cast("double")
    keys = [*group_cols, *pcols]
    if not bootstrap:
        sums = rows.groupBy(*keys).agg(
            F.sum(claims).alias("S"), F.sum(exposure).alias("W"), F.count(F.lit(1)).cast("double").alias("N")
        )
        return sums.select(
            *keys, F.explode(F.sequence(F.lit(0), F.lit(num_trees - 1))).alias("tree"), "S", "W", "N"
        )
    ship_package_code()
    inputs = rows.select(
        *[F.col(k).cast("int").alias(k) for k in keys],
        F.col(cols.key).cast("long").alias("_key"),
        claims.alias("_c"),
        exposure.alias("_e"),
    )
    schema = T.StructType(
        [T.StructField(k, T.IntegerType()) for k in keys]
        + [
            T.StructField("tree", T.IntegerType()),
            T.StructField("S", T.DoubleType()),
            T.StructField("W", T.DoubleType()),
            T.StructField("N", T.DoubleType()),
        ]
    )
    # Co-locate each (group, cell) so a task's sums are nearly final; adaptive execution
    # sizes these partitions and splits the partition of any hot cell (split sums still add up).
    # Sorted, a cell's rows follow one another and are summed together.
    per_task = inputs.hint("rebalance", *keys).sortWithinPartitions(*keys).mapInPandas(
        partial(_bootstrap_partition, key_cols=keys, key="_key", claims="_c", exposure="_e", num_trees=num_trees, seed=seed),
        schema,
    )
    return per_task.groupBy(*keys, "tree").agg(F.sum("S").alias("S"), F.sum("W").alias("W"), F.sum("N").alias("N"))


def grow_forest(sums: DataFrame, pcols: list[str], n_pos: int, max_depth: int, per_block: int = TREES_PER_BLOCK) -> DataFrame:
    """Grow every tree of ``sums`` (tree, cell, S, W, N) to ``max_depth``; one row per node."""

    def grow_block(pdf: pd.DataFrame) -> pd.DataFrame:
        frames = []
        for tree, g in pdf.groupby("tree", sort=True):
            cells, inv = _cells_of(g, pcols, n_pos)
            S = np.bincount(inv, weights=g["S"].to_numpy(), minlength=len(cells))
            W = np.bincount(inv, weights=g["W"].to_numpy(), minlength=len(cells))
            N = np.bincount(inv, weights=g["N"].to_numpy(), minlength=len(cells))
            nodes = grow_tree(cells, S, W, N, max_depth, n_pos)
            frames.append(pd.DataFrame({"tree": int(tree), **nodes}))
        if not frames:
            return pd.DataFrame({f.name: [] for f in NODE_SCHEMA.fields})
        out = pd.concat(frames, ignore_index=True)
        return out.astype({"tree": "int32", "node": "int64", "depth": "int32", "split_position": "int32"})

    ship_package_code()
    blocked = sums.withColumn("_block", (F.col("tree") / F.lit(per_block)).cast("int"))
    blocked = blocked.repartition(task_partitions(sums.sparkSession), "_block")
    return blocked.groupBy("_block").applyInPandas(grow_block, NODE_SCHEMA)


def grow_trees(sums: DataFrame, vocab: Vocabulary, max_depth: int) -> DataFrame:
    """Grow the trees of ``sums``: each in one task where its cells fit there, else over the cluster."""
    if not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(f"max_depth must be between 0 and {MAX_TREE_DEPTH}")
    pcols = cell_columns(len(vocab.features))
    fits = vocab.size <= MAX_TASK_POSITIONS
    if fits and math.prod(vocab.sizes) > MAX_TASK_CELLS:
        sums = cut_lineage(sums)
        fits = sums.groupBy("tree").count().where(F.col("count") > MAX_TASK_CELLS).isEmpty()
    return grow_forest(sums, pcols, vocab.size, max_depth) if fits else grow_by_level(sums, pcols, max_depth, TIE_RTOL)


# --------------------------------------------------------------------------
# The fitted unit: vocabulary + forest
# --------------------------------------------------------------------------


@dataclass
class ForestModel:
    """A vocabulary and the trees grown on its one-hot encoding.

    Apply it to any frame holding the categorical inputs: levels (or NULL)
    absent from the vocabulary give an all-zero block by default, or an error
    with ``strict=True``. Numeric columns and exposure never enter it.
    """

    vocabulary: Vocabulary
    nodes: pd.DataFrame
    num_trees: int
    max_depth: int
    seed: int
    bootstrap: bool = True
    columns: PolicyColumns = DEFAULT_COLUMNS
    _arrays: list | None = field(default=None, repr=False)

    kind = "forest"

    # ---- structure
    def forest_arrays(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        if self._arrays is None:
            arrays = []
            nodes = self.nodes.sort_values(["tree", "node"])
            for _, g in nodes.groupby("tree", sort=True):
                arrays.append(
                    (
                        g["node"].to_numpy(np.int64),
                        g["split_position"].to_numpy(np.int64),
                        g["prediction"].to_numpy(np.float64),
                    )
                )
            self._arrays = arrays
        return self._arrays

    def truncated(self, num_trees: int, max_depth: int) -> ForestModel:
        """The first ``num_trees`` trees cut at ``max_depth`` (exactly the smaller fit)."""
        if num_trees > self.num_trees or max_depth > self.max_depth:
            raise ValueError("can only cut a forest to fewer trees or a smaller depth")
        keep = self.nodes[(self.nodes["tree"] < num_trees) & (self.nodes["depth"] <= max_depth)].copy()
        keep.loc[keep["depth"] == max_depth, "split_position"] = -1
        return ForestModel(self.vocabulary, keep.reset_index(drop=True), num_trees, max_depth, self.seed, self.bootstrap, self.columns)

    # ---- scoring
    def transform(self, df: DataFrame, strict: bool = False, prediction_col: str = "prediction") -> DataFrame:
        """``df`` with ``prediction_col``: the mean of the trees, an annual rate."""
        vocab = self.vocabulary
        pcols = cell_columns(len(vocab.features))
        enc = encode_cells(df, vocab, strict=strict)
        preds = self.predict_cells(enc.select(*pcols).distinct(), prediction_col)
        bound = 1
        for s in vocab.sizes:
            bound *= s + 1
        if bound <= MAX_BROADCAST_CELLS:
            preds = F.broadcast(preds)
        return enc.join(preds, pcols, "left").drop(*pcols)

    def predict_cells(self, cells: DataFrame, prediction_col: str = "prediction") -> DataFrame:
        """Cells, given by one position column per input (-1: a level the vocabulary lacks), with their predictions."""
        pcols = cell_columns(len(self.vocabulary.features))
        ship_package_code()
        names = [T.StructField(c, T.IntegerType()) for c in pcols]
        schema = T.StructType([*names, T.StructField(prediction_col, T.DoubleType())])
        blocks = self.tree_blocks()
        if len(blocks) == 1:
            return cells.select(*pcols).mapInPandas(self._scorer(cells.sparkSession, blocks[0], pcols, prediction_col), schema)
        # each task holds one block of trees, and what the blocks add to a cell's prediction is summed
        parts = [cells.select(*pcols).mapInPandas(self._scorer(cells.sparkSession, block, pcols, prediction_col), schema) for block in blocks]
        return reduce(DataFrame.unionAll, parts).groupBy(*pcols).agg(F.sum(prediction_col).alias(prediction_col))

    def tree_blocks(self) -> list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """The trees in order, in blocks of at most ``NODES_PER_BLOCK`` nodes or a single tree."""
        blocks, room = [[]], NODES_PER_BLOCK
        for tree in self.forest_arrays():
            if blocks[-1] and len(tree[0]) > room:
                blocks.append([])
                room = NODES_PER_BLOCK
            blocks[-1].append(tree)
            room -= len(tree[0])
        return blocks

    def _scorer(self, spark: SparkSession, trees: list, pcols: list[str], prediction_col: str):
        """A function over batches of cells that adds the share of ``trees`` in the forest's mean."""
        bc, max_depth, n_trees = spark.sparkContext.broadcast(trees), self.max_depth, max(len(self.forest_arrays()), 1)

        def predict(batches):
            for pdf in batches:
                pos = pdf[pcols].to_numpy(dtype=np.int64)
                acc = np.zeros(len(pdf))
                for ids, split, pred in bc.value:
                    acc += route(ids, split, pred, pos, [max_depth])[:, 0]
                yield pdf.assign(**{prediction_col: acc / n_trees})

        return predict

    def leaves(self, df: DataFrame, tree: int = 0, strict: bool = False, leaf_col: str = "leaf") -> DataFrame:
        """``df`` with the path of the leaf each row reaches in one tree ('L' = indicator 0)."""
        ship_package_code()
        ids, split, _ = self.forest_arrays()[tree]
        pcols = cell_columns(len(self.vocabulary.features))
        enc = encode_cells(df, self.vocabulary, strict=strict)
        cells = enc.select(*pcols).distinct()

        def paths(batches):
            for pdf in batches:
                pos = pdf[pcols].to_numpy(dtype=np.int64)
                leaf = route_leaf(ids, split, pos)
                yield pdf.assign(**{leaf_col: [leaf_path(x) for x in leaf]})

        schema = T.StructType(
            [T.StructField(c, T.IntegerType()) for c in pcols] + [T.StructField(leaf_col, T.StringType())]
        )
        return enc.join(cells.mapInPandas(paths, schema), pcols, "left").drop(*pcols)

    # ---- persistence
    def save(self, spark: SparkSession, path: str, tables: dict[str, DataFrame] | None = None) -> None:
        """Save the model, with any further ``tables``, under ``path``, where it takes the place of one saved before."""
        meta = {
            "kind": self.kind,
            "num_trees": self.num_trees,
            "max_depth": self.max_depth,
            "seed": self.seed,
            "bootstrap": self.bootstrap,
            "columns": {
                "key": self.columns.key,
                "claims": self.columns.claims,
                "exposure": self.columns.exposure,
                "categoricals": list(self.columns.categoricals),
                "numerics": list(self.columns.numerics),
                "label": self.columns.label,
                "weight": self.columns.weight,
            },
        }
        own = {"vocabulary": self.vocabulary.to_frame(spark), "forest": spark.createDataFrame(self.nodes, NODE_SCHEMA)}
        save_version(spark, path, {**(tables or {}), **own}, meta)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load a saved model; ``FileNotFoundError`` naming the path if there is none."""
        path = saved_model(spark, path)
        meta = json.loads(spark.read.text(join_path(path, "metadata")).collect()[0][0])
        vocab = Vocabulary.from_frame(spark.read.parquet(join_path(path, "vocabulary")))
        nodes = spark.read.parquet(join_path(path, "forest")).toPandas()
        c = meta["columns"]
        cols = PolicyColumns(
            key=c["key"],
            claims=c["claims"],
            exposure=c["exposure"],
            categoricals=tuple(c["categoricals"]),
            numerics=tuple(c["numerics"]),
            label=c["label"],
            weight=c["weight"],
        )
        return cls(vocab, nodes, meta["num_trees"], meta["max_depth"], meta["seed"], meta["bootstrap"], cols)


def save_version(spark: SparkSession, path: str, tables: dict[str, DataFrame], meta: dict) -> None:
    """Save a model's tables and metadata as the latest version under ``path``.

    Every save writes a folder of its own. The list of saves gets its name
    last, so a save that stops halfway leaves the earlier model as it was.
    """
    version = uuid.uuid4().hex
    home = join_path(path, version)
    for name, table in tables.items():
        table.coalesce(1).write.parquet(join_path(home, name))
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(join_path(home, "metadata"))
    turn = max((t for t, _ in _saves(spark, path)), default=0) + 1
    spark.createDataFrame([(f"{turn} {version}",)], "value string").coalesce(1).write.mode("append").text(join_path(path, "saves"))


def _saves(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Turn and folder name of every finished save under ``path``."""
    if not path_exists(spark, join_path(path, "saves")):
        return []
    lines = [row[0].split() for row in spark.read.text(join_path(path, "saves")).collect()]
    return [(int(turn), version) for turn, version in lines]


def saved_model(spark: SparkSession, path: str) -> str:
    """The folder of the latest finished save; ``FileNotFoundError`` naming the path if there is none."""
    saves = _saves(spark, path)
    if not saves:
        raise FileNotFoundError(f"no saved model at {path}")
    return join_path(path, max(saves)[1])


def fit_forest(
    train: DataFrame,
    vocab: Vocabulary,
    num_trees: int = 100,
    max_depth: int = 3,
    seed: int = 0,
    bootstrap: bool = True,
    cols: PolicyColumns = DEFAULT_COLUMNS,
) -> ForestModel:
    """Fit the forest on ``train`` (key, claims, exposure and the categoricals).

    The resulting nodes (at most trees x 2^(depth+1)) are collected: they are
    the model, and they are broadcast when scoring.
    """
    require_trainable(train, cols)
    pcols = cell_columns(len(vocab.features))
    enc = encode_cells(train.select(cols.key, cols.claims, cols.exposure, *vocab.features), vocab, strict=True)
    sums = bootstrap_sums(enc, pcols, num_trees, seed, bootstrap, cols=cols)
    nodes = grow_trees(sums, vocab, max_depth).toPandas()
    if nodes.empty and train.isEmpty():
        raise TrainingDataError("no training rows to grow the forest on")
    # With very few rows a resample can come out empty; such trees are drawn again.
    turn = 0
    while missing := sorted(set(range(num_trees)) - set(nodes["tree"].tolist())):
        turn += 1
        again = bootstrap_sums(enc, pcols, num_trees, seed + 1_000_003 * turn, bootstrap, cols=cols).where(F.col("tree").isin(missing))
        nodes = pd.concat([nodes, grow_trees(again, vocab, max_depth).toPandas()], ignore_index=True)
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    return ForestModel(vocab, nodes, num_trees, max_depth, seed, bootstrap, cols)
