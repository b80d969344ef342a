"""Grid search by k-fold cross-validation, scored with unweighted R^2.

For each fold k the forest is grown once, at the largest tree count and
depth of the grid, on the training rows outside fold k. Since a forest's
first trees are the smaller forest and a tree cut at a depth is the shallower
tree (see :mod:`claimrate.operators.forest`), every candidate's predictions on
fold k come from that one growth.

Validation rows are never joined to predictions one by one: they are reduced
per (fold, cell) to their count, mean label and centred sum of squares, and
``sum((y - p)^2)`` over a cell is ``m2 + n (mean - p)^2``.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrate.config import (
    DEFAULT_COLUMNS,
    DEFAULT_MAX_DEPTHS,
    DEFAULT_NUM_TREES,
    PolicyColumns,
)
from claimrate.functions.metrics import r2_from_sums
from claimrate.operators.forest import (
    MAX_TREE_DEPTH,
    TREES_PER_BLOCK,
    bootstrap_sums,
    cell_columns,
    encode_cells,
    grow_tree,
    require_trainable,
    route,
    task_partitions,
    unique_cells,
)
from claimrate.operators.vocabulary import Vocabulary
from claimrate.workers import ship_package_code


def param_grid(
    num_trees: tuple[int, ...] = DEFAULT_NUM_TREES,
    max_depths: tuple[int, ...] = DEFAULT_MAX_DEPTHS,
) -> list[dict]:
    """Candidates numbered from 1, depth varying slowest, then tree count."""
    out = []
    for d in sorted(max_depths):
        for t in sorted(num_trees):
            out.append({"candidate": len(out) + 1, "num_trees": int(t), "max_depth": int(d)})
    return out


def _trees_per_block(num_trees: tuple[int, ...]) -> int:
    g = reduce(math.gcd, num_trees)
    return max(b for b in range(1, min(g, TREES_PER_BLOCK) + 1) if g % b == 0)


def _score_block(
    train_pdf: pd.DataFrame, val_pdf: pd.DataFrame, pcols: list[str], depths: list[int], n_pos: int
) -> pd.DataFrame:
    """Grow one block of trees for every fold and sum their predictions on the fold's cells.

    ``train_pdf`` holds the block's resampled sums per (fold, tree, cell);
    fold k's training sums are the totals minus fold k's own. ``val_pdf``
    lists each fold's validation cells.
    """
    val_pdf = val_pdf.rename(columns={"_vfold": "_fold", "_vblock": "_block", **{f"_v{c}": c for c in pcols}})
    pred_cols = [f"_d{i}" for i in range(len(depths))]
    if val_pdf.empty or train_pdf.empty:
        return pd.DataFrame({"_fold": [], **{c: [] for c in pcols}, "_block": [], **{c: [] for c in pred_cols}})
    block = int(val_pdf["_block"].iloc[0])
    folds = sorted(int(k) for k in val_pdf["_fold"].unique())
    val_pos = {k: val_pdf.loc[val_pdf["_fold"] == k, pcols].to_numpy(np.int64) for k in folds}
    acc = {k: np.zeros((len(val_pos[k]), len(depths))) for k in folds}
    kmax = max(max(folds), int(train_pdf["_fold"].max())) + 1
    all_pos = train_pdf[pcols].to_numpy(np.int64)
    trees = train_pdf["tree"].to_numpy(np.int64)
    fold_idx = train_pdf["_fold"].to_numpy(np.int64)
    S_all, W_all, N_all = (train_pdf[c].to_numpy(np.float64) for c in ("S", "W", "N"))
    order = np.argsort(trees, kind="stable")
    bounds = np.flatnonzero(np.diff(trees[order])) + 1
    for rows in np.split(order, bounds):
        cells, inv = unique_cells(all_pos[rows], n_pos)
        flat = fold_idx[rows] * len(cells) + inv
        size = kmax * len(cells)
        FS = np.bincount(flat, weights=S_all[rows], minlength=size).reshape(kmax, -1)
        FW = np.bincount(flat, weights=W_all[rows], minlength=size).reshape(kmax, -1)
        FN = np.bincount(flat, weights=N_all[rows], minlength=size).reshape(kmax, -1)
        tS, tW, tN = FS.sum(0), FW.sum(0), FN.sum(0)
        for k in folds:
            S, W, N = tS - FS[k], tW - FW[k], tN - FN[k]
            keep = N > 0.5
            if not keep.any():
                continue
            nodes = grow_tree(cells[keep], S[keep], W[keep], N[keep], max(depths), n_pos)
            acc[k] += route(nodes["node"], nodes["split_position"], nodes["prediction"], val_pos[k], depths)
    frames = []
    for k in folds:
        frame = pd.DataFrame(val_pos[k], columns=pcols)
        frame.insert(0, "_fold", k)
        frame["_block"] = block
        for di, c in enumerate(pred_cols):
            frame[c] = acc[k][:, di]
        frames.append(frame)
    out = pd.concat(frames, ignore_index=True)
    return out.astype({"_fold": "int32", "_block": "int32", **{c: "int32" for c in pcols}})


def cross_validate(
    train: DataFrame,
    vocab: Vocabulary,
    grid: list[dict],
    seed: int,
    bootstrap: bool = True,
    fold_col: str = "fold",
    cols: PolicyColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Per (candidate, fold): ``r2`` on the fold of a forest fitted outside it.

    ``train`` holds the key, claims, exposure, the categoricals and
    ``fold_col`` (1..k). Fitting is exposure-weighted; the score is not.
    """
    require_trainable(train, cols)
    tree_counts = tuple(sorted({c["num_trees"] for c in grid}))
    depths = sorted({c["max_depth"] for c in grid})
    if max(depths) > MAX_TREE_DEPTH:
        raise ValueError(f"max_depth above {MAX_TREE_DEPTH}")
    top_trees = max(tree_counts)
    per_block = _trees_per_block(tree_counts)
    n_blocks = math.ceil(top_trees / per_block)
    pcols = cell_columns(len(vocab.features))
    n_pos = vocab.size
    spark = train.sparkSession

    y = (F.col(cols.claims) / F.col(cols.exposure)).alias("_y")
    enc = encode_cells(
        train.select(cols.key, cols.claims, cols.exposure, F.col(fold_col).alias("_fold"), *vocab.features),
        vocab,
        strict=True,
    ).select("*", y)

    sums = bootstrap_sums(enc, pcols, top_trees, seed, bootstrap, group_cols=("_fold",), cols=cols).withColumn(
        "_block", (F.col("tree") / F.lit(per_block)).cast("int")
    )
    val_cells = enc.groupBy("_fold", *pcols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("mean_y"),
        (F.var_pop("_y") * F.count(F.lit(1))).alias("m2"),
    )
    # The validation side gets its own column names: both sides of the cogroup derive from ``enc``.
    val_keys = val_cells.select(
        F.col("_fold").alias("_vfold"),
        *[F.col(c).alias(f"_v{c}") for c in pcols],
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_vblock"),
    )

    score_block = partial(_score_block, pcols=pcols, depths=depths, n_pos=n_pos)

    out_schema = T.StructType(
        [T.StructField("_fold", T.IntegerType())]
        + [T.StructField(c, T.IntegerType()) for c in pcols]
        + [T.StructField("_block", T.IntegerType())]
        + [T.StructField(f"_d{i}", T.DoubleType()) for i in range(len(depths))]
    )
    ship_package_code()
    parts = task_partitions(spark)
    block_preds = (
        sums.repartition(parts, "_block")
        .groupBy("_block")
        .cogroup(val_keys.repartition(parts, "_vblock").groupBy("_vblock"))
        .applyInPandas(score_block, out_schema)
    )

    # Candidate predictions per (fold, cell): mean of the first num_trees trees at its depth.
    per_trees = block_preds.groupBy("_fold", *pcols).agg(
        *[
            (F.sum(F.when(F.col("_block") < F.lit(t // per_block), F.col(f"_d{i}"))) / F.lit(float(t))).alias(
                f"_t{t}_d{i}"
            )
            for t in tree_counts
            for i in range(len(depths))
        ]
    )
    pairs = [(t, d, f"_t{t}_d{i}") for t in tree_counts for i, d in enumerate(depths)]
    stack = ", ".join(f"{t}, {d}, {c}" for t, d, c in pairs)
    cand_preds = per_trees.selectExpr("_fold", *pcols, f"stack({len(pairs)}, {stack}) as (num_trees, depth, p)")
    grid_df = spark.createDataFrame(
        [(c["candidate"], c["num_trees"], c["max_depth"]) for c in grid], "candidate int, num_trees int, depth int"
    )
    cand_preds = cand_preds.join(F.broadcast(grid_df), ["num_trees", "depth"])

    scored = val_cells.join(cand_preds, ["_fold", *pcols])
    fold_stats = enc.groupBy("_fold").agg(
        (F.var_pop("_y") * F.count(F.lit(1))).alias("sst"),
        F.count(F.lit(1)).alias("n"),
        F.min("_y").alias("y_min"),
        F.max("_y").alias("y_max"),
    )
    per_fold = scored.groupBy("candidate", "num_trees", "depth", "_fold").agg(
        F.sum(F.col("m2") + F.col("n") * (F.col("mean_y") - F.col("p")) * (F.col("mean_y") - F.col("p"))).alias(
            "sse"
        ),
        F.max(F.abs(F.col("mean_y") - F.col("p"))).alias("max_abs_err"),
    )
    return per_fold.join(fold_stats, "_fold").select(
        F.col("candidate").cast("int"),
        F.col("num_trees").cast("int"),
        F.col("depth").cast("int").alias("max_depth"),
        F.col("_fold").cast("int").alias("fold"),
        r2_from_sums("n", "sse", "sst", "y_min", "y_max", "max_abs_err").alias("r2"),
    )


def summarize_candidates(fold_scores: DataFrame) -> DataFrame:
    """One row per candidate: per-fold scores in fold order, their mean, and the winner.

    The winner has the highest mean; the lowest candidate wins a tie.
    """
    per_cand = fold_scores.groupBy("candidate", "num_trees", "max_depth").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("fold", "r2"))), lambda s: s["r2"]).alias("fold_r2"),
        F.avg("r2").alias("mean_r2"),
    )
    best = per_cand.orderBy(F.col("mean_r2").desc_nulls_last(), F.col("candidate")).limit(1).select(
        F.col("candidate").alias("_best")
    )
    return per_cand.join(F.broadcast(best), F.col("candidate") == F.col("_best"), "left").select(
        "candidate",
        "num_trees",
        "max_depth",
        "fold_r2",
        "mean_r2",
        F.col("_best").isNotNull().alias("is_best"),
    )


def fold_spread(candidates: DataFrame) -> DataFrame:
    """How steady each candidate of :func:`summarize_candidates` is: its rank on every fold and the spread of its scores.

    Rank 1 is the best score on a fold; equal scores share a rank.
    """
    scores = candidates.select("candidate", F.posexplode("fold_r2").alias("_fold", "_r2"))
    rank = F.rank().over(Window.partitionBy("_fold").orderBy(F.desc_nulls_last("_r2")))
    ranked = scores.withColumn("_rank", rank).groupBy("candidate").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_fold", "_rank"))), lambda s: s["_rank"]).alias("fold_rank"),
        F.stddev_pop("_r2").alias("std_r2"),
    )
    return candidates.join(ranked, "candidate").select(
        "num_trees", "max_depth", "fold_r2", "fold_rank", "mean_r2", "std_r2", "is_best"
    )
