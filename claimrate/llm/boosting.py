"""Gradient-boosted trees on histograms of binned inputs, in NumPy, flattened into arrays.

Meant for a bounded training sample in one process; scoring is a few vectorised
steps down all trees and runs inside distributed tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosting:
    """How trees are grown. ``penalty`` shrinks leaf values; leaves hold at least ``leaf_rows`` rows."""

    trees: int = 120
    depth: int = 4
    rate: float = 0.1
    bins: int = 64
    penalty: float = 1.0
    leaf_rows: int = 5


@dataclass
class Forest:
    """Complete trees as arrays: node i of a tree goes on to 2i + 1, or to 2i + 2 where its input exceeds the split."""

    inputs: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row of ``x``."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.inputs.shape[1]
        for inputs, splits, leaves in zip(self.inputs, self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, inputs[node]] > splits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, how: Boosting = Boosting()) -> Forest:
    """Fit labels 0 and 1. Without rows, or with one label only, the forest answers with the smoothed share of 1."""
    inner, share = 2**how.depth - 1, (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    forest = Forest(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    if not 0 < y.sum() < len(y):
        return forest
    ranks = np.linspace(0, 1, how.bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(column, ranks, method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    total = np.full(len(y), start)
    for _ in range(how.trees):
        p = 1 / (1 + np.exp(-total))
        inputs, splits, leaves, leaf = _grow(binned, cuts, p - y, p * (1 - p), how)
        total += leaves[leaf]
        forest.inputs = np.vstack([forest.inputs, inputs])
        forest.splits = np.vstack([forest.splits, splits])
        forest.leaves = np.vstack([forest.leaves, leaves])
    return forest


def _grow(binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, curve: np.ndarray, how: Boosting):
    """One tree, level by level: per node, sums of slopes and curvatures by bin show the best split."""
    rows, width = binned.shape
    inner = 2**how.depth - 1
    inputs, splits = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(rows, np.int64)
    for level in range(how.depth):
        base, size = 2**level - 1, 2**level
        at = (node - base)[:, None] * (width * how.bins) + np.arange(width) * how.bins + binned
        shape = (size, width, how.bins)
        g, h, n = (
            np.bincount(at.ravel(), np.repeat(v, width), size * width * how.bins).reshape(shape).cumsum(axis=2)
            for v in (slope, curve, np.ones(rows))
        )
        all_g, all_h, all_n = g[:, :1, -1:], h[:, :1, -1:], n[:, :1, -1:]
        gain = g**2 / (h + how.penalty) + (all_g - g) ** 2 / (all_h - h + how.penalty) - all_g**2 / (all_h + how.penalty)
        gain[(n < how.leaf_rows) | (all_n - n < how.leaf_rows)] = 0
        flat = gain.reshape(size, -1)
        best = flat.argmax(axis=1)
        for i in np.flatnonzero(flat[np.arange(size), best] > 1e-9):
            column, cut = divmod(int(best[i]), how.bins)
            inputs[base + i], splits[base + i] = column, cuts[column][cut]
        column = inputs[node]
        limit = np.array([np.searchsorted(cuts[c], s, "left") for c, s in zip(inputs, splits)])
        node = 2 * node + 1 + (binned[np.arange(rows), column] > np.where(np.isinf(splits), how.bins, limit)[node])
    leaf = node - inner
    g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
    return inputs, splits, -how.rate * g / (h + how.penalty), leaf
