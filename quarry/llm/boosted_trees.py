"""Gradient-boosted decision trees over histograms, in numpy.

Training sorts every feature into at most ``BINS`` bins once and then only adds up gradients
by bin. All trees have the same depth and are stored as flat arrays, so a table of rows walks
down every tree with a few array operations per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Trees:
    """``features`` and ``thresholds`` by tree and inner node, ``leaves`` by tree and leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _best_splits(bins: np.ndarray, node: np.ndarray, nodes: int, slope: np.ndarray, curve: np.ndarray, l2: float, least: float):
    """For each node, the feature and bin with the largest gain; a node without gain sends all rows left."""
    best, feature, at = np.full(nodes, 1e-9), np.zeros(nodes, np.int64), np.full(nodes, BINS - 1)
    for f in range(bins.shape[1]):
        cell = node * BINS + bins[:, f]
        g = np.bincount(cell, slope, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        h = np.bincount(cell, curve, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        all_g, all_h = g[:, -1:], h[:, -1:]
        gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
        gain[(h < least) | (all_h - h < least)] = 0
        top = gain.argmax(axis=1)
        better = gain[np.arange(nodes), top] > best
        best[better], feature[better], at[better] = gain[better, top[better]], f, top[better]
    return feature, at


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, l2: float = 1.0, least: float = 2.0) -> Trees:
    """Trees for labels 0 and 1 under logistic loss. Without rows of both labels, a constant near their share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        trees = 0
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1])) if len(x) else np.zeros(0) for f in range(x.shape[1])]
    bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], axis=1)
    inner = 2**depth - 1
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    total = np.full(len(x), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve, node = chance - y, chance * (1 - chance), np.zeros(len(x), np.int64)
        for level in range(depth):
            feature, at = _best_splits(bins, node, 2**level, slope, curve, l2, least)
            first = 2**level - 1
            features[tree, first : first + 2**level] = feature
            thresholds[tree, first : first + 2**level] = [edges[f][b] if b < len(edges[f]) else np.inf for f, b in zip(feature, at, strict=True)]
            node = 2 * node + (bins[np.arange(len(x)), feature[node]] > at[node])
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        leaves[tree] = -rate * g / (h + l2)
        total += leaves[tree, node]
    return Trees(features, thresholds, leaves, start)
