"""Histogram gradient-boosted trees for two classes, in numpy.

Values are cut into at most 255 bins once, so a split is found from sums per
bin. Every tree is complete: node i has children 2i+1 and 2i+2, and all trees
lie in three flat arrays, through which all rows step together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 128


@dataclass
class Trees:
    """``feature`` and ``threshold`` per inner node, ``value`` per leaf; a row with none of them scores ``start``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        depth = (self.feature.shape[1] + 1).bit_length() - 1 if len(self.feature) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 3.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss. ``least``: curvature that a leaf needs at least.

    Without rows of both classes there is nothing to tell apart, and every row
    gets the share of class 1 (a half without any rows).
    """
    inner, n_features = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T)], axis=1)
    at = binned + np.arange(n_features) * BINS
    total = np.full(len(rows), start)
    out = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, np.maximum(p * (1 - p), 1e-9)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * BINS) + at).ravel()
            size = width * n_features * BINS
            g = np.bincount(cell, np.repeat(slope, n_features), size).reshape(width, n_features, BINS).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curve, n_features), size).reshape(width, n_features, BINS).cumsum(axis=2)
            g_all, h_all = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + 1) + (g_all - g) ** 2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
            gain[(h < least) | (h_all - h < least)] = 0
            for f, c in enumerate(cuts):
                gain[:, f, len(c) :] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for i, b in enumerate(best):
                if gain.reshape(width, -1)[i, b] > 1e-9:
                    out.feature[t, first + i] = b // BINS
                    out.threshold[t, first + i] = cuts[b // BINS][b % BINS]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), out.feature[t][node]] > out.threshold[t][node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        out.value[t] = rate * g / (h + 1)
        total += out.value[t][leaf]
    return out
