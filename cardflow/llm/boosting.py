"""Gradient-boosted decision trees for a yes-or-no target, in numpy."""

from __future__ import annotations

import numpy as np

DEPTH, TREES, RATE, BINS, SMOOTHING = 4, 50, 0.3, 24, 1.0


def _tree(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A complete tree as arrays: the feature and last left bin of each inner node, the value of each leaf."""
    inner = (1 << DEPTH) - 1
    feature, last = np.zeros(inner, dtype=np.int64), np.full(inner, BINS, dtype=np.int64)
    place = np.zeros(len(bins), dtype=np.int64)
    for node in range(inner):
        rows = np.flatnonzero(place == node)
        best = 1e-6
        if len(rows) > 1:
            g, h = slope[rows], curve[rows]
            whole = g.sum() ** 2 / (h.sum() + SMOOTHING)
            for column in range(bins.shape[1]):
                left_g = np.cumsum(np.bincount(bins[rows, column], g, BINS + 1))[:-1]
                left_h = np.cumsum(np.bincount(bins[rows, column], h, BINS + 1))[:-1]
                gain = (left_g ** 2 / (left_h + SMOOTHING)
                        + (g.sum() - left_g) ** 2 / (h.sum() - left_h + SMOOTHING) - whole)
                if gain.max() > best:
                    best, feature[node], last[node] = gain.max(), column, int(gain.argmax())
        place[rows] = 2 * node + 1 + (bins[rows, feature[node]] > last[node])
    leaf = place - inner
    sums = np.bincount(leaf, slope, 1 << DEPTH), np.bincount(leaf, curve, 1 << DEPTH)
    return feature, last, -RATE * sums[0] / (sums[1] + SMOOTHING)


class BoostedTrees:
    """Log-odds of the target from rows of numbers."""

    def __init__(self, rows: np.ndarray, target: np.ndarray) -> None:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
        bins, odds = self._bins(rows), np.zeros(len(rows))
        self.trees = []
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            tree = _tree(bins, chance - target, chance * (1 - chance))
            self.trees.append(tree)
            odds += self._leaf_values(tree, bins)

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="left") for edges, column in zip(self.edges, rows.T)], axis=1)

    @staticmethod
    def _leaf_values(tree, bins: np.ndarray) -> np.ndarray:
        feature, last, values = tree
        place, row = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        for _ in range(DEPTH):
            place = 2 * place + 1 + (bins[row, feature[place]] > last[place])
        return values[place - len(feature)]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        bins = self._bins(rows)
        return sum((self._leaf_values(tree, bins) for tree in self.trees), np.zeros(len(rows)))
