"""Gradient-boosted regression trees for a yes-or-no answer, in numpy."""

from __future__ import annotations

import numpy as np

# Most thresholds tried per feature at a node.
_CUTS = 16


class BoostedTrees:
    """Shallow trees fitted one after another to the slope of the logistic loss."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, smallest_leaf: int = 10):
        self.rounds, self.depth, self.rate, self.smallest_leaf = rounds, depth, rate, smallest_leaf
        self.start, self.trees, self.threshold = 0.0, [], 0.5

    def _grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
        leaf = float(slope.sum() / (curve.sum() + 1))
        best, gain = None, 1e-6
        for feature in range(x.shape[1]) if depth else ():
            for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, _CUTS + 2)[1:-1])):
                left = x[:, feature] <= cut
                count = np.count_nonzero(left)
                if min(count, len(x) - count) < self.smallest_leaf:
                    continue
                s, c = slope[left].sum(), curve[left].sum()
                better = (s**2 / (c + 1) + (slope.sum() - s)**2 / (curve.sum() - c + 1)
                          - slope.sum()**2 / (curve.sum() + 1))
                if better > gain:
                    best, gain = (feature, float(cut), left), better
        if best is None:
            return leaf
        feature, cut, left = best
        return (feature, cut, self._grow(x[left], slope[left], curve[left], depth - 1),
                self._grow(x[~left], slope[~left], curve[~left], depth - 1))

    def _value(self, tree, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._value(low, x), self._value(high, x))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.start = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        total = np.full(len(y), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(x, y - chance, chance * (1 - chance), self.depth)
            self.trees.append(tree)
            total += self.rate * self._value(tree, x)
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        total = self.start + self.rate * sum(self._value(tree, x) for tree in self.trees)
        return 1 / (1 + np.exp(-total))

    def calibrate(self, x: np.ndarray, y: np.ndarray, precision: float) -> BoostedTrees:
        """Set the lowest threshold whose selection on held-out rows is precise enough."""
        scores = self.score(x)
        order = np.argsort(-scores)
        right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
        enough = np.flatnonzero(right >= precision)
        self.threshold = float(scores[order[enough[-1]]]) if len(enough) else 1.0
        return self
