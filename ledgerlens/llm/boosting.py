"""Gradient-boosted trees for small tables, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Boosted regression trees on the log-loss of a 0/1 label."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, least_rows: int = 5) -> None:
        self.trees, self.depth, self.rate, self.least_rows = trees, depth, rate, least_rows
        self.start = 0.0
        self.found: list[tuple] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` and labels ``y``."""
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        raw = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-raw))
            self.found.append(self.grow(x, y - p, p * (1 - p), self.depth))
            raw += self.value(self.found[-1], x)
        return self

    def grow(self, x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int) -> tuple:
        """A tree: a leaf (value,) or a split (feature, border, low side, high side)."""
        total, weight = slope.sum(), curve.sum() + 1.0
        best = (1e-6, None, None)
        for f in range(x.shape[1]) if depth else ():
            for border in np.unique(x[:, f])[:-1]:
                low = x[:, f] <= border
                if min(low.sum(), (~low).sum()) < self.least_rows:
                    continue
                a, b = slope[low].sum(), curve[low].sum() + 1.0
                gain = a * a / b + (total - a) ** 2 / (weight - b + 1.0) - total * total / weight
                best = max(best, (gain, f, border), key=lambda t: t[0])
        _, f, border = best
        if f is None:
            return (self.rate * total / weight,)
        low = x[:, f] <= border
        return (f, border, self.grow(x[low], slope[low], curve[low], depth - 1),
                self.grow(x[~low], slope[~low], curve[~low], depth - 1))

    def value(self, tree: tuple, x: np.ndarray) -> np.ndarray:
        """A tree's value for each row."""
        if len(tree) == 1:
            return np.full(len(x), tree[0])
        f, border, low, high = tree
        return np.where(x[:, f] <= border, self.value(low, x), self.value(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        return 1 / (1 + np.exp(-self.start - sum((self.value(t, x) for t in self.found), np.zeros(len(x)))))
