"""Histogram gradient-boosted trees in flat arrays, for tables that fit a bounded training sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """All trees as arrays: node ``i`` sends values up to ``threshold[i]`` to ``left[i]``, others one further."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; every step moves all rows one level down in a tree."""
        total = np.full(len(rows), self.base)
        at_row = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                down = self.left[node]
                node = np.where(down < 0, node, down + (rows[at_row, self.feature[node]] > self.threshold[node]))
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0
) -> Trees:
    """Fit boosted trees to 0/1 labels with logistic loss; without rows every probability is one half."""
    count, width = rows.shape
    if not count:
        none = np.zeros(0, dtype=int)
        return Trees(none, none, none, none, none, 0.0, depth)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], 1)
    flat = binned + np.arange(width) * bins
    share = (labels.sum() + 1) / (count + 2)
    base = float(np.log(share / (1 - share)))
    score = np.full(count, base)
    feature, threshold, left, value, roots = [], [], [], [], []

    def node() -> int:
        for column, empty in ((feature, 0), (threshold, 0.0), (left, -1), (value, 0.0)):
            column.append(empty)
        return len(left) - 1

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = labels - chance, chance * (1 - chance)
        roots.append(node())
        level = [(roots[-1], np.arange(count))]
        for step in range(depth + 1):
            below = []
            for at, own in level:
                g, h = slope[own].sum(), curve[own].sum()
                best = (1e-6, 0, 0)
                if step < depth and len(own) >= 2:
                    where = flat[own].ravel()
                    gs = np.bincount(where, np.repeat(slope[own], width), width * bins).reshape(width, bins).cumsum(1)
                    hs = np.bincount(where, np.repeat(curve[own], width), width * bins).reshape(width, bins).cumsum(1)
                    gain = gs**2 / (hs + ridge) + (g - gs) ** 2 / (h - hs + ridge) - g**2 / (h + ridge)
                    gain[(hs < 1) | (h - hs < 1)] = 0
                    f, b = np.unravel_index(int(gain.argmax()), gain.shape)
                    best = max(best, (float(gain[f, b]), int(f), int(b)))
                if best[0] <= 1e-6:
                    value[at] = rate * g / (h + ridge)
                    score[own] += value[at]
                    continue
                _, f, b = best
                feature[at], threshold[at], left[at] = f, float(cuts[f][b]), node()
                node()
                right = binned[own, f] > b
                below += [(left[at], own[~right]), (left[at] + 1, own[right])]
            level = below
    return Trees(*map(np.array, (roots, feature, threshold, left, value)), base, depth)
