"""Gradient-boosted trees for small training tables, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FlatTrees:
    """Trees in level order: node ``i`` of a tree has the children ``2i+1`` and ``2i+2``.

    ``feature`` and ``threshold`` hold the inner nodes, ``value`` the leaves;
    a row goes left when its feature is at most the threshold.
    """

    depth: int
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row, all rows of a tree level at once."""
        margin = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            margin += value[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit(rows, labels, monotone, trees=40, depth=3, rate=0.2, bins=64, ridge=1.0) -> FlatTrees:
    """Fit log-loss boosted trees.

    ``monotone`` holds -1, 0 or 1 per feature: the score may only fall, do
    anything, or only rise as that feature grows. Splits that would break the
    direction are refused, and the middle of an accepted one bounds the leaves
    on both of its sides.
    """
    rows, labels = np.asarray(rows, float), np.asarray(labels, float)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)], axis=1)
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    inner = 2**depth - 1
    out = FlatTrees(
        depth, base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    )
    margin = np.full(len(rows), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            inside = node == at
            low, high = bounds[at]
            split = _best_split(binned[inside], slope[inside], curve[inside], edges, monotone, low, high, ridge)
            bounds[2 * at + 1] = bounds[2 * at + 2] = (low, high)
            goes_right = np.zeros(inside.sum(), bool)
            if split:
                feature, cut, left, right = split
                out.feature[tree, at], out.threshold[tree, at] = feature, edges[feature][cut]
                goes_right = binned[inside, feature] > cut
                if monotone[feature]:
                    middle = (left + right) / 2
                    below, above = (low, middle), (middle, high)
                    sides = (below, above) if monotone[feature] > 0 else (above, below)
                    bounds[2 * at + 1], bounds[2 * at + 2] = sides
            node[inside] = 2 * at + 1 + goes_right
        for leaf in range(inner + 1):
            inside = node == inner + leaf
            best = slope[inside].sum() / (curve[inside].sum() + ridge)
            out.value[tree, leaf] = rate * np.clip(best, *bounds[inner + leaf])
        margin += out.value[tree, node - inner]
    return out


def _best_split(binned, slope, curve, edges, monotone, low, high, ridge):
    """The split that lowers the loss most: (feature, cut, left value, right value)."""
    best, found = 1e-6, None
    total_slope, total_curve = slope.sum(), curve.sum()
    for feature, cuts in enumerate(edges):
        if not len(cuts) or not len(slope):
            continue
        left_slope = np.bincount(binned[:, feature], slope, len(cuts) + 1).cumsum()[:-1]
        left_curve = np.bincount(binned[:, feature], curve, len(cuts) + 1).cumsum()[:-1]
        right_slope, right_curve = total_slope - left_slope, total_curve - left_curve
        left = np.clip(left_slope / (left_curve + ridge), low, high)
        right = np.clip(right_slope / (right_curve + ridge), low, high)
        gain = (
            left_slope**2 / (left_curve + ridge)
            + right_slope**2 / (right_curve + ridge)
            - total_slope**2 / (total_curve + ridge)
        )
        gain[(right - left) * monotone[feature] < 0] = 0
        cut = int(gain.argmax())
        if gain[cut] > best:
            best, found = gain[cut], (feature, cut, left[cut], right[cut])
    return found
