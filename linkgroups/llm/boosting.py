"""Gradient-boosted decision trees for small feature tables, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees: per tree and inner node a feature and a threshold, per leaf a value."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row."""
        total = np.full(len(x), self.base)
        depth = int(np.log2(self.leaves.shape[1]))
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (len(leaf) - 1)]
        return 1 / (1 + np.exp(-total))


def _quantiles(values: np.ndarray, weight: np.ndarray, cuts: int) -> np.ndarray:
    """``cuts`` quantiles of ``values``, each counted ``weight`` times."""
    order = np.argsort(values, kind="stable")
    ends = np.cumsum(weight[order])
    at = np.linspace(0, ends[-1] - 1, cuts)
    low, high = (values[order][np.searchsorted(ends, place, side="right")] for place in (np.floor(at), np.ceil(at)))
    return low + (high - low) * (at - np.floor(at))


def fit_trees(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, *, trees: int = 40, depth: int = 3, rate: float = 0.2, cuts: int = 16
) -> Trees:
    """Boost ``trees`` trees on the logistic loss, splitting at quantiles of each feature.

    ``weight`` tells how many times each row counts, once by default.
    """
    weight = np.ones(len(x)) if weight is None else weight.astype(float)
    share = np.clip(np.average(y, weights=weight) if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner, shape = 2**depth - 1, (trees, 2**depth)
    features, thresholds, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros(shape)
    grid = [np.unique(_quantiles(column, weight, cuts)) for column in x.T] if len(x) else []
    total = np.full(len(x), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = weight * (y - chance), weight * chance * (1 - chance)
        node = np.zeros(len(x), np.int64)
        gain_of = lambda rows, slope=slope, curve=curve: slope[rows].sum() ** 2 / (curve[rows].sum() + 1.0)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best = 1e-6
            whole = gain_of(rows)
            for feature, values in enumerate(grid):
                column = x[rows, feature]
                for value in values[:-1]:
                    right = column > value
                    gain = gain_of(rows[right]) + gain_of(rows[~right]) - whole
                    if gain > best:
                        best, features[tree, at], thresholds[tree, at] = gain, feature, value
            node[rows] = 2 * at + 1 + (x[rows, features[tree, at]] > thresholds[tree, at])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, minlength=inner + 1) / (np.bincount(leaf, curve, minlength=inner + 1) + 1.0)
        total += leaves[tree][leaf]
    return Trees(features, thresholds, leaves, base)
