"""Gradient-boosted regression trees, grown from sums over all examples.

The examples can lie in any number of parts; what a tree needs of a part are
sums of a fixed size, so no part has to meet another.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Cuts tried for a feature; they part its values into one bin more.
CUTS = 32


class Examples(NamedTuple):
    """Distinct rows of features, how much each weighs, and how much of that has label 1."""

    rows: np.ndarray
    weight: np.ndarray
    right: np.ndarray


def quantile_cuts(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Up to ``CUTS`` cuts at even steps through sorted distinct ``values``, each there ``weight`` times."""
    ends = np.cumsum(weight)
    place = np.arange(CUTS) / CUTS * max(ends[-1] - 1, 0)
    low, high = (values[np.minimum(np.searchsorted(ends, p, side="right"), len(values) - 1)] for p in (np.floor(place), np.floor(place) + 1))
    return np.unique(low + (high - low) * (place % 1))


@dataclass
class BoostedTrees:
    """Log-loss boosting of complete trees; the nodes of a tree have a feature and a cut each."""

    rounds: int = 30
    depth: int = 3
    rate: float = 0.3
    ridge: float = 1.0
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, share: float, cuts: list[np.ndarray], total: Callable[[Callable[[Examples], np.ndarray]], np.ndarray]) -> BoostedTrees:
        """Fit examples of which ``share`` have label 1.

        ``total(sums)`` adds up ``sums(part)`` over all parts of the examples.
        With a single class the base rate is all there is to learn.
        """
        rate = np.clip(share, 1e-3, 1 - 1e-3)
        self.start = float(np.log(rate / (1 - rate)))
        self.trees = []
        if share in (0, 1):
            return self
        for _ in range(self.rounds):
            self.trees.append(self._tree(cuts, total))
        return self

    def _tree(self, cuts, total):
        inner = 2**self.depth - 1
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        leaves = np.zeros((inner + 1, 2))
        for level in range(self.depth):
            first = 2**level - 1
            sums = total(lambda part, level=level: self._sums(part, cuts, feature, cut, level))
            for k, node in enumerate(sums, start=first):
                all_g, all_h = node[0].sum(axis=0)
                best, left = all_g**2 / (all_h + self.ridge) + 1e-6, node[0].sum(axis=0)
                for j, options in enumerate(cuts):
                    g, h = np.cumsum(node[j], axis=0)[: len(options)].T
                    gain = g**2 / (h + self.ridge) + (all_g - g) ** 2 / (all_h - h + self.ridge)
                    if len(gain) and gain.max() > best:
                        at = gain.argmax()
                        best, feature[k], cut[k], left = gain[at], j, options[at], np.array([g[at], h[at]])
                if level == self.depth - 1:
                    leaves[2 * (k - first)], leaves[2 * (k - first) + 1] = left, (all_g, all_h) - left
        return feature, cut, self.rate * leaves[:, 0] / (leaves[:, 1] + self.ridge)

    def _sums(self, part, cuts, feature, cut, level):
        """Gradient and curvature of a part, by node of the level, feature and bin."""
        p, nodes = self.predict(part.rows), 2**level
        node = self._node(feature, cut, part.rows, level) - (nodes - 1)
        sums = np.zeros((nodes, len(cuts), CUTS + 1, 2))
        for j, options in enumerate(cuts):
            place = node * (CUTS + 1) + np.searchsorted(options, part.rows[:, j], side="left")
            for i, slope in enumerate((part.right - part.weight * p, part.weight * p * (1 - p))):
                sums[:, j, :, i] = np.bincount(place, slope, nodes * (CUTS + 1)).reshape(nodes, -1)
        return sums

    def _node(self, feature, cut, rows, depth):
        node = np.zeros(len(rows), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > cut[node])
        return node

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        scores = np.full(len(rows), self.start)
        for feature, cut, values in self.trees:
            scores += values[self._node(feature, cut, rows, self.depth) - len(feature)]
        return 1 / (1 + np.exp(-scores))
