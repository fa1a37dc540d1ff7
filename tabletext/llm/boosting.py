"""Small gradient-boosted trees for yes/no questions over a few numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3


@dataclass
class BoostedTrees:
    """Full trees of ``DEPTH`` levels: the feature and border of each inner node, the value of each leaf."""

    start: float
    features: np.ndarray
    borders: np.ndarray
    leaves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a yes for each row."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, border, leaf in zip(self.features, self.borders, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > border[node])
            total += leaf[node - (2 ** DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, yes: np.ndarray, trees: int = 40, rate: float = 0.3,
              penalty: float = 1.0) -> BoostedTrees:
    """Each tree fits the gradient of the log loss that the trees before it left."""
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[:-1])) for column in rows.T]
    inner = 2 ** DEPTH - 1
    share = np.clip(yes.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(rows), start)
    out = BoostedTrees(start, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                       np.zeros((trees, inner + 1)))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = yes - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for n in range(inner):
            own = node == n
            s, b = slope[own], bend[own]
            best = 1e-9 + s.sum() ** 2 / (b.sum() + penalty)
            for f, cuts in enumerate(borders):
                above = rows[own, f][:, None] > cuts
                right, weight = s @ above, b @ above
                gain = right ** 2 / (weight + penalty) + (s.sum() - right) ** 2 / (b.sum() - weight + penalty)
                if len(gain) and gain.max() > best:
                    best = gain.max()
                    out.features[t, n], out.borders[t, n] = f, cuts[gain.argmax()]
            node[own] = 2 * n + 1 + (rows[own, out.features[t, n]] > out.borders[t, n])
        leaf = node - inner
        out.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += out.leaves[t][leaf]
    return out
