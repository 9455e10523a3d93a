"""A small gradient-boosted tree classifier for a few thousand rows of numeric features."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Logistic boosting with trees of fixed depth. A tree is a list of levels, each of which
    tests one feature against one cut, and a value per leaf."""

    depth: int = 3
    rounds: int = 40
    rate: float = 0.3
    start: float = 0.0
    trees: list = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 25))) for column in x.T]
        score = np.full(len(y), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-score))
            pull, weight = y - chance, chance * (1 - chance)
            leaf, levels = np.zeros(len(y), np.int64), []
            for level in range(self.depth):
                best = (-1.0, 0, 0.0)
                for f, column in enumerate(x.T):
                    for cut in cuts[f]:
                        side = leaf * 2 + (column > cut)
                        g = np.bincount(side, pull, 2 << level)
                        h = np.bincount(side, weight, 2 << level)
                        best = max(best, (float((g ** 2 / (h + 1)).sum()), f, float(cut)))
                levels.append(best[1:])
                leaf = leaf * 2 + (x[:, best[1]] > best[2])
            values = np.bincount(leaf, pull, 1 << self.depth) / (np.bincount(leaf, weight, 1 << self.depth) + 1)
            self.trees.append((levels, self.rate * values))
            score += self.rate * values[leaf]
        return self

    def probability(self, x: np.ndarray) -> np.ndarray:
        score = np.full(len(x), self.start)
        for levels, values in self.trees:
            leaf = np.zeros(len(x), np.int64)
            for f, cut in levels:
                leaf = leaf * 2 + (x[:, f] > cut)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))
