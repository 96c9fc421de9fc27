"""Generalised additive model with pairwise interactions for binary labels.

Features are cut into bins. Boosting goes round the features in turn; each turn fits a shallow
tree on one feature's bins and adds it to that feature's lookup table. Then the pairs of
features that still explain most of the error get tables of their own in the same way. A score
is the sum of one table entry for each feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

SMOOTHING = 1.0


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column)]
        coarse = [np.searchsorted(edges, column) for column, edges in zip(features.T, self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cuts halfway between neighbouring values, with about equally many rows between cuts."""
    values = np.unique(column)
    middles = (values[1:] + values[:-1]) / 2
    if len(values) <= bins:
        return middles
    below = np.searchsorted(values, np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]), "right") - 1
    return middles[np.unique(np.minimum(below, len(middles) - 1))]


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + SMOOTHING)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain of the best cut of a row of bins in two, and the first bin of its right part."""
    if len(slope) < 2:
        return 0.0, 0
    left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    whole = _gain(slope.sum(), weight.sum())
    gains = _gain(left_slope, left_weight) + _gain(slope.sum() - left_slope, weight.sum() - left_weight) - whole
    at = int(np.argmax(gains))
    return float(gains[at]), at + 1


def _line_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Step for each bin from a tree that cuts a row of bins up to ``depth`` times."""
    gain, cut = _best_cut(slope, weight)
    if depth and gain > 1e-9:
        parts = (slice(None, cut), slice(cut, None))
        return np.concatenate([_line_tree(slope[part], weight[part], depth - 1) for part in parts])
    return np.full(len(slope), slope.sum() / (weight.sum() + SMOOTHING))


def _grid_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
    """Gain and steps of a tree that cuts a grid of bins along either side."""
    cuts = [_best_cut(slope.sum(1 - axis), weight.sum(1 - axis)) for axis in (0, 1)]
    axis = int(cuts[1][0] > cuts[0][0])
    gain, cut = cuts[axis]
    if depth:
        # A pair can matter though neither feature does alone, so the first cut needs no gain.
        cut = cut or slope.shape[axis] // 2
        parts = [
            _grid_tree(s, w, depth - 1)
            for s, w in zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))
            if s.size
        ]
        return gain + sum(p[0] for p in parts), np.concatenate([p[1] for p in parts], axis)
    return 0.0, np.full(slope.shape, slope.sum() / (weight.sum() + SMOOTHING))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 150,
    rate: float = 0.1,
    bins: int = 64,
    pair_bins: int = 8,
    n_pairs: int = 5,
    depth: int = 2,
) -> AdditiveModel:
    """Fit on rows of features and 0/1 labels; without rows every score is 0.5."""
    ones = float(labels.sum())
    base = np.log((ones + 0.5) / (len(labels) - ones + 0.5))
    edges = [_edges(column, bins) for column in features.T]
    model = AdditiveModel(base, edges, [np.zeros(len(e) + 1) for e in edges])
    binned = [np.searchsorted(e, column) for e, column in zip(edges, features.T)]
    total = np.full(len(labels), base)

    for _ in range(rounds):
        for table, bin_of in zip(model.tables, binned):
            chance = _sigmoid(total)
            slope = np.bincount(bin_of, labels - chance, len(table))
            weight = np.bincount(bin_of, chance * (1 - chance), len(table))
            step = rate * _line_tree(slope, weight, depth)
            table += step
            total += step[bin_of]

    model.pair_edges = [_edges(column, pair_bins) for column in features.T]
    coarse = [np.searchsorted(e, column) for e, column in zip(model.pair_edges, features.T)]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1
        chance, cell = _sigmoid(total), coarse[a] * shape[1] + coarse[b]
        sums = [np.bincount(cell, v, shape[0] * shape[1]) for v in (labels - chance, chance * (1 - chance))]
        return sums[0].reshape(shape), sums[1].reshape(shape)

    gains = {pair: _grid_tree(*grid(*pair), depth)[0] for pair in combinations(range(features.shape[1]), 2)}
    model.pairs = sorted(gains, key=lambda pair: -gains[pair])[:n_pairs]
    model.pair_tables = [np.zeros((len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds):
        for (a, b), table in zip(model.pairs, model.pair_tables):
            step = rate * _grid_tree(*grid(a, b), depth)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model
