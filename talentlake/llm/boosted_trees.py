"""Gradient-boosted trees on binned features, as flat arrays.

All trees are complete binary trees of one depth: node ``i`` has children
``2 i + 1`` and ``2 i + 2``, so a whole batch walks all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature``, ``above``: per tree and inner node, go right where the feature exceeds
    the value. ``leaf``: per tree and leaf, what it adds to ``start``."""

    start: float
    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        raw = np.full(len(x), self.start)
        if trees and len(x):
            node = np.zeros((len(x), trees), np.int64)
            each, row = np.arange(trees), np.arange(len(x))[:, None]
            while node[0, 0] < inner:
                node = 2 * node + 1 + (x[row, self.feature[each, node]] > self.above[each, node])
            raw += self.leaf[each, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-raw))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.2,
        smooth: float = 1.0, least: float = 1.0) -> Forest:
    """Fit labels 0 and 1. Without rows every probability is 0.5; with one label only it is near that label."""
    inner = 2 ** depth - 1
    chance = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(chance / (1 - chance)))
    feature = np.zeros((trees, inner), np.int64)
    above = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return Forest(start, feature[:0], above[:0], leaf[:0])

    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])
    raw = np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2 ** level, 2 ** level - 1
            best, choice = np.full(width, 1e-6), [(0, bins)] * width
            for f, column in enumerate(binned):
                cell = (node - first) * bins + column
                g = np.bincount(cell, slope, width * bins).reshape(width, bins)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins)
                gl, hl = g.cumsum(1), h.cumsum(1)
                ga, ha = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + smooth) + (ga - gl)**2 / (ha - hl + smooth) - ga**2 / (ha + smooth)
                gain[(hl < least) | (ha - hl < least)] = 0
                for k in np.flatnonzero(gain.max(1) > best):
                    best[k], choice[k] = gain[k].max(), (f, int(gain[k].argmax()))
            for k, (f, b) in enumerate(choice):
                if b < len(cuts[f]):
                    feature[t, first + k], above[t, first + k] = f, cuts[f][b]
            f = feature[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), f] > above[t, node])
        place = node - inner
        g, h = np.bincount(place, slope, inner + 1), np.bincount(place, bend, inner + 1)
        leaf[t] = -rate * g / (h + smooth)
        raw += leaf[t][place]
    return Forest(start, feature, above, leaf)
