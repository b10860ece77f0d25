"""Gradient-boosted trees over binned features, kept as flat arrays.

Every tree is complete, so a row's way through all trees is a few vectorised
steps: node i has the children 2i + 1 and 2i + 2.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """`feature` and `threshold` by tree and inner node, `value` by tree and leaf; `base` is the log-odds without trees."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> Trees:
    """Fit trees to 0/1 labels by second-order boosting of the logistic loss.

    Features are binned by quantiles once; each node's best split comes from
    histograms of gradients. Without rows, or with one label only, the result has
    no trees and scores every row alike.
    """
    inner, leaves = 2**depth - 1, 2**depth
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(mean / (1 - mean)))
    if len(np.unique(labels)) < 2:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(e, column) for e, column in zip(edges, rows.T)]
    total = np.full(len(labels), base)
    grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.zeros(width, np.int64)
            at = node - first
            for f, (edge, column) in enumerate(zip(edges, binned)):
                if not len(edge):
                    continue
                key, size = at * bins + column, width * bins
                g = np.bincount(key, slope, size).reshape(width, bins)
                h = np.bincount(key, curve, size).reshape(width, bins)
                left_g, left_h = np.cumsum(g, 1)[:, :-1], np.cumsum(h, 1)[:, :-1]
                all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = left_g**2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g**2 / (all_h + ridge)
                gain = gain[:, : len(edge)]
                top = gain.argmax(1)
                better = gain[np.arange(width), top] > best + 1e-9
                best = np.where(better, gain[np.arange(width), top], best)
                cut = np.where(better, top, cut)
                feature[first : first + width] = np.where(better, f, feature[first : first + width])
                threshold[first : first + width] = np.where(better, edge[np.minimum(top, len(edge) - 1)], threshold[first : first + width])
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, curve, leaves) + ridge)
        total += value[leaf]
        grown.append((feature, threshold, value))
    return Trees(*(np.array(part) for part in zip(*grown)), base)
