"""Histogram gradient-boosted trees for two classes, trained on a bounded sample and kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees as arrays: tree t's nodes lie in row t, node i's children at 2i+1 and 2i+2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); a row goes right if its value is greater
    leaf: np.ndarray  # (trees, leaves)
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, walking each tree for all rows at once."""
        total = np.full(len(x), self.start)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, least: float = 3.0) -> Trees:
    """Boost ``trees`` complete trees of ``depth`` levels on the logistic loss.

    Features are cut into at most ``bins`` quantile bins; splits are chosen
    from histograms of gradients.  Without rows, or with one class only, the
    model answers with the (smoothed) share of class 1.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner, n_features = 2**depth - 1, x.shape[1]
    model = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(n_features)]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    score = np.full(len(y), model.start)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            own = node - first
            best = np.zeros(width)
            cut = np.full(width, bins)
            for f in range(n_features):
                if not len(cuts[f]):
                    continue
                key = own * bins + binned[:, f]
                g = np.bincount(key, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(key, weight, width * bins).reshape(width, bins).cumsum(1)
                left_g, left_h, all_g, all_h = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain = np.where((left_h >= least) & (all_h - left_h >= least), gain, 0)[:, : len(cuts[f])]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain[np.arange(width), at], best)
                cut = np.where(better, at, cut)
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = cuts[f][at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[own])
        g = np.bincount(node - inner, gradient, inner + 1)
        h = np.bincount(node - inner, weight, inner + 1)
        leaf = rate * g / (h + 1)
        score += leaf[node - inner]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), model.start)
