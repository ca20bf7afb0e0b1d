"""Gradient-boosted trees for two classes, small enough to be fitted on the
driver from a bounded sample and sent to every task.

Trees are complete and of one depth, so a model is three arrays, and scoring
is one gather per level for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` of the inner nodes, level by level, and the
    ``value`` of the leaves; one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Of class 1, for every row of ``x``."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, *, monotone: dict[int, int] | None = None, trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 32, penalty: float = 1.0) -> Trees:
    """Fits ``y`` (0 or 1) on ``x``.  ``monotone`` maps a feature to 1 or -1 if
    the probability may only rise or fall with it.  Without both classes every
    score is the share of ones.
    """
    n, width = x.shape if len(x) else (0, x.shape[1])
    share = min(max(float(y.mean()) if n else 0.5, 1e-3), 1 - 1e-3)
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), np.log(share / (1 - share)))
    if not n or y.min() == y.max():
        return model
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    code = np.stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(width)], axis=1)  # above a cut if greater
    direction = np.zeros(width)
    for f, d in (monotone or {}).items():
        direction[f] = d
    total, rows = np.full(n, model.base), np.arange(n)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node, low, high = np.zeros(n, np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (node - first)[:, None] * (width * bins) + np.arange(width) * bins + code
            sums = [np.bincount(cell.ravel(), np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(axis=2)
                    for v in (slope, curve)]
            g, h = (s[:, :, :-1] for s in sums)
            all_g, all_h = (s[:, :, -1:] for s in sums)
            span = slice(first, first + count)
            bound = lambda v: np.clip(v, low[span, None, None], high[span, None, None])
            left, right, whole = bound(g / (h + penalty)), bound((all_g - g) / (all_h - h + penalty)), bound(all_g / (all_h + penalty))
            worth = lambda w, g_, h_: 2 * w * g_ - w * w * (h_ + penalty)
            gain = worth(left, g, h) + worth(right, all_g - g, all_h - h) - worth(whole, all_g, all_h)
            gain[(direction[None, :, None] * (right - left) < 0) | (h < 0.5) | (all_h - h < 0.5)] = -np.inf
            best = gain.reshape(count, -1).argmax(axis=1)
            f, c = best // (bins - 1), best % (bins - 1)
            split = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            model.feature[t, span] = f
            model.threshold[t, span] = np.where(split, cuts[c, f], np.inf)
            for k in range(count):
                here, (a, b) = first + k, (2 * (first + k) + 1, 2 * (first + k) + 2)
                low[[a, b]], high[[a, b]] = low[here], high[here]
                if split[k] and direction[f[k]]:
                    middle = (left[k, f[k], c[k]] + right[k, f[k], c[k]]) / 2
                    below, above = (a, b) if direction[f[k]] > 0 else (b, a)
                    high[below], low[above] = middle, middle
            node = 2 * node + 1 + (x[rows, model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        value = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        model.value[t] = rate * np.clip(value, low[inner:], high[inner:])
        total += model.value[t][leaf]
    return model
