"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """A flattened tree ensemble. Node ``i`` has children ``lefts[i]`` and ``lefts[i] + 1``; a leaf points to itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    depth: int

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1, traversing all trees for all samples one level at a time."""
        nodes = np.tile(self.roots, (len(samples), 1))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(samples, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes = self.lefts[nodes] + goes_right
        return _sigmoid(self.values[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    num_trees: int = 100,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit the ensemble by minimizing logistic loss with Newton steps on binned features.

    ``constraints`` sets how the probability may vary with each feature: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training samples, every prediction is 0.5.
    """
    bin_edges = [_compute_bin_edges(column) for column in samples.T]
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ],
        axis=1,
    )
    margins = np.zeros(len(samples))
    roots, nodes = [], []
    for _ in range(num_trees):
        predicted = _sigmoid(margins)
        grad_stats = np.stack(
            [labels - predicted, predicted * (1 - predicted), np.ones(len(samples))]
        )
        roots.append(len(nodes))
        # Each queued node holds its sample indexes, its depth, and the leaf value bounds that enforce monotonicity.
        queue = [(np.arange(len(samples)), 0, -np.inf, np.inf)]
        while queue:
            indexes, depth, low, high = queue.pop(0)
            split = (
                _find_best_split(
                    bins[indexes], grad_stats[:, indexes], constraints, low, high
                )
                if depth < max_depth
                else None
            )
            if split is None:
                value = (
                    learning_rate
                    * _compute_leaf_value_and_gain(
                        grad_stats[:, indexes].sum(axis=1), low, high
                    )[0]
                )
                margins[indexes] += value
                nodes.append(_Node(0, np.inf, len(nodes), value))
                continue
            feature, split_bin, mid = split
            nodes.append(
                _Node(
                    feature,
                    bin_edges[feature][split_bin],
                    len(nodes) + 1 + len(queue),
                    0.0,
                )
            )
            child_bounds = {
                1: [(low, mid), (mid, high)],
                -1: [(mid, high), (low, mid)],
                0: [(low, high)] * 2,
            }
            goes_left = bins[indexes, feature] <= split_bin
            for child_mask, bounds in zip(
                (goes_left, ~goes_left), child_bounds[constraints[feature]], strict=True
            ):
                queue.append((indexes[child_mask], depth + 1, *bounds))
    return Forest(np.array(roots), *map(np.array, zip(*nodes, strict=True)), max_depth)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the widest gaps and at evenly spaced quantiles."""
    values = np.unique(column)
    gap_indexes = np.arange(len(values) - 1)
    if len(gap_indexes) >= _NUM_BINS:
        quantile_indexes = np.linspace(
            0, len(gap_indexes) - 1, _NUM_BINS * 3 // 4
        ).astype(int)
        gap_indexes = np.union1d(
            quantile_indexes, np.argsort(np.diff(values))[1 - _NUM_BINS // 4 :]
        )
    return (values[gap_indexes] + values[gap_indexes + 1]) / 2


def _compute_leaf_value_and_gain(
    grad_sums: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal bounded leaf value and its gain, given the summed negative gradients and Hessians."""
    value = np.clip(grad_sums[0] / (grad_sums[1] + _L2_PENALTY), low, high)
    return value, value * (2 * grad_sums[0] - value * (grad_sums[1] + _L2_PENALTY))


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
) -> tuple[int, int, float] | None:
    """Return the best valid split as (feature, last left bin, midpoint of the child values), or None."""
    num_features = bins.shape[1]
    flat_bins = (bins + np.arange(num_features) * _NUM_BINS).ravel()
    histograms = np.stack(
        [
            np.bincount(
                flat_bins, np.repeat(stat, num_features), num_features * _NUM_BINS
            )
            for stat in grad_stats
        ]
    )
    left = histograms.reshape(3, num_features, _NUM_BINS).cumsum(axis=2)
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = _compute_leaf_value_and_gain(
        left, low, high
    ), _compute_leaf_value_and_gain(right, low, high)
    is_valid = constraints[:, None] * (right_value - left_value) >= 0
    is_valid &= np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
    gains = np.where(
        is_valid,
        left_gain
        + right_gain
        - _compute_leaf_value_and_gain(grad_stats.sum(axis=1), low, high)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] > 1e-6
        else None
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
