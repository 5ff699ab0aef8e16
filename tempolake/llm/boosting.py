"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays (Chen and Guestrin, 2016)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_weight: float = 1.0
    min_gain: float = 2.0
    l2: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Node arrays for all trees. A row goes `right` if its feature exceeds the threshold; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.left[nodes] != nodes).any():
            exceeds_threshold = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = np.where(exceeds_threshold, self.right[nodes], self.left[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


class _TreeBuilder:
    """Histogram-based tree builder that minimizes logistic loss. The first node holds the prior log-odds."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        self._labels = labels
        self._directions = constraints
        self._boosting = config
        self._cuts = [self._cuts_of(column) for column in features.T]
        binned = [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(self._cuts, features.T, strict=True)
        ]
        self._binned = np.array(binned, np.int16)
        prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        self._logits = np.full(len(labels), prior)
        self.nodes = [(0, np.inf, 0, 0, prior)]

    def _cuts_of(self, column: np.ndarray) -> np.ndarray:
        """Return split thresholds midway between adjacent values: half at quantiles, half in the widest gaps."""
        values, counts = np.unique(column, return_counts=True)
        half_bins = self._boosting.bins // 2
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, half_bins) * len(column) / half_bins
        )
        split_indices = np.union1d(
            quantile_indices, np.argsort(np.diff(values), kind="stable")[-half_bins:]
        )
        split_indices = split_indices[split_indices < len(values) - 1]
        return (values[split_indices] + values[split_indices + 1]) / 2

    def add_tree(self) -> int:
        probabilities = sigmoid(self._logits)
        grad_hess = np.array(
            [probabilities - self._labels, probabilities * (1 - probabilities)]
        )
        return self._grow(
            np.arange(len(probabilities)),
            grad_hess,
            self._boosting.depth,
            -np.inf,
            np.inf,
        )

    def _best_step(
        self, sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal bounded Newton step and its loss reduction, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self._boosting.l2
        step = np.clip(-gradient / hessian, lower, upper)
        return step, -step * (gradient + hessian * step / 2)

    def _grow(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        node = len(self.nodes)
        totals = grad_hess.sum(axis=1)
        step, parent_gain = self._best_step(totals, lower, upper)
        self.nodes.append((0, np.inf, node, node, self._boosting.learning_rate * step))
        if depth:
            binned = self._binned[:, rows]
            num_bins = self._boosting.bins
            left_sums = np.cumsum(
                [
                    [np.bincount(column, weights, num_bins) for column in binned]
                    for weights in grad_hess
                ],
                axis=2,
            )
            right_sums = totals[:, None, None] - left_sums
            left_step, left_gain = self._best_step(left_sums, lower, upper)
            right_step, right_gain = self._best_step(right_sums, lower, upper)
            is_valid_split = (
                np.minimum(left_sums[1], right_sums[1])
                >= self._boosting.min_leaf_weight
            )
            is_valid_split &= self._directions[:, None] * (right_step - left_step) >= 0
            gains = np.where(is_valid_split, left_gain + right_gain - parent_gain, 0)
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] > self._boosting.min_gain:
                # Under a monotonic constraint, bound each subtree's leaves by the midpoint of the two child steps.
                midpoint = (
                    left_step[feature, split_bin] + right_step[feature, split_bin]
                ) / 2
                constraint = self._directions[feature]
                bounds = (
                    [(lower, midpoint), (midpoint, upper)][::constraint]
                    if constraint
                    else [(lower, upper)] * 2
                )
                child_masks = (
                    binned[feature] <= split_bin,
                    binned[feature] > split_bin,
                )
                children = [
                    self._grow(rows[mask], grad_hess[:, mask], depth - 1, *child_bounds)
                    for mask, child_bounds in zip(child_masks, bounds, strict=True)
                ]
                self.nodes[node] = (
                    feature,
                    self._cuts[feature][split_bin],
                    *children,
                    0.0,
                )
                return node
        self._logits[rows] += self._boosting.learning_rate * step
        return node


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees to labels in [0, 1], with per-feature monotonic constraints.

    Predicted probability is non-decreasing in a feature with constraint 1 and non-increasing in one with -1.
    With no training rows, every prediction is 0.5.
    """
    builder = _TreeBuilder(features, labels, constraints, config)
    roots = [0, *(builder.add_tree() for _ in range(config.trees))]
    return Forest(np.array(roots), *map(np.array, zip(*builder.nodes, strict=True)))
