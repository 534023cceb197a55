"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with the nodes of all trees stored in flat arrays.

    A row moves from node ``n`` to ``children[n, 0]`` if its ``feature[n]`` is at most ``threshold[n]``, otherwise to
    ``children[n, 1]``. Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each row of ``features``."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            go_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.children[nodes, go_right.astype(np.intp)]
        return self.base + self.value[nodes].sum(axis=1)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``penalty`` is the L2 regularization that shrinks low-support leaves towards zero."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    penalty: float = 1.0
    min_leaf_rows: int = 3
    bins: int = 256

    def fit(
        self, features: np.ndarray, labels: np.ndarray, directions: Sequence[int]
    ) -> Forest:
        """Fit a forest by minimizing the logistic loss with Newton steps.

        ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing predictions, -1 for
        non-increasing and 0 for unconstrained. With no training rows, the forest predicts a probability of 0.5.
        """
        base_score = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        builder = _TreeBuilder(self, features, directions)
        predictions = np.full(len(labels), base_score)
        roots = []
        for _ in range(self.trees):
            probabilities = sigmoid(predictions)
            roots.append(len(builder.nodes))
            predictions += builder.add_tree(
                probabilities - labels, probabilities * (1 - probabilities)
            )
        feature, threshold, children, value = map(np.array, zip(*builder.nodes))
        return Forest(
            base_score, self.depth, np.array(roots), feature, threshold, children, value
        )


class _TreeBuilder:
    """Builds trees from histograms of binned features and appends their nodes to a single list."""

    def __init__(
        self, config: BoostingConfig, features: np.ndarray, directions: Sequence[int]
    ) -> None:
        self.nodes: list[tuple[int, float, tuple[int, int], float]] = []
        self._settings = config
        self._directions = directions
        self._edges = [_bin_edges(column, config.bins) for column in features.T]
        self._bins = [
            np.searchsorted(edges, column)
            for edges, column in zip(self._edges, features.T)
        ]

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit one tree to the per-row gradients and Hessians of the loss, and return each row's prediction update."""
        updates = np.zeros(len(gradients))

        def build_node(rows: np.ndarray, depth: int, low: float, high: float) -> int:
            node = len(self.nodes)
            weight, _ = self._leaf(
                gradients[rows].sum(), hessians[rows].sum(), low, high
            )
            updates[rows] = leaf_value = self._settings.learning_rate * weight
            self.nodes.append((0, np.inf, (node, node), leaf_value))
            split = (
                self._best_split(rows, gradients[rows], hessians[rows], low, high)
                if depth
                else None
            )
            if split:
                feature, split_bin, mid = split
                # Enforce monotonicity: the midpoint bounds one subtree's leaves from above and the other's from below.
                bounds = {
                    0: [(low, high)] * 2,
                    1: [(low, mid), (mid, high)],
                    -1: [(mid, high), (low, mid)],
                }
                left_bounds, right_bounds = bounds[self._directions[feature]]
                left = self._bins[feature][rows] <= split_bin
                children = build_node(rows[left], depth - 1, *left_bounds), build_node(
                    rows[~left], depth - 1, *right_bounds
                )
                self.nodes[node] = (
                    feature,
                    self._edges[feature][split_bin],
                    children,
                    0.0,
                )
            return node

        build_node(np.arange(len(gradients)), self._settings.depth, -np.inf, np.inf)
        return updates

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf weight within the bounds and the resulting loss reduction."""
        hessian = hessian + self._settings.penalty
        weight = np.clip(-gradient / hessian, low, high)
        return weight, -weight * (gradient + hessian * weight / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        low: float,
        high: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, child weight midpoint), or None if none reduces loss."""
        best_split = None
        best_gain = self._leaf(gradients.sum(), hessians.sum(), low, high)[1] + 1e-6
        for feature, direction in enumerate(self._directions):
            bins, num_bins = self._bins[feature][rows], len(self._edges[feature]) + 1
            left = np.cumsum(
                [
                    np.bincount(bins, weights, num_bins)
                    for weights in (gradients, hessians, None)
                ],
                axis=1,
            )
            right = left[:, -1:] - left
            left_weight, left_gain = self._leaf(left[0], left[1], low, high)
            right_weight, right_gain = self._leaf(right[0], right[1], low, high)
            has_min_rows = np.minimum(left[2], right[2]) >= self._settings.min_leaf_rows
            is_valid = has_min_rows & (direction * (right_weight - left_weight) >= 0)
            gains = np.where(is_valid, left_gain + right_gain, -np.inf)
            split_bin = int(gains.argmax())
            if gains[split_bin] > best_gain:
                best_gain = gains[split_bin]
                best_split = (
                    feature,
                    split_bin,
                    (left_weight[split_bin] + right_weight[split_bin]) / 2,
                )
        return best_split


def _bin_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return up to ``max_bins`` thresholds: the midpoint of the widest gap in each quantile of the distinct values."""
    values = np.unique(column)
    gaps = np.diff(values)
    widest = [
        chunk[gaps[chunk].argmax()]
        for chunk in np.array_split(np.arange(len(gaps)), max_bins)
        if len(chunk)
    ]
    return values[widest] + gaps[widest] / 2
