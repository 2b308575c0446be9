"""Gradient-boosted trees with logistic loss and monotonic constraints, stored in flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class TreeEnsemble:
    """The nodes of all trees. A row goes to child ``left``, or ``left + 1`` if its ``feature`` exceeds ``threshold``.

    Leaves point to themselves, so all rows can traverse all trees in ``depth`` vectorized steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    base_margin: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(rows, self.feature[nodes], 1) > self.threshold[nodes]
            )
        return sigmoid(self.base_margin + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    num_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> TreeEnsemble:
    """Fit trees with histogram-based Newton boosting. With no training rows, every prediction is 0.5.

    Args:
        constraints: The monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(rows, np.array(constraints), learning_rate, base_margin)
    roots = [builder.add_tree(labels, depth) for _ in range(num_trees)]
    return TreeEnsemble(
        np.array(roots),
        *map(np.array, zip(*builder.nodes, strict=True)),
        depth,
        base_margin,
    )


class _TreeBuilder:
    """Appends trees to a list of ``(feature, threshold, left, value)`` nodes, and tracks the rows' margins."""

    def __init__(
        self,
        rows: np.ndarray,
        constraints: np.ndarray,
        learning_rate: float,
        base_margin: float,
    ) -> None:
        self.nodes: list[tuple | None] = []
        self._directions = constraints[:, None]
        self._rate = learning_rate
        self._margins = np.full(len(rows), base_margin)
        self._edges = [_compute_bin_edges(column) for column in rows.T]
        self._bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._edges, rows.T, strict=True)]
        )

    def add_tree(self, labels: np.ndarray, depth: int) -> int:
        probabilities = sigmoid(self._margins)
        grad_stats = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(root, np.arange(len(labels)), grad_stats, depth, (-np.inf, np.inf))
        return root

    def _grow(
        self,
        node: int,
        row_ids: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> None:
        split = self._best_split(row_ids, grad_stats, bounds) if depth else None
        if split is None:
            value = (
                self._rate * _newton_step(grad_stats[:, row_ids].sum(axis=1), bounds)[0]
            )
            self.nodes[node] = 0, np.inf, node, value
            self._margins[row_ids] += value
            return

        feature, split_bin, midpoint = split
        left = len(self.nodes)
        self.nodes[node] = feature, self._edges[feature][split_bin], left, 0.0
        self.nodes += [None, None]
        # Bound the leaf values under a constrained split by its midpoint, so deeper splits can't break monotonicity.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {0: (bounds, bounds), 1: (lower, upper), -1: (upper, lower)}[
            self._directions[feature, 0]
        ]
        goes_left = self._bins[row_ids, feature] <= split_bin
        self._grow(left, row_ids[goes_left], grad_stats, depth - 1, child_bounds[0])
        self._grow(
            left + 1, row_ids[~goes_left], grad_stats, depth - 1, child_bounds[1]
        )

    def _best_split(
        self, row_ids: np.ndarray, grad_stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        num_features = len(self._edges)
        flat_bins = (self._bins[row_ids] + _BINS * np.arange(num_features)).ravel()
        histograms = np.stack(
            [
                np.bincount(
                    flat_bins, stat[row_ids].repeat(num_features), num_features * _BINS
                )
                for stat in grad_stats
            ]
        )
        left_sums = histograms.reshape(2, num_features, _BINS).cumsum(axis=2)
        left, left_gain = _newton_step(left_sums, bounds)
        right, right_gain = _newton_step(left_sums[..., -1:] - left_sums, bounds)
        gains = np.where(
            (right - left) * self._directions >= 0,
            left_gain + right_gain - left_gain[:, -1:],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left[best] + right[best]) / 2)
            if gains[best] > _MIN_SPLIT_GAIN
            else None
        )


def _newton_step(
    sums: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and its loss reduction, given summed residuals and Hessians."""
    residual, hessian = sums[0], sums[1] + _L2_PENALTY
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place edges midway between adjacent values: at quantiles and in the widest gaps, which often separate classes."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        counts.cumsum(), np.linspace(0, len(values), _BINS * 3 // 4, endpoint=False)
    )
    edge_indices = np.union1d(
        quantile_indices,
        np.argsort(-np.diff(distinct), kind="stable")[: _BINS // 4 - 1],
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2
