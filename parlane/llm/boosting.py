"""Histogram-based gradient-boosted decision trees for binary classification, grown level by level."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parlane.llm.learning import sigmoid

_BINS = 64
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored in heap order. A row goes right if its feature value exceeds the node's threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.25,
    ) -> BoostedTrees:
        """Fit the ensemble with Newton boosting on the logistic loss."""
        bin_edges = np.array([_compute_split_thresholds(column) for column in rows.T])
        bins = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        base_margin = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        features, splits = np.zeros((2, n_trees, (1 << depth) - 1), np.int64)
        leaves = np.zeros((n_trees, 1 << depth))
        margins = np.full(len(rows), base_margin)
        row_idx = np.arange(len(rows))
        for tree in range(n_trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node_idx = np.zeros(len(rows), np.int64)
            for n_nodes in (1 << level for level in range(depth)):
                feature, split = _find_best_splits(
                    bins, node_idx, n_nodes, residuals, hessians
                )
                (
                    features[tree, n_nodes - 1 : 2 * n_nodes - 1],
                    splits[tree, n_nodes - 1 : 2 * n_nodes - 1],
                ) = (feature, split)
                node_idx = 2 * node_idx + (
                    bins[feature[node_idx], row_idx] > split[node_idx]
                )
            resid_sum, hess_sum = (
                np.bincount(node_idx, weights, 1 << depth)
                for weights in (residuals, hessians)
            )
            leaves[tree] = learning_rate * resid_sum / (hess_sum + _L2_REGULARIZATION)
            margins += leaves[tree, node_idx]
        return cls(base_margin, features, bin_edges[features, splits], leaves)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row."""
        tree_idx = np.arange(len(self.leaves))
        n_internal_nodes = self.features.shape[1]
        node_idx = np.zeros((len(rows), len(tree_idx)), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_idx, node_idx], axis=1)
            node_idx = 2 * node_idx + 1 + (values > self.thresholds[tree_idx, node_idx])
        return self.base + self.leaves[tree_idx, node_idx - n_internal_nodes].sum(
            axis=1
        )


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return candidate thresholds midway between distinct values, padded with infinity to represent no split."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(np.int64)
        ]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-hand bin of the highest-gain split for each node in a level."""
    hist_idx = node_idx * _BINS + bins
    resid_sum, hess_sum = (
        np.array([np.bincount(idx, weights, n_nodes * _BINS) for idx in hist_idx])
        .reshape(-1, n_nodes, _BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gain = resid_sum**2 / (hess_sum + _L2_REGULARIZATION) + (
        resid_sum[..., -1:] - resid_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2_REGULARIZATION)
    gain[..., -1] += 1e-9
    return np.divmod(gain.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), _BINS)
