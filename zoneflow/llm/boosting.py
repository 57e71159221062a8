"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

N_BINS = 64
LEARNING_RATE = 0.2
L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes to the right child if its feature value exceeds the node's threshold. Nodes that do not split
    have an infinite threshold. The predicted log odds are ``base`` plus the leaf value from each tree.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of class 1. Traversal is level-wise, vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(self.base + self.leaves[trees, nodes - n_internal].sum(axis=1))

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be reused to score other corpora."""
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> BoostedTrees:
        """Deserialize a model written by :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            fields.pop("base"),
            **{name: np.array(value) for name, value in fields.items()},
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
) -> BoostedTrees:
    """Fit the ensemble with Newton steps on the log loss. With no training samples, it always predicts 0.5."""
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.array(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, samples.T, strict=True)
        ]
    )
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), base)
    features, thresholds, leaves = [], [], []
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(labels), np.intp)
        for level in range(depth):
            feature, last_left_bin = _find_best_splits(
                bins, nodes, 1 << level, gradients, hessians
            )
            features += feature.tolist()
            thresholds += edges[feature, last_left_bin].tolist()
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(nodes))] > last_left_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 1 << depth) for weights in (gradients, hessians)
        )
        leaves.append(-LEARNING_RATE * grad_sum / (hess_sum + L2_PENALTY))
        margins += leaves[-1][nodes]
    shape = (n_trees, (1 << depth) - 1)
    return BoostedTrees(
        base,
        np.reshape(features, shape),
        np.reshape(thresholds, shape),
        np.array(leaves),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return ``N_BINS`` upper bin edges, using midpoints between distinct values at quantiles and the widest gaps."""
    edges = np.full(N_BINS, np.inf)
    distinct = np.unique(values).astype(np.float64)
    if len(distinct) > 1:
        quantiles = np.quantile(
            values, np.linspace(0, 1, N_BINS - N_BINS // 8 - 1), method="lower"
        )
        gaps = np.union1d(
            np.searchsorted(distinct[:-2], quantiles),
            np.argsort(np.diff(distinct))[-N_BINS // 8 :],
        )
        edges[: len(gaps)] = (distinct[gaps] + distinct[gaps + 1]) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-hand bin of the highest-gain split for each node in a level."""
    histogram_indices = bins + nodes * N_BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(indices, weights, n_nodes * N_BINS).reshape(n_nodes, N_BINS)
            for indices in histogram_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + L2_PENALTY)

    left_grad = build_cumulative_histograms(gradients)
    left_hess = build_cumulative_histograms(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    gains = (gains - score_leaf(total_grad, total_hess)).reshape(n_nodes, -1)
    return np.divmod(
        np.where(gains.max(axis=1) > 1e-9, gains.argmax(axis=1), N_BINS - 1), N_BINS
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
