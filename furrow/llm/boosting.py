"""Gradient-boosted trees for binary classification, lightweight enough to run inside a page-parsing task."""

from typing import NamedTuple

import numpy as np

_BINS = 32
_ROWS_PER_TREE = 8_000
_LEARNING_RATE = 0.3


class Tree(NamedTuple):
    """A full binary tree in heap order. A sample goes to the right child if its feature exceeds the split threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        num_samples = inputs.shape[1]
        sample_indices = np.arange(num_samples)
        nodes = np.zeros(num_samples, np.intp)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    inputs.take(
                        self.features.take(nodes) * num_samples + sample_indices
                    )
                    > self.cuts.take(nodes)
                )
            )
        return self.leaves.take(nodes - len(self.features))


def predict_log_odds(trees: list[Tree], inputs: np.ndarray) -> np.ndarray:
    """Predict the log-odds of class 1 for each sample. ``inputs`` has shape ``(num_features, num_samples)``."""
    return sum((tree.predict(inputs) for tree in trees), np.zeros(inputs.shape[1]))


def fit_trees(
    inputs: np.ndarray, labels: np.ndarray, count: int = 60, depth: int = 5
) -> list[Tree]:
    """Fit trees by stochastic gradient boosting on logistic loss, with histogram splits and Newton-step leaf values."""
    bin_edges = np.quantile(
        inputs, np.arange(1, _BINS + 1) / _BINS, axis=1, method="lower"
    ).T
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, inputs)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(count):
        probs = 1 / (1 + np.exp(-log_odds))
        # Sample in proportion to error so that every tree sees rare hard examples, then reweight by inverse probability.
        errors = np.abs(labels - probs) + 1e-4
        sampling_probs = np.minimum(errors * _ROWS_PER_TREE / errors.sum(), 1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        neg_gradients = (labels - probs) / sampling_probs
        hessians = probs * (1 - probs) / sampling_probs
        trees.append(
            _grow_tree(
                bins[:, sampled],
                bin_edges,
                neg_gradients[sampled],
                hessians[sampled],
                depth,
            )
        )
        log_odds += trees[-1].predict(inputs)
    return trees


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    sample_indices = np.arange(len(neg_gradients))
    nodes = np.zeros(len(neg_gradients), np.intp)
    features, thresholds = [], []
    for num_nodes in 2 ** np.arange(depth):
        hist_indices = bins + nodes * _BINS
        histograms = [
            [np.bincount(row, values, num_nodes * _BINS) for row in hist_indices]
            for values in (neg_gradients, hessians)
        ]
        cum_grad, cum_hess = np.reshape(histograms, (2, -1, num_nodes, _BINS)).cumsum(
            axis=3
        )
        gains = cum_grad**2 / (cum_hess + 1) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + 1)
        split_feature, split_bin = np.divmod(
            gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _BINS
        )
        features.append(split_feature)
        thresholds.append(
            np.where(split_bin < _BINS - 1, bin_edges[split_feature, split_bin], np.inf)
        )
        nodes = 2 * nodes + (
            bins[split_feature[nodes], sample_indices] > split_bin[nodes]
        )
    leaf_values = (
        _LEARNING_RATE
        * np.bincount(nodes, neg_gradients, 2**depth)
        / (np.bincount(nodes, hessians, 2**depth) + 1)
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaf_values)
