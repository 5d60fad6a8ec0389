"""Histogram-based gradient-boosted trees for binary classification, grown level by level."""

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Internal node i routes values above its threshold to 2i + 2, else 2i + 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of features."""
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        scores = np.zeros(len(samples))
        n_internal = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(n_internal.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (values[row_offsets + features[nodes]] > thresholds[nodes])
                )
            scores += leaves[nodes - n_internal]
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.35,
    l2: float = 2.0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton steps. Each tree samples half the features to avoid relying on any one."""
    bin_edges = np.quantile(
        samples, np.arange(1, _BINS) / _BINS, axis=0, method="lower"
    ).T
    bin_edges = np.hstack(
        [
            samples.min(axis=0)[:, None],
            bin_edges,
            np.full((len(bin_edges), 1), np.inf, samples.dtype),
        ]
    )
    bins = np.stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    n_internal = 2**depth - 1
    n_bins = bin_edges.shape[1]
    model = BoostedTrees(
        np.zeros((n_trees, n_internal), np.int64),
        np.zeros((n_trees, n_internal), samples.dtype),
        np.zeros((n_trees, n_internal + 1)),
    )
    scores = np.zeros(len(samples))
    rng = np.random.default_rng(0)
    row_indices = np.arange(len(samples))
    for tree in range(n_trees):
        probs = 1 / (1 + np.exp(-scores))
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_ids, nodes = rng.permutation(len(bins))[
            : (len(bins) + 1) // 2
        ], np.zeros(len(samples), np.int64)
        for level in range(depth):
            n_nodes, node_bins = 2**level, nodes * n_bins + bins[feature_ids]
            resid_sum, hess_sum = (
                np.stack(
                    [np.bincount(row, values, n_nodes * n_bins) for row in node_bins]
                )
                .reshape(-1, n_nodes, n_bins)
                .cumsum(2)
                for values in (residuals, hessians)
            )
            gains = resid_sum**2 / (hess_sum + l2) + (
                resid_sum[..., -1:] - resid_sum
            ) ** 2 / (hess_sum[..., -1:] - hess_sum + l2)
            best_feature, best_bin = np.divmod(
                gains.swapaxes(0, 1).reshape(n_nodes, -1).argmax(axis=1), n_bins
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature_ids[
                best_feature
            ]
            model.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                feature_ids[best_feature], best_bin
            ]
            nodes = 2 * nodes + (
                bins[feature_ids[best_feature][nodes], row_indices] > best_bin[nodes]
            )
        resid_sum, hess_sum = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (residuals, hessians)
        )
        model.leaves[tree] = learning_rate * resid_sum / (hess_sum + l2)
        scores += model.leaves[tree, nodes]
    return model
