"""Gradient-boosted decision trees for binary classification on small non-negative integer features."""

from dataclasses import dataclass

import numpy as np

from promptmill.llm.fitting import sigmoid

N_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, each rooted at node 1.

    At node ``n`` of tree ``t``, a row goes to ``2n + 1`` if feature ``columns[t, n]`` exceeds the threshold
    ``cuts[t, n]``, and to ``2n`` otherwise. A row's logit is the sum of its values in ``leaves`` over all trees.
    """

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.35,
        l2_reg: float = 2.0,
    ) -> "BoostedTrees":
        """Fit the trees by Newton boosting on the log loss. Feature values are clipped to ``N_BINS - 1``."""
        bins = np.minimum(features, N_BINS - 1).T.astype(np.intp, order="C")
        shape = (n_trees, 2**depth)
        model = cls(np.zeros(shape, np.intp), np.zeros(shape, np.intp), np.zeros(shape))
        row_idx = np.arange(len(labels))
        logits = np.zeros(len(labels))
        for columns, thresholds, leaves in zip(model.columns, model.cuts, model.leaves):
            probabilities = sigmoid(logits)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.ones(len(labels), np.intp)
            for n_nodes in 2 ** np.arange(depth):
                splits = _find_best_splits(
                    bins, nodes - n_nodes, n_nodes, residuals, hessians, l2_reg
                )
                columns[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                    splits
                )
                nodes = 2 * nodes + (bins[columns[nodes], row_idx] > thresholds[nodes])
            leaf_idx = nodes - len(leaves)
            residual_sum, hessian_sum = (
                np.bincount(leaf_idx, values, len(leaves))
                for values in (residuals, hessians)
            )
            leaves[:] = learning_rate * residual_sum / (hessian_sum + l2_reg)
            logits += leaves[leaf_idx]
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        bins = np.minimum(features, N_BINS - 1)
        n_trees, n_leaves = self.leaves.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(features), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                np.take_along_axis(bins, self.columns[trees, nodes], 1)
                > self.cuts[trees, nodes]
            )
        return self.leaves[trees, nodes - n_leaves].sum(axis=1)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the highest split gain for each node, using histograms."""
    hist_idx = bins + nodes * N_BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(column, values, n_nodes * N_BINS).reshape(n_nodes, N_BINS)
            for column in hist_idx
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    cum_res = build_cumulative_histograms(residuals)
    cum_hess = build_cumulative_histograms(hessians)
    gains = cum_res**2 / (cum_hess + l2_reg) + (cum_res[..., -1:] - cum_res) ** 2 / (
        cum_hess[..., -1:] - cum_hess + l2_reg
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
