"""Gradient-boosted trees with logistic loss, and Platt scaling to calibrate their margins."""

from dataclasses import dataclass

import numpy as np

from carefold.llm.training import sigmoid

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row in 1-based heap order.

    A sample goes to the right child if its feature value exceeds the split threshold in ``cuts``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's log odds. Duplicates are detected by random projection and scored only once."""
        projected = np.einsum(
            "rc,c->r", samples, np.random.default_rng(0).random(samples.shape[1])
        )
        _, unique_indices, inverse_indices = np.unique(
            projected, return_index=True, return_inverse=True
        )
        return self._descend(samples[unique_indices])[inverse_indices]

    def _descend(self, samples: np.ndarray) -> np.ndarray:
        tree_indices = np.arange(len(self.leaves))
        leaf_count = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_indices)), dtype=np.int64)
        for _ in range(leaf_count.bit_length() - 1):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + (values > self.cuts[tree_indices, nodes])
        return self.leaves[tree_indices, nodes - leaf_count].sum(axis=1)


def _candidate_splits(values: np.ndarray) -> np.ndarray:
    """Return ``_BINS`` ascending split thresholds, midway between observed values. The last sends all samples left."""
    distinct = np.unique(values)
    if len(distinct) > _BINS:
        lower = np.unique(
            np.quantile(values, np.linspace(0, 1, _BINS)[:-1], method="lower")
        )
    else:
        lower = distinct
    upper = np.append(distinct, np.inf)[np.searchsorted(distinct, lower, side="right")]
    return np.pad((lower + upper) / 2, (0, _BINS - len(lower)), constant_values=np.inf)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Grow each tree level by level from gradient and Hessian histograms (Chen and Guestrin, 2016)."""
    num_features = samples.shape[1]
    thresholds = np.array([_candidate_splits(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, samples.T, strict=True)
        ]
    )
    shape = (num_trees, 1 << depth)
    margins = np.zeros(len(samples))
    model = BoostedTrees(
        np.zeros(shape, dtype=np.int64), np.zeros(shape), np.zeros(shape)
    )
    for tree in range(num_trees):
        probabilities = sigmoid(margins)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), dtype=np.int64)
        for num_nodes in (1 << level for level in range(depth)):
            histogram_indices = bins + nodes * _BINS
            gradient, hessian = (
                np.array(
                    [
                        np.bincount(indices, values, num_nodes * _BINS)
                        for indices in histogram_indices
                    ]
                )
                .reshape(num_features, num_nodes, -1)
                .cumsum(2)
                for values in derivatives
            )
            gain = gradient**2 / (hessian + 1)
            gain += (gradient[..., -1:] - gradient) ** 2 / (
                hessian[..., -1:] - hessian + 1
            )
            feature, split_bin = np.divmod(
                gain.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _BINS
            )
            (
                model.features[tree, num_nodes : 2 * num_nodes],
                model.cuts[tree, num_nodes : 2 * num_nodes],
            ) = (feature, thresholds[feature, split_bin])
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, values, 1 << depth) for values in derivatives
        )
        model.leaves[tree] = learning_rate * gradient / (hessian + 1)
        margins += model.leaves[tree, nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to log odds, using Newton's method on smoothed labels."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(design @ coefficients)
        hessian = design.T * (probabilities * (1 - probabilities)) @ design + np.eye(2)
        coefficients += np.linalg.solve(hessian, (targets - probabilities) @ design)
    return coefficients
