"""Histogram gradient boosting for binary classification, with optional monotonic constraints.

Features are discretized into at most 255 bins, and trees are grown level-wise from per-bin gradient
sums, as in Ke et al., "LightGBM" (2017). The trees are then flattened into node arrays so that
inference is vectorized across rows and trees.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wattline.session import register_module_by_value

register_module_by_value(__name__)

_SPLIT_CANDIDATES_PER_METHOD = 127
_BINS = 2 * _SPLIT_CANDIDATES_PER_METHOD + 1


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    min_leaf_rows: int = 2
    leaf_penalty: float = 1.0
    min_gain: float = 0.05


class Forest(NamedTuple):
    """Complete binary trees, one per row, in which node ``n`` has children ``2n+1`` and ``2n+2``.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes
    that do not split. The log-odds are the sum of the ``leaves`` reached, plus ``bias``.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of ``features``."""
        num_trees, num_internal = self.feature.shape
        tree = np.arange(num_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            goes_right = (
                features[row, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + goes_right
        return _sigmoid(self.bias + self.leaves[tree, node - num_internal].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> Forest:
    """Fit boosted trees by minimising log loss against ``labels`` between 0 and 1.

    ``constraints`` holds one monotonic constraint per feature: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    bin_edges = np.stack([_cuts(col) for col in features.T])
    bins = np.stack(
        [np.searchsorted(edges, col) for edges, col in zip(bin_edges, features.T)]
    )
    log_odds = np.full(len(labels), bias)
    trees = []
    for _ in range(config.trees):
        predicted = _sigmoid(log_odds)
        gradient = predicted - labels
        hessian = predicted * (1 - predicted)
        feature, split_bin, leaves, leaf_ids = _grow_tree(
            bins, gradient, hessian, constraints, config
        )
        leaves *= config.learning_rate
        log_odds += leaves[leaf_ids]
        trees.append((feature, bin_edges[feature, split_bin], leaves))
    return Forest(bias, *map(np.stack, zip(*trees)))


class _Node(NamedTuple):
    """A node's value and the bounds that its ancestors' constraints impose on its subtree."""

    value: float
    low: float
    high: float


def _grow_tree(
    bins: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return its split features, split bins, leaf values and each row's leaf id.

    A node's split bin is the last bin assigned to its left child.
    """
    level = [
        _Node(-gradient.sum() / (hessian.sum() + config.leaf_penalty), -np.inf, np.inf)
    ]
    row_ids = np.arange(len(gradient))
    node_ids = np.zeros(len(gradient), np.intp)
    features, split_bins = [], []
    for _ in range(config.depth):
        flat_bins = bins + node_ids * _BINS
        histograms = np.array(
            [
                [
                    np.bincount(bin_ids, weights, len(level) * _BINS)
                    for bin_ids in flat_bins
                ]
                for weights in (gradient, hessian, None)
            ]
        ).reshape(3, len(bins), len(level), _BINS)
        splits = [
            _find_best_split(node, histograms[:, :, index], constraints, config)
            for index, node in enumerate(level)
        ]
        feature, split_bin, children = zip(*splits)
        goes_right = bins[np.take(feature, node_ids), row_ids] > np.take(
            split_bin, node_ids
        )
        node_ids = 2 * node_ids + goes_right
        features += feature
        split_bins += split_bin
        level = [child for pair in children for child in pair]
    return (
        np.array(features),
        np.array(split_bins),
        np.array([n.value for n in level]),
        node_ids,
    )


def _find_best_split(
    node: _Node,
    histogram: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> tuple[int, int, tuple[_Node, _Node]]:
    """Find a node's best valid split. If there is none, all rows go left and keep their value."""

    def compute_value_and_gain(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        regularized_hessian = sums[1] + config.leaf_penalty
        value = np.clip(-sums[0] / regularized_hessian, node.low, node.high)
        return value, -value * (sums[0] + regularized_hessian * value / 2)

    left = histogram.cumsum(axis=2)
    total = left[:, :, -1:]
    right = total - left
    (left_value, left_gain), (right_value, right_gain) = compute_value_and_gain(
        left
    ), compute_value_and_gain(right)
    is_valid = np.minimum(left[2], right[2]) >= config.min_leaf_rows
    is_valid &= np.array(constraints)[:, None] * (right_value - left_value) >= 0
    gain = np.where(
        is_valid, left_gain + right_gain - compute_value_and_gain(total)[1], 0
    )
    if gain.max() <= config.min_gain:
        return 0, _BINS - 1, (node, node)

    feature = gain.max(axis=1).argmax()
    # Empty bins tie on gain. Choose the middle one for the widest margin on both sides.
    tied_bins = np.flatnonzero(gain[feature] == gain.max())
    split_bin = tied_bins[len(tied_bins) // 2]
    values = left_value[feature, split_bin], right_value[feature, split_bin]
    bounds = [(node.low, node.high)] * 2
    if constraints[feature]:
        midpoint = sum(values) / 2
        bounds = [(node.low, midpoint), (midpoint, node.high)][:: constraints[feature]]
    return (
        feature,
        split_bin,
        (_Node(values[0], *bounds[0]), _Node(values[1], *bounds[1])),
    )


def _cuts(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges: quantiles for dense regions, uniform steps for sparse ones."""
    bin_edges = np.full(_BINS, np.inf)
    if len(values):
        probs = np.linspace(0, 1, _SPLIT_CANDIDATES_PER_METHOD, endpoint=False)
        candidates = np.union1d(
            np.quantile(values, probs), values.min() + probs * np.ptp(values)
        )
        bin_edges[: len(candidates)] = candidates
    return bin_edges


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
