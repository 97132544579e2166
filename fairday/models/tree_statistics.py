"""Executor-side NumPy kernels that compute partial statistics for regression tree training."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# (splits, node values), where a split is (node, feature, last left bin). Split i creates nodes 2i + 1 and 2i + 2.
BinnedTree = tuple[list[tuple[int, int, int]], list[float]]


def bin_inputs(
    features: np.ndarray, bin_edges: Sequence[Sequence[float]]
) -> np.ndarray:
    """Map each value to its bin index. Vectorised comparisons are faster than a search per value."""
    bins = np.empty(features.shape, np.uint8)
    for feature_bins, edges, values in zip(bins, bin_edges, features, strict=True):
        feature_bins[:] = len(edges)
        for edge in edges:
            feature_bins -= (values <= edge).view(np.uint8)
    return bins


def leaf_indices(bins: np.ndarray, tree: BinnedTree) -> np.ndarray:
    """Return the index of the leaf node each sample falls into."""
    splits, values = tree
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(len(values)))
    for i, (parent, feature_idx, split_bin) in enumerate(splits):
        nodes += (nodes == parent) * (
            nodes.dtype.type(2 * i + 1 - parent) + (bins[feature_idx] > split_bin)
        )
    return nodes


def residuals(
    bins: np.ndarray, target: np.ndarray, trees: Sequence[BinnedTree]
) -> np.ndarray:
    return target - sum(np.take(tree[1], leaf_indices(bins, tree)) for tree in trees)


def histogram(
    bins: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray | None,
    tree: BinnedTree,
    num_nodes: int,
    num_bins: int,
) -> np.ndarray:
    """Aggregate count, weight and weighted target by node, feature and bin for the last ``num_nodes`` nodes.

    The scatter-add is the main cost of boosting, so weight and weighted target are packed into one complex number.
    When samples outnumber cells, feature pairs share a joint histogram whose marginals are the per-feature histograms.
    """
    node_slots = np.maximum(
        leaf_indices(bins, tree).astype(np.intp) - (len(tree[1]) - num_nodes - 1), 0
    )
    packed_stats = np.empty(len(target), complex)
    packed_stats.real, packed_stats.imag = (
        (1.0, target) if weights is None else (weights, target * weights)
    )

    def build_joint_histogram(features: np.ndarray) -> np.ndarray:
        size = (num_nodes + 1) * num_bins ** len(features)
        cell_indices = node_slots.astype(np.min_scalar_type(size))
        sums = np.zeros(size, complex)
        for feature_bins in features:
            cell_indices = cell_indices * num_bins + feature_bins
        cell_indices = cell_indices.astype(np.intp)
        np.add.at(sums, cell_indices, packed_stats)
        counts = (
            sums.real if weights is None else np.bincount(cell_indices, minlength=size)
        )
        return np.reshape(
            [counts, sums.real, sums.imag],
            (3, num_nodes + 1, *[num_bins] * len(features)),
        )[:, 1:]

    num_paired = (
        len(bins) // 2 * 2 if len(target) > 2 * (num_nodes + 1) * num_bins**2 else 0
    )
    joint_hists = (
        build_joint_histogram(bins[start : start + 2])
        for start in range(0, num_paired, 2)
    )
    marginals = [
        hist
        for joint in joint_hists
        for hist in (joint @ np.ones(num_bins), np.ones(num_bins) @ joint)
    ]
    return np.stack(
        [*marginals, *map(build_joint_histogram, bins[num_paired:, None])], axis=2
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
