"""NumPy kernels that compute per-partition aggregates for fitting and evaluating clusters."""

import sys

import numpy as np
from pyspark import cloudpickle


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    partial_sq_dists = (centres**2).sum(axis=1)[:, None] - 2 * centres @ points.T
    return np.maximum(partial_sq_dists + np.einsum("ij,ij->i", points, points), 0.0)


def assign(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ (-2 * centres.T) + (centres**2).sum(axis=1)).argmin(axis=1)


def cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the count, coordinate sums and sum of squared norms of the points nearest to each centre."""
    labels = assign(points, centres)
    return np.column_stack(
        [
            np.bincount(labels, values, len(centres))
            for values in augment_points(points.T)
        ]
    )


def augment_points(coordinates: np.ndarray) -> np.ndarray:
    """Return one column per point, holding ``[1, *coordinates, squared norm]``."""
    return np.vstack(
        [
            np.ones(coordinates.shape[1]),
            coordinates,
            np.einsum("ij,ij->j", coordinates, coordinates),
        ]
    )


def _augmented_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([(centres**2).sum(axis=1), -2 * centres, np.ones(len(centres))])
        @ points
    )


def sum_by_nearest_centre(
    points: np.ndarray, centres: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum ``values`` by nearest centre. Takes augmented points so they can be reused across sets of centres."""
    sq_dists = _augmented_squared_distances(points, centres)
    is_nearest = sq_dists == sq_dists.min(axis=0)
    if np.count_nonzero(is_nearest) > points.shape[1]:
        is_nearest &= is_nearest.cumsum(axis=0) == 1
    return is_nearest.astype(float) @ values.T


def split_at_borders(
    coordinates: np.ndarray, solutions: list[np.ndarray], leeway: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each solution's cluster sums over the stable points, and the remaining boundary points.

    A point is stable if it keeps its cluster in every solution while all centres move by less than ``leeway``.
    """
    points = augment_points(coordinates)
    is_boundary = np.zeros(coordinates.shape[1], bool)
    for centres in solutions:
        sq_dists = _augmented_squared_distances(points, centres)
        sq_threshold = (
            np.sqrt(np.maximum(sq_dists.min(axis=0), 0.0)) + 2 * leeway
        ) ** 2
        is_boundary |= (sq_dists <= sq_threshold).sum(axis=0) > 1
    stable = points.compress(~is_boundary, axis=1)
    return [
        sum_by_nearest_centre(stable, centres, stable) for centres in solutions
    ], coordinates.compress(is_boundary, axis=1)


def sample_next_centre(
    points: np.ndarray,
    weights: np.ndarray,
    random_keys: np.ndarray,
    centres: list[np.ndarray],
    seed: int,
) -> np.ndarray:
    """Sample a k-means++ candidate: return the highest priority, followed by that point's coordinates.

    ``points`` comes from :func:`augment_points`. A point's priority is its weighted squared distance to the nearest
    centre divided by an exponential variate, so it is selected with probability proportional to that weighted
    squared distance. The variates are derived by hashing ``random_keys``, so they do not depend on row order.
    """
    salt, multiplier = np.random.default_rng([seed, len(centres)]).integers(
        2**64, size=2, dtype=np.uint64
    )
    hashes = (random_keys.view(np.uint64) ^ salt) * (multiplier | 1)
    sq_dists = (
        _augmented_squared_distances(points, np.array(centres)).min(axis=0)
        if centres
        else points[0]
    )
    priorities = (
        weights
        * sq_dists
        * (sq_dists > 1e-12)
        / -np.log(((hashes >> 12).view(np.int64) + 0.5) / 2.0**52)
    )
    return np.append(priorities.max(), points[1:-1, priorities.argmax()])


def cluster_means(sums: np.ndarray) -> np.ndarray:
    """Return the mean of each non-empty cluster."""
    non_empty = sums[sums[:, 0] > 0]
    return non_empty[:, 1:-1] / non_empty[:, :1]


def within_cluster_sse(sums: np.ndarray, centres: np.ndarray) -> float:
    """Return the sum of squared distances from each point to the given centre of its cluster."""
    return float(
        sums[:, -1].sum()
        - 2 * (sums[:, 1:-1] * centres).sum()
        + sums[:, 0] @ (centres**2).sum(axis=1)
    )


def silhouette_sum(
    distances: np.ndarray, labels: np.ndarray, sample_labels: np.ndarray
) -> float:
    """Sum the silhouette scores of a batch of points, given their distances to a sample that includes them."""
    clusters, sample_labels = np.unique(sample_labels, return_inverse=True)
    if len(clusters) < 2:
        return 0.0
    labels, rows, sizes = (
        np.searchsorted(clusters, labels),
        np.arange(len(labels)),
        np.bincount(sample_labels),
    )
    distance_sums = distances @ np.eye(len(clusters))[sample_labels]
    intra_dists = distance_sums[rows, labels] / np.maximum(sizes[labels] - 1, 1)
    distance_sums[rows, labels] = np.inf
    inter_dists = (distance_sums / sizes).min(axis=1)
    return float(
        ((inter_dists - intra_dists) / np.maximum(intra_dists, inter_dists))[
            sizes[labels] > 1
        ].sum()
    )


# Pickle these functions by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
