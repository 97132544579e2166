"""The inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each half of a vector is quantised with its own codebook, and the pair of codes identifies a grid cell.
Two codebooks of k centroids therefore index k * k cells with only 2 * k distance computations.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12
_ROW_BATCH_SIZE = 1024
_CALIBRATION_VECTORS = 4096


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Rows are rescaled first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_into_chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / _ROW_BATCH_SIZE))


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(_LLOYD_STEPS):
        codes = np.concatenate(
            [
                _partial_squared_distances(chunk, centroids).argmin(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(codes, minlength=num_centroids)[:, None]
        np.add.at(sums, codes, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves. Cell ``row * len(columns) + column`` pairs one centroid from each."""

    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, rng: np.random.Generator
    ) -> "MultiIndex":
        return cls(
            *(
                _fit_codebook(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield every vector's next nearest cell at each step, using a vectorised multi-sequence algorithm."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        row_distances = _partial_squared_distances(first_half, self.rows)
        column_distances = _partial_squared_distances(second_half, self.columns)
        row_codes = row_distances.argsort(axis=1, kind="stable")
        column_codes = column_distances.argsort(axis=1, kind="stable")
        row_distances = np.sort(row_distances, axis=1)
        column_distances = np.pad(
            np.sort(column_distances, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        # The frontier tracks the nearest unvisited cell in each grid row, with rows and columns sorted by distance.
        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros(row_distances.shape, np.int32)
        vector_indices = np.arange(len(vectors))
        for step in range(len(self.rows) * len(self.columns)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_indices, row]
            yield row_codes[vector_indices, row] * len(self.columns) + column_codes[
                vector_indices, column
            ]
            next_column[vector_indices, row] = column + 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )

    def visits_for(
        self,
        recall: float,
        min_cosine: float,
        sample: np.ndarray,
        rng: np.random.Generator,
    ) -> int:
        """Estimate how many cells a query must probe to reach ``recall`` on worst-case neighbours.

        Worst-case neighbours have a similarity of exactly ``min_cosine``. A sample contains too few real
        pairs, so synthetic ones are generated by rotating its vectors along directions in which the data
        vary. A recall of one requires probing every cell.
        """
        queries, sample_a, sample_b = sample[
            rng.integers(len(sample), size=(3, _CALIBRATION_VECTORS))
        ]
        tangents = sample_a - sample_b + rng.normal(scale=1e-6, size=queries.shape)
        tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
        neighbours = min_cosine * queries + math.sqrt(
            1 - min_cosine**2
        ) * normalize_rows(tangents)
        neighbour_cells = next(self.traverse(neighbours))
        hits = 0
        for num_probes, cells in enumerate(self.traverse(queries), start=1):
            hits += np.count_nonzero(cells == neighbour_cells)
            if hits > recall * len(queries):
                break
        return num_probes


def find_dense_centres(
    sample: np.ndarray, radius_cosine: float, min_fraction: float
) -> np.ndarray:
    """Return the unit centroids of dense clusters in an already shuffled sample.

    A cluster needs at least ``min_fraction`` of the sample, and at least three vectors, within the angle
    given by ``radius_cosine``.
    """
    sample = sample[:_CALIBRATION_VECTORS]
    adjacency = np.concatenate(
        [chunk @ sample.T >= radius_cosine for chunk in _split_into_chunks(sample)]
    )
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for seed in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        cluster_mask = adjacency[seed] & unassigned
        if unassigned[seed] and cluster_mask.sum() >= max(
            3, min_fraction * len(sample)
        ):
            centroids.append(sample[cluster_mask].mean(axis=0))
            unassigned &= ~cluster_mask
    return normalize_rows(np.reshape(centroids, (-1, sample.shape[1])))
