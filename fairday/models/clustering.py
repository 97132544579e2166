"""K-means clustering of standardised daily measures, with cluster quality metrics."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import DAY_KEY, MEASURES, SEED
from fairday.functions import draws
from fairday.models import cluster_statistics as kernel
from fairday.models import k_means
from fairday.models.blocks import Blocks
from fairday.models.learning import to_feature_vector, is_large, prepare_training_data
from fairday.models.sums import array_sum
from fairday.session import run_concurrently, materialize

TYPE_COUNTS = range(3, 9)
SILHOUETTE_DAYS = 3000
STABILITY_SEEDS = range(5)
STABILITY_THRESHOLD = 0.8

_MAX_ITERATIONS = 300
_SEEDS_PER_RUN = 1000
# Each concurrent fit keeps its own copy of the training data in executor memory.
_MAX_CONCURRENT_FITS = 6


@dataclass(frozen=True)
class KMeansSettings:
    """K-means search settings. A run converges when all centres move less than the tolerance, in standard deviations.

    ``starts`` initialisations are run to ``start_tolerance``, and the best one is then run to ``tolerance``.
    """

    starts: int = 10
    start_tolerance: float = 0.03
    tolerance: float = 0.002


KMEANS_SETTINGS = KMeansSettings()
QUICK_KMEANS_SETTINGS = KMeansSettings(starts=1, tolerance=0.01)


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each measure; the latter is zero for a constant measure."""

    mean: Sequence[float]
    std: Sequence[float]

    @classmethod
    def of(cls, days: DataFrame) -> "Scaling":
        std_exprs = (
            F.when(F.min(m) < F.max(m), F.stddev_pop(m)).otherwise(0.0)
            for m in MEASURES
        )
        mean, std = days.agg(
            F.array(*(F.avg(m) for m in MEASURES)), F.array(*std_exprs)
        ).first()
        if None in mean:
            raise ValueError("There are no days to learn from")
        return cls(mean, std)

    def standardised(self) -> list[Column]:
        stats = zip(MEASURES, self.mean, self.std, strict=True)
        return [
            ((F.col(m) - mean) / std if std else F.lit(0.0)).alias(f"z_{m}")
            for m, mean, std in stats
        ]


class Clustering:
    """Fit and evaluate multiple k-means models on the same dataset."""

    def __init__(self, days: DataFrame, settings: KMeansSettings = KMEANS_SETTINGS):
        self._spark = days.sparkSession
        self._search = settings
        self._days = prepare_training_data(days.select(*DAY_KEY, *MEASURES))
        self.scaling = Scaling.of(self._days)
        self.day_count = self._days.count()
        self._points = self._days.select(self.scaling.standardised())
        self._cells: Blocks | None = None

    @contextmanager
    def on_one_grid(self) -> Iterator[None]:
        """Aggregate a large table by grid cell once and reuse the result for all fits in this context."""
        if self._cells is not None or not is_large(self._days):
            yield
            return
        try:
            with k_means.cells_of(self._points) as self._cells:
                yield
        finally:
            self._cells = None

    @cached_property
    def _features(self) -> DataFrame:
        return materialize(
            self._points.select(to_feature_vector(F.array("*"), len(MEASURES)))
        )

    def fit(self, runs: Sequence[tuple[int, int]]) -> list[np.ndarray]:
        """Return the centres from the best initialisation of each ``(k, seed)``, sorted by ascending temperature."""
        solutions = (
            self._fit_together(runs) if is_large(self._days) else self._fit_apart(runs)
        )
        return [centres[np.lexsort(centres.T[::-1])] for centres in solutions]

    def _fit_together(self, runs: Sequence[tuple[int, int]]) -> list[np.ndarray]:
        settings = self._search
        inits = [
            (k, seed * _SEEDS_PER_RUN + init_idx)
            for k, seed in runs
            for init_idx in range(settings.starts)
        ]
        with self.on_one_grid():
            cells = self._cells
            solutions = k_means.init_centres(cells, inits)
            solutions, costs = k_means.run_until_converged(
                self._points,
                cells,
                solutions,
                settings.start_tolerance,
                _MAX_ITERATIONS,
            )
            best_inits = np.reshape(costs, (len(runs), settings.starts)).argmin(axis=1)
            best_solutions = [
                solutions[run_idx * settings.starts + init_idx]
                for run_idx, init_idx in enumerate(best_inits)
            ]
            return k_means.run_until_converged(
                self._points, cells, best_solutions, settings.tolerance, _MAX_ITERATIONS
            )[0]

    def _fit_apart(self, runs: Sequence[tuple[int, int]]) -> list[np.ndarray]:
        settings, best_inits = self._search, [0] * len(runs)
        if settings.starts > 1:
            inits = [
                (*run, init_idx) for run in runs for init_idx in range(settings.starts)
            ]
            costs = [
                model.summary.trainingCost
                for model in self._settle(inits, settings.start_tolerance)
            ]
            best_inits = (
                np.reshape(costs, (len(runs), settings.starts)).argmin(axis=1).tolist()
            )
        models = self._settle(
            [(*run, init_idx) for run, init_idx in zip(runs, best_inits, strict=True)],
            settings.tolerance,
        )
        return [np.array(model.clusterCenters()) for model in models]

    def _settle(
        self, inits: Sequence[tuple[int, int, int]], tolerance: float
    ) -> list[KMeansModel]:
        """Fit one MLlib model for each ``(k, seed, init_idx)``."""
        estimators = (
            KMeans(
                k=k,
                seed=seed * _SEEDS_PER_RUN + init_idx,
                tol=tolerance,
                maxIter=_MAX_ITERATIONS,
            )
            for k, seed, init_idx in inits
        )
        fit_tasks = (partial(estimator.fit, self._features) for estimator in estimators)
        return run_concurrently(self._spark, fit_tasks, _MAX_CONCURRENT_FITS)

    def _silhouettes(self, solutions: Sequence[np.ndarray], seed: int) -> np.ndarray:
        """Compute each solution's mean silhouette on a random sample, as the metric needs all pairwise distances."""
        sample_df = self._days.orderBy(
            draws.random_key("silhouette", seed, *DAY_KEY)
        ).limit(SILHOUETTE_DAYS)
        sample = np.column_stack(
            sample_df.select(self.scaling.standardised()).toArrow().columns
        )
        all_labels = [kernel.assign(sample, centres) for centres in solutions]

        def sum_silhouettes(ids: np.ndarray) -> np.ndarray:
            rows = ids[:, 0].astype(int)
            distances = np.sqrt(kernel.squared_distances(sample, sample[rows]))
            return np.array(
                [
                    kernel.silhouette_sum(distances, labels[rows], labels)
                    for labels in all_labels
                ]
            )

        return array_sum(self._spark.range(len(sample)), sum_silhouettes) / len(sample)

    def _indices(self, solutions: Sequence[np.ndarray]) -> list[dict]:
        """Compute inertia, Calinski-Harabasz and Davies-Bouldin for each solution in two passes over the data."""
        all_sums = k_means.day_sums(self._points, solutions)
        all_means = [sums[:, 1:-1] / np.maximum(sums[:, :1], 1) for sums in all_sums]

        def sum_distances_to_means(points: np.ndarray) -> np.ndarray:
            totals = []
            for centres, means in zip(solutions, all_means, strict=True):
                labels = kernel.assign(points, centres)
                offsets = points - means[labels]
                totals.append(
                    np.bincount(
                        labels,
                        np.sqrt(np.einsum("ij,ij->i", offsets, offsets)),
                        len(centres),
                    )
                )
            return np.concatenate(totals)

        all_distance_sums = k_means.split_by_solution(
            array_sum(self._points, sum_distances_to_means), solutions
        )
        return [
            _quality_metrics(*args)
            for args in zip(solutions, all_sums, all_distance_sums, strict=True)
        ]

    def choices(
        self,
        k_values: Sequence[int] = TYPE_COUNTS,
        seed: int = SEED,
        indices: bool = True,
    ) -> list[dict]:
        """Fit and evaluate one model per k. The highest silhouette is marked ``chosen``; ties go to the smallest k."""
        solutions = self.fit([(k, seed) for k in k_values])
        silhouettes, metrics = run_concurrently(
            self._spark,
            [
                lambda: self._silhouettes(solutions, seed),
                lambda: self._indices(solutions) if indices else [{}] * len(k_values),
            ],
        )
        return [
            {
                "k": k,
                "n": self.day_count,
                "centres": solutions[i].tolist(),
                **metrics[i],
                "silhouette": float(silhouettes[i]),
                "chosen": i == int(silhouettes.argmax()),
            }
            for i, k in enumerate(k_values)
        ]

    def stability(self, k: int, seeds: Sequence[int] = STABILITY_SEEDS) -> list[dict]:
        """Compare the cluster assignments of all days for each pair of seeds, using the adjusted Rand index."""
        solutions = self.fit([(k, seed) for seed in seeds])
        pairs = list(combinations(range(len(seeds)), 2))

        def build_contingency_tables(points: np.ndarray) -> np.ndarray:
            labels = [kernel.assign(points, centres) for centres in solutions]
            return np.array(
                [
                    np.bincount(labels[a] * k + labels[b], minlength=k * k)
                    for a, b in pairs
                ]
            )

        ari_scores = [
            adjusted_rand(table.reshape(k, k))
            for table in array_sum(self._points, build_contingency_tables)
        ]
        return [
            {
                "seed_a": seeds[a],
                "seed_b": seeds[b],
                "n": self.day_count,
                "k": k,
                "centres_a": solutions[a].tolist(),
                "centres_b": solutions[b].tolist(),
                "adjusted_rand": ari,
                "rand_mean": float(np.mean(ari_scores)),
                "rand_min": min(ari_scores),
                "stable": min(ari_scores) >= STABILITY_THRESHOLD,
            }
            for (a, b), ari in zip(pairs, ari_scores, strict=True)
        ]


def _quality_metrics(
    centres: np.ndarray, sums: np.ndarray, scatter: np.ndarray
) -> dict:
    """Return inertia and the Calinski-Harabasz and Davies-Bouldin indices.

    Both indices are None for a single cluster; Calinski-Harabasz is also None without within-cluster variance.
    """
    metrics = {
        "inertia": max(kernel.within_cluster_sse(sums, centres), 0.0),
        "calinski_harabasz": None,
        "davies_bouldin": None,
    }
    non_empty = sums[:, 0] > 0
    sums, scatter, means = (
        sums[non_empty],
        scatter[non_empty] / sums[non_empty, 0],
        kernel.cluster_means(sums),
    )
    global_sums = sums.sum(axis=0, keepdims=True)
    num_points, k = global_sums[0, 0], len(sums)
    within_sse = kernel.within_cluster_sse(sums, means)
    total_sse = kernel.within_cluster_sse(
        global_sums, kernel.cluster_means(global_sums)
    )
    if k > 1:
        separation = np.sqrt(kernel.squared_distances(means, means))
        np.fill_diagonal(separation, np.inf)
        metrics["davies_bouldin"] = float(
            ((scatter[:, None] + scatter) / separation).max(axis=1).mean()
        )
    if k > 1 and within_sse > 1e-12 * total_sse:
        metrics["calinski_harabasz"] = float(
            (total_sse - within_sse) / (k - 1) / (within_sse / (num_points - k))
        )
    return metrics


def adjusted_rand(table: np.ndarray) -> float:
    """Compute the adjusted Rand index of a contingency table, using Python integers to avoid overflow."""

    def count_pairs(counts: np.ndarray) -> int:
        return sum(math.comb(int(count), 2) for count in np.ravel(counts))

    cell_pairs = count_pairs(table)
    row_pairs = count_pairs(table.sum(axis=1))
    col_pairs = count_pairs(table.sum(axis=0))
    total_pairs = count_pairs(table.sum())
    denominator = total_pairs * (row_pairs + col_pairs) - 2 * row_pairs * col_pairs
    return (
        2 * (total_pairs * cell_pairs - row_pairs * col_pairs) / denominator
        if denominator
        else 1.0
    )


def get_chosen_candidate(candidates: Sequence[dict]) -> dict:
    return next(candidate for candidate in candidates if candidate["chosen"])
