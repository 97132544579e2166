"""Tests comparing clustering results with reference values computed directly from the full dataset."""

from datetime import date

import numpy as np
import pytest
from rows import make_daily_series

from fairday.config import MEASURES
from fairday.models import weather_types
from fairday.models.clustering import QUICK_KMEANS_SETTINGS, Clustering, adjusted_rand


@pytest.fixture(scope="module")
def frame(training_days):
    return training_days.toPandas()


def standardised(pdf, reference_pdf) -> np.ndarray:
    measures = reference_pdf[list(MEASURES)]
    return ((pdf[list(MEASURES)] - measures.mean()) / measures.std(ddof=0)).to_numpy()


def pairwise_distances(points: np.ndarray, other_points) -> np.ndarray:
    return np.linalg.norm(points[:, None] - np.asarray(other_points), axis=2)


def reference_k_means_inertia(points: np.ndarray, k: int, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, k, replace=False)
    for _ in range(40):
        assignments = pairwise_distances(points, centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0) for cluster in range(k)
        ]
    return (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()


def test_silhouette_is_exact_for_small_dataset(spark, frame):
    sample_pdf = frame.sample(400, random_state=1)
    clustering = Clustering(spark.createDataFrame(sample_pdf), QUICK_KMEANS_SETTINGS)
    (candidate,) = clustering.choices([5])
    points = standardised(sample_pdf, sample_pdf)
    assignments = pairwise_distances(points, candidate["centres"]).argmin(axis=1)
    silhouettes = []
    for cluster, distances in zip(
        assignments, pairwise_distances(points, points), strict=True
    ):
        intra_cluster_dist = distances[assignments == cluster].sum() / (
            (assignments == cluster).sum() - 1
        )
        nearest_cluster_dist = min(
            distances[assignments == other].mean()
            for other in set(assignments) - {cluster}
        )
        silhouettes.append(
            (nearest_cluster_dist - intra_cluster_dist)
            / max(intra_cluster_dist, nearest_cluster_dist)
        )
    assert candidate["silhouette"] == pytest.approx(np.mean(silhouettes))


def test_adjusted_rand():
    assert adjusted_rand(np.array([[0, 5e12], [7e12, 0]])) == 1
    assert adjusted_rand(np.array([[2, 0, 0], [0, 1, 1]])) == pytest.approx(4 / 7)


def test_handles_constant_features_and_fewer_distinct_points_than_clusters(make):
    daily_df = make(
        "daily_weather", make_daily_series("Ashby", date(2024, 1, 1), [0, 30] * 5)
    )
    assigned_rows = (
        weather_types.fit_best(daily_df, QUICK_KMEANS_SETTINGS)
        .assign(daily_df)
        .collect()
    )
    assert {
        (row.temperature, row.weather_type, row.weather_type_name, row.distance)
        for row in assigned_rows
    } == {
        (0, 0, "cold, clear, dry", 0),
        (30, 1, "very hot, clear, dry", 0),
    }
