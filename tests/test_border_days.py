"""Tests that small k-means centroid updates re-evaluate only the points near a cluster boundary."""

from unittest.mock import patch

import numpy as np

from fairday.models import cluster_statistics as kernel
from fairday.models import k_means


def test_small_centroid_shifts_yield_correct_sums_without_rescanning(spark):
    points_df = spark.range(20_000, numPartitions=2).selectExpr(
        "randn(1) AS x", "randn(2) AS y"
    )
    points = points_df.toPandas().to_numpy()
    initial_centroids = np.array([[-1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    scan_counts = []
    with patch.object(
        k_means, "Blocks", wraps=k_means.Blocks
    ) as blocks_spy, k_means.day_sums_by_step(points_df) as compute_sums:
        for shift in (0.0, 0.01, 0.035, 0.3):
            centroid_sets = [initial_centroids + shift, initial_centroids[:2] - shift]
            for centroids, actual in zip(
                centroid_sets, compute_sums(centroid_sets), strict=True
            ):
                assert np.allclose(
                    actual, kernel.cluster_sums(points, centroids), rtol=1e-9
                )
            scan_counts.append(blocks_spy.call_count)
    assert scan_counts == [1, 1, 1, 2]
