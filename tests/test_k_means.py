"""Tests for large-table k-means, which fits on aggregated grid cells and then refines on the full dataset."""

from unittest.mock import patch

import numpy as np
import pytest

from fairday.models import cluster_statistics as kernel
from fairday.models import k_means


def test_k_means_caches_only_grid_cells_and_converges_on_full_dataset(spark):
    points = spark.range(60_000, numPartitions=2).selectExpr(
        "randn(1) + id % 3 * 4 AS x", "randn(2) AS y"
    )
    with k_means.cells_of(points) as cells, patch.object(
        k_means, "array_sum", wraps=k_means.array_sum
    ) as array_sum_spy:
        cell_count, point_count = cells.combine(
            lambda block: [block.shape[1], block[0].sum()]
        )
        (centres,), (cost,) = k_means.run_until_converged(
            points, cells, k_means.init_centres(cells, [(3, 1)]), 0.002, 300
        )
    assert point_count == 60_000 and cell_count < 6000 and array_sum_spy.call_count <= 3
    sums = kernel.cluster_sums(points.toPandas().to_numpy(), centres)
    assert np.linalg.norm(kernel.cluster_means(sums) - centres, axis=1).max() <= 0.002
    assert cost == pytest.approx(kernel.within_cluster_sse(sums, centres), rel=1e-5)


def test_points_in_same_cell_get_distinct_initial_centres(spark):
    points = spark.range(30, numPartitions=1).selectExpr("id % 3 * 1e-3 AS x")
    with k_means.cells_of(points) as cells:
        (centres,) = k_means.init_centres(cells, [(3, 1)])
    assert sorted(centres[:, 0]) == pytest.approx([0, 1e-3, 2e-3])
