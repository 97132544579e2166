"""Tests for clustering quality metrics."""

from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from rows import make_daily_series

from fairday.models import k_means
from fairday.models.clustering import Clustering


def test_metrics_for_all_solutions_share_one_aggregation(make):
    clustering = Clustering(
        make(
            "daily_weather", make_daily_series("Ashby", date(2020, 1, 1), [0, 2, 6, 8])
        )
    )
    solutions = [np.zeros((1, 4)), np.outer([-3, 3], np.eye(4)[0]) / np.sqrt(10)]
    with patch.object(k_means, "day_sums", wraps=k_means.day_sums) as day_sums_spy:
        k1_metrics, k2_metrics = clustering._indices(solutions)
    assert day_sums_spy.call_count == 1
    assert (
        k1_metrics["inertia"],
        k2_metrics["inertia"],
        k2_metrics["calinski_harabasz"],
    ) == pytest.approx((4, 0.4, 18))
