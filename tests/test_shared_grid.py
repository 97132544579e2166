"""Tests for sharing one grid across multiple k-means fits on a large table."""

from datetime import date
from unittest.mock import patch

import numpy as np
from rows import make_daily_series

from fairday.models import k_means, learning
from fairday.models.clustering import QUICK_KMEANS_SETTINGS, Clustering


def test_shared_grid_aggregates_once_and_yields_same_centroids(make):
    daily_df = make(
        "daily_weather",
        make_daily_series("Ashby", date(2020, 1, 1), [0, 1, 20, 21] * 10),
    )
    with patch.object(learning, "LARGE_ROWS", 0), patch.object(
        k_means, "cells_of", wraps=k_means.cells_of
    ) as cells_of_spy:
        clustering = Clustering(daily_df, QUICK_KMEANS_SETTINGS)
        with clustering.on_one_grid():
            shared_grid_fits = [clustering.fit([(2, seed)]) for seed in (0, 1)]
        assert cells_of_spy.call_count == 1
        assert np.allclose(clustering.fit([(2, 1)]), shared_grid_fits[1])
