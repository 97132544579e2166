"""Tests for selecting representative days for each weather type."""

from datetime import date
from unittest.mock import patch

import numpy as np
from rows import make_daily_series

from fairday.models import weather_types
from fairday.models.clustering import Scaling


def test_example_selection_sorts_only_days_near_centroids(make):
    daily_df = make(
        "daily_weather",
        make_daily_series("Ashby", date(2020, 1, 1), [39, 0.01, *np.arange(900) / 100]),
    )
    model = weather_types.WeatherTypes(
        Scaling([0] * 4, [1, 0, 0, 0]), np.outer([0, 40], np.eye(4)[0]), ["a", "b"]
    )
    with patch.object(weather_types, "top", wraps=weather_types.top) as top_spy:
        cold, hot = weather_types.build_type_profiles(
            model, daily_df.withColumnRenamed("label", "category"), daily_df
        )
    assert cold["examples"] == [
        "Ashby 2020-01-03",
        "Ashby 2020-01-02",
        "Ashby 2020-01-04",
    ]
    assert hot["examples"] == ["Ashby 2020-01-01"] and (
        cold["day_count"],
        hot["day_count"],
    ) == (901, 1)
    assert top_spy.call_args.args[0].count() < 20
