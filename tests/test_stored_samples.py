"""Tests for the samples the forecaster persists to disk for a large table."""

from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from rows import make_daily_series

from fairday.models import forecaster, learning
from fairday.operators import features


def test_large_table_samples_are_stored_compactly_and_cleaned_up(training_days):
    with patch.object(learning, "LARGE_ROWS", 0), forecaster.stored_samples(
        training_days
    ) as samples_df:
        files = [Path(urlparse(uri).path) for uri in samples_df.inputFiles()]
        assert sum(file.stat().st_size for file in files) < 10 * samples_df.count()
    assert not any(file.exists() for file in files)


def test_city_series_samples_match_daily_samples_and_reject_duplicate_days(make):
    rows = make_daily_series(
        "Ashby", date(2024, 12, 20), range(24)
    ) + make_daily_series("Brigg", date(2024, 1, 1), [5])
    del rows[5]
    rows[8] = rows[8] | {"humidity": None}
    daily_df = make("daily_weather", rows[::-1])
    spec = features.ForecastSpec(lags=(1, 4))
    expected = sorted(features.samples(daily_df, spec=spec).collect())
    assert (
        expected
        and sorted(
            features.samples(features.city_series(daily_df), spec=spec).collect()
        )
        == expected
    )
    with pytest.raises(PySparkException, match="The target is not after the inputs"):
        features.samples(features.city_series(daily_df.union(daily_df))).collect()
