"""Tests for fitting the forecaster on a large table from per-city series, using synthetic weather."""

from datetime import date
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.config import CALENDAR, MEASURES
from fairday.models import blocks, forecaster, learning, tree_statistics
from fairday.models.series_samples import SeriesSamples
from fairday.models.trend import fit_trends
from fairday.operators import features
from fairday.session import materialize


def make_random_weather(
    city: str | None, start_date: date, num_days: int
) -> list[dict]:
    values = (
        np.random.default_rng(num_days)
        .integers(0, 20, (num_days, len(MEASURES)))
        .tolist()
    )
    return [
        row | dict(zip(MEASURES, row_values))
        for row, row_values in zip(
            make_daily_series(city, start_date, range(num_days)), values, strict=True
        )
    ]


def test_series_samples_match_dataframe_samples(make):
    rows = make_random_weather("Ashby", date(2013, 6, 1), 4300) + make_random_weather(
        "Brigg", date(2024, 12, 1), 60
    )
    rows += make_random_weather("Corby", date(2024, 3, 1), 2) + make_random_weather(
        None, date(2024, 3, 1), 12
    )
    del rows[40:75]
    rows[0] |= {"obs_date": None}
    daily_df = make("daily_weather", rows[::-1])
    spec = features.ForecastSpec(lags=(4, 1), window=2)
    samples_df = materialize(features.samples(daily_df, spec=spec))
    is_validation = forecaster._is_validation()
    series_samples = SeriesSamples(
        materialize(features.city_series(daily_df).coalesce(1)),
        CALENDAR,
        spec,
        forecaster._is_validation,
    )

    trends = fit_trends(samples_df, spec.input_columns, [~is_validation, F.lit(True)])
    for actual, expected in zip(series_samples.fit_trends(), trends, strict=True):
        assert actual.samples == expected.samples and np.allclose(
            actual.weights, expected.weights
        )
        expected_offsets = {
            city: pytest.approx(offsets)
            for city, *offsets in expected.offsets.collect()
        }
        assert {
            city: offsets for city, *offsets in actual.offsets.collect()
        } == expected_offsets

    boosting_df, expand_batch = series_samples.for_boosting(
        trends[0], [forecaster._target_scale(measure) for measure in MEASURES]
    )
    actual_rows = np.hstack(
        [
            matrix
            for batch in boosting_df.toArrow().to_batches()
            for matrix in expand_batch(batch)
        ]
    ).T
    targets = (
        forecaster._boosting_target_and_params(measure)[0] for measure in MEASURES
    )
    trend_df = forecaster._with_trend(
        trends[0].with_offsets(samples_df), trends[0], spec
    )
    expected_rows = trend_df.select(
        is_validation, *forecaster._tree_input_columns(spec), *targets
    ).collect()
    assert np.allclose(
        sorted(actual_rows.tolist()), sorted(expected_rows), rtol=0, atol=1e-12
    )


def test_large_fit_avoids_sending_individual_samples_to_python_and_rejects_duplicate_days(
    make,
):
    daily_df = make("daily_weather", make_random_weather("Ashby", date(2024, 1, 1), 50))
    with (
        patch.object(learning, "LARGE_ROWS", 0),
        patch.object(forecaster, "fit_trends", side_effect=AssertionError),
        patch.object(blocks, "as_one_array", side_effect=AssertionError),
    ):
        assert forecaster.fit(daily_df, intervals=False).trend.samples == 47
        with pytest.raises(
            PySparkException, match="The target is not after the inputs"
        ):
            forecaster.fit(daily_df.union(daily_df), intervals=False)


@pytest.mark.parametrize("rows", [0, 50, 5000])
@pytest.mark.parametrize("weighted", [False, True])
def test_histograms_match_reference_sums_with_and_without_feature_pairing(
    rows, weighted
):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 16, (5, rows), np.uint8)
    target = rng.normal(size=rows)
    weights = rng.random(rows) if weighted else np.ones(rows)
    node_masks = np.array([bins[2] <= 6, bins[2] > 6], float)
    row_stats = np.array([np.ones(rows), weights, weights * target])
    expected = np.einsum("ar,nr,irb->anib", row_stats, node_masks, np.eye(16)[bins])
    actual = tree_statistics.histogram(
        bins, target, weights if weighted else None, ([(0, 2, 6)], [0.0] * 3), 2, 16
    )
    assert np.allclose(actual, expected)
