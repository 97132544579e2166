"""Tests for the sample statistics the forecaster records while fitting the trend."""

from datetime import date

from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.models.trend import fit_trends
from fairday.operators import features


def test_fitted_trend_records_sample_count(make):
    samples_df = features.samples(
        make("daily_weather", make_daily_series("Ashby", date(2024, 1, 1), range(40)))
    )
    trends = fit_trends(
        samples_df, features.SPEC.input_columns, [F.month("obs_date") == 1, F.lit(True)]
    )
    assert [trend.samples for trend in trends] == [29, 37]
