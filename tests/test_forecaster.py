from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rows import make_daily_series, collect_sorted_tuples

from fairday.config import DAY_KEY, MEASURES
from fairday.models import forecaster, trend
from fairday.models.forecaster import Forecaster
from fairday.operators import features


def test_trends_match_ridge_regression_with_one_hot_encoded_cities(training_days):
    samples_df = features.samples(training_days)
    feature_cols = features.SPEC.input_columns
    samples = samples_df.toPandas().sort_values(list(DAY_KEY))
    shared_features = np.column_stack(
        [np.ones(len(samples)), samples[list(feature_cols)]]
    )
    design = np.column_stack([shared_features, pd.get_dummies(samples.city)])
    penalty = np.diag(
        [trend.RIDGE] * shared_features.shape[1]
        + [trend.CITY_SHRINKAGE] * samples.city.nunique()
    )
    years = pd.to_datetime(samples.obs_date).dt.year.to_numpy()
    cutoffs = (2021, 2024)
    for cutoff, model in zip(
        cutoffs,
        trend.fit_trends(
            samples_df,
            feature_cols,
            [F.year("obs_date") < cutoff for cutoff in cutoffs],
        ),
    ):
        forecasts = (
            model.predict(model.with_offsets(samples_df))
            .toPandas()
            .sort_values(list(DAY_KEY))
        )
        is_train = years < cutoff
        for measure in MEASURES:
            today, target = (
                samples[f"{measure}_{suffix}"].to_numpy()
                for suffix in ("today", "next")
            )
            weights = np.linalg.solve(
                design[is_train].T @ design[is_train] + penalty,
                design[is_train].T @ (target - today)[is_train],
            )
            assert np.allclose(
                forecasts[f"{measure}_trend"], today + design @ weights, atol=1e-5
            )


def test_backtest_skips_years_without_training_or_test_samples(make):
    samples = features.samples(
        make("daily_weather", make_daily_series("Ashby", date(2022, 12, 20), range(20)))
    )
    backtest_df = forecaster.backtest(
        forecaster.fit_walk_forward(samples, [2022, 2023, 2024]), samples
    )
    assert {row.obs_date.year for row in backtest_df.collect()} == {2023}
    assert forecaster.backtest({}, samples).collect() == []


def pinball_loss(actual: pd.Series, quantiles) -> float:
    residuals = actual.to_numpy()[:, None] - np.asarray(quantiles)
    levels = np.array([0.1, 0.5, 0.9])
    return np.maximum(levels * residuals, (levels - 1) * residuals).mean()


def test_predict_ahead_matches_recursive_one_step_forecasts(spark, store):
    model = store.load(Forecaster).model
    history = pd.DataFrame(
        make_daily_series("Never seen", date(2025, 12, 28), [3, 9, 45])
    )[[*DAY_KEY, *MEASURES]]
    history = history.astype(dict.fromkeys(MEASURES, float))
    forecasts = model.predict_ahead(
        features.build_histories(spark.createDataFrame(history)), 3
    )
    for _ in range(3):
        row = model.predict(
            features.latest_inputs(spark.createDataFrame(history))
        ).first()
        history.loc[len(history)] = [
            row.city,
            row.target_date,
            *(round(row[f"{m}_model"], 1) for m in MEASURES),
        ]
    assert collect_sorted_tuples(forecasts, "city", "target_date", *MEASURES) == list(
        history[3:].itertuples(index=False, name=None)
    )
