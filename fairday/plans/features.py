"""Queries for forecast features and the baselines used to benchmark forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR
from fairday.operators import backtests, features
from fairday.sources.tables import read_table


def _load_training_samples(spark: SparkSession, folder: str) -> DataFrame:
    return features.samples(
        read_table(spark, folder, "daily_weather").filter(CALENDAR.is_training())
    )


def next_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supervised forecasting table: lags, means, differences, seasonal features and next-day targets."""
    return features.samples(read_table(spark, folder, "daily_weather"))


def latest_day_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's latest features for next-day forecasting."""
    return features.latest_inputs(read_table(spark, folder, "daily_weather"))


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the yearly backtest folds, including the targets that cross each split boundary."""
    return backtests.fold_layout(
        _load_training_samples(spark, folder), CALENDAR.backtest_years
    )


def monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the next-day weather climatology for each city and month."""
    return backtests.climatology(_load_training_samples(spark, folder))


def baseline_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout errors per city for the persistence and monthly climatology baselines."""
    holdout = backtests.holdout_with_baselines(next_day_features(spark, folder))
    return backtests.forecast_errors(
        holdout, ["city"], backtests.BASELINES
    ).withColumnRenamed("n_persistence", "n")


def baseline_backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the mean, spread and maximum of both baselines' yearly backtest errors."""
    errors = backtests.baseline_fold_errors(
        _load_training_samples(spark, folder), CALENDAR.backtest_years
    )
    return backtests.fold_summary(errors, backtests.BASELINES)
