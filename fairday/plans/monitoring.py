"""Drift detection between the training data and later data."""

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR, MEASURES
from fairday.jobs import monitoring
from fairday.models import classifier
from fairday.operators import drift, prediction_log
from fairday.session import new_run_folder
from fairday.sources.tables import read_table, read_tables, create_small_dataframe

_HOURLY_READINGS = ("temperature", "humidity", "wind_speed", "precipitation")
_SHARE_DRIFT_SCHEMA = """
    category string, reference_rows bigint, current_rows bigint, reference_share double,
    current_share double, divergence double, status string, overall_status string"""
_DRIFT_RESULT_COLUMNS = ("current_rows", "psi", "ks", "shift", "status")


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare holdout and training weather by PSI and KS distance, and report whether to retrain."""
    daily_df = read_table(spark, folder, "daily_weather")
    reference_df = daily_df.filter(CALENDAR.is_training())
    current_df = daily_df.filter(CALENDAR.is_holdout())
    return monitoring.check_drift(
        reference_df, current_df, new_run_folder(spark, "drift")
    )


def live_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest logged inputs with the training data, falling back to holdout data if the log is too short."""
    log_df, daily_df = read_tables(spark, folder, "prediction_log", "daily_weather")
    report_df = monitoring.check_live_drift(
        log_df, daily_df, new_run_folder(spark, "drift")
    )
    return monitoring.select_measure_rows(report_df).drop(
        "oldest_line_id", "newest_line_id"
    )


def prediction_share_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift in the predicted category distribution between the training and holdout sets."""
    daily_df = read_table(spark, folder, "daily_weather")
    reference_df = daily_df.filter(CALENDAR.is_training())
    current_df = daily_df.filter(CALENDAR.is_holdout())
    if reference_df.isEmpty():
        return create_small_dataframe(spark, [], _SHARE_DRIFT_SCHEMA)
    return monitoring.prediction_drift(
        reference_df, current_df, classifier.fit_quick(reference_df)
    )


def city_drift_status(spark: SparkSession, folder: str) -> DataFrame:
    """Check drift per city to detect local shifts that the overall report hides."""
    report_df = drift.city_drift(
        read_table(spark, folder, "daily_weather"), CALENDAR.is_training()
    )
    return report_df.select("city", "measure", "reference_rows", *_DRIFT_RESULT_COLUMNS)


def monthly_live_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly drift in the logged inputs and flag when retraining is due."""
    log_df, daily_df = read_tables(spark, folder, "prediction_log", "daily_weather")
    entries_df = prediction_log.valid_entries(
        prediction_log.parse(log_df),
        ["logged_at", *MEASURES],
        prediction_log.LIVE_KINDS,
    )
    report_df = drift.monthly_drift(
        daily_df.filter(CALENDAR.is_training()), entries_df.dropna()
    )
    return report_df.select("month_start", "measure", *_DRIFT_RESULT_COLUMNS, "retrain")


def approx_hourly_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate drift in the raw hourly feed using quantile sketches."""
    hourly_df = read_table(spark, folder, "hourly_weather")
    return drift.approx_drift(
        hourly_df, CALENDAR.is_training("obs_time"), _HOURLY_READINGS
    )
