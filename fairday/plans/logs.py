"""Reports on the prediction log, the access log and the shared plan store."""

from pyspark.sql import DataFrame, SparkSession

from fairday.jobs import logs
from fairday.operators import access_log, prediction_log, shared_plans
from fairday.session import new_run_folder
from fairday.sources.tables import read_table, read_tables


def _load_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return prediction_log.parse(read_table(spark, folder, "prediction_log"))


def ingest_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw prediction log into a typed table and quarantine malformed lines."""
    return logs.ingest_prediction_log(
        read_table(spark, folder, "prediction_log"), new_run_folder(spark, "logs")
    )


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most recent prediction log entries."""
    return prediction_log.recent(_load_prediction_log(spark, folder))


def prediction_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the full prediction log: volume, time range, average weather and average confidence."""
    return prediction_log.summary(_load_prediction_log(spark, folder))


def prediction_log_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the prediction log by request type and by recommended category."""
    return prediction_log.usage_breakdown(_load_prediction_log(spark, folder))


def recommendation_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user-facing reason for each logged recommendation."""
    return prediction_log.reasons(_load_prediction_log(spark, folder))


def resolve_logged_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Match the cities in logged forecast requests against the cities table, reporting unmatched names."""
    return prediction_log.requested_cities(
        _load_prediction_log(spark, folder), read_table(spark, folder, "cities")
    )


def logged_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly errors of the served forecasts against the observed weather."""
    return prediction_log.served_forecast_errors(
        *read_tables(spark, folder, "prediction_log", "daily_weather")
    )


def access_log_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Export the failed requests from the access log."""
    return logs.export_failed_calls(
        read_table(spark, folder, "access_log"), new_run_folder(spark, "logs")
    )


def endpoint_traffic_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly request, error and client counts and latency percentiles per API endpoint."""
    return access_log.monthly_traffic(read_table(spark, folder, "access_log"))


def rate_limit_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a global per-minute rate limiter and return its decision for each API request."""
    return access_log.rate_limit_decisions(read_table(spark, folder, "access_log"))


def refresh_quota_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Check each city comparison request against the main quota and the stricter refresh quota."""
    return access_log.refresh_decisions(read_table(spark, folder, "access_log"))


def open_shared_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each opened share link to the latest version of its plan, reporting dead links."""
    return shared_plans.opened_plans(
        *read_tables(spark, folder, "access_log", "shared_plans")
    )
