"""Streaming jobs, each backfilled from its source table over several micro-batches.

Rerunning a query with the same ``output`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from fairday.jobs import training
from fairday.models.classifier import Classifier
from fairday.models.regressor import Regressor
from fairday.models.store import ModelStore
from fairday.session import new_run_folder
from fairday.sources.tables import read_table, table_path
from fairday.streaming.base import StreamJob
from fairday.streaming.logs import DailyUsage, LiveDrift, RateWindows, SharedPlanLookup
from fairday.streaming.scoring import RequestScoring
from fairday.streaming.weather import DailyRollup, LatestFeatures


def _run_backfill(
    job: type[StreamJob],
    spark: SparkSession,
    folder: str,
    output: str | None,
    *more: object,
) -> DataFrame:
    return job(spark, output or new_run_folder(spark, "stream"), *more).backfill(
        table_path(folder, job.source)
    )


def stream_daily_rollup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a daily rollup of hourly rows, handling late, duplicate and revised records."""
    return _run_backfill(DailyRollup, spark, folder, output)


def stream_latest_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest forecast features per city, handling out-of-order daily records."""
    return _run_backfill(LatestFeatures, spark, folder, output)


def stream_prediction_log(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily usage metrics from the prediction log."""
    return _run_backfill(DailyUsage, spark, folder, output)


def stream_live_drift(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Recompute the drift status of the latest logged requests after each micro-batch."""
    return _run_backfill(
        LiveDrift, spark, folder, output, read_table(spark, folder, "daily_weather")
    )


def stream_rate_windows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count total and over-quota API requests per client, endpoint and minute as they arrive."""
    return _run_backfill(RateWindows, spark, folder, output)


def stream_shared_plan_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Maintain a lookup table with the latest version of each shared plan."""
    return _run_backfill(SharedPlanLookup, spark, folder, output)


def stream_score_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Score prediction requests with saved models as they arrive, logging each exactly once."""
    output = output or new_run_folder(spark, "stream")
    store = ModelStore(spark, f"{output}/models")
    if missing_models := [
        model_cls for model_cls in (Classifier, Regressor) if not store.has(model_cls)
    ]:
        training.train_quickly(
            read_table(spark, folder, "daily_weather"), store, missing_models
        )
    return _run_backfill(RequestScoring, spark, folder, output, store)
