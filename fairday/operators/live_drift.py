"""Monitor drift in live requests, falling back to the holdout data while the log has too few rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import MEASURES
from fairday.functions.numeric import all_not_null
from fairday.operators import drift, prediction_log
from fairday.operators.distributions import merge_value_counts, value_counts
from fairday.operators.reshape import summarise

LIVE_WINDOW_SIZE = 5000


def live_calls(parsed_log: DataFrame) -> DataFrame:
    """Return the ``line_id`` and measures of monitored calls. Some, such as batch calls, have no weather data."""
    return prediction_log.valid_entries(
        parsed_log, ["line_id", *MEASURES], prediction_log.LIVE_KINDS
    )


def live_window(parsed_log: DataFrame, size: int = LIVE_WINDOW_SIZE) -> DataFrame:
    return prediction_log.newest(live_calls(parsed_log), size)


def live_weather(
    window_df: DataFrame, limits: drift.DriftThresholds = drift.THRESHOLDS
) -> DataFrame | None:
    """Return the calls that :func:`live_drift_report` uses as current data, or None if it uses the holdout data."""
    weather_df = window_df.filter(all_not_null(MEASURES))
    return weather_df if weather_df.count() >= limits.min_rows else None


def live_drift_report(
    window_df: DataFrame,
    stored_counts: DataFrame,
    limits: drift.DriftThresholds = drift.THRESHOLDS,
) -> DataFrame:
    """Compare a stored or cached window of live calls with the training data.

    ``stored_counts`` holds precomputed value counts of the training (reference) and holdout (current)
    data, so a streaming query does not have to rescan the dataset for every micro-batch.
    """
    has_weather = all_not_null(MEASURES)
    window_stats = summarise(
        window_df,
        [],
        rows=F.count_if(has_weather),
        oldest=F.min("line_id"),
        newest=F.max("line_id"),
    ).first()
    counts, source = stored_counts, "holdout_data"
    if window_stats.rows >= limits.min_rows:
        live_counts = value_counts(window_df.filter(has_weather), F.lit(False))
        counts = merge_value_counts(
            stored_counts.withColumn("current", F.lit(0)), live_counts
        )
        source = "live_predictions"
    return drift.with_overall_status(drift.compare(counts, limits=limits)).select(
        "measure",
        F.lit(source).alias("current_source"),
        F.lit(window_stats.rows).cast("bigint").alias("live_rows"),
        "current_rows",
        "psi",
        "ks",
        "shift",
        "status",
        F.col("overall_status").alias("input_status"),
        F.lit(window_stats.oldest).cast("bigint").alias("oldest_line_id"),
        F.lit(window_stats.newest).cast("bigint").alias("newest_line_id"),
    )
