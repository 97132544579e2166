"""Model serving queries. Without a model store path in ``models``, a query first trains and saves its own models."""

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR, MEASURES
from fairday.jobs import forecasting, monitoring, scoring, training
from fairday.models.classifier import Classifier
from fairday.models.forecaster import Forecaster
from fairday.models.regressor import Regressor
from fairday.models.store import ModelStore, Storable
from fairday.models.weather_types import WeatherTypes
from fairday.operators import predict_requests, profiles
from fairday.session import new_run_folder
from fairday.sources.tables import read_table, read_tables


def _prepare_model_store(
    spark: SparkSession, folder: str, models: str | None, *kinds: type[Storable]
) -> ModelStore:
    store = ModelStore(spark, models or new_run_folder(spark, "models"))
    if not models:
        training.train_quickly(read_table(spark, folder, "daily_weather"), store, kinds)
    return store


def clean_predict_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and clip prediction requests, flagging values outside the training range."""
    requests_df, daily_df = read_tables(
        spark, folder, "predict_requests", "daily_weather"
    )
    cleaned_df = predict_requests.clean_requests(
        requests_df, profiles.measure_ranges(daily_df.filter(CALENDAR.is_training()))
    )
    return cleaned_df.select(
        "request_id", "day_index", "error", *MEASURES, "clipped", "outside_training"
    )


def score_days_batch(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Score the daily weather table with the saved classifier, comfort regressor and weather type model."""
    store = _prepare_model_store(
        spark, folder, models, Classifier, Regressor, WeatherTypes
    )
    return scoring.score_days(
        read_table(spark, folder, "daily_weather"),
        store,
        new_run_folder(spark, "scores"),
    )


def score_predict_requests(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Score and log every valid prediction request, single or batch."""
    store = _prepare_model_store(
        spark, folder, models, Classifier, Regressor, WeatherTypes
    )
    requests_df = read_table(spark, folder, "predict_requests")
    return scoring.answer_requests(requests_df, store, new_run_folder(spark, "scores"))


def forecast_tomorrow(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Forecast the next day for each city, with prediction intervals and a recommendation."""
    store = _prepare_model_store(
        spark, folder, models, Classifier, Forecaster, Regressor
    )
    hourly_df, cities_df = read_tables(spark, folder, "hourly_weather", "cities")
    return forecasting.forecast_tomorrow(
        hourly_df, cities_df, store, new_run_folder(spark, "forecasts")
    )


def forecast_week(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Forecast the next seven days for each city recursively, using earlier forecasts as inputs."""
    store = _prepare_model_store(
        spark, folder, models, Classifier, Forecaster, Regressor
    )
    hourly_df, cities_df = read_tables(spark, folder, "hourly_weather", "cities")
    return forecasting.forecast_week(
        hourly_df, cities_df, store, new_run_folder(spark, "forecasts")
    )


def rank_cities_tomorrow(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Rank cities by tomorrow's comfort score, separately listing those that cannot be forecast."""
    store = _prepare_model_store(spark, folder, models, *training.ALL_MODELS)
    hourly_df, cities_df = read_tables(spark, folder, "hourly_weather", "cities")
    return forecasting.rank_cities(
        hourly_df, cities_df, store, new_run_folder(spark, "forecasts")
    )


def forecast_and_plan_tomorrow(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Forecast the next day for each city with a recommendation, and save a matching itinerary of real places."""
    store = _prepare_model_store(spark, folder, models, Classifier, Forecaster)
    input_dfs = read_tables(spark, folder, "hourly_weather", "cities", "places")
    return forecasting.plan_tomorrow(
        *input_dfs, store, new_run_folder(spark, "forecasts")
    )


def live_recommendation_drift(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Check whether feature drift or prediction drift in the latest logged inputs calls for retraining."""
    log_df, daily_df = read_tables(spark, folder, "prediction_log", "daily_weather")
    can_load_or_train = models or not daily_df.filter(CALENDAR.is_training()).isEmpty()
    saved = (
        _prepare_model_store(spark, folder, models, Classifier).load_if_saved(
            Classifier
        )
        if can_load_or_train
        else None
    )
    report_df = monitoring.check_live_drift(
        log_df, daily_df, new_run_folder(spark, "drift"), saved and saved.model
    )
    return monitoring.select_category_rows(report_df)
