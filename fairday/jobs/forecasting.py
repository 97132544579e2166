"""Batch forecast jobs for all listed cities, based on their latest hourly observations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.config import CALENDAR, INPUT_RANGES, MEASURES, Calendar
from fairday.functions.numeric import clip, round_double
from fairday.jobs import planning
from fairday.models.forecaster import Forecaster
from fairday.models.recommender import Recommender
from fairday.models.store import ModelStore
from fairday.operators import features, rollup
from fairday.operators.features import ForecastSpec
from fairday.operators.intervals import MAX_DAYS_AHEAD, widened
from fairday.operators.ordering import with_row_number
from fairday.operators.prediction_log import log_line
from fairday.operators.reshape import with_expensive_columns
from fairday.session import run_concurrently, materialize
from fairday.sources.commits import Table
from fairday.sources.tables import SCHEMAS, create_small_dataframe

_WEATHER_COLUMNS = tuple(
    f"{measure}{suffix}" for measure in MEASURES for suffix in ("", "_low", "_high")
)


class UnknownCityError(ValueError):
    """Raised when a forecast is requested for a city that is not in the cities table."""


def select_cities(cities: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter cities by name, raising :class:`UnknownCityError` if any name is not found."""
    selected = cities.filter(F.col("city").isin(*names))
    unknown_names = set(names) - {row.city for row in selected.select("city").collect()}
    if unknown_names:
        raise UnknownCityError(
            f"These cities are not listed: {', '.join(sorted(unknown_names))}"
        )
    return selected


@dataclass(frozen=True)
class ForecastResult:
    """Daily forecasts for cities with enough recent data (``days``) and failure reasons for the rest (``failed``)."""

    days: DataFrame
    failed: DataFrame

    def deliver(
        self,
        forecasts: DataFrame,
        output_dir: str,
        table_name: str,
        log_lines: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the forecast and failed-city tables, append any log lines, and return the written forecasts."""
        spark = forecasts.sparkSession
        table = Table(spark, f"{output_dir}/{table_name}")
        writes = [
            partial(table.replace, forecasts),
            partial(Table(spark, f"{table.path}_failed").replace, self.failed),
        ]
        if log_lines is not None:
            writes.append(
                partial(
                    Table(spark, f"{output_dir}/forecast_log", "text").append,
                    log_lines.toDF("line"),
                )
            )
        run_concurrently(spark, writes)
        return table.read()

    def with_failed(self, forecasts: DataFrame) -> DataFrame:
        return forecasts.unionByName(self.failed, allowMissingColumns=True)


def _prepare_forecast_inputs(
    recent_days: DataFrame, cities: DataFrame, spec: ForecastSpec
) -> DataFrame:
    """Return each city with its ``status`` and, if that is ``ok``, the history features used to forecast it."""
    history = features.build_latest_history(
        features.get_latest_days(recent_days, spec), spec
    )
    status = (
        F.when(F.col("ready"), "ok")
        .when(~F.col("ready"), "too_few_days")
        .otherwise("no_data")
    )
    inputs = cities.join(history, "city", "left").withColumn("status", status)
    return materialize(
        inputs.select(
            "city",
            "list_no",
            "status",
            "obs_date",
            *features.measure_columns(*spec.history),
        )
    )


def _with_prediction_intervals(forecasts: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Add a prediction interval per measure from the outer quantiles, widened for recursive forecast steps."""
    base_bounds, widened_bounds = {}, {}
    lower_quantile, *_, upper_quantile = spec.quantiles
    for measure, valid_range in INPUT_RANGES.items():
        low, high = f"{measure}_low", f"{measure}_high"
        base_bounds[low], base_bounds[high] = (
            round_double(clip(F.col(f"{measure}_{name}"), valid_range), 1)
            for name in (lower_quantile, upper_quantile)
        )
        widened_bounds[low], widened_bounds[high] = widened(
            F.col(low), F.col(high), F.col("day_no"), valid_range
        )
    return with_expensive_columns(forecasts, **base_bounds).withColumns(widened_bounds)


def build_forecast(
    hourly: DataFrame,
    cities: DataFrame,
    store: ModelStore,
    days_ahead: int,
    calendar: Calendar = CALENDAR,
) -> ForecastResult:
    """Build scored daily forecasts with prediction intervals. A city without data does not fail the job."""
    if not 1 <= days_ahead <= MAX_DAYS_AHEAD:
        raise ValueError(
            f"A forecast reaches 1 to {MAX_DAYS_AHEAD} days ahead, not {days_ahead}"
        )
    recent_days, saved_forecaster, recommender = run_concurrently(
        store.spark,
        [
            lambda: materialize(rollup.daily_rollup(hourly, cities, calendar.recent)),
            partial(store.load, Forecaster),
            partial(Recommender.load, store),
        ],
    )
    spec = saved_forecaster.model.spec
    is_ready = F.col("status") == "ok"
    inputs = _prepare_forecast_inputs(recent_days, cities, spec)
    weather = _with_prediction_intervals(
        saved_forecaster.model.predict_ahead(
            inputs.filter(is_ready), days_ahead, quantiles=True
        ),
        spec,
    )
    metadata_columns = [
        "city",
        "list_no",
        "status",
        "day_no",
        F.col("obs_date").alias("base_date"),
        "target_date",
    ]
    scored = recommender.score(weather.select(*metadata_columns, *_WEATHER_COLUMNS))
    scored = scored.withColumn(
        "predicted_score", round_double(F.col("predicted_score"), 1)
    )
    return ForecastResult(
        materialize(scored), inputs.filter(~is_ready).select("city", "status")
    )


def forecast_tomorrow(
    hourly: DataFrame,
    cities: DataFrame,
    store: ModelStore,
    output_dir: str,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Write and return each city's next-day forecast with intervals and a recommendation, or its failure reason."""
    result = build_forecast(hourly, cities, store, 1, calendar)
    prediction_columns = ["category", "confidence", "predicted_score"]
    forecasts = result.days.select(
        "city",
        "status",
        "base_date",
        "target_date",
        *_WEATHER_COLUMNS,
        *prediction_columns,
    )
    log_record = log_line(
        F.current_timestamp(),
        "forecast",
        city=F.col("city"),
        target_date=F.col("target_date"),
        weather=F.struct(*MEASURES),
        category=F.col("category"),
        confidence=round_double(F.col("confidence"), 4),
    )
    return result.with_failed(
        result.deliver(forecasts, output_dir, "tomorrow", forecasts.select(log_record))
    )


def forecast_week(
    hourly: DataFrame,
    cities: DataFrame,
    store: ModelStore,
    output_dir: str,
    calendar: Calendar = CALENDAR,
    days_ahead: int = MAX_DAYS_AHEAD,
) -> DataFrame:
    """Write and return multi-day forecasts for cities with enough data. Intervals widen with the horizon."""
    result = build_forecast(hourly, cities, store, days_ahead, calendar)
    forecasts = result.days.select(
        "city",
        "day_no",
        "base_date",
        "target_date",
        *_WEATHER_COLUMNS,
        "category",
        "predicted_score",
    )
    log_record = log_line(
        F.current_timestamp(), "week", city=F.col("city"), days=F.lit(days_ahead)
    )
    return result.deliver(
        forecasts,
        output_dir,
        "week",
        forecasts.filter(F.col("day_no") == 1).select(log_record),
    )


def rank_cities(
    hourly: DataFrame,
    cities: DataFrame,
    store: ModelStore,
    output_dir: str,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Rank cities by tomorrow's comfort score, highest first, and append those that cannot be forecast."""
    result = build_forecast(hourly, cities, store, 1, calendar)
    ranked = with_row_number(
        result.days,
        ["status"],
        [F.desc_nulls_last("predicted_score"), "list_no", "city"],
        "rank_no",
    )
    prediction_columns = ["category", "predicted_score", "weather_type_name"]
    ranking = ranked.select(
        "city", "status", "target_date", "rank_no", *MEASURES, *prediction_columns
    )
    return result.with_failed(result.deliver(ranking, output_dir, "ranking"))


def plan_tomorrow(
    hourly: DataFrame,
    cities: DataFrame,
    places: DataFrame,
    store: ModelStore,
    output_dir: str,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Store a city-centre day plan matching each forecast's category, and return the forecasts with their ``slots``.

    Plans are keyed by city, date and category, so a rerun that predicts the same category stores no new plan.
    """
    forecasts = forecast_tomorrow(hourly, cities, store, output_dir, calendar)
    forecasts = forecasts.withColumn(
        "request_id", F.xxhash64("city", "target_date", "category")
    )
    valid_forecasts = forecasts.filter(F.col("status") == "ok").join(cities, "city")
    partial_requests = valid_forecasts.select(
        "request_id",
        F.current_timestamp().alias("received_at"),
        "category",
        "latitude",
        "longitude",
    )
    requests = create_small_dataframe(
        store.spark, [], SCHEMAS["plan_requests"]
    ).unionByName(partial_requests, allowMissingColumns=True)
    plans = planning.store_plans(requests, places, output_dir).select(
        "request_id", F.col("stops").alias("slots")
    )
    forecasts_with_plans = forecasts.join(plans, "request_id", "left")
    return forecasts_with_plans.select(
        "city", "status", "target_date", *MEASURES, "category", "slots"
    )
