"""Next-day forecasting model for the four weather measures.

A linear trend with city offsets gives a base forecast, and gradient-boosted trees are fitted to each measure's
residuals. Rain is mostly zero with occasional large values, so its trees minimise the absolute error.

Both stages hold out 20% of the samples for validation. This set drives early stopping, and its errors give the
prediction intervals: a shallow tree groups days by expected error size, and error quantiles are computed per
leaf. The trend is then refitted on all samples.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import ClassVar

from pyspark.ml import Model
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.config import CALENDAR, DAY_KEY, INPUT_RANGES, MEASURES, SEED, Calendar
from fairday.functions import draws
from fairday.functions.numeric import clip, double_array_literal, round_double
from fairday.models import trees
from fairday.models.ensembles import BoostedRegressor
from fairday.models.learning import (
    is_large_count,
    to_feature_vector,
    fit_with_early_stopping,
    max_concurrent_fits,
    is_large,
    prepare_training_data,
    tree_settings,
)
from fairday.models.series_samples import SeriesSamples
from fairday.models.store import load_components, save_members
from fairday.models.trees import Trees
from fairday.models.trend import OFFSET_COLUMNS, Trend, fit_trends
from fairday.operators import features
from fairday.operators.features import SPEC, ForecastSpec, measure_columns
from fairday.operators.reshape import (
    with_pushdown_barrier,
    named,
    explode_measures,
    record,
)
from fairday.session import run_concurrently, materialize, stored
from fairday.sources.files import Folder

VALIDATION_FRACTION = 0.2
MAX_ROUNDS = 400

_BOOSTING_PARAMS = {
    measure: {"lossType": "squared", "stepSize": 0.15} for measure in MEASURES
} | {"rain_probability": {"lossType": "absolute", "stepSize": 0.6}}
_BOOSTING_TREE_PARAMS = tree_settings(depth=4, leaf_days=100, bins=32)
_INTERVAL_TREE_PARAMS = tree_settings(depth=3, leaf_days=100, bins=32) | {
    "minWeightFractionPerNode": 0.08
}
# Tree input features, as an MLlib vector and as a struct.
_TREE_FEATURE_COLUMNS = ("features", "tree_inputs")


def _target_scale(measure: str) -> float:
    """Return the scale of a measure's boosting target. With absolute loss, this is also the size of a full step."""
    low, high = INPUT_RANGES[measure]
    return (high - low) / 4


def _tree_input_columns(spec: ForecastSpec) -> tuple[str, ...]:
    return (*spec.input_columns, *measure_columns("trend"), *OFFSET_COLUMNS)


def _with_trend(rows: DataFrame, trend: Trend, spec: ForecastSpec) -> DataFrame:
    """Add the trend forecasts and assemble the tree features from the inputs, trend forecasts and city offsets."""
    columns = _tree_input_columns(spec)
    vector = to_feature_vector(F.expr(f"array({', '.join(columns)})"), len(columns))
    return trend.predict(rows).select(
        "*", vector, F.expr(f"struct({', '.join(columns)}) AS tree_inputs")
    )


@dataclass(frozen=True)
class Forecaster:
    """A fitted trend with one booster per measure.

    Prediction intervals use one tree per measure (``sorters``), with its ``error_quantiles`` by level and leaf.
    """

    NAME: ClassVar = "next-day-forecast"
    TASK: ClassVar = "multi-output regression with intervals"

    spec: ForecastSpec
    trend: Trend
    boosters: Sequence[Model | Trees]
    sorters: Sequence[Model | Trees] = ()
    error_quantiles: Sequence[Sequence[Sequence[float]]] = ()

    @property
    def FEATURES(self) -> tuple[str, ...]:
        return ("city", *self.spec.input_columns)

    def _boosted(self, rows: DataFrame) -> DataFrame:
        """Add ``<measure>_model`` to rows that already have the trend forecasts and ``features``."""
        scored = reduce(lambda df, booster: booster.transform(df), self.boosters, rows)
        forecasts = {
            f"{measure}_model": clip(
                F.col(f"{measure}_trend")
                + F.col(f"{measure}_boost") * _target_scale(measure),
                bounds,
            )
            for measure, bounds in INPUT_RANGES.items()
        }
        return scored.select(*rows.columns, *named(forecasts))

    def _with_quantiles(self, rows: DataFrame) -> DataFrame:
        rows_with_leaves = reduce(
            lambda df, tree: tree.transform(df), self.sorters, rows
        )
        quantiles = {
            f"{measure}_{name}": F.col(f"{measure}_model")
            + double_array_literal(by_leaf)[F.col(f"{measure}_leaf").cast("int")]
            for measure, by_level in zip(MEASURES, self.error_quantiles, strict=True)
            for name, by_leaf in zip(self.spec.quantiles, by_level, strict=True)
        }
        return rows_with_leaves.select(*rows.columns, *named(quantiles))

    def predict(self, samples: DataFrame, quantiles: bool = False) -> DataFrame:
        """Add ``<measure>_model``, clipped to the input range, and optionally unclipped ``<measure>_<quantile>``."""
        rows = self._boosted(
            _with_trend(self.trend.with_offsets(samples), self.trend, self.spec)
        )
        rows = rows.select(
            *samples.columns, *measure_columns("model"), *_TREE_FEATURE_COLUMNS
        )
        return (self._with_quantiles(rows) if quantiles else rows).drop(
            *_TREE_FEATURE_COLUMNS
        )

    def predict_ahead(
        self, histories: DataFrame, days: int, quantiles: bool = False
    ) -> DataFrame:
        """Return one row per history and ``day_no``, with ``target_date`` and each ``<measure>`` rounded as published.

        Each rounded forecast is fed back as the latest input. The recursion happens within a row, so it
        needs neither a shuffle nor a separate job per day.
        """
        rounded = {
            measure: round_double(F.col(f"{measure}_model"), 1) for measure in MEASURES
        }
        next_date = F.date_add("obs_date", 1)
        lag_pairs = list(pairwise(self.spec.history))
        shifted_cols = {
            f"{m}_{older}": F.col(f"{m}_{newer}")
            for m in MEASURES
            for newer, older in lag_pairs
        }
        shifted_cols |= {
            f"{measure}_today": value for measure, value in rounded.items()
        } | {"obs_date": next_date}
        interval_feature_cols = {
            "tree_inputs" if isinstance(tree, Trees) else "features"
            for tree in self.sorters
        }
        quantile_inputs = {
            name: F.col(name)
            for name in (*interval_feature_cols, *measure_columns("model"))
            if quantiles
        }

        rows = self.trend.with_offsets(histories.withColumn("origin", F.struct("*")))
        step_cols = [f"day_{day_no}" for day_no in range(1, days + 1)]
        for i, step_col in enumerate(step_cols):
            result = record(
                day_no=F.lit(i + 1), target_date=next_date, **rounded, **quantile_inputs
            ).alias(step_col)
            rows = self._boosted(
                _with_trend(
                    features.with_inputs(rows, self.spec), self.trend, self.spec
                )
            )
            rows = with_pushdown_barrier(
                rows.select(
                    "origin",
                    *OFFSET_COLUMNS,
                    *named(shifted_cols),
                    *step_cols[:i],
                    result,
                )
            )
        daily_forecasts = rows.select("origin.*", F.inline(F.array(*step_cols)))
        return (
            self._with_quantiles(daily_forecasts) if quantiles else daily_forecasts
        ).drop(*quantile_inputs)

    def save(self, folder: Folder) -> dict:
        trend, components = run_concurrently(
            folder.spark,
            [
                partial(self.trend.save, folder),
                partial(save_members, folder, "trees", [*self.boosters, *self.sorters]),
            ],
        )
        return {
            "spec": asdict(self.spec),
            "trend": trend,
            "trees": components,
            "error_quantiles": self.error_quantiles,
        }

    @classmethod
    def load(cls, folder: Folder, state: dict) -> "Forecaster":
        spec = ForecastSpec(
            tuple(state["spec"]["lags"]),
            state["spec"]["window"],
            tuple(state["spec"]["levels"]),
        )
        components = load_components(folder, state["trees"])
        num_boosters = len(MEASURES)
        return cls(
            spec,
            Trend.load(folder, state["trend"]),
            components[:num_boosters],
            components[num_boosters:],
            state["error_quantiles"],
        )


def _repartition_by_city(days: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Repartition by city, scaling up the input's partition count because each day appears in several samples."""
    num_partitions = max(
        days.sparkSession.sparkContext.defaultParallelism,
        (spec.reach + 2) * days.rdd.getNumPartitions(),
    )
    return days.repartition(num_partitions, "city")


def _select_sample_columns(samples: DataFrame, spec: ForecastSpec) -> DataFrame:
    return samples.select(
        *DAY_KEY, "dataset", *spec.input_columns, *features.TARGET_COLUMNS
    )


def build_compact_samples(
    days: DataFrame,
    calendar: Calendar = CALENDAR,
    spec: ForecastSpec = SPEC,
    reach: int = 0,
) -> DataFrame:
    """Build samples for persisting, keeping only the columns needed for training and evaluation."""
    return _select_sample_columns(
        features.samples(
            _repartition_by_city(days, spec), calendar, spec=spec, reach=reach
        ),
        spec,
    )


@contextmanager
def stored_samples(
    days: DataFrame, calendar: Calendar = CALENDAR, spec: ForecastSpec = SPEC
) -> Iterator[DataFrame]:
    """Yield the samples of :func:`build_compact_samples` for repeated passes within this context.

    For a large table, the samples would take several times the input's space, so the sorted daily series is
    persisted instead and each pass builds the samples on the fly.
    """
    with _samples_and_series(days, calendar, spec) as (samples, _):
        yield samples


@contextmanager
def _samples_and_series(
    days: DataFrame, calendar: Calendar, spec: ForecastSpec
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    if not is_large(days):
        with stored(build_compact_samples(days, calendar, spec)) as samples:
            yield samples, None
        return
    with stored(features.city_series(days)) as series:
        yield _select_sample_columns(
            features.samples(series, calendar, spec=spec), spec
        ), series


def _is_validation(day: Column | str = "obs_date") -> Column:
    return draws.uniform("held back", SEED, "city", day) < VALIDATION_FRACTION


def _boosting_target_and_params(measure: str) -> tuple[Column, dict]:
    """Return the scaled trend residual and the parameters of the booster fitted to it."""
    residual = (F.col(f"{measure}_next") - F.col(f"{measure}_trend")) / _target_scale(
        measure
    )
    return residual, _BOOSTING_TREE_PARAMS | _BOOSTING_PARAMS[measure] | {
        "maxIter": MAX_ROUNDS,
        "predictionCol": f"{measure}_boost",
    }


def _fit_booster(rows: DataFrame, measure: str) -> Model:
    residual, params = _boosting_target_and_params(measure)
    return fit_with_early_stopping(
        BoostedRegressor,
        rows.withColumn("target", residual),
        _is_validation(),
        **params,
    )


def _forecast_error(measure: str) -> Column:
    return F.col(f"{measure}_next") - F.col(f"{measure}_model")


def _fit_intervals(
    forecasts: DataFrame, measure: str, levels: Sequence[float]
) -> tuple[Model, list[list[float]]]:
    error = _forecast_error(measure)
    estimator = DecisionTreeRegressor(
        **_INTERVAL_TREE_PARAMS,
        predictionCol=f"{measure}_spread",
        leafCol=f"{measure}_leaf",
    )
    interval_tree = estimator.fit(forecasts.withColumn("target", F.abs(error)))
    leaf_quantiles = (
        interval_tree.transform(forecasts)
        .groupBy(f"{measure}_leaf")
        .agg(F.percentile_approx(error, list(levels)))
    )
    return interval_tree, [
        list(by_leaf)
        for by_leaf in zip(
            *(quantiles for _, quantiles in sorted(leaf_quantiles.collect()))
        )
    ]


def _fit_large(
    rows: DataFrame,
    first: Trend,
    trend: Trend,
    spec: ForecastSpec,
    intervals: bool,
    series: SeriesSamples | None,
) -> Forecaster:
    """Fit the trees for all four measures in shared passes over ``rows``, the samples scored by the ``first`` trend."""
    input_cols = _tree_input_columns(spec)
    objectives = [_boosting_target_and_params(measure) for measure in MEASURES]
    matrices = series and series.for_boosting(
        first, [_target_scale(measure) for measure in MEASURES]
    )
    model = Forecaster(
        spec,
        trend,
        trees.fit(
            rows, first.samples, input_cols, objectives, _is_validation(), matrices
        ),
    )
    if not intervals:
        return model
    forecasts = model._boosted(rows.filter(_is_validation()))
    error_objectives = [
        (F.abs(_forecast_error(measure)), _INTERVAL_TREE_PARAMS) for measure in MEASURES
    ]
    fitted_trees = trees.fit(
        forecasts,
        trend.samples - first.samples,
        [f"tree_inputs.{name}" for name in input_cols],
        error_objectives,
    )
    interval_trees = [
        tree.numbering(f"{measure}_leaf")
        for measure, tree in zip(MEASURES, fitted_trees, strict=True)
    ]
    rows_with_leaves = reduce(
        lambda df, tree: tree.transform(df), interval_trees, forecasts
    )
    errors = explode_measures(
        rows_with_leaves,
        [],
        lambda measure: {
            "leaf": F.col(f"{measure}_leaf"),
            "error": _forecast_error(measure),
        },
    )
    leaf_quantiles = sorted(
        errors.groupBy("measure", "leaf")
        .agg(F.percentile_approx("error", list(spec.levels)))
        .collect()
    )
    quantile_tables = (
        [
            quantiles
            for leaf_measure, _, quantiles in leaf_quantiles
            if leaf_measure == measure
        ]
        for measure in MEASURES
    )
    return replace(
        model,
        sorters=interval_trees,
        error_quantiles=[list(map(list, zip(*table))) for table in quantile_tables],
    )


def fit_samples(
    samples: DataFrame,
    spec: ForecastSpec = SPEC,
    intervals: bool = True,
    series: SeriesSamples | None = None,
) -> Forecaster:
    """Fit a forecaster on persisted samples.

    If given, ``series`` must represent the same samples; the most expensive passes read it instead.
    """
    spark = samples.sparkSession
    filters = [~_is_validation(), F.lit(True)]
    initial_trend, final_trend = (
        series.fit_trends()
        if series
        else fit_trends(samples, spec.input_columns, filters)
    )
    rows = _with_trend(initial_trend.with_offsets(samples), initial_trend, spec)
    if is_large_count(final_trend.samples):
        return _fit_large(rows, initial_trend, final_trend, spec, intervals, series)
    rows = prepare_training_data(
        rows.select(*DAY_KEY, "features", *measure_columns("trend", "next")),
        order=["temperature_trend"],
    )
    model = Forecaster(
        spec,
        final_trend,
        run_concurrently(spark, (partial(_fit_booster, rows, m) for m in MEASURES)),
    )
    if not intervals:
        return model
    validation_df = rows.filter(_is_validation())
    forecasts = materialize(
        model._boosted(rows if validation_df.isEmpty() else validation_df)
    )
    interval_fits = run_concurrently(
        spark, (partial(_fit_intervals, forecasts, m, spec.levels) for m in MEASURES)
    )
    return replace(
        model,
        sorters=[tree for tree, _ in interval_fits],
        error_quantiles=[table for _, table in interval_fits],
    )


def fit(
    days: DataFrame,
    calendar: Calendar = CALENDAR,
    spec: ForecastSpec = SPEC,
    intervals: bool = True,
) -> Forecaster:
    """Fit a forecaster on all samples built from ``days``."""
    with _samples_and_series(days, calendar, spec) as (samples, series):
        series_samples = (
            None
            if series is None
            else SeriesSamples(series, calendar, spec, _is_validation)
        )
        return fit_samples(samples, spec, intervals, series_samples)


def fit_walk_forward(
    samples: DataFrame, years: Sequence[int], spec: ForecastSpec = SPEC
) -> dict[int, Forecaster]:
    """Fit one point forecaster per year on all earlier samples, skipping years with no test or training samples."""
    year = F.year("obs_date")
    available_years = sorted(
        row[0] for row in samples.select(year).distinct().collect()
    )
    test_years = [test_year for test_year in years if test_year in available_years[1:]]
    fit_tasks = (
        partial(fit_samples, samples.filter(year < test_year), spec, intervals=False)
        for test_year in test_years
    )
    return dict(
        zip(
            test_years,
            run_concurrently(
                samples.sparkSession, fit_tasks, max_concurrent_fits(samples)
            ),
            strict=True,
        )
    )


def backtest(models_by_year: Mapping[int, Forecaster], samples: DataFrame) -> DataFrame:
    """Forecast each year's samples with that year's model, dropping years that have no model."""
    empty_df = samples.limit(0).withColumns(
        dict.fromkeys(measure_columns("model"), F.lit(0.0))
    )
    forecasts = (
        model.predict(samples.filter(F.year("obs_date") == year))
        for year, model in models_by_year.items()
    )
    return reduce(DataFrame.unionByName, forecasts, empty_df)


def predict_quantile_rows(model: Forecaster, samples: DataFrame) -> DataFrame:
    """Return one row per sample and measure with ``today``, next-day ``actual``, clipped ``predicted`` and quantiles."""
    suffixes = {"today": "today", "actual": "next", "predicted": "model"} | {
        name: name for name in model.spec.quantiles
    }
    return explode_measures(
        model.predict(samples, quantiles=True),
        DAY_KEY,
        lambda measure: {
            name: F.col(f"{measure}_{suffix}") for name, suffix in suffixes.items()
        },
    )
