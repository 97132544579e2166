"""Jobs that train, evaluate and publish the four models.

Holdout data is only scored, never used for fitting. Fixed-size results go into the model card; results
that grow with the number of cities are stored alongside it as report tables.
"""

import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.config import CALENDAR, DAY_KEY, MEASURES, TRAINING, Calendar
from fairday.jobs import datasets
from fairday.jobs.publishing import Trained, publish
from fairday.models import (
    classifier,
    forecast_checks,
    forecaster,
    regressor,
    weather_types,
)
from fairday.models.classifier import CalibrationTrial, Classifier, ClassifierSettings
from fairday.models.clustering import (
    QUICK_KMEANS_SETTINGS,
    KMEANS_SETTINGS,
    TYPE_COUNTS,
    Clustering,
    KMeansSettings,
    get_chosen_candidate,
)
from fairday.models.forecaster import Forecaster
from fairday.models.learning import is_large, materialise_result
from fairday.models.recommender import Recommender
from fairday.models.regressor import Regressor, RegressorSettings
from fairday.models.store import ModelStore, Storable
from fairday.models.weather_types import WeatherTypes
from fairday.operators import (
    backtests,
    bootstrap,
    classification,
    features,
    intervals,
    labels,
    regression,
)
from fairday.operators.features import ForecastSpec
from fairday.operators.slices import worst_and_best
from fairday.operators.validation import Fingerprint, require_valid
from fairday.session import run_concurrently, materialize

log = logging.getLogger(__name__)

# The classifier comes first because the forecaster and weather type reports depend on it.
ALL_MODELS = (Classifier, Forecaster, Regressor, WeatherTypes)

_SPLIT_KEY = ("side",)


@dataclass(frozen=True)
class TrainingSettings:
    calendar: Calendar = CALENDAR
    category: ClassifierSettings = classifier.SETTINGS
    comfort: RegressorSettings = regressor.SETTINGS
    forecast: ForecastSpec = features.SPEC
    types: KMeansSettings = KMEANS_SETTINGS
    git_sha: str | None = None
    dataset_path: str | None = None


SETTINGS = TrainingSettings()


def train(
    days: DataFrame,
    store: ModelStore,
    kinds: Sequence[type[Storable]] = ALL_MODELS,
    settings: TrainingSettings = SETTINGS,
) -> DataFrame:
    """Train and publish the requested models on one validated dataset, and return their registry entries.

    Labels and comfort scores are generated from the labelling rules if ``days`` does not contain them. The
    models are fitted concurrently; reports that depend on the classifier run afterwards.
    """
    fingerprint = _validate_and_fingerprint(days, settings)
    days = _ensure_labels(days)
    trainers = {
        Classifier: train_classifier,
        Forecaster: train_forecaster,
        Regressor: train_regressor,
        WeatherTypes: train_weather_types,
    }
    results = _run(
        store.spark,
        {kind: partial(trainer, days, settings) for kind, trainer in trainers.items()},
        kinds,
    )
    latest_classifier = results.get(Classifier) or store.load_if_saved(Classifier)
    report_tasks = {
        kind: partial(
            add_report,
            results.get(kind),
            days,
            settings,
            latest_classifier and latest_classifier.model,
        )
        for kind, add_report in {
            Forecaster: _with_recommendation_agreement,
            WeatherTypes: _with_weather_type_profiles,
        }.items()
    }
    results |= _run(store.spark, report_tasks, kinds)
    return publish(
        store,
        [results[kind] for kind in ALL_MODELS if kind in kinds],
        fingerprint,
        settings.git_sha,
    )


def train_quickly(
    days: DataFrame,
    store: ModelStore,
    kinds: Sequence[type[Storable]] = ALL_MODELS,
    settings: TrainingSettings = SETTINGS,
) -> DataFrame:
    """Train and publish one model of each kind, skipping model selection, random restarts and reports."""
    fingerprint = _validate_and_fingerprint(days, settings)
    training = days.filter(settings.calendar.is_training())
    labelled = labels.with_targets(training)
    fit_tasks = {
        Classifier: partial(classifier.fit_quick, labelled),
        Forecaster: partial(
            forecaster.fit, training, settings.calendar, settings.forecast
        ),
        Regressor: partial(regressor.fit_quick, labelled),
        WeatherTypes: partial(weather_types.fit_best, training, QUICK_KMEANS_SETTINGS),
    }
    results = [
        Trained(model, params={"quick": True})
        for model in _run(store.spark, fit_tasks, kinds).values()
    ]
    return publish(store, results, fingerprint, settings.git_sha)


def train_from_hourly(
    hourly: DataFrame,
    cities: DataFrame,
    output_dir: str,
    settings: TrainingSettings = SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Build and label the training and holdout datasets, then publish all four models to ``output_dir/models``.

    Existing datasets are reused unless ``force`` is set. Returns the labelled holdout data with predictions
    from the reloaded models and a ``training_days`` count.
    """
    calendar = settings.calendar
    store = ModelStore(hourly.sparkSession, f"{output_dir}/models")
    combined = datasets.build_datasets(
        hourly, cities, output_dir, (calendar.training, calendar.holdout), force
    )
    days = materialise_result(combined.drop("dataset"), combined)
    entries = train(
        days, store, settings=replace(settings, dataset_path=f"{output_dir}/{TRAINING}")
    )
    scored = Recommender.load(store).score(
        labels.with_targets(days.filter(calendar.is_holdout()))
    )
    return scored.withColumn(
        "training_days", F.lit(entries.first().dataset.row_count).cast("bigint")
    )


def _validate_and_fingerprint(
    days: DataFrame, settings: TrainingSettings
) -> Fingerprint:
    """Validate and fingerprint the training data. The path defaults to the common prefix of the input files."""
    common_parts = os.path.commonprefix([path.split("/") for path in days.inputFiles()])
    fingerprint = require_valid(days.filter(settings.calendar.is_training()), TRAINING)
    return replace(
        fingerprint, path=settings.dataset_path or "/".join(common_parts) or None
    )


def _ensure_labels(days: DataFrame) -> DataFrame:
    """Add any missing target columns, materializing them for large tables to avoid recomputation on every pass."""
    labelled = labels.with_targets(days)
    return (
        materialise_result(labelled, days)
        if labelled.columns != days.columns and is_large(days)
        else labelled
    )


def _run(
    spark: SparkSession, tasks: dict[type, Callable], kinds: Sequence[type]
) -> dict:
    """Run the tasks for the requested model kinds concurrently and return the results keyed by kind."""
    selected_tasks = {kind: task for kind, task in tasks.items() if kind in kinds}
    return dict(
        zip(
            selected_tasks,
            run_concurrently(spark, selected_tasks.values()),
            strict=True,
        )
    )


def _collect_card_sections(
    spark: SparkSession, **builders: Callable[[], DataFrame | list[dict]]
) -> dict[str, list[dict]]:
    """Compute and collect model card sections concurrently. Each has a small, fixed number of rows."""

    def collect_section(builder: Callable[[], DataFrame | list[dict]]) -> list[dict]:
        result = builder()
        return (
            [row.asDict(recursive=True) for row in result.collect()]
            if isinstance(result, DataFrame)
            else result
        )

    results = run_concurrently(
        spark, (partial(collect_section, builder) for builder in builders.values())
    )
    return dict(zip(builders, results, strict=True))


def _find_first_value(rows: list[dict], column: str, **filters: object) -> object:
    """Return ``column`` from the first row matching ``filters``, or None if none match (e.g. no holdout data)."""
    return next((row[column] for row in rows if filters.items() <= row.items()), None)


def _union_test_and_holdout(
    split: DataFrame, days: DataFrame, calendar: Calendar
) -> DataFrame:
    test = split.filter(F.isnull("fold")).drop("fold", "part")
    holdout = days.filter(calendar.is_holdout()).select(test.columns)
    return test.withColumn("side", F.lit("test")).unionByName(
        holdout.withColumn("side", F.lit("holdout"))
    )


def train_classifier(days: DataFrame, settings: TrainingSettings = SETTINGS) -> Trained:
    """Select a model by cross-validation, calibrate it if that helps, evaluate it, and refit on all training data."""
    options = settings.category
    training = days.filter(settings.calendar.is_training())
    split = classifier.split_days(training, options)
    out_of_fold = classifier.cross_validate(split, options)
    comparison = classifier.compare(out_of_fold)
    best_candidate, *other_candidates = (row["candidate"] for row in comparison)
    runner_up = other_candidates[0] if other_candidates else "prior"

    train_split = split.filter(F.isnotnull("fold"))
    best_candidate_scores = out_of_fold.filter(
        F.col("candidate") == best_candidate
    ).drop("candidate", "fold")
    eval_model, challenger, final_model, curves = run_concurrently(
        days.sparkSession,
        [
            lambda: classifier.fit(best_candidate, train_split, options),
            lambda: classifier.fit(runner_up, train_split, options),
            lambda: classifier.fit(best_candidate, split, options),
            lambda: classifier.fit_calibration_curves(best_candidate_scores),
        ],
    )
    trial = CalibrationTrial.run(eval_model, curves, split.filter(F.isnull("fold")))
    if trial.adopted:
        # The evaluation model was not fitted on the test split, so every training row now has an out-of-fold score.
        all_scores = best_candidate_scores.unionByName(trial.uncalibrated())
        eval_model = replace(eval_model, curves=curves)
        final_model = replace(
            final_model, curves=classifier.fit_calibration_curves(all_scores)
        )
    eval_data = _union_test_and_holdout(split, days, settings.calendar)
    scored = materialise_result(
        classifier.score_with_challenger(eval_model, challenger, eval_data), split
    )
    slices = classification.slices(scored, _SPLIT_KEY)
    card = _build_classifier_card(eval_model, trial, scored, slices, training)
    metrics = {
        **{
            f"test_{name}": _find_first_value(card["summary"], name, side="test")
            for name in ("accuracy", "macro_f1", "log_loss")
        },
        "test_ece": _find_first_value(card["reliability"], "ece", side="test"),
        "holdout_accuracy": _find_first_value(
            card["summary"], "accuracy", side="holdout"
        ),
        "bayes_limit": _find_first_value(card["labels"], "bayes_accuracy", side="test"),
        "log_loss_before_calibration": trial.loss_before,
        "log_loss_after_calibration": trial.loss_after,
    }
    params = {
        "selected_model": best_candidate,
        "runner_up": runner_up,
        "calibrated": trial.adopted,
        "seed": options.split.seed,
    }
    return Trained(
        final_model,
        metrics,
        params,
        {"comparison": comparison, **card},
        {"slices": slices},
    )


def _build_classifier_card(
    model: Classifier,
    trial: CalibrationTrial,
    scored: DataFrame,
    slices: DataFrame,
    training: DataFrame,
) -> dict[str, list[dict]]:
    """Build the model card from the test and holdout metrics and the label balance of every split."""
    eval_data = scored.select(*DAY_KEY, *MEASURES, "label", "side")
    all_splits = eval_data.unionByName(
        training.withColumn("side", F.lit(TRAINING)).select(eval_data.columns)
    )
    return _collect_card_sections(
        scored.sparkSession,
        permutation_importance=lambda: classifier.permutation_importance(
            model, eval_data.filter(F.col("side") == "test")
        ),
        summary=lambda: classification.summary(scored, _SPLIT_KEY),
        intervals=lambda: bootstrap.classification_intervals(scored, _SPLIT_KEY),
        confusion=lambda: classification.confusion_matrix(scored, _SPLIT_KEY),
        per_class=lambda: classification.per_class_metrics(scored, _SPLIT_KEY),
        reliability=lambda: classification.reliability(scored, _SPLIT_KEY),
        significance=lambda: classification.mcnemar(scored, _SPLIT_KEY),
        slice_extremes=lambda: worst_and_best(slices, _SPLIT_KEY),
        calibration=trial.reliability,
        labels=lambda: labels.label_balance(all_splits, _SPLIT_KEY),
    )


def train_regressor(days: DataFrame, settings: TrainingSettings = SETTINGS) -> Trained:
    """Select a model by cross-validation, evaluate it against the noise floor, and refit on all training data."""
    options = settings.comfort
    calendar = settings.calendar
    split = regressor.split_days(days.filter(calendar.is_training()), options)
    comparison = regressor.compare(split, options)
    best_candidate = comparison[0]["candidate"]
    fit_tasks = (
        partial(regressor.fit, best_candidate, df, options)
        for df in (split.filter(F.isnotnull("fold")), split)
    )
    eval_model, final_model = run_concurrently(days.sparkSession, fit_tasks)
    scored = materialise_result(
        eval_model.score(_union_test_and_holdout(split, days, calendar)), split
    )
    slices = regression.slices(scored, _SPLIT_KEY)
    card = _collect_card_sections(
        days.sparkSession,
        mae_interval=lambda: bootstrap.mae_interval(scored, _SPLIT_KEY),
        summary=lambda: regression.summary(scored, _SPLIT_KEY),
        bands=lambda: regression.bands(scored, _SPLIT_KEY),
        slice_extremes=lambda: worst_and_best(slices, _SPLIT_KEY),
        noise_floor=lambda: labels.noise_floor(
            days.withColumn("dataset", calendar.dataset()), ["dataset"]
        ),
    )
    metrics = {
        **{
            f"test_{name}": _find_first_value(card["summary"], name, side="test")
            for name in ("mae", "rmse", "r2")
        },
        "holdout_mae": _find_first_value(card["summary"], "mae", side="holdout"),
        "noise_floor_mae": _find_first_value(
            card["noise_floor"], "mae", dataset=TRAINING
        ),
    }
    params = {"selected_model": best_candidate, "seed": options.split.seed}
    return Trained(
        final_model,
        metrics,
        params,
        {"comparison": comparison, **card},
        {"slices": slices},
    )


def train_forecaster(days: DataFrame, settings: TrainingSettings = SETTINGS) -> Trained:
    """Backtest the forecaster yearly against both baselines, fit on all training data, and evaluate on the holdout."""
    calendar = settings.calendar
    spec = settings.forecast
    methods = forecast_checks.METHODS
    with forecaster.stored_samples(days, calendar, spec) as samples:
        training = samples.filter(calendar.is_training())

        def run_backtest() -> DataFrame:
            yearly_models = forecaster.fit_walk_forward(
                training, calendar.backtest_years, spec
            )
            return materialize(forecast_checks.fold_errors(yearly_models, training))

        model, fold_errors = run_concurrently(
            days.sparkSession,
            [partial(forecaster.fit_samples, training, spec), run_backtest],
        )
        quantiles = forecaster.predict_quantile_rows(
            model, samples.filter(calendar.is_holdout())
        )
        card = _collect_card_sections(
            days.sparkSession,
            folds=lambda: fold_errors,
            backtest=lambda: backtests.fold_summary(fold_errors, methods),
            holdout=lambda: forecast_checks.holdout_errors(model, samples),
            holdout_intervals=lambda: intervals.quantile_quality(
                quantiles, [], spec.quantiles
            ),
        )
    metrics = {
        "walk_forward_temperature_mae": _find_first_value(
            card["backtest"], "model_mean", measure="temperature"
        ),
        "walk_forward_rain_mae": _find_first_value(
            card["backtest"], "model_mean", measure="rain_probability"
        ),
        "improvement_over_persistence": {
            row["measure"]: row["improvement"] for row in card["backtest"]
        },
        "holdout_temperature_mae": _find_first_value(
            card["holdout"], "mae_model", measure="temperature"
        ),
    }
    return Trained(
        model,
        metrics,
        {"backtest_years": calendar.backtest_years, **asdict(spec)},
        card,
    )


def _with_recommendation_agreement(
    trained: Trained,
    days: DataFrame,
    settings: TrainingSettings,
    recommender: Classifier | None,
) -> Trained:
    """Add a model card section reporting how often holdout forecasts produce the correct recommendation."""
    if recommender is None:
        return replace(trained, card={**trained.card, "agreement": []})
    with forecaster.stored_samples(
        days, settings.calendar, settings.forecast
    ) as samples:
        holdout = trained.model.predict(
            backtests.holdout_with_baselines(samples, by_city=False)
        )
        compute_agreement = partial(
            forecast_checks.recommendation_agreement, holdout, recommender
        )
        return replace(
            trained,
            card={
                **trained.card,
                **_collect_card_sections(
                    days.sparkSession, agreement=compute_agreement
                ),
            },
        )


def train_weather_types(
    days: DataFrame, settings: TrainingSettings = SETTINGS
) -> Trained:
    """Select the number of weather type clusters by silhouette score and check their stability across seeds."""
    clustering = Clustering(
        days.filter(settings.calendar.is_training()), settings.types
    )
    with clustering.on_one_grid():
        candidates = clustering.choices()
        best_candidate = get_chosen_candidate(candidates)
        stability = clustering.stability(best_candidate["k"])
    if not stability[0]["stable"]:
        log.warning(
            "The weather types depend on the seed: adjusted Rand index %.2f",
            stability[0]["rand_min"],
        )
    metrics = {
        "n_clusters": best_candidate["k"],
        "silhouette": best_candidate["silhouette"],
        "davies_bouldin": best_candidate["davies_bouldin"],
        "stability_ari_min": stability[0]["rand_min"],
    }
    model = WeatherTypes.named(
        days.sparkSession, clustering.scaling, best_candidate["centres"]
    )
    params = {"type_counts": list(TYPE_COUNTS), **asdict(settings.types)}
    return Trained(
        model, metrics, params, {"choices": candidates, "stability": stability}
    )


def _with_weather_type_profiles(
    trained: Trained,
    days: DataFrame,
    settings: TrainingSettings,
    recommender: Classifier | None,
) -> Trained:
    """Add weather type profiles to the model card. Without a classifier, category distributions use the labels."""
    training = days.filter(settings.calendar.is_training())
    holdout = days.filter(settings.calendar.is_holdout())
    classified = (
        recommender.score(training)
        if recommender
        else training.withColumn("category", F.col("label"))
    )
    return replace(
        trained,
        card={
            **trained.card,
            "types": weather_types.build_type_profiles(
                trained.model, classified, holdout
            ),
        },
    )
