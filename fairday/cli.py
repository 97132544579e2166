"""Command-line interface: ``python -m fairday COMMAND --tables FOLDER --output FOLDER``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR, HOLDOUT, TRAINING, Calendar
from fairday.jobs import (
    datasets,
    deliveries,
    forecasting,
    logs,
    monitoring,
    planning,
    scoring,
    training,
)
from fairday.jobs.registry import Registry
from fairday.models.classifier import Classifier
from fairday.models.store import FeatureMismatchError, ModelStore
from fairday.operators.features import SPEC, ForecastSpec
from fairday.operators.intervals import MAX_DAYS_AHEAD
from fairday.operators.validation import InvalidDatasetError
from fairday.plans import catalog, studies
from fairday.session import build_session
from fairday.sources import text_files
from fairday.sources.commits import Table
from fairday.sources.datasets import read_dataset, read_datasets
from fairday.sources.tables import read_table, create_small_dataframe
from fairday.streaming.logs import DailyUsage, LiveDrift, RateWindows, SharedPlanLookup
from fairday.streaming.scoring import RequestScoring
from fairday.streaming.weather import DailyRollup, LatestFeatures

_MODELS = {model_cls.NAME: model_cls for model_cls in training.ALL_MODELS}
_TEXT_FILE_READERS = {
    "dataset_lines": lambda run, files: text_files.read_dataset_files(run.spark, files),
    "prediction_log": lambda run, files: text_files.read_log_files(run.spark, files),
    "access_log": lambda run, files: text_files.read_access_log_files(
        run.spark, files, f"{run.output}/broken_calls"
    ),
}
_STREAMS = {
    "daily-rollup": lambda run: DailyRollup(run.spark, run.stream_output),
    "latest-features": lambda run: LatestFeatures(run.spark, run.stream_output),
    "daily-usage": lambda run: DailyUsage(run.spark, run.stream_output),
    "live-drift": lambda run: LiveDrift(
        run.spark, run.stream_output, run.days(), run.calendar, run.classifier()
    ),
    "rate-windows": lambda run: RateWindows(run.spark, run.stream_output),
    "shared-plans": lambda run: SharedPlanLookup(run.spark, run.stream_output),
    "request-scoring": lambda run: RequestScoring(
        run.spark, run.stream_output, run.store
    ),
}


@dataclass(frozen=True)
class Run:
    """The SparkSession for one CLI invocation, and the inputs and outputs resolved from its options."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def output(self) -> str:
        return self.options.output

    @property
    def stream_output(self) -> str:
        return f"{self.output}/streams/{self.options.name}"

    @property
    def calendar(self) -> Calendar:
        return Calendar(run_date=self.options.run_date)

    @property
    def store(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.output}/models")

    def table(self, name: str) -> DataFrame:
        if name in _TEXT_FILE_READERS and getattr(self.options, "files", None):
            return _TEXT_FILE_READERS[name](self, self.options.files)
        return read_table(self.spark, self.options.tables, name)

    def days(self) -> DataFrame:
        return (
            read_datasets(self.spark, self.options.days)
            if self.options.days
            else self.table("daily_weather")
        )

    def forecast_spec(self) -> ForecastSpec:
        return ForecastSpec(
            tuple(self.options.lags), self.options.window, tuple(self.options.levels)
        )

    def training_settings(self) -> training.TrainingSettings:
        return training.TrainingSettings(
            self.calendar, forecast=self.forecast_spec(), git_sha=self.options.git_sha
        )

    def classifier(self) -> Classifier | None:
        saved = self.store.load_if_saved(Classifier)
        return saved.model if saved else None


Option = tuple[str, dict]
Command = Callable[[Run], DataFrame]

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}
_COMMON_OPTIONS: Sequence[Option] = (
    (
        "--tables",
        {"default": "tables", "help": "folder of the input tables, each NAME.parquet"},
    ),
    (
        "--output",
        {
            "default": "output",
            "help": "folder of everything that jobs write, models included",
        },
    ),
    (
        "--run-date",
        {
            "type": date.fromisoformat,
            "default": CALENDAR.run_date,
            "help": "today; %(default)s by default",
        },
    ),
    ("--master", {"help": "Spark master; by default spark-submit decides"}),
    ("--rows", {"type": int, "default": 20, "help": "rows of the result to print"}),
)
_FILES_OPTION: Option = (
    "--files",
    {
        "nargs": "+",
        "help": "read these text files and not the table; for a log, all of them",
    },
)
_CITIES_OPTION: Option = (
    "--cities",
    {"nargs": "+", "help": "only these listed cities"},
)
_DAYS_OPTION: Option = (
    "--days",
    {"nargs": "+", "help": "read these daily datasets and not daily_weather"},
)
_FORCE_OPTION: Option = (
    "--force",
    {"action": "store_true", "help": "rebuild a dataset that exists"},
)
_GIT_SHA_OPTION: Option = (
    "--git-sha",
    {"help": "the code version to record with the run"},
)
_FORECAST_SPEC_OPTIONS: Sequence[Option] = (
    (
        "--lags",
        {
            "nargs": "+",
            "type": int,
            "default": SPEC.lags,
            "help": "earlier rows that the forecaster sees",
        },
    ),
    (
        "--window",
        {"type": int, "default": SPEC.window, "help": "rows of its rolling mean"},
    ),
    (
        "--levels",
        {
            "nargs": "+",
            "type": float,
            "default": SPEC.levels,
            "help": "its quantile levels",
        },
    ),
)


def _command(*options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@_command(
    ("name", {"choices": list(catalog.get_queries())}),
    (
        "--save",
        {
            "choices": ["parquet", "json", "csv"],
            "help": "also write the result in this format",
        },
    ),
)
def query(run: Run) -> DataFrame:
    """Run one of the named queries; these always use the default calendar."""
    result_df = catalog.get_queries()[run.options.name](run.spark, run.options.tables)
    if not run.options.save:
        return result_df
    table = Table(run.spark, f"{run.output}/{run.options.name}", run.options.save)
    table.replace(result_df)
    return table.read()


@_command(
    ("table", {"help": "the table's path within the output folder"}),
    (
        "--paths",
        {
            "action": "store_true",
            "help": "print the folders that other programs should read instead",
        },
    ),
)
def show(run: Run) -> DataFrame:
    """Print a table that a job wrote."""
    table = Table(run.spark, f"{run.output}/{run.options.table}")
    if run.options.paths:
        return create_small_dataframe(
            run.spark, [{"path": path} for path in table.data_paths()], "path string"
        )
    return table.read()


@_command(
    ("--only", {"choices": [TRAINING, HOLDOUT], "help": "build just this dataset"}),
    _FORCE_OPTION,
)
def build_datasets(run: Run) -> DataFrame:
    """Build the training and holdout datasets from hourly weather."""
    periods = [
        p
        for p in (run.calendar.training, run.calendar.holdout)
        if run.options.only in (None, p.name)
    ]
    hourly_df = run.table("hourly_weather")
    cities_df = run.table("cities")
    return datasets.build_datasets(
        hourly_df, cities_df, run.output, periods, run.options.force
    )


@_command(
    ("--dataset", {"choices": [TRAINING, HOLDOUT], "default": TRAINING}),
    (
        "--days",
        {
            "nargs": "+",
            "help": "start from these daily datasets and not from the built one",
        },
    ),
)
def resume_build(run: Run) -> DataFrame:
    """Upsert the fetched days of unfinished cities into a dataset."""
    existing_df = run.days() if run.options.days else None
    period = getattr(run.calendar, run.options.dataset)
    return datasets.resume_build(
        existing_df,
        run.table("hourly_weather"),
        run.table("cities"),
        run.output,
        period,
    )


@_command(_FILES_OPTION)
def validate_files(run: Run) -> DataFrame:
    """Report the errors and warnings of delivered CSV datasets."""
    return deliveries.validate_files(run.table("dataset_lines"), run.output)


@_command(_FILES_OPTION)
def load_files(run: Run) -> DataFrame:
    """Load the delivered CSV datasets that pass validation."""
    return deliveries.load_files(run.table("dataset_lines"), run.output)


@_command(_FILES_OPTION, _DAYS_OPTION)
def upsert_files(run: Run) -> DataFrame:
    """Merge the valid rows of delivered CSV datasets into the stored days."""
    return deliveries.upsert_files(run.table("dataset_lines"), run.days(), run.output)


@_command(
    _DAYS_OPTION,
    ("--models", {"nargs": "+", "choices": list(_MODELS), "default": list(_MODELS)}),
    ("--quick", {"action": "store_true", "help": "skip model selection and reports"}),
    _GIT_SHA_OPTION,
    *_FORECAST_SPEC_OPTIONS,
)
def train(run: Run) -> DataFrame:
    """Train, evaluate, save and register models."""
    job = training.train_quickly if run.options.quick else training.train
    entries_df = job(
        run.days(),
        run.store,
        [_MODELS[name] for name in run.options.models],
        run.training_settings(),
    )
    return entries_df.select("model_name", "version_no", "metrics")


@_command(_FORCE_OPTION, _GIT_SHA_OPTION, *_FORECAST_SPEC_OPTIONS)
def train_from_hourly(run: Run) -> DataFrame:
    """Build the datasets, train all four models on them, and score the holdout days."""
    hourly_df = run.table("hourly_weather")
    cities_df = run.table("cities")
    return training.train_from_hourly(
        hourly_df, cities_df, run.output, run.training_settings(), run.options.force
    )


@_command(
    *_FORECAST_SPEC_OPTIONS,
    ("--test-year", {"type": int, "default": CALENDAR.backtest_years[-1]}),
)
def compare_forecasters(run: Run) -> DataFrame:
    """Backtest a forecaster with the given lags, window and levels beside the default one."""
    specs = {"default": SPEC, "given": run.forecast_spec()}
    return studies.compare_forecast_settings(
        run.spark, run.options.tables, specs, run.options.test_year
    )


@_command()
def record_runs(run: Run) -> DataFrame:
    """Record the runs of model_runs in the registry."""
    registry = Registry(run.spark, run.store.folder)
    registry.record(run.table("model_runs"))
    return registry.listing()


@_command(("--history", {"metavar": "MODEL", "help": "list all runs of this model"}))
def models(run: Run) -> DataFrame:
    """List the latest registered version of each model."""
    registry = Registry(run.spark, run.store.folder)
    runs_df = (
        registry.history(run.options.history)
        if run.options.history
        else registry.latest()
    )
    return runs_df.select("model_name", "version", "created_at", "artifact", "metrics")


@_command(_DAYS_OPTION)
def score_days(run: Run) -> DataFrame:
    """Score stored days with the saved models."""
    return scoring.score_days(run.days(), run.store, run.output)


@_command()
def answer_requests(run: Run) -> DataFrame:
    """Answer and log new prediction requests."""
    return scoring.answer_requests(run.table("predict_requests"), run.store, run.output)


def _forecast_inputs(run: Run) -> tuple:
    cities_df = run.table("cities")
    if run.options.cities:
        cities_df = forecasting.select_cities(cities_df, run.options.cities)
    return run.table("hourly_weather"), cities_df, run.store, run.output, run.calendar


@_command(_CITIES_OPTION)
def forecast_tomorrow(run: Run) -> DataFrame:
    """Forecast every city's next day."""
    return forecasting.forecast_tomorrow(*_forecast_inputs(run))


@_command(
    _CITIES_OPTION,
    (
        "--ahead",
        {
            "type": int,
            "choices": range(1, MAX_DAYS_AHEAD + 1),
            "default": MAX_DAYS_AHEAD,
        },
    ),
)
def forecast_week(run: Run) -> DataFrame:
    """Forecast every city's next days."""
    return forecasting.forecast_week(*_forecast_inputs(run), run.options.ahead)


@_command(_CITIES_OPTION)
def rank_cities(run: Run) -> DataFrame:
    """Rank the cities by tomorrow's comfort."""
    ranking_df = forecasting.rank_cities(*_forecast_inputs(run))
    return ranking_df.orderBy(ranking_df.rank_no.asc_nulls_last())


@_command(_CITIES_OPTION)
def plan_tomorrow(run: Run) -> DataFrame:
    """Forecast every city's next day and store a day plan to match."""
    hourly_df, cities_df, *remaining_args = _forecast_inputs(run)
    return forecasting.plan_tomorrow(
        hourly_df, cities_df, run.table("places"), *remaining_args
    )


@_command(
    ("reference", {"help": "the daily dataset to compare against"}),
    ("current", {"help": "the daily dataset to check"}),
)
def drift(run: Run) -> DataFrame:
    """Compare two datasets; with a saved classifier, also the mix of its recommendations."""
    paths = run.options.reference, run.options.current
    reference_df, current_df = (
        read_dataset(run.spark, path, validate=False) for path in paths
    )
    return monitoring.check_drift(
        reference_df, current_df, run.output, run.classifier()
    )


@_command(_FILES_OPTION, _DAYS_OPTION)
def live_drift(run: Run) -> DataFrame:
    """Compare the newest logged inputs with the training days; with a saved classifier, also their categories."""
    lines_df = run.table("prediction_log")
    return monitoring.check_live_drift(
        lines_df, run.days(), run.output, run.classifier(), run.calendar
    )


@_command(_FILES_OPTION)
def ingest_log(run: Run) -> DataFrame:
    """Append new lines of the prediction log to its typed table."""
    return logs.ingest_prediction_log(run.table("prediction_log"), run.output)


@_command(_FILES_OPTION)
def export_errors(run: Run) -> DataFrame:
    """Write the failed calls of the access log as JSON Lines."""
    return logs.export_failed_calls(run.table("access_log"), run.output)


@_command()
def plan_days(run: Run) -> DataFrame:
    """Plan and store the requests that have no plan yet."""
    return planning.build_plans(
        run.table("plan_requests"), run.table("places"), run.output
    )


@_command(
    ("name", {"choices": list(_STREAMS)}),
    ("inbox", {"help": "the folder in which Parquet files arrive"}),
    (
        "--interval",
        {
            "help": "keep running with this trigger, such as '1 minute'; by default stop when caught up"
        },
    ),
    ("--files-per-batch", {"type": int}),
    _DAYS_OPTION,
)
def stream(run: Run) -> DataFrame:
    """Run a stream job, going on where it last stopped."""
    job = _STREAMS[run.options.name](run)
    job.start(
        run.options.inbox, run.options.files_per_batch, run.options.interval
    ).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairday", description="Weather datasets, models and day plans on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for flag, kwargs in (*options, *_COMMON_OPTIONS):
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.function(Run(build_session(options.master), options)).show(
            options.rows, truncate=False
        )
    except (
        InvalidDatasetError,
        FeatureMismatchError,
        forecasting.UnknownCityError,
        FileNotFoundError,
    ) as error:
        print(f"fairday: {error}", file=sys.stderr)
        return 1
    return 0
