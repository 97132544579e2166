"""Drift monitoring jobs that validate their inputs and persist their reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairday.config import CALENDAR, Calendar
from fairday.models.classifier import Classifier
from fairday.operators import drift, live_drift, prediction_log
from fairday.operators.distributions import value_counts
from fairday.operators.validation import TARGET_ERROR_CODES, require_valid
from fairday.session import run_concurrently, materialize
from fairday.sources.commits import Table
from fairday.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_MEASURE_COLUMNS = """
    measure current_source live_rows current_rows psi ks shift status overall_status
    oldest_line_id newest_line_id""".split()
_CATEGORY_COLUMNS = """
    category current_source reference_rows current_rows reference_share current_share divergence
    status input_status overall_status action""".split()


def _validate_drift_input(days: DataFrame, name: str) -> None:
    """Validate a dataset, ignoring target columns because drift checks only use the weather features."""
    require_valid(days.drop(*TARGET_ERROR_CODES), name, allow_empty=True)


def _publish_report(report: DataFrame, path: str) -> DataFrame:
    table = Table(report.sparkSession, path, "json")
    table.replace(report)
    published = table.read()
    if published.isEmpty():
        log.warning(
            "There is nothing to compare: the reference or the current data have no rows"
        )
    return published


def _collect_statuses(report: DataFrame) -> list[str]:
    return [row.status for row in report.select("status").collect()]


def _compute_category_drift(
    reference: DataFrame, current: DataFrame, classifier: Classifier
) -> DataFrame:
    return drift.category_drift(
        classifier.score(drift.union_reference_and_current(reference, current)),
        F.col("is_reference"),
    )


def check_drift(
    reference: DataFrame,
    current: DataFrame,
    output_dir: str,
    classifier: Classifier | None = None,
) -> DataFrame:
    """Validate two daily datasets, compare them, and write the drift report as JSON.

    If a classifier is given, prediction drift is also reported and contributes to the overall status.
    """
    datasets = {"reference": reference, "current": current}
    checks = (
        partial(_validate_drift_input, days, name) for name, days in datasets.items()
    )
    run_concurrently(reference.sparkSession, checks)
    path = f"{output_dir}/prediction_drift_report"
    statuses = (
        _collect_statuses(
            _publish_report(
                _compute_category_drift(reference, current, classifier), path
            )
        )
        if classifier
        else []
    )
    return _publish_report(
        drift.with_overall_status(drift.input_drift(reference, current), statuses),
        f"{output_dir}/drift_report",
    )


class LiveMonitor:
    """Drift monitor for recent prediction calls. Stored daily data is aggregated once into value and category counts."""

    def __init__(
        self,
        days: DataFrame,
        classifier: Classifier | None = None,
        calendar: Calendar = CALENDAR,
    ):
        self._classifier = classifier
        self._values = materialize(value_counts(days, calendar.is_training()))
        if classifier:
            grouped = classifier.score(days).groupBy(
                calendar.is_training().alias("is_reference"), "category"
            )
            self._categories = materialize(grouped.count())
        else:
            self._categories = create_small_dataframe(
                days.sparkSession, [], "is_reference boolean, category string"
            )

    def report(self, recent_calls: DataFrame) -> DataFrame:
        """Return one row per measure and, with a classifier, one per category, all sharing one overall status."""
        combined = live_drift.live_drift_report(recent_calls, self._values).unionByName(
            self._shares(recent_calls), allowMissingColumns=True
        )
        shared_columns = {
            name: F.max(name).over(Window.partitionBy("action"))
            for name in ("current_source", "input_status")
        }
        return drift.with_overall_status(combined).withColumns(shared_columns)

    def _shares(self, recent_calls: DataFrame) -> DataFrame:
        category_counts = self._categories
        is_reference = F.col("is_reference")
        if not self._classifier:
            return drift.category_drift(category_counts, is_reference).limit(0)
        if (live_inputs := live_drift.live_weather(recent_calls)) is not None:
            current_counts = (
                self._classifier.score(live_inputs)
                .groupBy(F.lit(False).alias("is_reference"), "category")
                .count()
            )
            category_counts = category_counts.filter(is_reference).unionByName(
                current_counts
            )
        return drift.category_drift(category_counts, is_reference)


def select_measure_rows(live_report: DataFrame) -> DataFrame:
    return live_report.filter(F.isnotnull("measure")).select(*_MEASURE_COLUMNS)


def select_category_rows(live_report: DataFrame) -> DataFrame:
    return live_report.filter(F.isnotnull("category")).select(*_CATEGORY_COLUMNS)


def check_live_drift(
    lines: DataFrame,
    days: DataFrame,
    output_dir: str,
    classifier: Classifier | None = None,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Validate the training data, then write and return a :meth:`LiveMonitor.report` for the latest logged calls."""
    _validate_drift_input(days.filter(calendar.is_training()), "reference")
    monitor, recent_calls = run_concurrently(
        days.sparkSession,
        [
            lambda: LiveMonitor(days, classifier, calendar),
            lambda: materialize(live_drift.live_window(prediction_log.parse(lines))),
        ],
    )
    return _publish_report(
        monitor.report(recent_calls), f"{output_dir}/live_drift_report"
    )


def prediction_drift(
    reference: DataFrame, current: DataFrame, classifier: Classifier
) -> DataFrame:
    """Compute drift in the predicted categories. ``overall_status`` also accounts for input drift."""
    statuses = _collect_statuses(drift.input_drift(reference, current))
    return drift.with_overall_status(
        _compute_category_drift(reference, current, classifier), statuses
    ).drop("action")
