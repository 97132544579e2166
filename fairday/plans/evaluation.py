"""Evaluation reports on the stored predictions of earlier model versions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairday.operators import bootstrap, classification, intervals, regression, slices
from fairday.sources.tables import read_table

_VERSION_KEY = ("model_version",)


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "evaluation_rows")


def _load_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    exploded = _rows(spark, folder).select(
        "row_id",
        *_VERSION_KEY,
        F.posexplode("forecasts").alias("element_no", "element"),
    )
    return exploded.select("row_id", *_VERSION_KEY, "element_no", "element.*")


def classification_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, macro F1 and log loss for each classifier version."""
    return classification.summary(_rows(spark, folder), _VERSION_KEY)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each version, including zero-count cells."""
    return classification.confusion_matrix(_rows(spark, folder), _VERSION_KEY)


def per_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall and F1 per category, with macro and weighted averages."""
    return classification.per_class_metrics(_rows(spark, folder), _VERSION_KEY)


def calibration_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each version's confidence with its observed accuracy, per calibration bin."""
    return classification.reliability(_rows(spark, folder), _VERSION_KEY)


def mcnemar_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run McNemar's test for each version against its comparison model and the majority-class baseline."""
    return classification.mcnemar(_rows(spark, folder), _VERSION_KEY)


def classification_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each classifier version by city and season slice, ranked worst first."""
    return classification.slices(_rows(spark, folder), _VERSION_KEY)


def classification_slice_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's worst and best city and season slices, with the accuracy gap between them."""
    extremes = slices.worst_and_best(classification_slices(spark, folder), _VERSION_KEY)
    detail_columns = (
        F.col(extreme)[name].alias(f"{extreme}_{name}")
        for extreme in ("worst", "best")
        for name in ("slice_name", "accuracy")
    )
    return extremes.select(
        *_VERSION_KEY,
        "dimension",
        *detail_columns,
        (F.col("best.accuracy") - F.col("worst.accuracy")).alias("gap"),
    )


def regression_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute comfort score error metrics for each version."""
    return regression.summary(_rows(spark, folder), _VERSION_KEY)


def residual_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Report each version's prediction bias in the low, medium and high comfort bands."""
    return regression.bands(_rows(spark, folder), _VERSION_KEY)


def regression_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each version's comfort scores by city and season slice, ranked worst first."""
    return regression.slices(_rows(spark, folder), _VERSION_KEY)


def bootstrap_classification_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each version's accuracy and macro F1."""
    return bootstrap.classification_intervals(_rows(spark, folder), _VERSION_KEY)


def bootstrap_mae_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each version's comfort score MAE."""
    return bootstrap.mae_interval(_rows(spark, folder), _VERSION_KEY)


def bootstrap_custom_metric(
    spark: SparkSession,
    folder: str,
    metrics: Mapping[str, bootstrap.Metric] | None = None,
) -> DataFrame:
    """Compute 95% confidence intervals for custom metrics of true and predicted scores (default: RMSE and bias)."""
    metrics = metrics or {
        "rmse": bootstrap.root_mean_squared_error,
        "bias": bootstrap.mean_error,
    }
    return bootstrap.metric_intervals(
        _rows(spark, folder), _VERSION_KEY, "comfort_score", "predicted_score", metrics
    )


def interval_coverage_pinball(spark: SparkSession, folder: str) -> DataFrame:
    """Compute interval coverage, width and pinball loss for the stored quantile forecasts."""
    return intervals.quantile_quality(_load_forecasts(spark, folder), _VERSION_KEY)


def widen_forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the stored quantile forecasts to published prediction intervals for horizons of one to seven days."""
    return intervals.intervals_ahead(
        _load_forecasts(spark, folder), ["row_id", "element_no"]
    )
