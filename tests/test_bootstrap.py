"""Tests comparing bootstrap confidence intervals with a reference that resamples individual rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairday.config import CATEGORIES
from fairday.operators import classification
from fairday.plans import evaluation
from fairday.sources.tables import read_table

VERSION_KEY = ["model_version"]


def assert_matches_reference_bootstrap(
    row, estimate: float, metric, y_true: np.ndarray, y_pred: np.ndarray, slack: float
):
    resample_indices = np.random.default_rng(1).integers(
        len(y_true), size=(3000, len(y_true))
    )
    low, high = np.percentile(
        [metric(y_true[indices], y_pred[indices]) for indices in resample_indices],
        [2.5, 97.5],
    )
    assert (row.n, estimate) == (len(y_true), pytest.approx(metric(y_true, y_pred)))
    assert [row.low, row.high] == pytest.approx([low, high], abs=slack * (high - low))


def load_score_pairs(spark, tables, version: str) -> np.ndarray:
    df = read_table(spark, tables, "evaluation_rows").where(
        F.col("model_version") == version
    )
    return (
        df.select("comfort_score", "predicted_score").dropna().toPandas().to_numpy().T
    )


def test_classification_intervals_match_reference(spark, tables):
    def macro_f1(y_true, y_pred):
        return np.mean(
            [
                2
                * ((y_true == c) & (y_pred == c)).sum()
                / ((y_true == c).sum() + (y_pred == c).sum())
                for c in range(3)
            ]
        )

    metrics = {
        "accuracy": lambda y_true, y_pred: (y_true == y_pred).mean(),
        "macro_f1": macro_f1,
    }
    evaluation_pdf = (
        classification.select_evaluable_rows(
            read_table(spark, tables, "evaluation_rows")
        )
        .drop("forecasts")
        .toPandas()
    )
    for row in evaluation.bootstrap_classification_ci(spark, tables).collect():
        pairs = (
            evaluation_pdf[evaluation_pdf.model_version == row.model_version][
                ["label", "predicted"]
            ]
            .map(CATEGORIES.index)
            .to_numpy()
            .T
        )
        assert_matches_reference_bootstrap(
            row, row.estimate, metrics[row.metric], *pairs, slack=0.1
        )


def test_custom_metric_intervals_match_reference(spark, tables):
    metrics = {
        "median_miss": lambda y_true, y_pred, weight: F.percentile(
            F.abs(y_true - y_pred), 0.5, weight
        )
    }
    for row in evaluation.bootstrap_custom_metric(spark, tables, metrics).collect():
        pairs = load_score_pairs(spark, tables, row.model_version)
        assert_matches_reference_bootstrap(
            row, row.estimate, lambda a, b: np.median(np.abs(a - b)), *pairs, slack=0.25
        )
