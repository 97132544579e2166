"""Tests for the classifier and comfort regressor, evaluated on unseen data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rows import MILD_WEATHER, make_daily_series, collect_sorted_tuples

from fairday.config import MEASURES, PROBABILITY_COLUMNS
from fairday.functions.numeric import share
from fairday.models import classifier
from fairday.models.learning import prepare_training_data, with_features
from fairday.models.recommender import Recommender
from fairday.models.store import ModelStore
from fairday.operators import labels
from fairday.operators.splits import SplitSettings


@pytest.fixture(scope="module")
def rule_accuracy(training_days) -> float:
    rule_df = labels.with_activity_probabilities(training_days)
    return rule_df.agg(share(F.col("rule_category") == F.col("label"))).first()[0]


@pytest.fixture(scope="module")
def lopsided_days(make):
    """Degenerate training data in which only temperature varies and one category is missing."""
    daily_df = make(
        "daily_weather", make_daily_series("Ashby", date(2023, 1, 1), [0, 30] * 200)
    )
    is_cold = F.col("temperature") < 15
    return daily_df.withColumns(
        {
            "label": F.when(is_cold, "indoor").otherwise("outdoor"),
            "comfort_score": 90 - 50 * is_cold.cast("double"),
        }
    )


def save_and_reload(spark, store_path, model):
    store = ModelStore(spark, store_path)
    store.save(model, {"version": "v1"}, {}, {})
    return store.load(type(model)).model


def test_small_rain_increase_lowers_comfort_score_and_outdoor_probability(make, store):
    features_df = make(
        ", ".join(f"{m} double" for m in MEASURES),
        [{**MILD_WEATHER, "rain_probability": rain} for rain in (15, 25)],
    )
    drier, wetter = (
        Recommender.load(store).score(features_df).orderBy("rain_probability").collect()
    )
    assert (
        drier.predicted_score > wetter.predicted_score + 1
        and drier.proba_outdoor > wetter.proba_outdoor
    )


def test_fit_rejects_unknown_label(lopsided_days):
    with pytest.raises(Exception, match="no category: junk"):
        classifier.fit("tree", lopsided_days.replace("indoor", "junk"))


def test_cross_validation_scores_all_fold_rows_despite_max_fold_days(training_days):
    settings = classifier.ClassifierSettings(
        candidates=("logistic",), split=SplitSettings(folds=2), max_fold_days=500
    )
    split_df = classifier.split_days(training_days, settings)
    assert (
        classifier.cross_validate(split_df, settings).count()
        == split_df.dropna().count()
    )


@pytest.mark.parametrize("family", classifier.CANDIDATES)
def test_classifier_fits_degenerate_data_and_round_trips(
    spark, lopsided_days, output, family
):
    model = classifier.fit(
        family,
        prepare_training_data(lopsided_days),
        classifier.ClassifierSettings(boosting_rounds=10),
    )
    original_predictions, reloaded_predictions = (
        collect_sorted_tuples(
            m.score(lopsided_days), "label", "category", *PROBABILITY_COLUMNS
        )
        for m in (model, save_and_reload(spark, output, model))
    )
    assert original_predictions == reloaded_predictions
    assert all(sum(row[2:]) == pytest.approx(1) for row in reloaded_predictions)
    assert all(
        row[1] == ("indoor" if family == "prior" else row[0])
        for row in reloaded_predictions
    )
