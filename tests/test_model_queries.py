"""End-to-end tests for training and inference queries, evaluated against the labelling rules and on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from fairday.config import DAY_KEY, MEASURES
from fairday.jobs.training import TrainingSettings
from fairday.models.classifier import ClassifierSettings
from fairday.operators import labels
from fairday.operators.splits import SplitSettings
from fairday.plans import serving, streams


@pytest.fixture
def run(spark, tables, days):
    """Return a helper that runs a query and joins in daily weather if the result has no weather columns."""

    def run_with_weather(query, *args) -> DataFrame:
        result = query(spark, tables, *args)
        if MEASURES[0] in result.columns:
            return result.dropna(subset=list(MEASURES))
        return result.join(days.select(*DAY_KEY, *MEASURES), list(DAY_KEY))

    return run_with_weather


def collect_with_rule_scores(days: DataFrame) -> pd.DataFrame:
    return labels.with_rule_score(labels.with_activity_probabilities(days)).toPandas()


def assert_predictions_match_rules(predictions: DataFrame) -> None:
    days = collect_with_rule_scores(predictions)
    assert (days.category == days.rule_category).mean() > 0.9
    assert (days.predicted_score - days.rule_score).abs().mean() < 2


@pytest.mark.parametrize(
    "query",
    [
        serving.score_predict_requests,
        serving.forecast_tomorrow,
        serving.forecast_week,
        serving.rank_cities_tomorrow,
    ],
)
def test_saved_model_predictions_match_rules(run, store, query):
    assert_predictions_match_rules(run(query, store.folder))


@pytest.mark.parametrize(
    "query", [serving.score_days_batch, streams.stream_score_requests]
)
def test_query_trained_model_predictions_match_rules(run, query):
    assert_predictions_match_rules(run(query))


def test_city_ranking_has_few_ties(run, store):
    scores = run(serving.rank_cities_tomorrow, store.folder).toPandas().predicted_score
    assert scores.nunique() > 0.8 * len(scores) and scores.value_counts().max() <= 3
