"""End-to-end tests for what a training run saves, registers and writes to the model cards."""

import json
from dataclasses import replace

import numpy as np
import pytest
from rows import day
from fairday.jobs import training
from fairday.models import classifier
from fairday.models.classifier import Classifier
from fairday.models.store import ModelNotFoundError, ModelStore
from fairday.models.weather_types import WeatherTypes
from fairday.operators.splits import SplitSettings
from fairday.operators.validation import InvalidDatasetError


@pytest.mark.parametrize(
    "rows", [[day(), day()], [day(label="junk")], [day(comfort_score=-999.0)]]
)
def test_invalid_dataset_aborts_run_before_training(spark, make, output, rows):
    model_store = ModelStore(spark, output)
    with pytest.raises(InvalidDatasetError):
        training.train(make("daily_weather", rows), model_store)
    with pytest.raises(ModelNotFoundError):
        model_store.load(Classifier)
