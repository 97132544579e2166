"""Run the large-table training paths on small datasets and compare with MLlib and directly computed results."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F
from rows import make_daily_series

from fairday.config import CALENDAR, DAY_KEY, MEASURES, PROBABILITY_COLUMNS
from fairday.models import classifier, forecaster, forests, learning
from fairday.models.clustering import QUICK_KMEANS_SETTINGS, Clustering, KMeansSettings
from fairday.models.store import ModelStore
from fairday.operators import features
from fairday.operators.splits import SplitSettings
from fairday.session import stored
from fairday.sources.tables import read_table


@pytest.fixture(scope="module")
def few_days(spark, small_tables):
    """Return a training set small enough that MLlib bins on all rows and fits trees without random sampling."""
    return read_table(spark, small_tables, "daily_weather").where(
        CALENDAR.is_training()
    )


@contextmanager
def as_large():
    """Force the large-table code path and fail on any MLlib fit, which would copy the rows."""
    with patch.object(learning, "LARGE_ROWS", 0), patch.object(
        JavaEstimator, "_fit", side_effect=AssertionError
    ):
        yield


def save_and_reload(spark, output, model):
    store = ModelStore(spark, output)
    store.save(model, {"version": "v1"}, {}, {})
    return store.load(type(model)).model


def values(df, *columns: str) -> np.ndarray:
    return (
        df.select(*DAY_KEY, *columns)
        .toPandas()
        .sort_values(list(DAY_KEY))[list(columns)]
        .to_numpy()
    )


def test_large_table_forecaster_matches_mllib(spark, few_days, output):
    with as_large():
        large_table_model = save_and_reload(spark, output, forecaster.fit(few_days))
    mllib_model = forecaster.fit(few_days)
    histories = features.build_histories(few_days)
    columns = (*MEASURES, *features.measure_columns(*features.SPEC.quantiles))
    actual, expected = (
        values(m.predict_ahead(histories, 1, quantiles=True), *columns)
        for m in (large_table_model, mllib_model)
    )
    assert np.allclose(actual, expected, atol=1e-6)


def test_stored_samples_are_compact_and_deleted_on_context_exit(training_days):
    with stored(forecaster.build_compact_samples(training_days)) as samples:
        files = [Path(urlparse(uri).path) for uri in samples.inputFiles()]
        assert sum(file.stat().st_size for file in files) < 3 * samples.count() * len(
            samples.columns
        )
    assert not any(file.exists() for file in files)


def test_large_table_k_means_matches_mllib_quality_regardless_of_partitioning(few_days):
    settings = KMeansSettings(starts=4, tolerance=0.01)
    with as_large():
        results = Clustering(few_days, settings).choices([3, 4])
        (repartitioned_centres,) = Clustering(few_days.repartition(9), settings).fit(
            [(3, 42)]
        )
    assert np.allclose(repartitioned_centres, results[0]["centres"])
    for result, mllib_result in zip(
        results, Clustering(few_days, settings).choices([3, 4]), strict=True
    ):
        assert (
            len(result["centres"]) == result["k"]
            and result["inertia"] < 1.01 * mllib_result["inertia"]
        )


def test_large_table_k_means_isolates_single_outlier_without_empty_clusters(make):
    days = make(
        "daily_weather", make_daily_series("Ashby", date(2023, 1, 1), [0] * 400 + [30])
    )
    with as_large():
        (centres,) = Clustering(days, QUICK_KMEANS_SETTINGS).fit([(3, 42)])
    assert centres[:, 0] == pytest.approx([-0.05, 20])


def test_softmax_spline_converges_to_mllib_optimum(spark, few_days, output):
    with as_large():
        model = save_and_reload(spark, output, classifier.fit_quick(few_days))
    train_df = learning.with_features(model.predict(few_days), "spline").select(
        "*", classifier._target_column()
    )
    mllib_model = LogisticRegression(
        labelCol="target", regParam=1 / few_days.count(), tol=1e-9, maxIter=300
    ).fit(train_df)
    scored = (
        mllib_model.transform(train_df)
        .select("probability", *PROBABILITY_COLUMNS)
        .collect()
    )
    assert np.allclose(
        [row[1:] for row in scored],
        [row.probability.toArray() for row in scored],
        atol=2e-3,
    )


def test_large_table_boosted_classifier_learns_two_class_xor(few_days):
    xor_condition = (F.col("wind_speed") > 3) != (F.col("rain_probability") > 10)
    days = few_days.withColumn(
        "label", F.when(xor_condition, "relax").otherwise("indoor")
    )
    with as_large():
        train_df = learning.prepare_training_data(days).coalesce(2)
        model = classifier.fit(
            "boosting", train_df, classifier.ClassifierSettings(boosting_rounds=2)
        )
    assert np.equal(*values(model.score(days), "category", "label").T).mean() > 0.93


@pytest.mark.parametrize(
    ("kind", "truth", "answer"), [(classifier, "label", "category")]
)
def test_grid_forest_stores_one_prediction_per_cell_and_reloads(
    spark, make, output, kind, truth, answer
):
    is_cold = F.col("temperature") < 15
    days = make(
        "daily_weather", make_daily_series("Ashby", date(2020, 1, 1), [0, 10, 30] * 500)
    ).withColumns(
        {
            "label": F.when(is_cold, "indoor").otherwise("outdoor"),
            "comfort_score": 90 - 50 * is_cold.cast("double"),
        }
    )
    with patch.object(learning, "LARGE_ROWS", 0):
        model = save_and_reload(
            spark, output, kind.fit("forest", learning.prepare_training_data(days))
        )
    assert [member.answers.count() for member in model.members] == [3]
    expected, actual = values(model.score(days), truth, answer).T
    assert len(actual) == 1500 and list(actual) == pytest.approx(list(expected))


def test_large_table_cross_validation_scores_all_rows_with_grid_forests(few_days):
    settings = classifier.ClassifierSettings(
        ("forest",), SplitSettings(folds=2), 500, forest_trees=10, forest_depth=5
    )
    days = few_days.withColumns({"wind_speed": F.lit(2.0), "humidity": F.lit(50)})
    with patch.object(learning, "LARGE_ROWS", 1500), patch.object(
        forests, "grow", wraps=forests.grow
    ) as grow_spy:
        split = classifier.split_days(days, settings)
        scored = classifier.cross_validate(split, settings)
    assert grow_spy.call_count == 2 and scored.count() == split.dropna().count()
    assert classifier.compare(scored)[0]["accuracy"] > 0.72
