import math
from collections import Counter
from dataclasses import replace
from datetime import date
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from rows import day, make_daily_series, collect_sorted_tuples

from fairday.config import CATEGORIES, DAY_KEY
from fairday.functions.rules import COMFORT_RULE, LinearTerm
from fairday.operators import features, labels, splits
from fairday.plans import labels as label_queries


def test_sampled_labels_match_class_probabilities(spark, tables):
    sampled = label_queries.draw_activity_labels(spark, tables).toPandas()
    for _, days in [(None, sampled), *sampled.groupby("city")]:
        for category in CATEGORIES:
            probabilities = days[f"proba_{category}"]
            stddev = math.sqrt((probabilities * (1 - probabilities)).sum())
            assert (
                abs((days.drawn_label == category).sum() - probabilities.sum())
                <= 3 + 4 * stddev
            )


def test_sampled_scores_have_gaussian_noise(spark, tables):
    sampled = label_queries.draw_comfort_scores(spark, tables).toPandas()
    assert sampled.noise.mean() == pytest.approx(0, abs=0.1)
    assert sampled.noise.std() == pytest.approx(6, abs=0.1)
    assert sampled.noise.between(-6, 6).mean() == pytest.approx(0.6827, abs=0.01)
    assert sampled.noise.corr(sampled.rule_score) == pytest.approx(0, abs=0.02)
    assert (
        sampled.drawn_score == (sampled.rule_score + sampled.noise).clip(0, 100)
    ).all()


def test_sampled_targets_depend_on_seed_but_not_partitioning(days):
    def sample_targets(df, seed):
        return collect_sorted_tuples(
            labels.with_targets(df.drop("label", "comfort_score"), seed),
            *DAY_KEY,
            "label",
            "comfort_score",
        )

    assert (
        sample_targets(days, 1)
        == sample_targets(days.repartition(7), 1)
        != sample_targets(days, 2)
    )


def test_null_measure_produces_null_targets(make):
    incomplete = make("daily_weather", [day(wind_speed=None)]).drop(
        "label", "comfort_score"
    )
    assert collect_sorted_tuples(
        labels.with_targets(incomplete), "label", "comfort_score"
    ) == [(None, None)]


def test_rule_score_accepts_custom_rule(make):
    rule = replace(COMFORT_RULE, penalties=[LinearTerm("wind_speed", 10.0)])
    assert (
        labels.with_rule_score(make("daily_weather", [day()]), rule).first().rule_score
        == 80
    )


def test_samples_span_date_gaps_unless_disabled(make):
    days = make(
        "daily_weather",
        make_daily_series("Ashby", date(2024, 5, 1), [1, 2, 6, 4])
        + make_daily_series("Ashby", date(2024, 6, 1), [9]),
    )
    columns = [
        f"temperature_{suffix}" for suffix in ("next", "today", "lag2", "mean3", "diff")
    ]
    assert collect_sorted_tuples(features.samples(days), *columns, "bridges_gap") == [
        (4, 6, 1, 3, 4, False),
        (9, 4, 2, 4, -2, True),
    ]
    assert features.samples(days, bridge_gaps=False).count() == 1


def test_rejects_future_data_leakage(make):
    with pytest.raises(features.LeakageError, match="humidity_next"):
        features.require_no_leakage(["humidity_today", "humidity_next"])
    with pytest.raises(features.LeakageError, match="must be positive"):
        features.ForecastSpec(lags=(-1, 2))
    days = make("daily_weather", make_daily_series("Ashby", date(2024, 5, 1), range(5)))
    with pytest.raises(SparkRuntimeException, match="input lag1 lies in the future"):
        features.with_lags_and_leads(
            days, {"today": 0, "lag1": -1}, {"next": -1}
        ).select("city").collect()
    with pytest.raises(SparkRuntimeException, match="not after the inputs"):
        features.samples(make("daily_weather", [day()] * 4)).collect()


def test_stratified_split_is_exact_and_independent_of_date(spark, tables):
    split = label_queries.stratified_split_folds(spark, tables).toPandas()
    assert (split.fold.isna() == (split.side == "test")).all()
    for _, days in split.groupby("label"):
        fold_sizes = days.fold.value_counts()
        assert abs((days.side == "test").sum() - len(days) / 5) < 1
        assert (
            sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
            and fold_sizes.max() - fold_sizes.min() <= 1
        )
    test_share_by_year = (
        (split.side == "test")
        .groupby(split.obs_date.map(lambda obs_date: obs_date.year))
        .mean()
    )
    assert test_share_by_year.tolist() == pytest.approx(
        [0.2] * len(test_share_by_year), abs=0.025
    )


def test_stratified_split_applies_custom_settings_regardless_of_partitioning(
    training_days,
):
    settings = splits.SplitSettings(test_share=Fraction(3, 10), folds=3)
    original_split, repartitioned_split = (
        splits.stratified_split(df, ["label"], settings)
        for df in (training_days, training_days.repartition(7))
    )
    assignments = collect_sorted_tuples(original_split, *DAY_KEY, "fold")
    fold_sizes = Counter(row[-1] for row in assignments)
    assert assignments == collect_sorted_tuples(repartitioned_split, *DAY_KEY, "fold")
    assert [fold_sizes[fold] for fold in (None, 0, 1, 2)] == pytest.approx(
        [len(assignments) * s / 30 for s in (9, 7, 7, 7)], abs=3
    )


def test_each_repeat_is_a_permutation(make):
    days = make(
        "daily_weather", make_daily_series("Ashby", date(2023, 1, 1), range(300))
    )
    permuted = splits.with_permuted_columns(days, ["temperature"], repeats=3, rings=4)
    repeats = (
        permuted.select(
            "repeat", "temperature", F.col("donor.temperature").alias("given")
        )
        .toPandas()
        .groupby("repeat")
    )
    assert len(repeats) == 3
    for _, repeat in repeats:
        assert sorted(repeat.given) == list(range(300))
        assert abs(repeat.given.corr(repeat.temperature)) < 0.2
