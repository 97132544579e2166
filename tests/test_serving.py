"""Tests for scoring and forecasting with saved models."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import (
    MILD_WEATHER,
    cities,
    day,
    hours,
    make_log_lines,
    place,
    make_plan_request,
    make_predict_request,
    collect_sorted_tuples,
)

from fairday.config import INPUT_RANGES, MEASURES, PROBABILITY_COLUMNS
from fairday.jobs import forecasting, planning, scoring
from fairday.models.classifier import Classifier
from fairday.models.recommender import Recommender
from fairday.models.store import FeatureMismatchError, ModelNotFoundError, ModelStore
from fairday.operators import labels, prediction_log
from fairday.sources.commits import Table


@pytest.fixture(scope="module")
def recent(make):
    """Hourly readings and five cities: two identical, one wet, one with only two recent days and one with no data."""

    def make_recent_readings(city: str, days_ago: list[int], **weather) -> list[dict]:
        return [
            row
            for offset in days_ago
            for row in hours(1, date(2025, 9, 30) - timedelta(offset), city, **weather)
        ]

    hourly_rows = (
        make_recent_readings("Twin b", [1, 2, 10])
        + make_recent_readings("Twin a", [1, 2, 10])
        + make_recent_readings("Thin", [0, 1, 11])
    )
    hourly_rows += make_recent_readings(
        "Wet", [0, 1, 2, 3], temperature=3.0, precipitation=4.0, wind_speed=9.0
    )
    return make("hourly_weather", hourly_rows), make(
        "cities", cities("Wet", "Twin b", "Twin a", "Thin", "Empty")
    )


def test_batch_scoring_agrees_with_rule_based_categories(days, store, output):
    scored_df = scoring.score_days(days, store, output)
    rule_df = labels.with_activity_probabilities(days).select(
        "city", "obs_date", "rule_category"
    )
    result = scored_df.join(rule_df, ["city", "obs_date"]).toPandas()
    assert len(result) == days.count() and result.notna().all(axis=None)
    assert np.allclose(result[list(PROBABILITY_COLUMNS)].sum(axis=1), 1)
    assert (result.confidence == result[list(PROBABILITY_COLUMNS)].max(axis=1)).all()
    assert (result.category == result.rule_category).mean() > 0.93


def test_recommender_requires_only_classifier(spark, make, store, output):
    partial_store = ModelStore(spark, output)
    with pytest.raises(ModelNotFoundError):
        Recommender.load(partial_store)
    partial_store.save(store.load(Classifier).model, {"version": "v7"}, {}, {})
    row = Recommender.load(partial_store).answer(make("daily_weather", [day()])).first()
    assert (row.category, row.predicted_score, row.weather_type) == (
        "outdoor",
        None,
        None,
    )
    assert row.model_versions == {"category": "v7"}


def test_rejects_mismatched_features(days, store, monkeypatch):
    recommender = Recommender.load(store)
    for columns in (MEASURES[::-1], MEASURES[1:]):
        with pytest.raises(FeatureMismatchError):
            recommender.score(days.select(*columns))
    monkeypatch.setattr(Classifier, "FEATURES", MEASURES[::-1])
    with pytest.raises(FeatureMismatchError):
        store.load(Classifier)


def test_requests_are_scored_and_logged_once(spark, make, store, output):
    out_of_range_weather = {**MILD_WEATHER, "temperature": 99}
    requests = [
        make_predict_request(1, out_of_range_weather),
        make_predict_request(2, {}),
        make_predict_request(3, {"days": [MILD_WEATHER] * 2}, True),
    ]
    scoring.answer_requests(make("predict_requests", requests[:2]), store, output)
    responses = (
        scoring.answer_requests(make("predict_requests", requests), store, output)
        .orderBy("request_id")
        .collect()
    )
    assert [
        (row.request_id, row.temperature, row.category, row.warning_count > 0)
        for row in responses
    ] == [
        (1, 40, "relax", True),
        (3, 22, "outdoor", False),
        (3, 22, "outdoor", False),
    ]
    assert all(
        row.confidence == row.probabilities[row.category] == round(row.confidence, 4)
        for row in responses
    )
    assert responses[0].model_versions == {
        "category": "v1",
        "comfort": "v1",
        "weather_type": "v1",
    }
    assert collect_sorted_tuples(
        Table(spark, f"{output}/rejected_requests").read(), "request_id", "error"
    ) == [(2, "bad_value")]
    log_lines = [
        row.line for row in Table(spark, f"{output}/request_log").read().collect()
    ]
    entries_df = prediction_log.parse(
        make("prediction_log", make_log_lines(*log_lines))
    ).where(F.isnotnull("logged_at"))
    assert collect_sorted_tuples(entries_df, "kind", "temperature", "batch_size") == [
        ("predict", 99, None),
        ("predict_batch", None, 2),
    ]


def test_city_without_data_does_not_block_other_forecasts(spark, recent, store, output):
    forecasts_df = forecasting.forecast_tomorrow(*recent, store, output)
    assert collect_sorted_tuples(forecasts_df, "city", "status", "target_date") == [
        ("Empty", "no_data", None),
        ("Thin", "too_few_days", None),
        ("Twin a", "ok", date(2025, 9, 30)),
        ("Twin b", "ok", date(2025, 9, 30)),
        ("Wet", "ok", date(2025, 10, 1)),
    ]
    assert forecasts_df.dropna().count() == 3
    records = [
        json.loads(row.line)
        for row in Table(spark, f"{output}/forecast_log").read().collect()
    ]
    assert sorted(
        (r["city"], *r["weather"].values()) for r in records
    ) == collect_sorted_tuples(forecasts_df.dropna(), "city", *MEASURES)


def test_weekly_forecast_starts_tomorrow_and_intervals_widen_with_horizon(
    recent, store, output
):
    week_df = forecasting.forecast_week(*recent, store, output)
    common_columns = [name for name in week_df.columns if name != "day_no"]
    tomorrow_df = forecasting.forecast_tomorrow(*recent, store, output).dropna()
    assert collect_sorted_tuples(
        week_df.where("day_no = 1"), *common_columns
    ) == collect_sorted_tuples(tomorrow_df, *common_columns)
    week_pdf = week_df.orderBy("city", "day_no").toPandas()
    assert week_pdf.day_no.tolist() == list(range(1, 8)) * 3
    for measure, (low, high) in INPUT_RANGES.items():
        assert (
            week_pdf[f"{measure}_low"]
            .between(low, week_pdf[f"{measure}_high"].clip(upper=high))
            .all()
        )
    widths = (week_pdf.temperature_high - week_pdf.temperature_low)[:7]
    assert widths.tolist() == pytest.approx(
        widths[0] * np.sqrt(week_pdf.day_no[:7]), rel=0.15
    )
    with pytest.raises(ValueError, match="1 to 7 days"):
        forecasting.forecast_week(*recent, store, output, days_ahead=8)


def test_ranking_breaks_ties_by_city_list_order(spark, recent, store, output):
    ranking_df = forecasting.rank_cities(*recent, store, output)
    assert collect_sorted_tuples(ranking_df, "rank_no", "city") == [
        (None, "Empty"),
        (None, "Thin"),
        (1, "Twin b"),
        (2, "Twin a"),
        (3, "Wet"),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/ranking_failed").read(), "city"
    ) == [("Empty",), ("Thin",)]


def test_plan_tomorrow_uses_forecast_category_and_is_idempotent(
    spark, make, recent, store, output
):
    places_df = make(
        "places", [place(1, "park"), place(2, "aquarium"), place(3, "restaurant")]
    )
    for _ in range(2):
        plans_by_city = {
            row.city: row
            for row in forecasting.plan_tomorrow(
                *recent, places_df, store, output
            ).collect()
        }
    assert Table(spark, f"{output}/plans").read().count() == 3
    assert (
        plans_by_city["Thin"].slots is None
        and plans_by_city["Twin a"].slots == plans_by_city["Twin b"].slots
    )
    city_names = ["Twin a", "Wet"]
    requests_df = make(
        "plan_requests",
        [
            make_plan_request(i, category=plans_by_city[name].category)
            for i, name in enumerate(city_names)
        ],
    )
    requested_plans = (
        planning.store_plans(requests_df, places_df, f"{output}/asked")
        .orderBy("request_id")
        .collect()
    )
    assert [plan.stops for plan in requested_plans] == [
        plans_by_city[name].slots for name in city_names
    ]
