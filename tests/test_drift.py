from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import (
    MILD_WEATHER,
    day,
    hours,
    make_log_lines,
    make_daily_series,
    collect_sorted_tuples,
)

from fairday.config import CALENDAR, MEASURES
from fairday.jobs import monitoring
from fairday.models.classifier import Classifier
from fairday.operators import distributions, drift, labels
from fairday.operators.validation import InvalidDatasetError
from fairday.plans import monitoring as monitoring_queries
from fairday.plans.serving import live_recommendation_drift
from fairday.sources.commits import Table
from fairday.sources.tables import read_table


def reference_psi(reference: np.ndarray, current: np.ndarray, inner_edges) -> float:
    edges = [-np.inf, *inner_edges, np.inf]
    ref_shares, cur_shares = (
        np.maximum(np.histogram(sample, edges)[0] / len(sample), 1e-6)
        for sample in (reference, current)
    )
    return float(((cur_shares - ref_shares) * np.log(cur_shares / ref_shares)).sum())


def reference_ks(reference: np.ndarray, current: np.ndarray) -> float:
    points = np.concatenate([reference, current])
    ref_cdf, cur_cdf = (
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (reference, current)
    )
    return float(np.abs(ref_cdf - cur_cdf).max())


@pytest.mark.parametrize("values_per_task", [10, 10**6])
def test_input_drift_matches_numpy_for_distinct_values(
    make, monkeypatch, values_per_task
):
    monkeypatch.setattr(distributions, "VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(3)
    samples = [
        rng.normal(size=(1502, 4)),
        rng.normal([0, 0.38, 2, 5000], size=(2000, 4)),
    ]
    schema = ", ".join(f"{measure} double" for measure in MEASURES)
    dfs = (
        make(schema, [dict(zip(MEASURES, row, strict=True)) for row in sample])
        for sample in samples
    )
    report = {
        row.measure: row
        for row in drift.with_overall_status(drift.input_drift(*dfs)).collect()
    }
    for measure, reference, current in zip(
        MEASURES, *(sample.T for sample in samples), strict=True
    ):
        assert report[measure].psi == pytest.approx(
            reference_psi(
                reference, current, np.percentile(reference, range(10, 100, 10))
            )
        )
        assert report[measure].ks == pytest.approx(reference_ks(reference, current))
    assert [report[measure].status for measure in MEASURES] == [
        "OK",
        "WATCH",
        "ALERT",
        "ALERT",
    ]
    assert {(row.overall_status, row.action) for row in report.values()} == {
        ("ALERT", "retrain")
    }


def test_identical_datasets_have_no_drift(spark, training_days, store, output):
    report = monitoring.check_drift(
        training_days, training_days, output, store.load(Classifier).model
    )
    assert (
        collect_sorted_tuples(report, "psi", "ks", "ks_p_value", "action")
        == [(0, 0, 1, "none")] * 4
    )
    assert (
        collect_sorted_tuples(
            Table(spark, f"{output}/prediction_drift_report").read(), "divergence"
        )
        == [(0,)] * 3
    )


def test_check_drift_logs_empty_input_and_rejects_invalid_input(make, output, caplog):
    days = make("daily_weather", [day()])
    assert monitoring.check_drift(days, days.limit(0), output).isEmpty()
    assert "nothing to compare" in caplog.text
    with pytest.raises(InvalidDatasetError, match="current"):
        monitoring.check_drift(days, make("daily_weather", [day(humidity=-1)]), output)


@pytest.mark.parametrize(
    ("calls", "source", "rows"), [(29, "holdout_data", 2), (30, "live_predictions", 30)]
)
def test_live_drift_falls_back_to_holdout_when_log_is_too_small(
    spark, make, store, output, calls, source, rows
):
    days = make(
        "daily_weather", make_daily_series("Ashby", date(2024, 12, 29), range(5))
    )
    lines = make(
        "prediction_log",
        make_log_lines(
            *[{"kind": "predict", "input": MILD_WEATHER}] * calls,
            {"kind": "predict_batch"},
        ),
    )
    report = monitoring.check_live_drift(
        lines, days, output, store.load(Classifier).model
    )
    measures = monitoring.select_measure_rows(report)
    assert (
        collect_sorted_tuples(measures, "current_source", "live_rows", "current_rows")
        == [(source, calls, rows)] * 4
    )
    categories = monitoring.select_category_rows(
        Table(spark, f"{output}/live_drift_report").read()
    )
    assert (
        collect_sorted_tuples(categories, "current_source", "current_rows")
        == [(source, rows)] * 3
    )


def test_recommendation_drift_escalates_overall_status(spark, make, store, tmp_path):
    """Marginal distributions are unchanged, but rain occurs on mild days instead of cold days."""
    weather = [
        {"temperature": degrees, "rain_probability": rain}
        for degrees in (22.0, -5.0)
        for rain in (0, 100)
    ]
    mild_dry, mild_wet, cold_dry, cold_wet = weather
    days = [
        day(f"Town {i}", **values) for i, values in enumerate([mild_dry, cold_wet] * 20)
    ]
    calls = [
        {"kind": "predict", "input": MILD_WEATHER | values}
        for values in [mild_wet, cold_dry] * 20
    ]
    make("daily_weather", days).write.parquet(f"{tmp_path}/daily_weather.parquet")
    make("prediction_log", make_log_lines(*calls)).write.parquet(
        f"{tmp_path}/prediction_log.parquet"
    )
    report = live_recommendation_drift(spark, str(tmp_path), store.folder)
    statuses = collect_sorted_tuples(
        report, "input_status", "status", "overall_status", "action"
    )
    assert statuses == [("OK", "ALERT", "ALERT", "retrain")] * 3
    assert collect_sorted_tuples(
        report.where("category = 'outdoor'"), "reference_share", "current_share"
    ) == [(0.5, 0.0)]


def test_approx_drift_is_close_to_exact_drift(spark, tables):
    hourly = read_table(spark, tables, "hourly_weather").toPandas()
    report = monitoring_queries.approx_hourly_drift(spark, tables).collect()
    assert len(report) == 4
    for row in report:
        reference, current = (
            np.sort(group.dropna())
            for _, group in hourly[row.measure].groupby(hourly.obs_time.dt.year >= 2025)
        )
        target_ranks = np.arange(1, 10) / 10 * len(reference)
        rank_tolerance = 0.001 * len(reference) + 1
        assert (
            np.searchsorted(reference, row.deciles) + 1 <= target_ranks + rank_tolerance
        ).all()
        assert (
            np.searchsorted(reference, row.deciles, side="right")
            >= target_ranks - rank_tolerance
        ).all()
        assert (row.reference_rows, row.current_rows) == (len(reference), len(current))
        assert row.psi == pytest.approx(
            reference_psi(reference, current, np.unique(row.deciles))
        )
        assert row.ks == pytest.approx(reference_ks(reference, current), abs=0.003)


def test_approx_drift_skips_measure_missing_from_one_dataset(make):
    hourly = make(
        "hourly_weather",
        hours(1, humidity=None) + hours(2, date(2025, 1, 1), temperature=-999.0),
    )
    report = drift.approx_drift(
        hourly,
        CALENDAR.is_training("obs_time"),
        ["temperature", "humidity", "wind_speed"],
    )
    assert collect_sorted_tuples(report, "measure", "ks", "status") == [
        ("temperature", 1.0, "ALERT"),
        ("wind_speed", 0.0, "OK"),
    ]


def test_predicted_shares_are_close_to_rule_based_shares(spark, tables, days):
    rule_labelled = labels.with_activity_probabilities(days).withColumn(
        "category", F.col("rule_category")
    )
    expected = collect_sorted_tuples(
        drift.category_drift(rule_labelled, CALENDAR.is_training()),
        "category",
        "reference_share",
        "current_share",
    )
    report = (
        monitoring_queries.prediction_share_drift(spark, tables)
        .toPandas()
        .sort_values("category")
    )
    ref_shares = report.reference_share + 1e-6
    cur_shares = report.current_share + 1e-6
    assert np.allclose(
        report[["reference_share", "current_share"]],
        [row[1:] for row in expected],
        atol=0.03,
    )
    assert report.divergence.tolist() == pytest.approx(
        [((cur_shares - ref_shares) * np.log(cur_shares / ref_shares)).sum()] * 3
    )
