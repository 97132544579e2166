"""Tests for streaming jobs across restarts and batch replays. Their final results are also compared with SQL."""

import json
from datetime import date

import pytest
from comparing import diff_dataframes
from pyspark.errors import StreamingQueryException
from rows import (
    MILD_WEATHER,
    make_access_record,
    hours,
    make_log_lines,
    make_predict_request,
    make_daily_series,
    collect_sorted_tuples,
)

from fairday.config import CALENDAR
from fairday.jobs.monitoring import select_category_rows
from fairday.models.classifier import Classifier
from fairday.plans import streams
from fairday.sources.commits import Table
from fairday.streaming.base import StreamJob
from fairday.streaming.logs import DailyUsage, LiveDrift, RateWindows, SharedPlanLookup
from fairday.streaming.scoring import RequestScoring
from fairday.streaming.weather import DailyRollup, LatestFeatures


@pytest.fixture
def deliver(spark, make, output, tmp_path):
    """Return a helper that appends input rows, crashes the job after it writes the batch, and restarts it."""
    input_path = str(tmp_path / "inbox")

    def run_with_restart(job_class, rows, *args):
        class CrashingJob(job_class):
            def process(self, batch_df, batch_id):
                super().process(batch_df, batch_id)
                raise RuntimeError("power cut")

        make(job_class.source, rows).coalesce(1).write.mode("append").parquet(
            input_path
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            CrashingJob(spark, output, *args).catch_up(input_path)
        return job_class(spark, output, *args).catch_up(input_path)

    return run_with_restart


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_daily_rollup,
        streams.stream_latest_features,
        streams.stream_prediction_log,
        streams.stream_live_drift,
        streams.stream_rate_windows,
        streams.stream_shared_plan_store,
        streams.stream_score_requests,
    ],
)
def test_query_resumed_after_crash_matches_uninterrupted_run(
    spark, small_tables, output, monkeypatch, query
):
    original_take_batch = StreamJob._take_batch
    processed_batch_ids = []

    def crash_after_second_batch(job, batch_df, batch_id):
        original_take_batch(job, batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if processed_batch_ids == [0, 1]:
            raise RuntimeError("power cut")

    expected = query(spark, small_tables).toArrow()
    monkeypatch.setattr(StreamJob, "_take_batch", crash_after_second_batch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        query(spark, small_tables, output)
    assert diff_dataframes(query(spark, small_tables, output).toArrow(), expected) == []
    assert processed_batch_ids == [0, 1, 1, 2]


def test_late_record_reads_only_its_own_week_of_state(spark, make, output):
    seconds_per_week = 7 * 86_400
    job = RateWindows(spark, output)
    records = [
        make_access_record(i, "/api/week", seconds=i * seconds_per_week)
        for i in range(8)
    ]
    job.process(make("access_log", records), 0)
    late_and_recent_df = make("access_log", [records[0], records[7]])
    pruned_state_df = job._seen.changes_near(late_and_recent_df, before=1)
    assert (len(pruned_state_df.inputFiles()), len(job._seen.read().inputFiles())) == (
        2,
        8,
    )
    job.process(late_and_recent_df, 1)
    assert collect_sorted_tuples(job.result(), "calls") == [(1,)] * 8


def test_completed_day_is_removed_from_pending_state(spark, make, output):
    job = DailyRollup(spark, output)
    job.waiting.FOLD = 2
    job.process(make("hourly_weather", hours(1)[:4] + hours(2)[:4]), 0)
    job.process(make("hourly_weather", hours(1)), 1)
    assert collect_sorted_tuples(job.waiting.changes.read(), "fetch_id") == [(2,)]
    job.process(make("hourly_weather", hours(2)), 2)
    assert job.waiting.read().isEmpty()


def test_daily_rollup_handles_partial_days_and_revisions(deliver):
    revised_rows = hours(2, temperature=5.0)
    assert collect_sorted_tuples(
        deliver(DailyRollup, hours(1) + revised_rows[:6]), "fetch_id", "temperature"
    ) == [(1, 20.0)]
    second_batch = revised_rows[4:] + hours(1) + hours(3, at=range(9, 15))
    assert collect_sorted_tuples(
        deliver(DailyRollup, second_batch), "fetch_id", "temperature"
    ) == [(2, 5.0)]


def test_late_day_updates_features_only_if_among_latest_three(deliver):
    rows = make_daily_series("Ashby", date(2024, 5, 1), [1, 2, 3, 4])
    columns = (
        "days_seen",
        "ready",
        "temperature_today",
        "temperature_lag1",
        "temperature_lag2",
    )
    assert collect_sorted_tuples(deliver(LatestFeatures, rows[1::2]), *columns) == [
        (2, False, None, None, None)
    ]
    assert collect_sorted_tuples(deliver(LatestFeatures, rows[::2]), *columns) == [
        (4, True, 4, 3, 2)
    ]


def test_usage_counts_late_entries_and_quarantines_invalid_lines(
    spark, deliver, output
):
    entry = {
        "at": "2025-03-02T08:00:00+09:00",
        "kind": "predict",
        "category": "relax",
        "confidence": 0.5,
    }
    # The truncated JSON line is synthetic test data.
    deliver(DailyUsage, make_log_lines(entry, '{"at": "20', "", {"kind": "predict"}))
    usage_df = deliver(
        DailyUsage, make_log_lines({**entry, "confidence": 1}, first_id=9)
    )
    assert collect_sorted_tuples(
        usage_df, "log_date", "entries", "relax", "avg_confidence"
    ) == [(date(2025, 3, 1), 2, 2, 0.75)]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/unusable_lines").read(), "line_id", "reason"
    ) == [(2, "broken"), (4, "no_time")]


def test_drift_switches_to_live_data(make, deliver):
    daily_df = make(
        "daily_weather", make_daily_series("Ashby", date(2024, 12, 29), range(5))
    )
    log_lines = make_log_lines(*[{"kind": "predict", "input": MILD_WEATHER}] * 40)
    columns = ("current_source", "live_rows", "oldest_line_id")
    assert (
        collect_sorted_tuples(deliver(LiveDrift, log_lines[20:], daily_df), *columns)
        == [("holdout_data", 20, 21)] * 4
    )
    assert (
        collect_sorted_tuples(deliver(LiveDrift, log_lines[:20], daily_df), *columns)
        == [("live_predictions", 40, 1)] * 4
    )


def test_drift_stream_reports_prediction_drift(spark, make, store, output):
    daily_df = make(
        "daily_weather", make_daily_series("Ashby", date(2024, 5, 1), [22] * 5)
    )
    job = LiveDrift(spark, output, daily_df, CALENDAR, store.load(Classifier).model)
    rainy_entry = {"kind": "predict", "input": MILD_WEATHER | {"rain_probability": 90}}
    job.process(make("prediction_log", make_log_lines(*[rainy_entry] * 30)), 0)
    shares_df = select_category_rows(Table(spark, f"{output}/live_drift_report").read())
    assert collect_sorted_tuples(
        shares_df, "category", "reference_share", "current_share"
    ) == [("indoor", 0, 1), ("outdoor", 1, 0), ("relax", 0, 0)]


def test_deduplicates_records_across_batches(deliver):
    records = [make_access_record(i, "/api/week", seconds=i) for i in range(20)]
    deliver(RateWindows, records[:12])
    assert collect_sorted_tuples(
        deliver(RateWindows, records[8:]), "calls", "allowed_calls", "denied_calls"
    ) == [(20, 15, 5)]


def test_keeps_plan_with_highest_line_id_regardless_of_arrival_order(deliver):
    deliver(
        SharedPlanLookup,
        make_log_lines('{"id": "aa", "area": "draft", "area": "new"}', first_id=9),
    )
    plans_df = deliver(
        SharedPlanLookup,
        make_log_lines({"id": "aa", "area": "old", "category": "relax"}),
    )
    assert collect_sorted_tuples(plans_df, "writes", "area", "category") == [
        (2, "new", None)
    ]


def test_each_accepted_request_is_logged_once(spark, deliver, store, output):
    deliver(
        RequestScoring,
        [make_predict_request(1, MILD_WEATHER), make_predict_request(2, "not json")],
        store,
    )
    responses_df = deliver(
        RequestScoring,
        [make_predict_request(3, {"days": [MILD_WEATHER] * 2}, batch=True)],
        store,
    )
    assert collect_sorted_tuples(
        responses_df, "request_id", "day_index", "error", "category"
    ) == [
        (1, 0, None, "outdoor"),
        (2, -1, "bad_body", None),
        (3, 0, None, "outdoor"),
        (3, 1, None, "outdoor"),
    ]
    records = [
        json.loads(row.line)
        for row in Table(spark, f"{output}/request_log").read().collect()
    ]
    assert sorted((record["request_id"], record["kind"]) for record in records) == [
        (1, "predict"),
        (3, "predict_batch"),
    ]
