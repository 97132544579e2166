"""Tests for logs, requests, quotas and the model registry. Malformed lines and request bodies are synthetic."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import (
    MILD_WEATHER,
    make_access_record,
    make_log_lines,
    make_predict_request,
    run,
    collect_sorted_tuples,
)

from fairday.config import INPUT_RANGES, MEASURES
from fairday.jobs import logs
from fairday.jobs.registry import Registry
from fairday.operators import access_log, predict_requests, prediction_log, registry
from fairday.plans import logs as log_queries
from fairday.plans import serving
from fairday.sources.commits import Table
from fairday.sources.tables import read_table


def test_log_entry_must_be_single_strict_json_object(make):
    malformed = [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        "{}{}",
        "{},{}",
        "{},5]",
        "{}]",
        "{} // note",
        '{"a": "\t"}',
    ]
    parsed = prediction_log.parse(
        make("prediction_log", make_log_lines(*malformed, "[{}]", " {}", "\t{ }\r"))
    )
    assert collect_sorted_tuples(parsed.where("is_entry"), "line") == [("\t{ }\r",)]


def test_duplicate_json_keys_use_last_value(make):
    line = '{"kind": "week", "kind": "predict", "input": {"humidity": "x", "humidity": 5}, "days": 1, "days": null}'
    parsed = prediction_log.parse(make("prediction_log", make_log_lines(line)))
    assert collect_sorted_tuples(parsed, "kind", "humidity", "days_ahead") == [
        ("predict", 5.0, None)
    ]


def test_incremental_ingest_appends_only_new_lines(spark, make, output):
    lines = make_log_lines({"kind": "a"}, '{"kind": "tor', " ", {"kind": "a"})
    logs.ingest_prediction_log(make("prediction_log", lines[:3]), output)
    assert collect_sorted_tuples(
        logs.ingest_prediction_log(make("prediction_log", lines), output), "line_id"
    ) == [(1,), (4,)]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/broken_lines").read(), "line_id"
    ) == [(2,)]


def test_empty_log_reports_all_three_categories(make):
    parsed = prediction_log.parse(make("prediction_log", []))
    assert collect_sorted_tuples(
        prediction_log.usage_breakdown(parsed), "rank_no", "item", "share"
    ) == [(1, "indoor", 0), (2, "outdoor", 0), (3, "relax", 0)]
    assert collect_sorted_tuples(
        prediction_log.summary(parsed), "entries", "skipped_lines", "first_at"
    ) == [(0, 0, None)]


def test_any_validation_error_rejects_entire_request(make):
    cases = [
        ("bad_body", None, False),
        ("bad_body", "[]", True),
        ("bad_body", json.dumps(MILD_WEATHER)[:-1], False),
        ("bad_days", MILD_WEATHER, True),
        ("bad_days", {"days": []}, True),
        ("bad_days", {"days": json.dumps([MILD_WEATHER])}, True),
        ("bad_days", {"days": [MILD_WEATHER] * 101}, True),
        ("bad_days", {"days": [{}, None]}, True),
        ("bad_days", {"days": [MILD_WEATHER, 5]}, True),
        ("bad_value", {"days": [MILD_WEATHER, {}]}, True),
        ("bad_value", json.dumps(MILD_WEATHER).replace("22.0", "1e999"), False),
        *(
            ("bad_value", {**MILD_WEATHER, "humidity": value}, False)
            for value in (None, True, "NaN", "1e999", "５", "1_0", [1], "")
        ),
    ]
    requests = make(
        "predict_requests",
        [
            make_predict_request(i, body, is_batch)
            for i, (_, body, is_batch) in enumerate(cases)
        ],
    )
    cleaned = predict_requests.clean_requests(requests, INPUT_RANGES)
    expected = [(i, -1, case[0], None, None, None) for i, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(
            cleaned,
            "request_id",
            "day_index",
            "error",
            "humidity",
            "clipped",
            "outside_training",
        )
        == expected
    )


def test_values_are_clipped_then_checked_against_training_ranges(make):
    extreme = {
        "temperature": " 4.5e1 ",
        "rain_probability": 100,
        "wind_speed": -1,
        "humidity": "+50.",
        "note": [{}],
    }
    requests = make(
        "predict_requests",
        [
            make_predict_request(1, extreme),
            make_predict_request(2, {"days": [MILD_WEATHER] * 100}, True),
        ],
    )
    cleaned = predict_requests.clean_requests(
        requests, {"temperature": (0, 35), "wind_speed": (0, 9)}
    )
    rows = collect_sorted_tuples(
        cleaned, "request_id", "day_index", *MEASURES, "clipped", "outside_training"
    )
    assert rows[0] == (
        1,
        0,
        40,
        100,
        0,
        50,
        ["temperature", "wind_speed"],
        ["temperature"],
    )
    assert rows[1:] == [(2, i, *MILD_WEATHER.values(), [], []) for i in range(100)]


def test_request_cleaning_matches_row_by_row_reference(spark, tables):
    expected = []
    for request in (
        read_table(spark, tables, "predict_requests").orderBy("request_id").collect()
    ):
        try:
            body = json.loads(request.body)
            days = body["days"] if request.path.endswith("batch") else [body]
            values = np.array(
                [[float(str(day[measure])) for measure in MEASURES] for day in days]
            )
        except (TypeError, ValueError, KeyError):
            continue
        if 1 <= len(values) <= 100 and np.isfinite(values).all():
            clipped = values.clip(*zip(*INPUT_RANGES.values(), strict=True))
            expected += [(request.request_id, i, *day) for i, day in enumerate(clipped)]
    valid_df = serving.clean_predict_requests(spark, tables).where(F.isnull("error"))
    assert (
        collect_sorted_tuples(valid_df, "request_id", "day_index", *MEASURES)
        == expected
    )


def test_rate_limit_quotas_are_configurable(make):
    quotas = access_log.Quotas(window_seconds=10, default=2, by_endpoint={})
    calls = make(
        "access_log",
        [
            make_access_record(i, "/api/week", seconds)
            for i, seconds in enumerate([0, 1, 9.5, 10])
        ],
    )
    decisions = collect_sorted_tuples(
        access_log.rate_limit_decisions(calls, quotas),
        "request_id",
        "allowed",
        "remaining",
        "reset_seconds",
    )
    assert [row[1:] for row in decisions] == [
        (True, 1, 11),
        (True, 0, 10),
        (False, 0, 1),
        (True, 1, 11),
    ]


def test_traffic_estimates_are_close_to_exact_values(spark, tables):
    calls = read_table(spark, tables, "access_log").distinct().toArrow().to_pandas()
    endpoint = (
        calls.path.str.split("?")
        .str[0]
        .str.replace(r"^/api/share/.*", "/api/share", regex=True)
    )
    groups = dict(
        list(
            calls.groupby(
                [endpoint, calls.logged_at.dt.tz_convert("UTC").dt.strftime("%Y-%m-01")]
            )
        )
    )
    report = log_queries.endpoint_traffic_estimates(spark, tables).collect()
    assert len(report) == sum(name.startswith("/api/") for name, _ in groups)
    for row in report:
        group = groups[row.endpoint, str(row.month_start)]
        assert (row.calls, row.failed_calls) == (
            len(group),
            (group.status >= 400).sum(),
        )
        assert row.client_count == pytest.approx(group.remote_addr.nunique(), rel=0.02)
        durations = group.duration_ms.dropna()
        for quantile, value in (
            [(0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)]
            if len(durations)
            else ()
        ):
            assert (
                (durations < value).sum()
                <= quantile * len(durations)
                <= (durations <= value).sum() + 1
            )


def test_monthly_traffic_handles_null_clients_and_durations(make):
    calls = make(
        "access_log",
        [make_access_record(1, "/api/week", remote_addr=None, duration_ms=None)] * 2,
    )
    assert collect_sorted_tuples(
        access_log.monthly_traffic(calls), "calls", "client_count", "p50_ms"
    ) == [(1, 0, None)]


def test_model_versions_stay_sequential_across_loads_and_reruns(spark, make, output):
    runs = [run(1, "a"), run(2, "b"), run(5, "a"), run(7, "a"), run(8, "c")]
    for run_count in (3, 5, 5):
        Registry(spark, output).record(make("model_runs", runs[:run_count]))
    model_registry = Registry(spark, output)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            model_registry.listing(), "run_id", "version", "is_latest"
        )
    ] == [
        ("v1", False),
        ("v1", True),
        ("v2", False),
        ("v3", True),
        ("v1", True),
    ]
    assert [row.run_id for row in model_registry.history("a").collect()] == [7, 5, 1]
    assert collect_sorted_tuples(model_registry.latest(), "model_name", "version") == [
        ("a", "v3"),
        ("b", "v1"),
        ("c", "v1"),
    ]


def test_metric_history_deduplicates_metric_names_per_run(make):
    history = registry.metric_history(
        make("model_runs", [run(1, "a", '{"a": {"b": 1}, "a.b": 2, "c": 3, "c": 4}')])
    )
    assert collect_sorted_tuples(history, "metric", "metric_value") == [
        ("a.b", 2),
        ("c", 4),
    ]
