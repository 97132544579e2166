"""Tests for parsing the days in prediction requests, using synthetic requests."""

from rows import MILD_WEATHER, make_predict_request, collect_sorted_tuples

from fairday.operators.predict_requests import clean_requests


def test_days_are_parsed_without_per_measure_json_path_lookups(make, capsys):
    days = [
        MILD_WEATHER,
        MILD_WEATHER | {"humidity": "40"},
        MILD_WEATHER | {"humidity": None},
        MILD_WEATHER | {"humidity": True},
        {},
        None,
        [1],
    ]
    requests = [
        make_predict_request(request_id, {"days": [day]}, batch=True)
        for request_id, day in enumerate(days)
    ]
    cleaned_df = clean_requests(make("predict_requests", requests), {})
    expected = [
        (None, 50.0),
        (None, 40.0),
        *[("bad_value", None)] * 3,
        *[("bad_days", None)] * 2,
    ]
    assert [
        row[1:]
        for row in collect_sorted_tuples(cleaned_df, "request_id", "error", "humidity")
    ] == expected
    cleaned_df.explain()
    assert "$.humidity" not in capsys.readouterr().out
