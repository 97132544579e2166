"""Tests for named queries on small synthetic datasets, with hand-calculated expected values."""

import math
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from rows import (
    MILD_WEATHER,
    make_access_record,
    cities,
    day,
    hours,
    make_log_lines,
    place,
    make_plan_request,
    run,
    make_daily_series,
    collect_sorted_tuples,
)

from fairday.config import PROBABILITY_COLUMNS
from fairday.plans import (
    datasets,
    day_plans,
    evaluation,
    features,
    logs,
    monitoring,
    registry,
)
from fairday.sources.tables import table_path


@pytest.fixture
def on(spark, make, tmp_path):
    """Return a helper that writes the given rows to Parquet tables and runs a query on them."""

    def run_query(query, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make(table_name, rows).toArrow(), table_path(str(tmp_path), table_name)
            )
        return query(spark, str(tmp_path))

    return run_query


DAYS_WITH_GAPS = [
    day(obs_date=date(2024, 12, day_of_month)) for day_of_month in (20, 22, 30)
] + [day(obs_date=date(2025, 1, 2))]


def test_gap_report_counts_gaps_and_applies_completeness_threshold(on):
    daily_rows = (
        DAYS_WITH_GAPS
        + make_daily_series("Done", date(2019, 1, 1), [0] * 2083)
        + make_daily_series("Nearly", date(2019, 1, 1), [0] * 2082)
    )
    report_df = on(
        datasets.date_gap_report,
        daily_weather=daily_rows,
        cities=cities("Ashby", "Done", "Empty"),
    )
    assert collect_sorted_tuples(
        report_df,
        "city",
        "listed",
        "stored_days",
        "missing_days",
        "longest_gap",
        "training_days",
        "done",
    ) == [
        ("Ashby", True, 4, 10, 7, 3, False),
        ("Done", True, 2083, 0, 0, 2083, True),
        ("Empty", True, 0, 0, 0, 0, False),
        ("Nearly", False, 2082, 0, 0, 2082, False),
    ]


def test_missing_ranges_include_leading_and_trailing_gaps(on):
    ranges_df = on(
        datasets.missing_day_ranges,
        daily_weather=[*DAYS_WITH_GAPS, day("Unlisted")],
        cities=cities("Ashby", "Empty"),
    )
    assert collect_sorted_tuples(
        ranges_df, "city", "gap_start", "gap_end", "gap_days", "gap_kind"
    ) == [
        ("Ashby", date(2019, 1, 1), date(2024, 12, 19), 2180, "leading"),
        ("Ashby", date(2024, 12, 21), date(2024, 12, 21), 1, "inner"),
        ("Ashby", date(2024, 12, 23), date(2024, 12, 29), 7, "inner"),
        ("Ashby", date(2024, 12, 31), date(2025, 1, 1), 2, "inner"),
        ("Ashby", date(2025, 1, 3), date(2025, 9, 23), 264, "trailing"),
        ("Empty", date(2019, 1, 1), date(2025, 9, 23), 2458, "all"),
    ]


def test_fetch_plan_includes_every_year_of_incomplete_dataset(on):
    daily_rows = (
        DAYS_WITH_GAPS[:3]
        + make_daily_series("Ashby", date(2025, 1, 1), [0] * 253)
        + make_daily_series("Brill", date(2019, 1, 1), [0] * 2200)
    )
    chunks_df = on(
        datasets.fetch_chunk_plan,
        daily_weather=daily_rows,
        cities=cities("Ashby", "Brill"),
    )
    assert collect_sorted_tuples(
        chunks_df, "city", "dataset", "chunk_start", "chunk_end", "stored_days"
    ) == [
        *(
            (
                "Ashby",
                "training",
                date(year, 1, 1),
                date(year, 12, 31),
                3 * (year == 2024),
            )
            for year in range(2019, 2025)
        ),
        ("Brill", "holdout", date(2025, 1, 1), date(2025, 9, 23), 8),
    ]


def test_dropped_day_audit_reports_first_matching_reason(on):
    later_date = date(2024, 5, 2)
    hourly_rows = (
        hours(1) + hours(2, at=range(6, 12)) * 2 + hours(3, city="Elsewhere", at=[3])
    )
    hourly_rows += hours(
        4, later_date, temperature=[None] * 2 + [5.0] * 8, humidity=None
    )
    hourly_rows += hours(5, later_date, humidity=None) + hours(
        6, later_date, temperature=50.1
    )
    audit_df = on(
        datasets.dropped_day_audit, hourly_weather=hourly_rows, cities=cities("Ashby")
    )
    assert collect_sorted_tuples(
        audit_df, "fetch_id", "reason", "hours_present", "null_temperatures", "covered"
    ) == [
        (2, "wrong_hour_count", 3, 0, True),
        (3, "unknown_city", 0, 0, False),
        (4, "missing_temperature", 10, 2, False),
        (5, "missing_measure", 10, 0, False),
        (6, "out_of_range", 10, 0, False),
    ]


def test_folds_require_train_and_test_samples_and_count_boundary_crossing_targets(on):
    daily_rows = make_daily_series("Ashby", date(2022, 12, 27), range(9)) + [
        day(obs_date=date(2024, 3, 1))
    ]
    folds_df = on(features.walk_forward_folds, daily_weather=daily_rows)
    assert collect_sorted_tuples(
        folds_df,
        "test_year",
        "side",
        "samples",
        "first_date",
        "last_date",
        "crossing_targets",
    ) == [
        (2023, "test", 4, date(2023, 1, 1), date(2023, 1, 4), 1),
        (2023, "train", 3, date(2022, 12, 29), date(2022, 12, 31), 1),
    ]


def test_per_class_report_handles_class_with_no_predictions(on):
    indoor_probs = (0.4, 0.4, 0.2)
    outdoor_probs = (0.1, 0.8, 0.1)
    cases = [("indoor", indoor_probs)] * 2 + [
        ("indoor", outdoor_probs),
        ("outdoor", outdoor_probs),
        ("relax", outdoor_probs),
        (None, indoor_probs),
    ]
    rows = [
        {"model_version": "v1", "label": label, **dict(zip(PROBABILITY_COLUMNS, probs))}
        for label, probs in cases
    ]
    metrics_by_class = {
        row.class_name: row[2:]
        for row in on(evaluation.per_class_report, evaluation_rows=rows).collect()
    }
    assert metrics_by_class == {
        "indoor": pytest.approx((3, 1, 2 / 3, 0.8)),
        "outdoor": pytest.approx((1, 1 / 3, 1, 0.5)),
        "relax": (1, 0, 0, 0),
        "macro": pytest.approx((5, 4 / 9, 5 / 9, 1.3 / 3)),
        "weighted": pytest.approx((5, 2 / 3, 0.6, 0.58)),
    }


def test_forecast_intervals_are_ordered_clipped_and_doubled_by_day_four(on):
    forecasts = [
        {"measure": "wind_speed", "q10": 3.04, "q90": -1.0},
        {"measure": "humidity", "q10": 40.0, "q90": 40.1},
    ]
    forecasts += [
        {"measure": "snow", "q10": 0.0, "q90": 1.0},
        {"measure": "humidity", "q10": 1.0},
    ]
    intervals_df = on(
        evaluation.widen_forecast_intervals,
        evaluation_rows=[{"row_id": 1, "forecasts": forecasts}],
    )
    assert collect_sorted_tuples(
        intervals_df.filter("day_no IN (1, 4)"), "element_no", "day_no", "low", "high"
    ) == [
        (0, 1, 0.0, 3.0),
        (0, 4, 0.0, 4.5),
        (1, 1, 40.0, 40.1),
        (1, 4, 40.0, 40.2),
    ]


# Reference temperatures are split evenly between 10 and 20 degrees, giving a single bin edge at 15.
REFERENCE_DAYS = make_daily_series("Ashby", date(2024, 1, 1), [10, 20] * 15)
WARMER_TEMPERATURES = [10] * 10 + [20] * 20
WARMER_PSI = (1 / 3 - 1 / 2) * math.log(2 / 3) + (2 / 3 - 1 / 2) * math.log(4 / 3)


def test_two_consecutive_watch_months_trigger_retraining(on):
    temperatures_by_month = {
        1: WARMER_TEMPERATURES,
        2: WARMER_TEMPERATURES,
        3: WARMER_TEMPERATURES[:29],
        4: WARMER_TEMPERATURES,
        5: [20] * 30,
    }
    entries = (
        {
            "at": f"2025-{month:02}-15T00:00:00Z",
            "kind": "predict",
            "input": {**MILD_WEATHER, "temperature": temperature},
        }
        for month, temperatures in temperatures_by_month.items()
        for temperature in temperatures
    )
    report_df = on(
        monitoring.monthly_live_drift,
        prediction_log=make_log_lines(*entries),
        daily_weather=REFERENCE_DAYS,
    )
    rows = report_df.filter("measure = 'temperature'").orderBy("month_start").collect()
    assert [(row.month_start.month, row.status, row.retrain) for row in rows] == [
        (1, "WATCH", False),
        (2, "WATCH", True),
        (4, "WATCH", False),
        (5, "ALERT", True),
    ]
    assert (rows[0].psi, rows[0].ks, rows[0].shift) == pytest.approx(
        (WARMER_PSI, 1 / 6, 5 / 3)
    )


def test_city_drift_requires_thirty_days_in_both_periods(on):
    daily_rows = REFERENCE_DAYS + make_daily_series(
        "Ashby", date(2025, 1, 1), WARMER_TEMPERATURES
    )
    report_df = on(
        monitoring.city_drift_status,
        daily_weather=daily_rows
        + [{**row, "city": "Brill"} for row in daily_rows[:-1]],
    )
    rows = {(row.city, row.measure): row for row in report_df.collect()}
    assert len(rows) == 4 and rows["Ashby", "humidity"][2:] == (30, 30, 0, 0, 0, "OK")
    assert rows["Ashby", "temperature"][2:] == pytest.approx(
        (30, 30, WARMER_PSI, 1 / 6, 5 / 3, "WATCH")
    )


def test_geocoding_uses_first_provider_with_match(on):
    places = [
        place(
            1,
            "area",
            name="Ashby",
            provider="secondary",
            display_name="Ashby, North, Land",
        ),
        place(3, "area", name="Ashby", display_name="Later Ashby"),
        place(2, "area", name="Ashby", display_name="Ashby Town"),
        place(
            4,
            "area",
            name="Brill",
            provider="secondary",
            display_name="Brill , South, Land",
        ),
        place(5, "park", name="Crewe"),
    ]
    areas = ["\u3000Ashby ", "Brill", "Crewe", " "]
    requests = [
        make_plan_request(i, area=area, latitude=None) for i, area in enumerate(areas)
    ]
    geocoded_df = on(
        day_plans.geocode_areas,
        plan_requests=[*requests, make_plan_request(9, area="Ashby")],
        places=places,
    )
    assert collect_sorted_tuples(
        geocoded_df, "request_id", "area_query", "place_id", "area_name"
    ) == [
        (0, "Ashby", 2, "Ashby Town"),
        (1, "Brill", 4, "SouthBrill"),
        (2, "Crewe", None, None),
    ]


def test_reverse_geocoding_uses_first_provider_with_match_within_ten_kilometres(on):
    address = {"province": "", "state": "North", "town": "Brill", "county": "Shire"}
    places = [
        place(1, "area", 10.08, display_name="Ashby"),
        place(2, "area", 10.0, provider="secondary", display_name="Nearer"),
        place(3, "area", 20.0, display_name=""),
        place(4, "area", 20.01, provider="secondary", address=address),
        place(5, "area", 30.1, display_name="Too far"),
    ]
    requests = [
        make_plan_request(latitude, latitude=float(latitude))
        for latitude in (10, 20, 30)
    ]
    geocoded_df = on(
        day_plans.reverse_geocode_points, plan_requests=requests, places=places
    )
    # A degree of latitude is 111,194.9 m.
    assert collect_sorted_tuples(
        geocoded_df, "request_id", "area_name", "distance_m"
    ) == [
        (10, "Ashby", 8895),
        (20, "NorthBrill", 1111),
        (30, "near current location", None),
    ]


def test_spot_candidates_use_two_keywords_then_fall_back_to_links(on):
    places = [
        place(1, "park", 35.002),
        place(2, "shrine", provider="secondary"),
        place(3, "viewpoint"),
    ]
    places += [place(10 + i, "park", 40.0 + i / 1000) for i in range(7)] + [
        place(20, "shrine", 40.0)
    ]
    afternoon = {"start_time": "14:00", "end_time": "17:20"}
    requests = [
        make_plan_request(1, **afternoon),
        make_plan_request(2, latitude=40.0, **afternoon),
    ]
    candidates_df = on(
        day_plans.plan_spot_candidates, plan_requests=requests, places=places
    )
    assert collect_sorted_tuples(
        candidates_df,
        "request_id",
        "candidate_no",
        "needed",
        "spot_name",
        "spot_source",
    ) == [
        (1, 1, 3, "park 1", "primary"),
        (1, 2, 3, "shrine 2", "secondary"),
        (1, 3, 3, "nearby park", "link"),
        *(
            (2, candidate_no, 3, f"park {9 + candidate_no}", "primary")
            for candidate_no in range(1, 6)
        ),
    ]


def test_refresh_requests_are_subject_to_main_and_refresh_quotas(on):
    query_strings = (
        ["?refresh=1"] * 3 + ["?refresh=0&refresh=1"] + [""] * 26 + ["?refresh=1"]
    )
    access_records = [
        make_access_record(i, f"/api/compare{query_string}", seconds=i)
        for i, query_string in enumerate(query_strings)
    ]
    access_records += [
        access_records[0],
        make_access_record(50, "/api/compare?refresh=1", seconds=60),
        make_access_record(51, "/api/compared"),
    ]
    decisions = [
        row[1]
        for row in collect_sorted_tuples(
            on(logs.refresh_quota_decisions, access_log=access_records),
            "request_id",
            "decision",
        )
    ]
    assert Counter(decisions) == {"allowed": 30, "denied_refresh": 1, "denied_main": 1}
    assert (decisions[2], decisions[30]) == ("denied_refresh", "denied_main")


def test_headline_metrics_include_only_numeric_values_from_latest_run(on):
    runs = [
        run(1, "comfort-regressor", '{"test_mae": 9, "noise_floor_mae": 4}'),
        run(
            2,
            "comfort-regressor",
            '{"test_mae": 4.5, "noise_floor_mae": "4", "test_r2": 0.9}',
            "bb",
        ),
        run(3, "next-day-forecast", '{"walk_forward_temperature_mae": 1'),
        run(4, "trial", '{"test_mae": 1}'),
    ]
    metrics_df = on(registry.registry_headline_metrics, model_runs=runs)
    assert collect_sorted_tuples(
        metrics_df, "metric", "metric_value", "version", "data_sha256"
    ) == [("test_mae", 4.5, "v2", "bb")]


def test_opened_shared_plan_uses_latest_valid_log_line(on):
    plans = make_log_lines(
        {"id": "aa", "area": "old"},
        {"id": "aa", "area": "new"},
        '{"id": "aa", "area": "to',
    )
    paths = ["/share/aa", "/api/share/aa?x=1", "/share/AA", "/share/", "/share/aa/more"]
    access_records = [make_access_record(i, path) for i, path in enumerate(paths)]
    opened_plans_df = on(
        logs.open_shared_plans,
        access_log=access_records + access_records[:1],
        shared_plans=plans,
    )
    assert collect_sorted_tuples(
        opened_plans_df, "plan_id", "opens", "found", "area"
    ) == [("AA", 1, False, None), ("aa", 2, True, "new")]


def test_forecast_errors_use_latest_forecast_per_target_date(on):
    served_forecasts = [
        ("2024-05-01", 99),
        ("2024-05-01", 13),
        ("2024-05-02", 16),
        ("2024-05-09", 0),
    ]
    entries = (
        {
            "kind": "forecast",
            "city": "Ashby",
            "target_date": target_date,
            "weather": {**MILD_WEATHER, "temperature": temperature},
        }
        for target_date, temperature in served_forecasts
    )
    daily_rows = make_daily_series("Ashby", date(2024, 5, 1), [10, 20])
    errors_df = on(
        logs.logged_forecast_errors,
        prediction_log=make_log_lines(*entries),
        daily_weather=daily_rows,
    )
    (row,) = errors_df.filter("measure = 'temperature'").collect()
    assert row.month_start == date(2024, 5, 1) and row[2:] == pytest.approx(
        (2, 3.5, math.sqrt(12.5), -0.5)
    )
