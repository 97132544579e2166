"""Tests for building, validating and ingesting daily datasets."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rows import (
    CSV_HEADER,
    cities,
    make_csv_lines,
    day,
    hours,
    make_daily_series,
    collect_sorted_tuples,
)

from fairday.config import CALENDAR, MEASURES
from fairday.jobs import datasets, deliveries
from fairday.operators import rollup
from fairday.operators.validation import InvalidDatasetError, require_valid
from fairday.plans.datasets import stored_dataset_fingerprints
from fairday.sources.commits import Table


def test_means_are_exact_decimals_rounded_half_to_even(make):
    readings = {
        "temperature": [0.1, 0.2] * 5,
        "wind_speed": [0.2, 0.3] * 5,
        "precipitation": [0.1, None, 0.0, 0.0, 0.0] * 2,
    }
    daily_df = rollup.aggregate_fetched_days(
        make("hourly_weather", hours(1, humidity=50.5, **readings) * 3)
    )
    assert collect_sorted_tuples(rollup.valid_days(daily_df), *MEASURES) == [
        (0.2, 20, 0.2, 50)
    ]


def test_daytime_window_is_configurable(make):
    hourly_df = make(
        "hourly_weather", hours(1, at=range(6, 10), precipitation=[1.0, 0.5, 0.0, 0.0])
    )
    daily_df = rollup.aggregate_fetched_days(
        hourly_df, rollup.Daytime(first_hour=6, last_hour=9, rain_mm=1.0)
    )
    assert collect_sorted_tuples(rollup.valid_days(daily_df), "rain_probability") == [
        (25,)
    ]


def test_build_writes_csv_quarantines_invalid_rows_and_overwrites_only_when_forced(
    spark, make, output
):
    cities_df = make("cities", cities("Ashby"))
    initial_rows = (
        hours(1)
        + hours(2, date(2024, 5, 2), at=range(9, 12))
        + hours(3, city="Elsewhere")
    )
    revised_df = make("hourly_weather", hours(4, temperature=9.0))

    result_df = datasets.build_datasets(
        make("hourly_weather", initial_rows), cities_df, output
    )
    assert collect_sorted_tuples(result_df, "dataset", "temperature") == [
        ("training", 20.0)
    ]
    written_lines = {
        line
        for file in Path(output, "training").rglob("*.csv")
        for line in file.read_text().splitlines()
    }
    assert written_lines == {CSV_HEADER, "Ashby,2024-05-01,20.0,0,2.0,50"}
    quarantine_df = Table(spark, f"{output}/training_quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "fetch_id", "reason") == [
        (2, "wrong_hour_count"),
        (3, "unknown_city"),
    ]

    for force, expected in [(False, 20.0), (True, 9.0)]:
        assert (
            datasets.build_datasets(
                revised_df, cities_df, output, [CALENDAR.training], force
            )
            .first()
            .temperature
            == expected
        )
    with pytest.raises(InvalidDatasetError, match="cannot be rebuilt"):
        datasets.build_datasets(
            revised_df.limit(0), cities_df, output, [CALENDAR.training], force=True
        )


def test_resume_build_is_idempotent(spark, make, output):
    existing_df = make(
        "daily_weather",
        make_daily_series("Ashby", date(2024, 5, 1), [1, 2]) + [day("Unlisted")],
    )
    hourly_df = make(
        "hourly_weather", hours(1, date(2024, 5, 2)) + hours(1, date(2024, 5, 3))
    )
    cities_df = make("cities", cities("Ashby", "Empty"))
    resumed_df = datasets.resume_build(existing_df, hourly_df, cities_df, output)
    assert [
        row[2]
        for row in collect_sorted_tuples(resumed_df, "city", "obs_date", "origin")
    ] == ["stored", "replaced", "added", "stored"]
    assert collect_sorted_tuples(
        Table(spark, f"{output}/training_cities_without_rows").read(), "city"
    ) == [("Empty",)]
    assert {
        file.read_text().splitlines()[0]
        for file in Path(output, "training").rglob("*.csv")
    } == {CSV_HEADER}
    rerun_df = datasets.resume_build(None, hourly_df, cities_df, output)
    assert collect_sorted_tuples(
        rerun_df, "city", "obs_date", *MEASURES
    ) == collect_sorted_tuples(resumed_df, "city", "obs_date", *MEASURES)


def test_invalid_merge_is_not_published(spark, make, output):
    existing_df = make("daily_weather", [day(temperature=99.0)])
    with pytest.raises(InvalidDatasetError):
        datasets.resume_build(
            existing_df, make("hourly_weather", []), make("cities", []), output
        )
    assert not Table(spark, f"{output}/training").exists()


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "empty_file"),
        ([day(), day()], r"duplicate_key in \* \(1\)"),
        (
            [day(humidity=101), day(city=None, wind_speed=-1.0)],
            "missing_value in city.*below_minimum.*above_maximum",
        ),
        ([day(temperature=float("nan"))], "not_number in temperature"),
        (
            [day(label="junk", comfort_score=-999.0)],
            "unknown_category in label.*below_minimum in comfort_score",
        ),
        ([day(label=None)], "missing_value in label"),
    ],
)
def test_validation_error_lists_failed_checks(make, rows, message):
    with pytest.raises(InvalidDatasetError, match=message):
        require_valid(make("daily_weather", rows), "test")


def test_missing_column_raises_but_date_gap_only_warns(make, caplog):
    daily_df = make(
        "daily_weather", [day(), day(obs_date=date(2024, 9, 1), temperature=3.0)]
    )
    with pytest.raises(InvalidDatasetError, match=r"missing_column in humidity \(1\)"):
        require_valid(daily_df.drop("humidity"), "test")
    fingerprint = require_valid(daily_df, "test")
    assert "date_gap" in caplog.text
    assert (fingerprint.row_count, fingerprint.city_count, fingerprint.date_to) == (
        2,
        1,
        date(2024, 9, 1),
    )
    assert fingerprint.ranges["temperature"] == (3.0, 22.0)


def test_fingerprint_depends_on_content_not_partitioning(days):
    original_hash = require_valid(days, "test").sha256
    assert require_valid(days.repartition(5), "test").sha256 == original_hash
    assert (
        require_valid(
            days.withColumn("humidity", F.least("humidity", F.lit(99))), "test"
        ).sha256
        != original_hash
    )


def test_changing_one_target_value_changes_fingerprint(make):
    variants = [{}, {"label": "relax"}, {"comfort_score": 90.1}]
    hashes = {
        require_valid(make("daily_weather", [day("Brill"), day(**v)]), "test").sha256
        for v in variants
    }
    assert len(hashes) == 3


def test_stored_fingerprint_matches_training_data(spark, tables, training_days):
    stored = (
        stored_dataset_fingerprints(spark, tables)
        .filter("dataset = 'training'")
        .first()
    )
    fingerprint = require_valid(training_days, "test")
    assert (stored.content_hash, stored.row_count, stored.passed) == (
        fingerprint.sha256,
        training_days.count(),
        True,
    )


def test_files_are_validated_and_loaded_atomically_and_idempotently(
    spark, make, output
):
    lines_with_date_gap = make_csv_lines(
        1, CSV_HEADER, "Ashby,2024-05-01,1,2,3,4", "Ashby,2024-05-09,1,2,3,4"
    )
    lines_df = make(
        "dataset_lines",
        lines_with_date_gap
        + make_csv_lines(
            2, CSV_HEADER, "Ashby,2024-05-01,1,2,3,4", "Ashby,2024-05-02,1,2,3"
        ),
    )
    deliveries.validate_files(lines_df, output)
    assert collect_sorted_tuples(
        Table(spark, f"{output}/validation_report").read(), "file_id", "passed"
    ) == [(1, True), (2, False)]
    for _ in range(2):
        assert collect_sorted_tuples(
            deliveries.load_files(lines_df, output), "file_id"
        ) == [(1,), (1,)]
    rejected_df = (
        Table(spark, f"{output}/rejected_files")
        .read()
        .select("file_id", F.inline("findings"))
    )
    assert collect_sorted_tuples(rejected_df, "file_id", "finding", "column_name") == [
        (2, "missing_value", "humidity")
    ]


def test_upsert_of_late_arriving_file_does_not_overwrite_newer_rows(
    spark, make, output
):
    existing_df = make("daily_weather", [day(), day("Brill")])
    newer_lines = make_csv_lines(
        9, CSV_HEADER, "Ashby,2024-05-01,9,0,0,0", "Brill,2024-05-01,99,0,0,0"
    )
    deliveries.upsert_files(make("dataset_lines", newer_lines), existing_df, output)
    merged_df = deliveries.upsert_files(
        make(
            "dataset_lines", make_csv_lines(1, CSV_HEADER, "Ashby,2024-05-01,1,0,0,0")
        ),
        existing_df,
        output,
    )
    assert collect_sorted_tuples(merged_df, "city", "temperature", "file_id") == [
        ("Ashby", 9.0, 9),
        ("Brill", 22.0, None),
    ]
    quarantine_df = Table(spark, f"{output}/rejected_rows").read()
    assert collect_sorted_tuples(quarantine_df, "file_id", "reason") == [
        (9, "temperature: above_maximum")
    ]
