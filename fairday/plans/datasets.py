"""Queries that build, ingest and audit the daily datasets."""

from pyspark.sql import DataFrame, SparkSession

from fairday.config import CALENDAR
from fairday.jobs import datasets, deliveries
from fairday.operators import coverage, dataset_files, profiles, rollup, validation
from fairday.session import new_run_folder
from fairday.sources.tables import read_table, read_tables


def build_daily_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly readings into validated training and holdout datasets of complete days."""
    hourly, cities = read_tables(spark, folder, "hourly_weather", "cities")
    return datasets.build_datasets(hourly, cities, new_run_folder(spark, "datasets"))


def resume_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted build by upserting the fetched days of incomplete cities into the training set."""
    existing_days, hourly, cities = read_tables(
        spark, folder, "daily_weather", "hourly_weather", "cities"
    )
    return datasets.resume_build(
        existing_days, hourly, cities, new_run_folder(spark, "datasets")
    )


def dropped_day_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the fetched days rejected by the rollup, with the reason and whether another fetch covers them."""
    hourly, cities = read_tables(spark, folder, "hourly_weather", "cities")
    return rollup.rejected_days(
        rollup.flag_unlisted(rollup.aggregate_fetched_days(hourly), cities)
    )


def fetch_chunk_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the yearly archive requests still needed to complete the training and holdout datasets."""
    days, cities = read_tables(spark, folder, "daily_weather", "cities")
    return coverage.pending_chunks(days, cities, [CALENDAR.training, CALENDAR.holdout])


def date_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the completeness of each city's stored history."""
    return coverage.gap_report(
        *read_tables(spark, folder, "daily_weather", "cities"), CALENDAR.training
    )


def missing_day_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the missing date ranges for each listed city, so that only those are backfilled."""
    return coverage.missing_ranges(
        *read_tables(spark, folder, "daily_weather", "cities"), CALENDAR.history
    )


def city_climate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each measure in the training set, per city and overall."""
    return profiles.climate_profile(
        read_table(spark, folder, "daily_weather").filter(CALENDAR.is_training())
    )


def stored_dataset_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the content hash, coverage and validation status of the stored training and holdout sets.

    The values match what the registry records.
    """
    days = read_table(spark, folder, "daily_weather").withColumn(
        "dataset", CALENDAR.dataset()
    )
    profiled = validation.profile_datasets(
        validation.with_validation_errors(days), ["dataset"]
    )
    coverage_columns = ["row_count", "city_count", "date_from", "date_to"]
    return profiled.select(
        "dataset",
        "content_hash",
        *coverage_columns,
        validation.is_valid_dataset().alias("passed")
    )


def validate_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report validation errors and warnings for each delivered CSV file, by column."""
    return deliveries.validate_files(
        read_table(spark, folder, "dataset_lines"), new_run_folder(spark, "deliveries")
    )


def load_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered CSV files that pass validation into a typed table."""
    return deliveries.load_files(
        read_table(spark, folder, "dataset_lines"), new_run_folder(spark, "deliveries")
    )


def upsert_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the valid rows of all delivered CSV files into the stored daily data, keeping the last row per key."""
    lines, existing_days = read_tables(spark, folder, "dataset_lines", "daily_weather")
    return deliveries.upsert_files(
        lines, existing_days, new_run_folder(spark, "deliveries")
    )


def fingerprint_dataset_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hash, size and coverage of each delivered file, used to track a model's data lineage."""
    return dataset_files.fingerprint_files(read_table(spark, folder, "dataset_lines"))


def dataset_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for the measures in each delivered file, regardless of validity."""
    rows = dataset_files.parse_lines(read_table(spark, folder, "dataset_lines"))
    return profiles.measure_statistics(rows, ["file_id"])
