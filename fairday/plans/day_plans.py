"""Queries for each stage of the day-planning pipeline, from request to itinerary."""

from pyspark.sql import DataFrame, SparkSession

from fairday.jobs import planning
from fairday.operators import geocoding, schedules, spots
from fairday.session import new_run_folder, ensure_min_partitions
from fairday.sources.tables import read_table, read_tables


def _load_validated_requests(spark: SparkSession, folder: str) -> DataFrame:
    return schedules.validate_requests(
        ensure_min_partitions(read_table(spark, folder, "plan_requests"), "request_id")
    )


def _read_requests_and_places(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "plan_requests", "places")


def check_plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate plan requests, returning each with its defaults applied or its rejection reason."""
    validated = schedules.validate_requests(read_table(spark, folder, "plan_requests"))
    return validated.select(
        "request_id", "status", "start_minute", "end_minute", "radius_m", "located_by"
    )


def geocode_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each user-entered area name, using the first provider with a match."""
    return geocoding.geocode(*_read_requests_and_places(spark, folder))


def reverse_geocode_points(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each request's coordinates to an area name."""
    return geocoding.reverse_geocode(*_read_requests_and_places(spark, folder))


def plan_schedules(spark: SparkSession, folder: str) -> DataFrame:
    """Split each request's time range into visit, lunch and cafe slots."""
    return schedules.explode_slots(
        schedules.build_schedules(_load_validated_requests(spark, folder))
    )


def plan_wish_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each wish with its assigned slot, including wishes that could not be scheduled."""
    return schedules.explode_wishes(
        schedules.build_schedules(_load_validated_requests(spark, folder))
    )


def nearby_places(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest matching places for each request, from the first provider with a match."""
    return spots.nearby(*_read_requests_and_places(spark, folder))


def wish_spot_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest place matching each wish by kind or name."""
    places = read_table(spark, folder, "places")
    return spots.find_nearest_wish_spots(
        spots.build_plan_outlines(_load_validated_requests(spark, folder), places),
        places,
    )


def plan_spot_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate spots per plan and slot kind, padded with search links."""
    places = read_table(spark, folder, "places")
    return spots.find_spot_candidates(
        spots.build_plan_outlines(_load_validated_requests(spark, folder), places),
        places,
    )


def build_day_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Build a timed itinerary of spots for each request, and store the plans for sharing."""
    requests, places = _read_requests_and_places(spark, folder)
    return planning.build_plans(
        ensure_min_partitions(requests, "request_id"),
        places,
        new_run_folder(spark, "plans"),
    )
