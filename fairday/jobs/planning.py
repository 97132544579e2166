"""Jobs that build and store shareable itineraries from plan requests."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.operators import geocoding, schedules, spots
from fairday.session import run_concurrently
from fairday.sources.commits import Table


def _generate_plan_id() -> Column:
    """Return a salted 96-bit hash that cannot be guessed from the request but is stable across task retries."""
    return F.substring(
        F.sha2(F.concat_ws(":", F.lit(secrets.token_hex()), "request_id"), 256), 1, 24
    )


def _format_stops_markdown() -> Column:
    def format_stop(stop: Column) -> Column:
        return F.concat(
            F.lit("- "),
            stop["start_time"],
            F.lit("-"),
            stop["end_time"],
            F.lit(" "),
            stop["spot_name"],
        )

    return F.array_join(F.transform("stops", format_stop), "\n")


def store_plans(requests: DataFrame, places: DataFrame, output_dir: str) -> DataFrame:
    """Build and store plans for requests that do not have one yet, and return all stored plans.

    ``plans`` is a JSON Lines table in the ``shared_plans`` format. Requests and wishes that could not be
    scheduled are recorded in ``unplanned_requests`` and ``unplaced_wishes``.
    """
    spark = requests.sparkSession
    plans_table = Table(spark, f"{output_dir}/plans", "json")
    validated = schedules.validate_requests(plans_table.unseen(requests, "request_id"))
    plans = spots.build_plan_outlines(validated, places)

    reason = (
        F.when(F.col("status") == "ok", "area_not_found")
        .otherwise(F.col("status"))
        .alias("reason")
    )
    unplanned_requests = validated.join(plans, "request_id", "left_anti").select(
        *requests.columns, reason
    )
    unplaced_wishes = (
        schedules.explode_wishes(plans)
        .filter(~F.col("placed"))
        .select("request_id", "wish_no", "wish")
    )
    itineraries, geocoded, *_ = run_concurrently(
        spark,
        [
            lambda: spots.build_itineraries(plans, places),
            lambda: geocoding.reverse_geocode(
                plans.filter(F.isnull("area_name")).drop("area_name"), places
            ),
            lambda: Table(spark, f"{output_dir}/unplanned_requests").append_unseen(
                unplanned_requests, "request_id"
            ),
            lambda: Table(spark, f"{output_dir}/unplaced_wishes").append_unseen(
                unplaced_wishes, "request_id"
            ),
        ],
    )
    enriched = itineraries.join(
        geocoded.select("request_id", F.col("area_name").alias("point_name")),
        "request_id",
        "left",
    )
    plans_table.append(
        enriched.select(
            _generate_plan_id().alias("id"),
            F.col("received_at").alias("created_at"),
            "category",
            F.coalesce("area_name", "point_name").alias("area"),
            _format_stops_markdown().alias("plan_markdown"),
            "request_id",
            "stops",
        )
    )
    return plans_table.read()


def build_plans(requests: DataFrame, places: DataFrame, output_dir: str) -> DataFrame:
    """Run :func:`store_plans` and explode the result to one row per stop."""
    return store_plans(requests, places, output_dir).select(
        "request_id", F.inline("stops")
    )
