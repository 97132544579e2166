"""Forward and reverse geocoding of areas, with fallback between map providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairday.functions.geo import circle_box
from fairday.functions.text import non_empty, trim_white_space
from fairday.operators.nearest import NearestJoin
from fairday.operators.reshape import summarise
from fairday.operators.schedules import has_point

# In order of preference.
PROVIDERS = ("primary", "secondary")
AREA_RADIUS_M = 10_000
UNNAMED_AREA = "near current location"


def provider_rank() -> Column:
    return F.array_position(F.lit(list(PROVIDERS)), F.col("provider"))


def explode_providers(searches: DataFrame) -> DataFrame:
    return searches.withColumn("provider", F.explode(F.lit(list(PROVIDERS))))


def _areas(places: DataFrame) -> DataFrame:
    return places.filter((F.col("kind") == "area") & F.col("provider").isin(*PROVIDERS))


def _is_primary() -> Column:
    return F.col("provider") == PROVIDERS[0]


def _gazetteer(places: DataFrame) -> DataFrame:
    """Build a lookup table with one area per name.

    The secondary provider orders the parts of a display name from most to least specific.
    """
    name_parts = F.split("display_name", ",")
    short_name = F.concat(
        trim_white_space(F.get(name_parts, 1)), trim_white_space(F.get(name_parts, 0))
    )
    full_name = F.when(_is_primary(), F.col("display_name")).otherwise(short_name)
    area = F.struct(
        "place_id",
        "provider",
        "latitude",
        "longitude",
        F.coalesce(non_empty(full_name), "name").alias("area_name"),
    )
    preferred_area = F.min_by(area, F.struct(provider_rank(), "place_id"))
    return summarise(
        _areas(places), [F.col("name").alias("area_query")], area=preferred_area
    ).select("area_query", "area.*")


def _area_queries(requests: DataFrame) -> DataFrame:
    unlocated_df = requests.filter(~has_point()).drop("latitude", "longitude")
    return unlocated_df.withColumn(
        "area_query", trim_white_space(F.col("area"))
    ).filter(F.col("area_query") != "")


def geocode(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Geocode requests that have an area name but no coordinates, returning nulls for unmatched names."""
    gazetteer = _gazetteer(places)
    return (
        _area_queries(requests)
        .join(gazetteer, "area_query", "left")
        .select("request_id", *gazetteer.columns)
    )


def resolve_locations(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Return requests with supplied or geocoded coordinates. Geocoded requests also get an ``area_name``."""
    geocoded_df = (
        _area_queries(requests)
        .join(_gazetteer(places), "area_query")
        .select(*requests.columns, "area_name")
    )
    return requests.filter(has_point()).unionByName(
        geocoded_df, allowMissingColumns=True
    )


def _first_address_field(*names: str) -> Column:
    return F.coalesce(*(non_empty(F.col(f"address.{name}")) for name in names))


def reverse_geocode(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve each request's coordinates to an area name, using the first provider whose nearest area has one."""
    points = requests.filter(has_point()).select("request_id", "latitude", "longitude")
    # Distances are rounded down, so extend the search radius by one metre.
    bbox_df = points.withColumns(circle_box(F.col("latitude"), AREA_RADIUS_M + 1))
    # If a bounding box crosses the antimeridian, search again with the longitude shifted by 360 degrees.
    offset_df = bbox_df.withColumn("turn", F.explode(F.lit([-360.0, 0.0, 360.0])))
    searches = offset_df.withColumn(
        "longitude", F.col("longitude") + F.col("turn")
    ).filter((F.col("turn") == 0) | (F.abs("longitude") - F.col("lon_reach") <= 180))
    address = F.concat_ws(
        "",
        _first_address_field("province", "state"),
        _first_address_field("city", "town", "village", "county"),
    )
    area_name = F.coalesce(
        F.when(~_is_primary(), non_empty(address)), non_empty(F.col("display_name"))
    )
    areas = _areas(places).select(
        "place_id", "provider", "latitude", "longitude", area_name.alias("area_name")
    )
    candidates = NearestJoin(["request_id", "turn"], ["provider"], limit=1).candidates(
        explode_providers(searches), areas
    )
    area = F.struct("distance_m", "place_id", "provider", "area_name")
    nearest_areas = summarise(
        candidates.filter(F.col("distance_m") <= AREA_RADIUS_M),
        ["request_id"],
        **{
            provider: F.min(F.when(F.col("provider") == provider, area))
            for provider in PROVIDERS
        },
    )
    best_match = F.coalesce(
        *(
            F.when(F.col(provider)["area_name"].isNotNull(), F.col(provider))
            for provider in PROVIDERS
        )
    )
    return points.join(nearest_areas, "request_id", "left").select(
        "request_id",
        F.coalesce(best_match["area_name"], F.lit(UNNAMED_AREA)).alias("area_name"),
        *(
            best_match[field].alias(field)
            for field in ("provider", "place_id", "distance_m")
        ),
    )
