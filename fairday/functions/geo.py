"""Distances and bounding boxes on a spherical Earth. Angles are in degrees and lengths in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Search boxes approximate one degree as 111 km and clamp cos(latitude) to at least 0.1 to cap their width.
BOX_METRES_PER_DEGREE = 111_000.0
BOX_MIN_COSINE = 0.1


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))


def search_box(latitude: Column, radius_m: Column) -> dict[str, Column]:
    """Return the half-height and half-width of the bounding box for a place search of radius ``radius_m``."""
    cos_lat = F.greatest(F.cos(F.radians(latitude)), F.lit(BOX_MIN_COSINE))
    return {
        "lat_reach": radius_m / BOX_METRES_PER_DEGREE,
        "lon_reach": radius_m / (BOX_METRES_PER_DEGREE * cos_lat),
    }


def circle_box(latitude: Column, radius_m: float) -> dict[str, Column]:
    """Return the half-height and half-width of a circle's bounding box, which spans all longitudes at a pole."""
    arc = radius_m / EARTH_RADIUS_M
    cos_lat = F.cos(F.radians(latitude))
    half_width = F.when(
        cos_lat > math.sin(arc), F.degrees(F.asin(math.sin(arc) / cos_lat))
    ).otherwise(180.0)
    return {"lat_reach": F.lit(math.degrees(arc)), "lon_reach": half_width}
