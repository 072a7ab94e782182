"""Geometry on a spherical Earth. A point is a struct with ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the source's placeholder for unknown."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(point_b[field] - point_a[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_km(point: Column) -> Column:
    """Convert a point to a struct of Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid on these axes needs no special handling at the poles or the antimeridian.
    """
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    )


def arc_km(chord_km: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
