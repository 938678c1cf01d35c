"""Coordinates and distances on a spherical earth. A point is a struct of `latitude` and `longitude`."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, coalesce, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates in degrees are in range and not (0, 0), which feeds use for "unknown". Never null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    hav_lat = sin(radians(b.latitude - a.latitude) / 2) ** 2
    hav_lon = sin(radians(b.longitude - a.longitude) / 2) ** 2
    cos_lat_product = cos(radians(a.latitude)) * cos(radians(b.latitude))
    return (
        2
        * EARTH_RADIUS_M
        * asin(sqrt(least(hav_lat + cos_lat_product * hav_lon, lit(1.0))))
    )


def chord_to_arc_m(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))


def to_cartesian_m(point: Column) -> list[Column]:
    """Convert a point to earth-centred x, y and z in metres, which are continuous at the poles and date line."""
    latitude = radians(point.latitude)
    longitude = radians(point.longitude)
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    ]
