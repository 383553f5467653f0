"""Spherical distance calculations. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, radians, sin

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance: 0 for identical points, null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # Clamp the value, since floating-point error can push it above 1 for antipodal points.
    distance = f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1)))"
    return expr(f"nvl2({lat_a} + {lng_a} + {lat_b} + {lng_b}, {distance}, NULL)")


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to a Cartesian unit vector, avoiding pole and antimeridian edge cases."""
    return {
        "x": cos(radians(lat)) * cos(radians(lng)),
        "y": cos(radians(lat)) * sin(radians(lng)),
        "z": sin(radians(lat)),
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
