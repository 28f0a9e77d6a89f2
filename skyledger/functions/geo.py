"""Geometry on a spherical Earth. A point is a pair of latitude and longitude columns, in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    expr,
    hypot,
    lit,
    nanvl,
    radians,
    signum,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0

LatLon = tuple[Column | str, Column | str]


def place(prefix: str = "") -> LatLon:
    """Return the column names ``<prefix>latitude`` and ``<prefix>longitude``."""
    return f"{prefix}latitude", f"{prefix}longitude"


def is_valid_coordinate(point: LatLon) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180]. NaN is invalid."""
    latitude, longitude = point
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(start: LatLon, end: LatLon) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat1, lon1, lat2, lon2 = (radians(degrees) for degrees in (*start, *end))
    sin_half_dlat = sin((lat2 - lat1) / 2)
    sin_half_dlon = sin((lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(lat1) * cos(lat2) * F.pow(
        sin_half_dlon, 2
    )
    # For antipodal points, floating-point error can push the sum just above 1, where asin returns NaN.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude into [-180, 180). The input must be less than 360 degrees out of range."""
    return (
        when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def interpolate_position(
    start: tuple[str, str], end: tuple[str, str], fraction: Column
) -> tuple[Column, Column]:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``, taking the shorter path in longitude."""
    lat1, lon1, lat2, lon2 = (col(name) for name in (*start, *end))
    dlon = lon2 - lon1
    dlon = when(F.abs(dlon) > 180, dlon - signum(dlon) * 360).otherwise(dlon)
    return lat1 + (lat2 - lat1) * fraction, wrap_longitude(lon1 + dlon * fraction)


def to_unit_vector(point: LatLon) -> Column:
    """Convert a point to a geocentric ``(x, y, z)`` unit vector, avoiding pole and antimeridian edge cases."""
    latitude, longitude = (radians(degrees) for degrees in point)
    x = cos(latitude) * cos(longitude)
    y = cos(latitude) * sin(longitude)
    z = sin(latitude)
    return struct(x.alias("x"), y.alias("y"), z.alias("z"))


def vector_to_lat_lon(vector: Column, prefix: str = "") -> list[Column]:
    """Convert a vector of any magnitude to ``<prefix>latitude`` and ``<prefix>longitude`` columns."""
    x, y, z = (vector[axis] for axis in "xyz")
    angles = atan2(z, hypot(x, y)), atan2(y, x)
    return [F.degrees(angle).alias(name) for angle, name in zip(angles, place(prefix))]


def dot(a: str, b: str) -> Column:
    """Return the dot product of two vector columns."""
    return expr(" + ".join(f"{a}.{axis} * {b}.{axis}" for axis in "xyz"))


def cross(a: str, b: str) -> Column:
    """Return the cross product of two vector columns."""
    return struct(
        *[
            expr(f"{a}.{j} * {b}.{k} - {a}.{k} * {b}.{j}").alias(i)
            for i, j, k in ("xyz", "yzx", "zxy")
        ]
    )


def normalised(vector: str) -> Column:
    """Scale a vector column to unit length. The zero vector yields null components."""
    length = sqrt(dot(vector, vector))
    return struct(
        *[try_divide(f"{vector}.{axis}", length).alias(axis) for axis in "xyz"]
    )
