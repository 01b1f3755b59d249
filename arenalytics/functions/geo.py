"""Planar geometry and map projection as built-in Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latitude limit of the square Web Mercator world.
MERCATOR_MAX_LAT = 85.05112878

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def mercator_pixel_x(lon, zoom) -> Column:
    """Web Mercator pixel x at ``zoom`` (256-pixel tiles)."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    zoom = F.col(zoom) if isinstance(zoom, str) else zoom
    return (lon + 180.0) / 360.0 * 256.0 * F.pow(F.lit(2.0), zoom)


def mercator_pixel_y(lat, zoom) -> Column:
    """Web Mercator pixel y at ``zoom``, latitude clamped to the square world."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    zoom = F.col(zoom) if isinstance(zoom, str) else zoom
    phi = F.radians(F.greatest(F.least(lat, F.lit(MERCATOR_MAX_LAT)), F.lit(-MERCATOR_MAX_LAT)))
    return (1.0 - F.log(F.tan(phi) + 1.0 / F.cos(phi)) / math.pi) / 2.0 * 256.0 * F.pow(F.lit(2.0), zoom)


def on_globe() -> Column:
    """Whether ``latitude`` and ``longitude`` are there and within their ranges."""
    inside = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return F.coalesce(inside, F.lit(False))


def unit_vector() -> list[Column]:
    """``x, y, z`` of ``latitude, longitude`` on the unit sphere; one vector for each pole and for both ends of a parallel."""
    latitude, longitude = F.radians("latitude"), F.radians(F.when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude")))
    across = F.when(F.abs("latitude") == 90, 0.0).otherwise(F.cos(latitude))
    return [(across * F.cos(longitude)).alias("x"), (across * F.sin(longitude)).alias("y"), F.sin(latitude).alias("z")]


def sphere_angle(one, other) -> Column:
    """Angle between two unit vectors, given as column names; exact for near and for opposite points alike."""
    length = lambda sign: F.sqrt(sum(((F.col(a) + sign * F.col(b)) ** 2 for a, b in zip(one, other)), F.lit(0.0)))
    return 2 * F.atan2(length(-1), length(1))
