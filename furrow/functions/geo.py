"""Great-circle geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG arithmetic mean radius R1).
EARTH_RADIUS_M = 6_371_008.8


def checked_latitude(lat: Column) -> Column:
    """The latitude itself, failing the job when it lies beyond +-90 degrees."""
    return F.when(
        F.abs(lat) > 90.0,
        F.raise_error(F.concat(F.lit("latitude out of range: "), lat.cast("string"))),
    ).otherwise(lat)


def geo_point(lon: Column, lat: Column) -> Column:
    """A ``struct<lon, lat>`` point, NULL unless both coordinates are present."""
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat")),
    )


def haversine_m(
    lon1: Column,
    lat1: Column,
    lon2: Column,
    lat2: Column,
    radius: float = EARTH_RADIUS_M,
) -> Column:
    """Great-circle distance in metres on a sphere; NULL if any input is NULL.

    The haversine term is clamped at 1 with ``when`` rather than ``least``:
    ``least(1, NULL)`` is 1, which would turn a missing fix into half the
    circumference instead of NULL.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))
