"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Metres in a degree of latitude.
DEGREE_M = EARTH_RADIUS_M * 3.141592653589793 / 180


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere."""
    a = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.greatest(F.least(a, F.lit(1.0)), F.lit(0.0))))


def is_placed(x: str = "x", y: str = "y") -> Column:
    """True for a position with finite coordinates other than (0, 0)."""
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return finite(x) & finite(y) & ~((F.col(x) == 0) & (F.col(y) == 0))


def latitude_band(y: Column, height: float) -> Column:
    """Number of the band of latitude, ``height`` degrees high; impossible latitudes share a band beyond each pole."""
    return F.floor(F.greatest(F.least(y, F.lit(200.0)), F.lit(-200.0)) / height).cast("long")
