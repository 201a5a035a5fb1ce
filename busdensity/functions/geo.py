"""Great-circle geometry as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are present and not NaN."""
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Null when any input is null (``least`` alone would skip a null term).
    """
    lat1, lon1, lat2, lon2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    dist = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return F.when(a.isNotNull(), dist)


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude/longitude pair in degrees."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(km: float) -> float:
    """Straight-line distance on the unit sphere for an arc of ``km``."""
    return 2.0 * math.sin(min(km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))
