"""Great-circle geometry as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG), in kilometres.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees, by the haversine formula."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def unit_xyz(lat: Column, lon: Column, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Cartesian coordinates in km of a point on the sphere.

    Straight-line (chord) distance never exceeds the great-circle distance, so a grid over
    these coordinates gives exact lower bounds for spatial joins.
    """
    p, lam = F.radians(lat), F.radians(lon)
    return (
        F.lit(radius_km) * F.cos(p) * F.cos(lam),
        F.lit(radius_km) * F.cos(p) * F.sin(lam),
        F.lit(radius_km) * F.sin(p),
    )
