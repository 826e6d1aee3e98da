"""Great-circle geometry as Column expressions (degrees in, kilometres out).

Everything stays inside generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwise.functions.numeric import clip, col_

#: Mean Earth radius in kilometres used by every distance.
EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """d = 2R * atan2(sqrt(a), sqrt(1 - a)), a = sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def bearing_rad(lat1, lon1, lat2, lon2) -> Column:
    """Initial bearing θ = atan2(sinΔλ cosφ2, cosφ1 sinφ2 - sinφ1 cosφ2 cosΔλ), radians."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    y = F.sin(dlmb) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)
    return F.atan2(y, x)


def track_distances(a_lat, a_lon, b_lat, b_lon, c_lat, c_lon,
                    radius: float = EARTH_RADIUS_KM) -> tuple[Column, Column]:
    """Cross-track and along-track km of point C against the leg A -> B.

    xt = |R asin(sin(dAC/R) sin(θAC - θAB))|, at = R acos(cos(dAC/R) / cos(xt/R)),
    with the asin/acos arguments clipped to [-1, 1]; both are 0 when C sits on A,
    and (dAC, 0) when the leg has no length.
    """
    d_ac = haversine_km(a_lat, a_lon, c_lat, c_lon, radius)
    d_ab = haversine_km(a_lat, a_lon, b_lat, b_lon, radius)
    t_ac = bearing_rad(a_lat, a_lon, c_lat, c_lon)
    t_ab = bearing_rad(a_lat, a_lon, b_lat, b_lon)
    xt = F.abs(F.lit(radius) * F.asin(clip(F.sin(d_ac / radius) * F.sin(t_ac - t_ab), -1.0, 1.0)))
    at = F.lit(radius) * F.acos(clip(F.cos(d_ac / radius) / F.cos(xt / radius), -1.0, 1.0))
    cross = F.when(d_ac < 1e-6, 0.0).when(d_ab < 1e-6, d_ac).otherwise(xt)
    along = F.when(d_ac < 1e-6, 0.0).when(d_ab < 1e-6, 0.0).otherwise(at)
    return cross, along
