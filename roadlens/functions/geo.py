"""Map geometry as column arithmetic: hexagon cells and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def hex_cell(lat: Column, lon: Column, radius_m: float, lat0: float) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of ``radius_m`` holding each point.

    Points are projected onto a local plane (x east, y north, in metres) with
    longitudes scaled by cos(lat0); cube coordinates are rounded to the
    nearest hexagon centre.
    """
    cos0 = math.cos(math.radians(lat0))
    x = F.lit(EARTH_RADIUS_M) * F.radians(lon) * F.lit(cos0)
    y = F.lit(EARTH_RADIUS_M) * F.radians(lat)
    qf = (F.lit(math.sqrt(3) / 3) * x - y / 3) / F.lit(radius_m)
    rf = (F.lit(2.0 / 3.0) * y) / F.lit(radius_m)
    sf = -qf - rf
    q = F.floor(qf + 0.5)
    r = F.floor(rf + 0.5)
    s = F.floor(sf + 0.5)
    dq, dr, ds = F.abs(q - qf), F.abs(r - rf), F.abs(s - sf)
    q_fixed = F.when((dq > dr) & (dq > ds), -r - s).otherwise(q)
    r_fixed = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s).otherwise(r)
    return q_fixed.cast("long"), r_fixed.cast("long")


def hex_center(q: Column, r: Column, radius_m: float, lat0: float) -> tuple[Column, Column]:
    """Latitude and longitude of a cell centre, rounded to six decimals."""
    cos0 = math.cos(math.radians(lat0))
    lat = F.degrees(F.lit(1.5 * radius_m) * r / F.lit(EARTH_RADIUS_M))
    lon = F.degrees(
        F.lit(math.sqrt(3) * radius_m) * (q + r / 2) / F.lit(EARTH_RADIUS_M * cos0)
    )
    return F.round(lat, 6), F.round(lon, 6)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
