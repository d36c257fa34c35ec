"""Distances on a spherical earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula, exact for short distances too)."""
    a, b, c, d = (F.radians(F.col(x) if isinstance(x, str) else x) for x in (lat_a, lon_a, lat_b, lon_b))
    h = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def grid_cell(lat: str, lon: str, edge_km: float) -> Column:
    """The cube of ``edge_km`` that holds a point, in a grid through the whole earth.

    Points less than an edge apart lie in the same cube or in two that touch, also across the 180th
    meridian and at the poles, which a grid of degrees does not give.
    """
    a, b = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(a) * F.cos(b), "y": F.cos(a) * F.sin(b), "z": F.sin(a)}
    return F.struct(*[F.floor(v * EARTH_KM / edge_km).cast("int").alias(k) for k, v in axes.items()])
