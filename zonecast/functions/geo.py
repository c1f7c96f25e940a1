"""Geospatial expressions using a spherical Earth model. Latitudes and longitudes are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    tan,
)

EARTH_RADIUS_KM = 6371.0


def distance_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = sin(radians(other_lat - lat) / 2)
    lon_term = sin(radians(other_lon - lon) / 2)
    haversine = lat_term**2 + cos(radians(lat)) * cos(radians(other_lat)) * lon_term**2
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to geocentric (x, y, z), which avoids edge cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def mercator_tile(lat: Column, lon: Column, zoom: Column) -> tuple[Column, Column]:
    """Return the (x, y) index of the Web Mercator tile containing the point."""
    tiles_per_axis = F.pow(lit(2.0), zoom)
    tile_x = (lon + 180) / 360 * tiles_per_axis
    tile_y = (1 - asinh(tan(radians(lat))) / math.pi) / 2 * tiles_per_axis
    return floor(tile_x).cast("int"), floor(tile_y).cast("int")
