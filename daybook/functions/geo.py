"""Geospatial helpers for coordinates, distances and Web Mercator tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
POSITION = ("latitude", "longitude")

# The Web Mercator projection is cut off near the poles.
MAP_LATITUDE_LIMIT = 85


def has_position() -> Column:
    """Check that `latitude` and `longitude` are in range. Nulls follow SQL three-valued logic."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def is_on_map() -> Column:
    """Check whether the coordinates are within the Web Mercator tile bounds."""
    longitude = F.col("longitude")
    latitude_in_range = F.col("latitude").between(
        -MAP_LATITUDE_LIMIT, MAP_LATITUDE_LIMIT
    )
    return latitude_in_range & (longitude >= -180) & (longitude < 180)


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile x index, increasing eastward from the antimeridian."""
    return F.floor((longitude + 180) / 360 * 2**zoom).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile y index, increasing southward."""
    lat_rad = F.radians(latitude)
    northing = F.ln(F.tan(lat_rad) + 1 / F.cos(lat_rad))
    return F.floor((1 - northing / math.pi) / 2 * 2**zoom).cast("int")


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to x, y and z on the unit sphere, avoiding pole and antimeridian edge cases."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance between two (`latitude`, `longitude`) structs; 0 if equal."""
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(end[axis] - start[axis]) / 2) for axis in POSITION
    )
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
