"""Coordinate and distance expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarefold.functions.columns import column

# Approximate Earth radius used for distances on the launch map.
EARTH_RADIUS_KM = 6373.0


def is_valid_coordinate(latitude: str | Column, longitude: str | Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return column(latitude).between(-90, 90) & column(longitude).between(-180, 180)


def haversine_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Compute the haversine distance between two points given in degrees."""

    def haversine(start: str | Column, end: str | Column) -> Column:
        return F.pow(F.sin(F.radians(column(end) - column(start)) / 2), 2)

    cos_product = F.cos(F.radians(column(lat1))) * F.cos(F.radians(column(lat2)))
    hav_angle = haversine(lat1, lat2) + cos_product * haversine(lon1, lon2)
    # Clamp to 1, as floating-point error can push antipodal points slightly above it.
    return 2 * radius * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))


def unit_vector(latitude: str | Column, longitude: str | Column) -> dict[str, Column]:
    """Convert to unit-sphere `x`, `y` and `z`, avoiding edge cases at the date line and poles."""
    lat = F.radians(column(latitude))
    lon = F.radians(column(longitude))
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
