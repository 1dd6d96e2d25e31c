"""Distances between sensors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two ``longitude``/``latitude`` structs, or null if either is null."""
    sin_half_dlat = sin(radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = sin(radians(end.longitude - start.longitude) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(start.latitude)) * cos(radians(end.latitude)) * sin_half_dlon**2
    )
    half_angle = asin(sqrt(least(F.abs(haversine), lit(1.0))))
    return when(start.isNotNull() & end.isNotNull(), 2 * EARTH_RADIUS_KM * half_angle)
