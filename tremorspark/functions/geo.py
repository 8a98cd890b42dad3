"""Great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorspark.functions.numeric import rnd

# Mean Earth radius in km used for every distance.
EARTH_RADIUS_KM = 6371.0

# The two Tokyo points in use: the US agency feed and the shared
# helper measure from the first, the other agencies and the hand-kept file
# from the second.
TOKYO_FEED = (35.6895, 139.6917)
TOKYO = (35.6764, 139.6500)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km between two points given in degrees:
    R * 2 * asin(sqrt(sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)))."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((F.radians(lon2) - F.radians(lon1)) / 2)
    a = s_lat * s_lat + F.cos(p1) * F.cos(p2) * (s_lon * s_lon)
    return F.lit(EARTH_RADIUS_KM) * (F.lit(2.0) * F.asin(F.sqrt(a)))


def distance_to_point(lat: Column | str, lon: Column | str, origin: tuple[float, float],
                      digits: int | None = 2) -> Column:
    """Distance in km from (lat, lon) to a fixed origin, rounded half-even."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    d = haversine_km(lat, lon, F.lit(origin[0]), F.lit(origin[1]))
    return d if digits is None else rnd(d, digits)
