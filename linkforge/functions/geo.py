"""Great-circle distance between two lat/long structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Diameter of the sphere used for distances, in km.
EARTH_DIAMETER_KM = 12742.0


def haversine_km(left: Column, right: Column) -> Column:
    """Haversine distance in km between struct(lat, long) columns; null when either is null."""
    lat1 = F.radians(left.getField("lat"))
    lat2 = F.radians(right.getField("lat"))
    dlat = lat2 - lat1
    dlon = F.radians(right.getField("long")) - F.radians(left.getField("long"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(EARTH_DIAMETER_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def lat_lng_struct(lat: Column, lng: Column) -> Column:
    """struct(lat, long) when lat is not null, else null."""
    return F.when(lat.isNotNull(), F.struct(lat.alias("lat"), lng.alias("long")))
