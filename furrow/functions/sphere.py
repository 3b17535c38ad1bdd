"""Spherical geometry expressions for latitude and longitude in degrees north and east."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_BITS_PER_AXIS = 21


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in kilometers using the haversine formula."""
    lat_term = F.sin(F.radians(other_lat - lat) / 2) ** 2
    lon_term = F.sin(F.radians(other_lon - lon) / 2) ** 2
    haversine = (
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert coordinates to an ``(x, y, z)`` unit vector, avoiding special cases at the poles and antimeridian."""
    cos_lat = F.cos(F.radians(lat))
    return F.struct(
        (cos_lat * F.cos(F.radians(lon))).alias("x"),
        (cos_lat * F.sin(F.radians(lon))).alias("y"),
        F.sin(F.radians(lat)).alias("z"),
    )


def chord_distance(vector: Column, other: Column) -> Column:
    """Compute the Euclidean distance between two unit vectors, which increases with great-circle distance."""
    return F.sqrt(sum((vector[axis] - other[axis]) ** 2 for axis in AXES))


def z_order(vector: Column) -> Column:
    """Compute a unit vector's Z-order (Morton) code. Sorting by it approximately preserves spatial locality."""

    def spread_bits(coordinate: Column) -> Column:
        # Parsing the binary digits as octal inserts two zero bits between adjacent bits for interleaving.
        quantized = F.floor((coordinate + 1) / 2 * (2**_BITS_PER_AXIS - 1))
        return F.conv(F.bin(quantized), 8, 10).cast("long")

    return sum(
        F.shiftleft(spread_bits(vector[axis]), shift) for shift, axis in enumerate(AXES)
    )
