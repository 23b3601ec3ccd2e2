"""Polyline decoding and geospatial distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
POLYLINE_UNITS_PER_DEGREE = 100_000

# A polyline number is a sequence of 5-bit chunks, least significant first, each offset by 63. All
# chunks but the last have the continuation bit (32) set.
_NUMBER = r"[_-~]*+[?-\^]"


def is_polyline(text: Column) -> Column:
    """Check whether the text consists of complete encoded latitude/longitude pairs."""
    return text.rlike(rf"^(?:{_NUMBER}{_NUMBER})++\z")


def split_polyline_deltas(polyline: Column) -> Column:
    """Split a valid polyline into one encoded delta per point, in order."""
    return F.regexp_extract_all(polyline, F.lit(_NUMBER + _NUMBER), 0)


def decode_delta(delta: Column) -> tuple[Column, Column]:
    """Decode a delta into its latitude and longitude components, in polyline units."""
    latitude, longitude = (
        F.regexp_extract(delta, f"({_NUMBER})(.*)", group) for group in (1, 2)
    )
    return _decode_number(latitude), _decode_number(longitude)


def _decode_number(encoded: Column) -> Column:
    # Doubles represent every valid coordinate exactly and avoid overflow errors on overlong input.
    return F.aggregate(
        F.split(F.reverse(encoded), ""),
        F.lit(0.0),
        lambda acc, chunk: acc * 32 + (F.ascii(chunk) - 63) % 32,
        lambda zigzag: F.when(zigzag % 2 == 0, zigzag / 2).otherwise(-(zigzag + 1) / 2),
    )


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    hav = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon * sin_lon
    )
    clamped = F.when(hav > 1, 1.0).when(hav < 0, 0.0).otherwise(hav)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))


def cartesian_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred coordinates in metres, avoiding pole and antimeridian edge cases."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    z = EARTH_RADIUS_M * F.sin(F.radians(lat))
    return xy_radius * F.cos(F.radians(lon)), xy_radius * F.sin(F.radians(lon)), z
