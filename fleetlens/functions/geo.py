"""Distance and grid cell expressions, assuming a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)

Degrees = Column | str


def haversine_km(lat1: Degrees, lon1: Degrees, lat2: Degrees, lon2: Degrees) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    lat_term = F.sin((lat2_rad - lat1_rad) / 2) ** 2
    lon_term = F.sin((F.radians(lon2) - F.radians(lon1)) / 2) ** 2
    half_angle = F.asin(F.sqrt(lat_term + F.cos(lat1_rad) * F.cos(lat2_rad) * lon_term))
    # For antipodal points, rounding error can push the square root above 1, making asin return NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(half_angle, F.lit(math.pi / 2))


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference into the range [-180, 180]."""
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def cell_index(degrees: Degrees, cells_per_degree: float) -> Column:
    """Return a coordinate's row or column index in a regular latitude/longitude grid."""
    value = F.col(degrees) if isinstance(degrees, str) else degrees
    return F.floor(value * cells_per_degree).cast("int")


def cartesian_km(lat: Degrees, lon: Degrees) -> list[Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]


def cell_key(y: Column, x: Column) -> Column:
    """Pack a cell's row and column into one bigint key that sorts by row, then column."""
    return F.shiftleft(y.cast("bigint"), 32) + x + 2**31


def cell_row(key: Column | str) -> Column:
    return F.shiftright(key, 32).cast("int")


def cell_column(key: Column | str) -> Column:
    return (F.pmod(key, F.lit(2**32)) - 2**31).cast("int")


def cell_key_from_coords(lat: Degrees, lon: Degrees, cells_per_degree: float) -> Column:
    """Return the key of the grid cell containing a position."""
    return cell_key(
        cell_index(lat, cells_per_degree), cell_index(lon, cells_per_degree)
    )
