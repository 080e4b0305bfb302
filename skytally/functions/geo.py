"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column, all_not_null

# The equatorial radius, which all published distances use.
EARTH_RADIUS_KM = 6378.0
KMH_PER_KNOT = 1.852


def haversine_km(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    legacy: bool = False,
) -> Column:
    """Compute the great-circle distance. The result is null if any coordinate is null, and is never NaN.

    `legacy` treats degrees as radians. This is incorrect and is only intended for auditing older reports.
    """
    to_angle = as_column if legacy else F.radians
    delta_lat = as_column(lat2) - as_column(lat1)
    delta_lon = as_column(lon2) - as_column(lon1)
    lat_term = F.pow(F.sin(to_angle(delta_lat) / 2), 2)
    lon_term = (
        F.cos(to_angle(lat1))
        * F.cos(to_angle(lat2))
        * F.pow(F.sin(to_angle(delta_lon) / 2), 2)
    )
    # least and greatest skip nulls, hence the explicit check below.
    clamped = F.least(F.greatest(lat_term + lon_term, F.lit(0.0)), F.lit(1.0))
    return F.when(
        all_not_null(lat1, lon1, lat2, lon2),
        F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM),
    )


ROUTE_COORDINATES = (
    "origin_airport_lat",
    "origin_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
)


def route_km(legacy: bool = False) -> Column:
    """Compute the distance between the origin and destination airports of a flight-table row."""
    return haversine_km(*ROUTE_COORDINATES, legacy=legacy)


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return true where latitude and longitude are both within range."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def wrap_degrees(angle: Column) -> Column:
    """Normalize a longitude, bearing or angular difference to [-180, 180)."""
    return F.pmod(angle + 180, F.lit(360.0)) - 180


def bearing_degrees(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the initial bearing from the first point to the second, clockwise from north, in [-180, 180]."""
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    delta_lon = F.radians(lon2) - F.radians(lon1)
    north_component = F.cos(lat1_rad) * F.sin(lat2_rad) - F.sin(lat1_rad) * F.cos(
        lat2_rad
    ) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.sin(delta_lon) * F.cos(lat2_rad), north_component))


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_KM
    return (
        axis_distance * F.cos(lon_rad),
        axis_distance * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_KM,
    )
