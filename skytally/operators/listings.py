"""Deduplicate reference listings by code, keeping the latest entry (highest seq) as the current one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import is_valid_coordinate
from skytally.functions.markers import case_sensitive_key
from skytally.schemas import AIRPORT


def get_current_entries(
    listing: DataFrame, code: Column, entry: Column, *group_cols: str
) -> DataFrame:
    """Return the latest (code, entry) row for each non-null code within each `group_cols` group."""
    keyed_listing = listing.withColumn("code", code).filter(F.col("code").isNotNull())
    return keyed_listing.groupBy(*group_cols, "code").agg(
        F.max_by(entry, "seq").alias("entry")
    )


def get_current_airports(airports: DataFrame, *group_cols: str) -> DataFrame:
    """Return current airports keyed by IATA code. Each entry is a struct of the seven airport fields."""
    return get_current_entries(
        airports, case_sensitive_key("iata"), F.struct(*AIRPORT.names), *group_cols
    )


def get_current_airlines(airlines: DataFrame, key_col: str = "icao") -> DataFrame:
    """Return current airlines keyed by their ``icao`` or ``iata`` code."""
    return get_current_entries(
        airlines,
        case_sensitive_key(key_col),
        F.struct("icao", "iata", "name", "country"),
    )


def get_airport_sites(airports: DataFrame) -> DataFrame:
    """Return (site, site_lat, site_lon) for current airports with valid coordinates."""
    sites = get_current_airports(airports).select(
        F.col("code").alias("site"),
        F.col("entry.lat").alias("site_lat"),
        F.col("entry.lon").alias("site_lon"),
    )
    return sites.filter(is_valid_coordinate("site_lat", "site_lon"))
