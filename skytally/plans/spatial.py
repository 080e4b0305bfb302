"""Geospatial reports on flight positions."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import spatial
from skytally.sources.datasets import read_history, read_tables


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each track point to the nearest airport in the lookup table."""
    return spatial.nearest_airport(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


def infer_missing_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing origins and destinations from each flight's on-ground positions."""
    return spatial.infer_missing_airports(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of airborne flights that came within 10 km and one minute of each other."""
    return spatial.close_encounters(read_history(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily heat map of airborne traffic at three zoom levels."""
    return spatial.build_traffic_density_grid(read_history(spark, data_dir))


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on-ground positions into sites and flag those that match an airport in the lookup table."""
    return spatial.cluster_ground_sites(
        *read_tables(spark, data_dir, "flight_history", "airports")
    )
