"""Exact and approximate aggregate traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import estimates, traffic
from skytally.jobs import dashboards
from skytally.sources.datasets import read_history, read_tables
from skytally.workspace import create_scratch_folder


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's top three destinations per day."""
    return traffic.rank_airline_destinations(read_history(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a cube of flight counts by day, origin continent and airline, with all subtotals."""
    output_dir = create_scratch_folder(spark, "cube")
    dashboards.store_traffic_cube(
        *read_tables(spark, data_dir, "flight_history", "countries"), output_dir
    )
    return dashboards.read_traffic_cube(spark, output_dir)


def country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily origin-destination matrix of flights between countries."""
    return traffic.country_flows(read_history(spark, data_dir))


def route_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top airline and market concentration for each airport pair."""
    return traffic.route_market_share(read_history(spark, data_dir))


def leaderboard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day changes in each airline's flight count and rank."""
    return traffic.leaderboard_changes(read_history(spark, data_dir))


def peak_concurrent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent airborne flights per day."""
    return traffic.peak_concurrent_flights(read_history(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's takeoff and landing counts and its busiest rolling hour."""
    return traffic.find_airport_peak_hours(read_history(spark, data_dir))


def route_air_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical and upper-tail air times for each route."""
    return traffic.route_air_times(read_history(spark, data_dir))


def connection_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connecting flights and destination airports available from each arrival."""
    return traffic.connection_options(read_history(spark, data_dir))


def approx_airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximation of the daily airline leaderboard."""
    return estimates.approx_airline_leaderboard(read_history(spark, data_dir))


def approx_flights_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per quarter-hour and estimate flight counts for longer periods from the sketches alone."""
    output_dir = create_scratch_folder(spark, "summaries")
    dashboards.store_quarter_hour_summaries(read_history(spark, data_dir), output_dir)
    return estimates.flights_by_period(
        dashboards.read_quarter_hour_summaries(spark, output_dir)
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of airborne speed for each aircraft model."""
    return estimates.approx_speed_quantiles(read_history(spark, data_dir))
