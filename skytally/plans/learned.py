"""Queries that fit models and apply them to the flight table."""

from pyspark.sql import DataFrame, SparkSession

from skytally.models import (
    airport_profiles,
    anomalies,
    corridors,
    destination,
    forecast,
    landing_time,
    rotations,
    services,
)
from skytally.sources.datasets import read_history


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual seconds to landing for the last day's flights, training on earlier flights."""
    return landing_time.backtest_landing_time(read_history(spark, data_dir))


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual destinations for the last day's flights, training on earlier flights."""
    return destination.backtest_destinations(read_history(spark, data_dir))


def forecast_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual outbound flight counts per airport for the last 24 complete hours."""
    return forecast.backtest_forecast(read_history(spark, data_dir))


def cluster_airport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their daily departure profile."""
    return airport_profiles.cluster_airport_profiles(read_history(spark, data_dir))


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight corridors on each route, with a representative path per corridor."""
    return corridors.route_corridors(read_history(spark, data_dir))


def track_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score anomalies in each flight's path, speed and timing relative to its route and aircraft model."""
    return anomalies.track_anomaly_scores(read_history(spark, data_dir))


def link_aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match arrivals to subsequent departures and compute turnaround times."""
    return rotations.link_aircraft_rotations(read_history(spark, data_dir))


def infer_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airline's recurring daily services and measure on-time performance by airline and airport."""
    return services.infer_timetable(read_history(spark, data_dir))
