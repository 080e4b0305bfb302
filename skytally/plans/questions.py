"""Queries for the ten daily business questions and their shared transformations."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import questions
from skytally.functions.geo import ROUTE_COORDINATES
from skytally.operators import flights
from skytally.sources.datasets import read_history, read_table

_ORIGIN = "origin_airport_country"
_DESTINATION = "destination_airport_country"


def _read_latest_flights(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return flights.latest_per_flight(read_history(spark, data_dir), columns)


def latest_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each flight and day."""
    return flights.latest_per_flight(read_history(spark, data_dir))


def distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct flights included in each airline's daily count."""
    return questions.get_distinct_flights(read_history(spark, data_dir))


def q1_busiest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines by active flight count for each day."""
    return questions.rank_busiest_airlines(read_history(spark, data_dir))


def q2_regional_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most flights within each continent."""
    latest_df = _read_latest_flights(
        spark, data_dir, "airline_name", _ORIGIN, _DESTINATION
    )
    return questions.get_top_regional_airlines(
        latest_df, read_table(spark, data_dir, "countries")
    )


def q3_longest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flights by airport-to-airport distance, longest first."""
    return questions.rank_longest_routes(read_history(spark, data_dir))


def q4_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average route distance per origin continent."""
    latest_df = _read_latest_flights(spark, data_dir, _ORIGIN, *ROUTE_COORDINATES)
    return questions.compute_average_distance(
        latest_df, read_table(spark, data_dir, "countries")
    )


def q5_1_top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft manufacturer with the most flights."""
    latest_df = _read_latest_flights(spark, data_dir, "aircraft_code")
    return questions.get_top_manufacturers(
        latest_df, read_table(spark, data_dir, "aircraft_models")
    )


def q5_2_top_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft model with the most flights per origin continent."""
    latest_df = _read_latest_flights(spark, data_dir, "aircraft_code", _ORIGIN)
    return questions.get_top_models(latest_df, read_table(spark, data_dir, "countries"))


def q6_top_three_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three aircraft models by flight count for each airline country."""
    latest_df = _read_latest_flights(spark, data_dir, "aircraft_code", "airline_icao")
    return questions.get_top_models_by_country(
        latest_df, read_table(spark, data_dir, "airlines")
    )


def q7_1_top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination airport with the most flights on each continent."""
    latest_df = _read_latest_flights(
        spark, data_dir, "destination_airport_iata", _DESTINATION
    )
    return questions.get_top_destinations(
        latest_df, read_table(spark, data_dir, "countries")
    )


def q7_2_airport_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport with the largest difference between inbound and outbound flight counts."""
    return questions.get_most_imbalanced_airports(
        _read_latest_flights(
            spark, data_dir, "origin_airport_iata", "destination_airport_iata"
        )
    )


def q8_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average ground speed of airborne flights per origin continent."""
    airborne_df = flights.filter_airborne(read_history(spark, data_dir))
    latest_df = flights.latest_per_flight(airborne_df, [_ORIGIN, "ground_speed"])
    return questions.compute_average_speed(
        latest_df, read_table(spark, data_dir, "countries")
    )
