"""The ten daily analytics queries.

A flight is active on a day if it was seen that day, on the ground or not; apply `filter_airborne`
first to count only airborne flights. Functions that take `flights` expect one row per flight and
day, from `latest_per_flight`, so that flights are weighted equally regardless of polling frequency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.geo import ROUTE_COORDINATES, route_km
from skytally.functions.markers import is_marker
from skytally.operators.enrich import (
    join_airline_country,
    join_continent,
    join_manufacturer,
)
from skytally.operators.flights import filter_known_airline
from skytally.operators.ranking import filter_max_per_group, top_n_per_group

NAMED_ROUTE_COLUMNS = ("aircraft_id", "origin_airport_name", "destination_airport_name")


def get_distinct_flights(positions: DataFrame) -> DataFrame:
    """Return one row per day, known airline and flight."""
    valid_positions = filter_known_airline(positions).filter(all_not_null("day"))
    return valid_positions.select("day", "airline_name", "aircraft_id").distinct()


def count_by_airline(positions: DataFrame) -> DataFrame:
    """Return the flight ``count`` per airline and day. Rows with a null id count as a single flight."""
    return get_distinct_flights(positions).groupBy("day", "airline_name").count()


def leaderboard_order() -> list[Column]:
    return [F.desc("day"), F.desc("count"), F.asc("airline_name")]


def rank_busiest_airlines(positions: DataFrame) -> DataFrame:
    """Return the full airline leaderboard, latest day first."""
    return count_by_airline(positions).orderBy(*leaderboard_order())


def compute_max_route_distance(positions: DataFrame) -> DataFrame:
    """Compute the maximum airport-to-airport ``distance`` per day, flight and route; null if coordinates are missing."""
    # Polls repeat a flight's route, so deduplicate before running the trigonometric distance calculation.
    routes = (
        positions.filter(all_not_null("day"))
        .select("day", *NAMED_ROUTE_COLUMNS, *ROUTE_COORDINATES)
        .distinct()
    )
    return routes.groupBy("day", *NAMED_ROUTE_COLUMNS).agg(
        F.max(route_km()).alias("distance")
    )


def distance_order(distance: Column) -> list[Column]:
    return [
        distance.desc_nulls_last(),
        *map(F.asc_nulls_last, ("day", *NAMED_ROUTE_COLUMNS)),
    ]


def rank_longest_routes(positions: DataFrame) -> DataFrame:
    """Return all flights sorted by descending route distance, with unknown distances last."""
    return compute_max_route_distance(positions).orderBy(
        *distance_order(F.col("distance"))
    )


def _count_flights(flights: DataFrame, *keys: str) -> DataFrame:
    """Count ``flights`` per day and `keys`, excluding rows where any of `keys` is null."""
    return (
        flights.filter(all_not_null(*keys))
        .groupBy("day", *keys)
        .agg(F.count("*").alias("flights"))
    )


def _get_top_per_continent(flights: DataFrame, dimension_col: str) -> DataFrame:
    return filter_max_per_group(
        _count_flights(flights, "continent", dimension_col),
        ["day", "continent"],
        F.col("flights"),
    )


def _average_by_continent(
    flights: DataFrame, countries: DataFrame, value: Column, output_col: str
) -> DataFrame:
    with_continent = join_continent(
        flights, countries, "origin", "continent"
    ).withColumn(output_col, value)
    by_continent = with_continent.filter(all_not_null("continent", output_col)).groupBy(
        "day", "continent"
    )
    return by_continent.agg(
        F.avg(output_col).alias(output_col), F.count("*").alias("flights")
    )


def get_top_regional_airlines(flights: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the airlines with the most intracontinental flights per continent."""
    with_continent = join_continent(
        filter_known_airline(flights), countries, "origin", "continent"
    )
    with_continent = join_continent(with_continent, countries, "destination")
    regional_flights = with_continent.filter(
        F.col("continent") == F.col("destination_continent")
    )
    return _get_top_per_continent(regional_flights, "airline_name")


def compute_average_distance(flights: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the mean route distance per origin continent."""
    return _average_by_continent(flights, countries, route_km(), "avg_distance_km")


def get_top_manufacturers(flights: DataFrame, models: DataFrame) -> DataFrame:
    """Return the manufacturers with the most flights."""
    return filter_max_per_group(
        _count_flights(join_manufacturer(flights, models), "manufacturer"),
        ["day"],
        F.col("flights"),
    )


def get_top_models(flights: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the most frequent aircraft models per origin continent."""
    known_model_flights = flights.filter(~is_marker("aircraft_code"))
    return _get_top_per_continent(
        join_continent(known_model_flights, countries, "origin", "continent"),
        "aircraft_code",
    )


def get_top_models_by_country(
    flights: DataFrame, airlines: DataFrame, n: int = 3
) -> DataFrame:
    """Return the `n` most flown models per airline registration country, breaking ties by aircraft code."""
    with_country = join_airline_country(
        flights.filter(~is_marker("aircraft_code")), airlines
    )
    counts = _count_flights(with_country, "airline_country", "aircraft_code")
    order = [F.desc("flights"), F.asc("aircraft_code")]
    return top_n_per_group(counts, ["day", "airline_country"], order, n, ties=False)


def get_top_destinations(flights: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the most popular destination airports on each continent."""
    with_continent = join_continent(flights, countries, "destination", "continent")
    return _get_top_per_continent(
        with_continent.withColumnRenamed("destination_airport_iata", "airport_iata"),
        "airport_iata",
    )


def get_most_imbalanced_airports(flights: DataFrame) -> DataFrame:
    """Return the airports with the largest absolute difference between inbound and outbound flight counts."""
    airport_codes = F.array("destination_airport_iata", "origin_airport_iata")
    endpoints = flights.select(
        "day", F.posexplode(airport_codes).alias("end", "airport_iata")
    )
    inbound = F.count_if(F.col("end") == 0)
    outbound = F.count_if(F.col("end") == 1)
    airport_counts = (
        endpoints.filter(all_not_null("airport_iata"))
        .groupBy("day", "airport_iata")
        .agg(
            inbound.alias("inbound"),
            outbound.alias("outbound"),
            (inbound - outbound).alias("difference"),
        )
    )
    return filter_max_per_group(airport_counts, ["day"], F.abs("difference"))


def compute_average_speed(
    airborne_flights: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the mean reported speed per origin continent from each flight's latest airborne row."""
    return _average_by_continent(
        airborne_flights, countries, F.col("ground_speed"), "avg_speed"
    )
