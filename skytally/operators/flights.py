"""Aggregate position records (one per flight per poll) into flights.

All reductions are aggregations, so each task partially aggregates its rows before the shuffle.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.markers import is_known_airline
from skytally.schemas import FLIGHT_TABLE

ROUTE = ("origin_iata", "destination_iata")


def filter_days(positions: DataFrame, days: Collection[date]) -> DataFrame:
    return positions.filter(F.col("day").isin(list(days)))


def filter_known_airline(positions: DataFrame) -> DataFrame:
    return positions.filter(is_known_airline())


def filter_airborne(positions: DataFrame) -> DataFrame:
    return positions.filter(~F.col("on_ground"))


def filter_timed(positions: DataFrame) -> DataFrame:
    """Keep rows with an id and a positive time, cast to bigint. Transponders without a clock report time 0."""
    valid_positions = positions.filter(
        all_not_null("aircraft_id") & (F.col("time") > 0)
    )
    return valid_positions.withColumn("time", F.col("time").cast("long"))


def latest_per_flight(
    positions: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("day", "aircraft_id"),
) -> DataFrame:
    """Return the latest row per `keys` (flight and day by default), with all columns or only `keys` and `columns`.

    Ties are broken by the greatest values of the remaining columns, in schema order. Columns after the
    last requested one cannot affect the result, so they are not read.
    """
    output_cols = FLIGHT_TABLE.names if columns is None else [*keys, *columns]
    sort_cols = [
        "time",
        *(name for name in FLIGHT_TABLE.names if name not in (*keys, "time")),
    ]
    last_index = max(
        (i for i, name in enumerate(sort_cols) if name in output_cols), default=0
    )
    latest_row = F.max(F.struct(*sort_cols[: last_index + 1])).alias("newest")
    return (
        positions.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "newest.*")
        .select(output_cols)
    )


def latest_route() -> Column:
    """Aggregate to a struct with the `ROUTE` of the latest row that has both airports and a time."""
    route = F.struct(
        "time",
        F.col("origin_airport_iata").alias("origin_iata"),
        F.col("destination_airport_iata").alias("destination_iata"),
    )
    return F.max(
        F.when(
            all_not_null("time", "origin_airport_iata", "destination_airport_iata"),
            route,
        )
    )


def get_flight_routes(positions: DataFrame) -> DataFrame:
    """Return (aircraft_id, origin_iata, destination_iata) for each flight's latest complete route, if any."""
    positions_with_route = positions.filter(
        all_not_null(
            "aircraft_id", "time", "origin_airport_iata", "destination_airport_iata"
        )
    )
    routes = positions_with_route.groupBy("aircraft_id").agg(
        latest_route().alias("route")
    )
    return routes.select("aircraft_id", "route.origin_iata", "route.destination_iata")


def build_timetable(positions: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Return each flight that has a route, with its first (``departs``) and last (``arrives``) observed times.

    `extra_aggregates` maps additional output columns to aggregates over the flight's rows.
    """
    aggregates = {
        "departs": F.min("time"),
        "arrives": F.max("time"),
        **extra_aggregates,
    }
    flights = (
        filter_timed(positions)
        .groupBy("aircraft_id")
        .agg(
            latest_route().alias("route"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    flights_with_route = flights.filter(all_not_null("route"))
    return flights_with_route.select(
        "aircraft_id", "route.origin_iata", "route.destination_iata", *aggregates
    )
