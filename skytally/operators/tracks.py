"""Derive track points, legs, takeoffs and landings from each flight's time-ordered position reports."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import haversine_km, is_valid_coordinate
from skytally.operators.ordered import time_slice, with_neighbours

# A longer interval between reports counts as a coverage gap.
MAX_GAP_S = 1800
# Upper bound on airliner ground speed; a faster leg has an invalid position at one end.
MAX_SPEED_KMH = 1300


def located() -> Column:
    """Return a predicate for flight-table rows with a flight ID, a time and valid coordinates."""
    return all_not_null("aircraft_id", "time") & is_valid_coordinate(
        "current_lat", "current_lon"
    )


def get_track_points(positions_df: DataFrame) -> DataFrame:
    """Return (aircraft_id, time, lat, lon), deduplicated per flight and second by keeping the maximum (lat, lon)."""
    max_point = F.max(
        F.struct(F.col("current_lat").alias("lat"), F.col("current_lon").alias("lon"))
    )
    grouped_positions = positions_df.filter(located()).groupBy(
        "aircraft_id", F.col("time").cast("long").alias("time")
    )
    return grouped_positions.agg(max_point.alias("point")).select(
        "aircraft_id", "time", "point.*"
    )


def with_track_neighbours(df: DataFrame, following: bool = False) -> DataFrame:
    """Add the flight's ``previous`` (and optionally ``next``) row. Input must be unique per flight and second."""
    return with_neighbours(df, ["aircraft_id"], "time", time_slice(), following)


def km_to(neighbour: str) -> Column:
    """Return the distance in km from a track point to its ``previous`` or ``next`` point."""
    return haversine_km(f"{neighbour}.lat", f"{neighbour}.lon", "lat", "lon")


def seconds_to(neighbour: str) -> Column:
    return F.abs(F.col("time") - F.col(f"{neighbour}.time"))


def speed_kmh(km: Column, seconds: Column) -> Column:
    return F.try_divide(km, seconds / HOUR_S)


def get_track_legs(positions_df: DataFrame) -> DataFrame:
    """Return track points with ``km`` and ``seconds`` from the ``previous`` point (null for the first)."""
    points_df = with_track_neighbours(get_track_points(positions_df))
    return points_df.withColumns(
        {"km": km_to("previous"), "seconds": seconds_to("previous")}
    )


def with_leg_speeds(positions_df: DataFrame) -> DataFrame:
    """Return track points with their incoming and outgoing leg speeds (null where there is no such leg)."""
    points_df = with_track_neighbours(get_track_points(positions_df), following=True)
    neighbours = {"speed_in_kmh": "previous", "speed_out_kmh": "next"}
    speeds = {
        name: speed_kmh(km_to(neighbour), seconds_to(neighbour))
        for name, neighbour in neighbours.items()
    }
    return points_df.withColumns(speeds).drop(*neighbours.values())


def get_plausible_points(positions_df: DataFrame) -> DataFrame:
    """Return track points whose incoming or outgoing speed is at most `MAX_SPEED_KMH`."""
    is_plausible = F.least("speed_in_kmh", "speed_out_kmh") <= MAX_SPEED_KMH
    return (
        with_leg_speeds(positions_df)
        .filter(is_plausible)
        .drop("speed_in_kmh", "speed_out_kmh")
    )


def aggregate_ground_states(grouped_positions: GroupedData) -> DataFrame:
    """Aggregate rows grouped by flight and second into ``on_ground`` (true if set on any row) and ``airport_iata``.

    The airport is where a transition to this state would occur: the destination if on the ground, else the origin.
    """
    on_ground = F.max("on_ground")
    airport = F.when(on_ground, F.max("destination_airport_iata")).otherwise(
        F.max("origin_airport_iata")
    )
    return grouped_positions.agg(
        on_ground.alias("on_ground"), airport.alias("airport_iata")
    )


def detect_state_changes(states_df: DataFrame) -> DataFrame:
    """Return the `aggregate_ground_states` rows whose ``on_ground`` differs from the flight's ``previous`` row."""
    return with_track_neighbours(states_df).filter(
        F.col("on_ground") != F.col("previous.on_ground")
    )


def movements(positions_df: DataFrame) -> DataFrame:
    """Return takeoffs and landings as (aircraft_id, time, landing, airport_iata). The airport may be null."""
    valid_df = positions_df.filter(all_not_null("aircraft_id", "time"))
    states_df = aggregate_ground_states(
        valid_df.groupBy("aircraft_id", F.col("time").cast("long").alias("time"))
    )
    return (
        detect_state_changes(states_df)
        .drop("previous")
        .withColumnRenamed("on_ground", "landing")
    )
