"""Holding pattern detection near destination airports, and the resulting delay per airport."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import EARTH_RADIUS_KM, haversine_km, is_valid_coordinate
from skytally.operators.listings import get_current_airports
from skytally.operators.lookup import lookup
from skytally.sizing import prepare_for_skew_join
from skytally.workspace import materialize

# Two points of a track form a loop if they meet these thresholds for elapsed time, direct distance,
# distance flown between them, and distance from the earlier point to the airport.
MIN_LOOP_S, MAX_LOOP_S = 120, 600
MAX_LOOP_CLOSURE_KM = 2.0
MIN_LOOP_KM = 10.0
MAX_AIRPORT_KM = 150.0

_TRACK_KEYS = ("flight_id", "airport_iata")
_MAX_LOOP_CLOSURE_DEGREES = 1.001 * math.degrees(MAX_LOOP_CLOSURE_KM / EARTH_RADIUS_KM)


def holding_patterns(approaches: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each looping track's hold start, end and delay in seconds, plus its airport's track count and total delay.

    A track is one flight's airborne points for one destination. Time in overlapping loops is counted once.
    """
    track_delays = materialize(
        _compute_holding_delays(_build_approach_points(approaches, airports))
    )
    airport_totals = track_delays.groupBy("airport_iata").agg(
        F.count("*").alias("airport_flights"), F.sum("delay_s").alias("airport_delay_s")
    )
    holding_tracks = track_delays.filter(all_not_null("hold_start")).join(
        prepare_for_skew_join(airport_totals, "airport_iata"), "airport_iata"
    )
    return holding_tracks.select(
        *track_delays.columns, "airport_flights", "airport_delay_s"
    )


def _build_approach_points(approaches: DataFrame, airports: DataFrame) -> DataFrame:
    """Deduplicate to the maximum (lat, lon) per track and second, and flag points that are ``near`` the airport."""
    is_valid = all_not_null(
        "flight_id", "time", "destination_airport_iata"
    ) & is_valid_coordinate("current_lat", "current_lon")
    airborne = approaches.filter(is_valid & ~F.col("on_ground"))
    point = F.max(
        F.struct(F.col("current_lat").alias("lat"), F.col("current_lon").alias("lon"))
    ).alias("point")
    points = airborne.groupBy(
        "flight_id", F.col("destination_airport_iata").alias("airport_iata"), "time"
    ).agg(point)
    with_airport = lookup(
        points, F.col("airport_iata"), get_current_airports(airports), "airport"
    )
    is_near_airport = (
        haversine_km("point.lat", "point.lon", "airport.lat", "airport.lon")
        <= MAX_AIRPORT_KM
    )
    return with_airport.select(
        *_TRACK_KEYS, "time", "point.*", is_near_airport.alias("near")
    )


def _compute_holding_delays(points: DataFrame) -> DataFrame:
    """Compute each track's hold start, hold end and total seconds in loops. All are null if it has no loop.

    Tracks are partitioned into hourly buckets, padded on both sides by the maximum loop duration, so a flight that
    circles for days is distributed across tasks.
    """
    time = F.col("time")
    hour_buckets = F.sequence(
        F.floor((time - MAX_LOOP_S) / HOUR_S), F.floor((time + MAX_LOOP_S) / HOUR_S)
    )
    track_window = Window.partitionBy(*_TRACK_KEYS, "hour").orderBy("time")
    leg_km = haversine_km(
        F.lag("lat").over(track_window), F.lag("lon").over(track_window), "lat", "lon"
    )
    legs = points.withColumn("hour", F.explode(hour_buckets)).withColumn(
        "leg_km", F.coalesce(leg_km, F.lit(0.0))
    )
    with_cumulative_km = legs.withColumn("km", F.sum("leg_km").over(track_window))

    def closes_loop(candidate: Column) -> Column:
        return (
            (F.abs(candidate["lat"] - F.col("lat")) <= _MAX_LOOP_CLOSURE_DEGREES)
            & (candidate["km"] - F.col("km") >= MIN_LOOP_KM)
            & (
                haversine_km("lat", "lon", candidate["lat"], candidate["lon"])
                <= MAX_LOOP_CLOSURE_KM
            )
        )

    candidates = F.collect_list(F.struct("time", "lat", "lon", "km")).over(
        track_window.rangeBetween(MIN_LOOP_S, MAX_LOOP_S)
    )
    loop_end = F.when(
        F.col("near"), F.array_max(F.filter("in_reach", closes_loop)["time"])
    )
    loops = with_cumulative_km.withColumn("in_reach", candidates).select(
        *_TRACK_KEYS, "hour", "time", loop_end.alias("loop_end")
    )

    previous_max_end = F.max("loop_end").over(
        track_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_s = F.col("loop_end") - F.least(
        "loop_end", F.greatest(time, previous_max_end)
    )
    without_padding = loops.withColumn("added_s", added_s).filter(
        F.col("hour") == F.floor(time / HOUR_S)
    )
    return without_padding.groupBy(*_TRACK_KEYS).agg(
        F.min(F.when(all_not_null("loop_end"), time)).alias("hold_start"),
        F.max("loop_end").alias("hold_end"),
        F.sum("added_s").alias("delay_s"),
    )
