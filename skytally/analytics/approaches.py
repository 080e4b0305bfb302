"""Final approach analytics: go-around detection and active runway inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.geo import bearing_degrees, haversine_km, is_valid_coordinate
from skytally.operators.listings import get_current_airports
from skytally.operators.lookup import lookup
from skytally.operators.ordered import time_slice, with_neighbours
from skytally.operators.tracks import (
    MAX_GAP_S,
    MAX_SPEED_KMH,
    km_to,
    seconds_to,
    speed_kmh,
)
from skytally.workspace import materialize

# Maximum distance from the airport and height above it for a flight to be on final approach.
FINAL_KM, FINAL_FT = 2.5, 1500
# Minimum distance from the airport for the "away" phase.
MIN_AWAY_DISTANCE_KM = 8.0
# Aircraft cannot fly below this speed, so it identifies a landing even when the ground flag is wrong.
MIN_FLYING_KNOTS = 60

_TRACK_KEYS = ("flight_id", "airport_iata")


def detect_go_arounds(approaches: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per go-around, detected as the phase sequence away -> final -> away.

    ``time`` is when the flight entered final approach, ``height_ft`` is its height above the airport at that time,
    and ``away_time`` is when it returned to the away phase. Approaches where the flight slowed down on the runway
    or had a long reporting gap are excluded.
    """
    points = _build_approach_points(approaches, airports).filter(all_not_null("phase"))
    with_previous = _with_adjacent_points(
        materialize(points.select(*_TRACK_KEYS, "time", "height_ft", "phase"))
    )
    transitions = with_previous.filter(
        ~F.col("phase").eqNullSafe(F.col("previous.phase"))
    ).drop("previous")
    candidates = _with_adjacent_points(materialize(transitions), following=True).filter(
        (F.col("previous.phase") == "away")
        & (F.col("phase") == "final")
        & (F.col("next.phase") == "away")
    )
    go_arounds = candidates.filter(seconds_to("next") <= MAX_GAP_S)
    return go_arounds.select(
        *_TRACK_KEYS, "time", "height_ft", F.col("next.time").alias("away_time")
    )


def infer_active_runways(
    approaches: DataFrame, airports: DataFrame, period_s: int = 900
) -> DataFrame:
    """Return the most used ``runway`` per airport and period, with its arrival count and the total arrival count.

    The runway is the true course of a flight's last leg on final, in tens of degrees from 1 to 36. Ties are broken
    by the lowest runway number.
    """
    final_points = _build_approach_points(approaches, airports).filter(
        (F.col("phase") == "final") & all_not_null("course")
    )
    arrivals = final_points.groupBy(*_TRACK_KEYS).agg(
        F.max("time").alias("time"), F.max_by("course", "time").alias("course")
    )
    runway = (
        F.pmod(F.round(F.col("course") / 10).cast("int") - 1, F.lit(36)) + 1
    ).alias("runway")
    period_start = (F.floor(F.col("time") / period_s) * period_s).alias("period_start")
    runway_counts = arrivals.groupBy("airport_iata", period_start, runway).count()
    return runway_counts.groupBy("airport_iata", "period_start").agg(
        F.min_by("runway", F.struct(-F.col("count"), "runway")).alias("runway"),
        F.max("count").alias("runway_arrivals"),
        F.sum("count").alias("arrivals"),
    )


def _build_approach_points(approaches: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one point per track and second with ``height_ft``, ``course`` and ``phase`` (away, final, landed or null).

    A track is one flight's reports for one destination. Points that imply an impossible speed from the previous
    point or to the next are dropped as outliers. The phase is null if the airport has no coordinates.
    """
    lat = F.col("current_lat").alias("lat")
    lon = F.col("current_lon").alias("lon")
    is_valid = all_not_null("flight_id", "destination_airport_iata") & (
        F.col("time") > 0
    )
    valid_reports = approaches.filter(
        is_valid & is_valid_coordinate("current_lat", "current_lon")
    )
    by_second = valid_reports.groupBy(
        "flight_id", F.col("destination_airport_iata").alias("airport_iata"), "time"
    )
    points = by_second.agg(
        F.max(F.struct(lat, lon, "altitude", "ground_speed", "on_ground")).alias(
            "point"
        )
    )
    with_adjacent = _with_adjacent_points(
        points.select(*_TRACK_KEYS, "time", "point.*"), following=True
    )
    implied_speed = F.greatest(
        *(speed_kmh(km_to(side), seconds_to(side)) for side in ("previous", "next"))
    )
    with_airport = lookup(
        with_adjacent.filter(implied_speed <= MAX_SPEED_KMH),
        F.col("airport_iata"),
        get_current_airports(airports),
        "port",
    )

    airport_km = F.col("airport_km")
    height_ft = F.col("altitude") - F.col("port.alt")
    is_on_ground = F.coalesce(
        F.col("ground_speed") < MIN_FLYING_KNOTS, F.col("on_ground")
    )
    phase = (
        F.when(airport_km >= MIN_AWAY_DISTANCE_KM, "away")
        .when((airport_km < MIN_AWAY_DISTANCE_KM) & is_on_ground, "landed")
        .when((airport_km <= FINAL_KM) & (height_ft <= FINAL_FT), "final")
    )
    has_moved = (F.col("lat") != F.col("previous.lat")) | (
        F.col("lon") != F.col("previous.lon")
    )
    course = F.when(
        has_moved, bearing_degrees("previous.lat", "previous.lon", "lat", "lon")
    )
    with_distance = with_airport.withColumn(
        "airport_km", haversine_km("lat", "lon", "port.lat", "port.lon")
    )
    return with_distance.select(
        *_TRACK_KEYS,
        "time",
        height_ft.alias("height_ft"),
        course.alias("course"),
        phase.alias("phase")
    )


def _with_adjacent_points(points: DataFrame, following: bool = False) -> DataFrame:
    return with_neighbours(points, _TRACK_KEYS, "time", time_slice(), following)
