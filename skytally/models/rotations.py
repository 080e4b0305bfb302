"""Infer aircraft rotations by matching arrivals to departures. The feed has no registrations, so this is a heuristic.

Matching uses a LIFO stack per airport, airline and model: a departure pops the aircraft that became ready
last. An arrival with no observed departure stays on the stack instead of shifting every later match, as it
would in a FIFO queue. Stack depth is a running sum, and an arrival and its departure are consecutive events
at the same depth, which avoids a self-join of flights.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S
from skytally.functions.columns import all_not_null
from skytally.functions.markers import case_insensitive_key
from skytally.operators.flights import ROUTE, build_timetable
from skytally.operators.graphs import find_roots
from skytally.operators.ordered import (
    with_running_aggregates,
    time_slice,
    with_neighbours,
)
from skytally.workspace import materialize

MIN_TURNAROUND_S = 1200
MAX_TURNAROUND_S = DAY_S


def match_turnarounds(flights: DataFrame) -> DataFrame:
    """Match departures to arrivals one-to-one, returning (aircraft_id, previous_id, turnaround_s).

    `flights` is the output of `build_timetable` with ``airline`` and ``model`` columns.
    """
    stack_keys = ["airport", "airline", "model"]
    ready_sql = f"destination_iata, arrives + {MIN_TURNAROUND_S}, 1"
    departure_sql = "origin_iata, departs, -1"
    events = flights.filter(all_not_null("airline", "model")).selectExpr(
        "airline",
        "model",
        "aircraft_id",
        f"stack(2, {ready_sql}, {departure_sql}) AS (airport, time, change)",
    )
    is_departure = F.col("change") < 0
    with_sort_key = events.select(
        *stack_keys,
        "change",
        F.struct("time", is_departure.alias("leaves"), "aircraft_id").alias("event"),
    )
    slice_id = time_slice("event.time")
    depths = with_running_aggregates(
        with_sort_key, stack_keys, "event", slice_id, {"height": "change"}
    )
    stack_slots = materialize(
        depths.select(
            *stack_keys,
            (F.col("height") + is_departure.cast("int")).alias("place"),
            "event",
        )
    )

    departure = F.col("event")
    arrival = F.col("previous.event")
    turnaround = departure["time"] - arrival["time"] + MIN_TURNAROUND_S
    event_pairs = with_neighbours(
        stack_slots, [*stack_keys, "place"], "event", slice_id
    )
    return event_pairs.filter(
        departure["leaves"] & (turnaround <= MAX_TURNAROUND_S)
    ).select(
        departure["aircraft_id"].alias("aircraft_id"),
        arrival["aircraft_id"].alias("previous_id"),
        turnaround.alias("turnaround_s"),
    )


def link_aircraft_rotations(positions: DataFrame) -> DataFrame:
    """Return each flight that has a route, with its aircraft's previous flight, its rotation ID and its leg number."""
    extra_aggs = {
        "airline": F.max(case_insensitive_key("airline_icao")),
        "model": F.max(case_insensitive_key("aircraft_code")),
    }
    flights = materialize(build_timetable(positions, **extra_aggs))
    turnarounds = materialize(match_turnarounds(flights))
    roots = find_roots(
        turnarounds.selectExpr("aircraft_id AS node", "previous_id AS parent")
    )
    linked_flights = flights.join(turnarounds, "aircraft_id", "left")
    return linked_flights.join(
        roots.withColumnRenamed("node", "aircraft_id"), "aircraft_id", "left"
    ).select(
        "aircraft_id",
        *ROUTE,
        "departs",
        "arrives",
        "previous_id",
        "turnaround_s",
        F.coalesce("root", "aircraft_id").alias("rotation_id"),
        (F.coalesce("depth", F.lit(0)) + 1).alias("leg_no"),
    )
