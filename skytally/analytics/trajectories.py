"""Per-flight trajectory analytics: distance flown, speed, position outliers, diversions and ID changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import floor_to, all_not_null
from skytally.functions.geo import haversine_km, wrap_degrees
from skytally.functions.markers import is_valid_code
from skytally.operators.enrich import join_continent
from skytally.operators.flights import ROUTE, filter_airborne, get_flight_routes
from skytally.operators.graphs import find_roots
from skytally.operators.ordered import (
    compute_cumulative_counts,
    join_as_of,
    median,
    with_running_aggregates,
    time_slice,
)
from skytally.operators.simplify import simplify
from skytally.operators.tracks import (
    MAX_GAP_S,
    MAX_SPEED_KMH,
    with_track_neighbours,
    seconds_to,
    speed_kmh,
    get_track_legs,
    get_track_points,
    with_leg_speeds,
)
from skytally.workspace import materialize

_COORDINATE_COLUMN_MAP = {"lat": "current_lat", "lon": "current_lon"}


def flight_summaries(positions: DataFrame) -> DataFrame:
    """Return one row per flight with its observed time range, distance and number of gap-separated segments."""
    endpoints = (
        agg_func(name, "time")
        for agg_func in (F.min_by, F.max_by)
        for name in ("lat", "lon")
    )
    return (
        get_track_legs(positions)
        .groupBy("aircraft_id")
        .agg(
            F.count("*").alias("points"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.coalesce(F.sum("km"), F.lit(0.0)).alias("flown_km"),
            haversine_km(*endpoints).alias("direct_km"),
            F.max("seconds").alias("longest_gap_s"),
            (F.count_if(F.col("seconds") > MAX_GAP_S) + 1).alias("segments"),
        )
    )


def compute_route_efficiency(positions: DataFrame, min_km: float = 100) -> DataFrame:
    """Compute each route's median ratio of flown to direct distance, for direct distances of at least `min_km`."""
    eligible_flights = flight_summaries(positions).filter(F.col("direct_km") >= min_km)
    detour_ratio = F.try_divide("flown_km", "direct_km").alias("detour")
    detours = materialize(
        eligible_flights.join(get_flight_routes(positions), "aircraft_id").select(
            *ROUTE, detour_ratio
        )
    )
    by_route = compute_cumulative_counts(detours, ROUTE, "detour").groupBy(*ROUTE)
    return by_route.agg(
        F.max("total").alias("flights"), median("detour").alias("median_detour")
    )


def derive_speed_by_continent(positions: DataFrame, countries: DataFrame) -> DataFrame:
    """Derive the mean speed per origin continent from positions alone, using only plausible airborne legs."""
    km, seconds = F.col("km"), F.col("seconds")
    legs = get_track_legs(filter_airborne(positions))
    valid_legs = legs.filter(
        (seconds <= MAX_GAP_S) & (speed_kmh(km, seconds) <= MAX_SPEED_KMH)
    )
    speeds = valid_legs.groupBy("aircraft_id").agg(
        speed_kmh(F.sum(km), F.sum(seconds)).alias("speed")
    )
    origins = positions.groupBy("aircraft_id").agg(
        F.max("origin_airport_country").alias("origin_airport_country")
    )
    origin_continents = join_continent(
        origins, countries, "origin", "continent"
    ).filter(all_not_null("continent"))
    by_continent = speeds.join(origin_continents, "aircraft_id").groupBy("continent")
    return by_continent.agg(
        F.count("*").alias("flights"), F.avg("speed").alias("avg_speed_kmh")
    )


def position_jumps(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return outlier points whose implied incoming and outgoing speeds both exceed `max_speed_kmh`."""
    is_outlier = (F.col("speed_in_kmh") > max_speed_kmh) & (
        F.col("speed_out_kmh") > max_speed_kmh
    )
    return (
        with_leg_speeds(positions)
        .filter(is_outlier)
        .withColumnsRenamed(_COORDINATE_COLUMN_MAP)
    )


def resample_tracks(positions: DataFrame, step_s: int = 300) -> DataFrame:
    """Resample each track at multiples of `step_s`, interpolating linearly except across gaps over `MAX_GAP_S`."""
    time = F.col("time")
    tick = F.col("tick")
    previous = F.col("previous")
    exclusive_start = F.when(
        seconds_to("previous") <= MAX_GAP_S, previous["time"]
    ).otherwise(time - 1)
    first_tick = floor_to(exclusive_start, step_s) + step_s
    last_tick = floor_to(time, step_s)
    ticks = F.explode(
        F.when(
            first_tick <= last_tick, F.sequence(first_tick, last_tick, F.lit(step_s))
        )
    )

    is_interpolated = tick != time
    fraction = F.try_divide(tick - previous["time"], time - previous["time"])
    lat = previous["lat"] + fraction * (F.col("lat") - previous["lat"])
    lon = wrap_degrees(
        previous["lon"] + fraction * wrap_degrees(F.col("lon") - previous["lon"])
    )
    return (
        with_track_neighbours(get_track_points(positions))
        .withColumn("tick", ticks)
        .select(
            "aircraft_id",
            "tick",
            F.when(is_interpolated, lat).otherwise(F.col("lat")).alias("lat"),
            F.when(is_interpolated, lon).otherwise(F.col("lon")).alias("lon"),
            is_interpolated.alias("interpolated"),
        )
    )


def simplify_tracks(positions: DataFrame, tolerance_km: float = 5) -> DataFrame:
    """Return the points needed to reconstruct each track within `tolerance_km` of the original at all times."""
    return simplify(get_track_points(positions), tolerance_km).withColumnsRenamed(
        _COORDINATE_COLUMN_MAP
    )


def destination_changes(positions: DataFrame) -> DataFrame:
    """Detect diversions, returning one row per change in a flight's reported destination."""
    reports = (
        positions.filter(
            all_not_null("aircraft_id", "time", "destination_airport_iata")
        )
        .groupBy("aircraft_id", F.col("time").cast("long").alias("time"))
        .agg(F.max("destination_airport_iata").alias("to_iata"))
    )
    changes = materialize(
        with_track_neighbours(reports).filter(
            F.col("to_iata") != F.col("previous.to_iata")
        )
    )
    numbered = with_running_aggregates(
        changes.withColumn("one", F.lit(1)),
        ["aircraft_id"],
        "time",
        time_slice(),
        {"number": "one"},
    )
    return numbered.select(
        "aircraft_id",
        F.col("number").cast("int").alias("change_no"),
        F.col("previous.time").alias("previous_time"),
        "time",
        F.col("previous.to_iata").alias("from_iata"),
        "to_iata",
    )


def stitch_split_flights(polls: DataFrame, max_gap_s: int = 7200) -> DataFrame:
    """Link flights that lost contact while airborne and reappeared under a new ID with the same callsign.

    ``previous_id`` is the last such ID to lose contact before this one appeared. ``journey_id`` is the root
    ID of the chain, and ``depth`` is the number of links to that root.
    """
    last_report = F.max(
        F.struct("time", F.col("on_ground").eqNullSafe(1).alias("grounded"))
    )
    flights = materialize(
        polls.filter(all_not_null("id") & (F.col("time") > 0))
        .groupBy(F.lower("id").alias("aircraft_id"))
        .agg(
            F.max(F.when(is_valid_code("callsign"), F.col("callsign"))).alias(
                "callsign"
            ),
            F.min("time").alias("time"),
            last_report.alias("last"),
        )
    )
    lost_contacts = (
        flights.filter(~F.col("last.grounded"))
        .groupBy("callsign", (F.col("last.time") + 1).alias("time"))
        .agg(F.min(F.struct("aircraft_id", "last.time")).alias("vanished"))
    )
    within_max_gap = F.col("time") - F.col("vanished.time") <= max_gap_s
    parent_links = materialize(
        join_as_of(
            flights, lost_contacts, ["callsign"], "time", time_slice(), "vanished"
        ).select(
            F.col("aircraft_id").alias("node"),
            "callsign",
            F.when(within_max_gap, F.col("vanished.aircraft_id")).alias("parent"),
        )
    )
    return parent_links.join(find_roots(parent_links), "node", "left").select(
        F.col("node").alias("aircraft_id"),
        "callsign",
        F.col("parent").alias("previous_id"),
        F.coalesce("root", "node").alias("journey_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
