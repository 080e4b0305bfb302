"""Cluster the flights on each route into corridors.

A flight's profile is its cross-track offset (positive to the right of the great circle) at nine evenly spaced
stations along the route. Clustering is greedy, finding one corridor per iteration on all routes in parallel.
The profile with the highest density is the seed, nearby flights form the corridor, and the next iteration
runs on the remaining flights. No task ever holds all of a route's data.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    ROUTE_COORDINATES,
    bearing_degrees,
    cartesian_km,
    haversine_km,
    route_km,
)
from skytally.operators.flights import ROUTE, filter_airborne
from skytally.operators.tracks import get_plausible_points
from skytally.sizing import prepare_for_skew_join
from skytally.workspace import materialize

STATION_FRACTIONS = tuple(i / 10 for i in range(1, 10))
# A flight is inside a corridor if it is within this share of the route's length, or this distance, at every station.
WIDTH_SHARE, MIN_WIDTH_KM = 0.025, 15.0
# Minimum flight count and share of a route's flights for each additional corridor. The first needs only one flight.
MIN_FLIGHTS, MIN_SHARE = 3, 0.05


def get_routes_with_coordinates(positions: DataFrame) -> DataFrame:
    """Return the latest route of each flight that reported both airports, preferring reports with coordinates."""
    iata_cols = ["origin_airport_iata", "destination_airport_iata"]
    report = F.struct(
        all_not_null(*ROUTE_COORDINATES).alias("located"),
        "time",
        *iata_cols,
        *ROUTE_COORDINATES,
    )
    latest = (
        positions.filter(all_not_null("aircraft_id", *iata_cols))
        .groupBy("aircraft_id")
        .agg(F.max(report).alias("row"))
    )
    routes = latest.select("aircraft_id", "row.*").drop("located", "time")
    renamed = routes.toDF("aircraft_id", *ROUTE, *ROUTE_COORDINATES)
    return renamed.withColumns(
        {"route_km": route_km(), "course": bearing_degrees(*ROUTE_COORDINATES)}
    )


def project_points_onto_routes(positions: DataFrame, routes: DataFrame) -> DataFrame:
    """Return airborne points between their airports, with ``progress`` (0 to 1) and cross-track ``offset_km``."""
    origin_to_point_cols = (*ROUTE_COORDINATES[:2], "lat", "lon")
    points = (
        get_plausible_points(filter_airborne(positions))
        .join(routes, "aircraft_id")
        .withColumn("arc", haversine_km(*origin_to_point_cols) / EARTH_RADIUS_KM)
        .withColumn(
            "turn", F.radians(bearing_degrees(*origin_to_point_cols) - F.col("course"))
        )
    )
    along_track_km = (
        F.atan2(F.sin("arc") * F.cos("turn"), F.cos("arc")) * EARTH_RADIUS_KM
    )
    projected = points.select(
        "aircraft_id",
        *ROUTE,
        "route_km",
        "lat",
        "lon",
        F.try_divide(along_track_km, "route_km").alias("progress"),
        (F.asin(F.sin("arc") * F.sin("turn")) * EARTH_RADIUS_KM).alias("offset_km"),
    )
    return projected.filter((F.col("progress") > 0) & (F.col("progress") < 1))


def build_offset_profiles(points: DataFrame) -> DataFrame:
    """Return each flight's ``profile`` of interpolated station offsets and the corridor ``width_km``.

    Stations outside the observed track are null. Flights whose offsets are all null are dropped.
    """
    point = F.struct("progress", "offset_km")

    def interpolate_offset(station: float) -> Column:
        before = F.max(F.when(F.col("progress") <= station, point))
        after = F.min(F.when(F.col("progress") > station, point))
        fraction = (station - before["progress"]) / (
            after["progress"] - before["progress"]
        )
        return before["offset_km"] + fraction * (
            after["offset_km"] - before["offset_km"]
        )

    width_km = F.greatest(WIDTH_SHARE * F.max("route_km"), F.lit(MIN_WIDTH_KM)).alias(
        "width_km"
    )
    profiles = points.groupBy("aircraft_id", *ROUTE).agg(
        F.array(*map(interpolate_offset, STATION_FRACTIONS)).alias("profile"), width_km
    )
    return profiles.filter(F.exists("profile", F.isnotnull))


def find_corridors(profiles: DataFrame) -> DataFrame:
    """Return each route's corridors, numbered left to right, with their mean profile (``centre``) and ``support``."""
    totals = materialize(profiles.groupBy(*ROUTE).agg(F.count("*").alias("total")))
    remaining, corridor_dfs = profiles, []
    while not (corridor_dfs and remaining.isEmpty()):
        with_seed = remaining.join(
            materialize(_select_seed_profiles(remaining)), list(ROUTE)
        )
        near_seed = F.coalesce(
            _chebyshev_distance_km("profile", "seed") <= F.col("width_km"), F.lit(False)
        )
        centroid = F.array(
            *(F.avg(F.col("profile")[i]) for i in range(len(STATION_FRACTIONS)))
        ).alias("centre")
        candidates = (
            with_seed.filter(near_seed)
            .groupBy(*ROUTE)
            .agg(centroid, F.count("*").alias("support"))
        )
        min_support = (
            F.greatest(F.lit(MIN_FLIGHTS), MIN_SHARE * F.col("total"))
            if corridor_dfs
            else 1
        )
        corridor_dfs.append(
            materialize(
                candidates.join(totals, list(ROUTE))
                .filter(F.col("support") >= min_support)
                .drop("total")
            )
        )
        # Stop searching a route once its best seed has insufficient support.
        active_routes = corridor_dfs[-1].filter(F.col("support") >= MIN_FLIGHTS)
        remaining = materialize(
            with_seed.filter(~near_seed)
            .drop("seed")
            .join(active_routes, list(ROUTE), "left_semi")
        )
    offset_window = Window.partitionBy(*ROUTE).orderBy(
        _midpoint_offset("centre"), "centre"
    )
    return reduce(DataFrame.unionByName, corridor_dfs).withColumn(
        "corridor", F.row_number().over(offset_window)
    )


def assign_corridors(profiles: DataFrame) -> DataFrame:
    """Return each flight's nearest ``corridor``, that corridor's ``support``, and the distance to it in ``widths``.

    Flights that share no station with any corridor on their route are omitted.
    """
    candidates = profiles.join(materialize(find_corridors(profiles)), list(ROUTE))
    distances = candidates.withColumn(
        "widths", _chebyshev_distance_km("profile", "centre") / F.col("width_km")
    ).filter(all_not_null("widths"))
    nearest = F.min(
        F.struct(
            "widths",
            "corridor",
            "support",
            _midpoint_offset("profile").alias("offset_km"),
        )
    )
    return (
        distances.groupBy("aircraft_id")
        .agg(nearest.alias("nearest"))
        .select("aircraft_id", "nearest.*")
    )


def route_corridors(positions: DataFrame, waypoints: int = 10) -> DataFrame:
    """Return each corridor's flight count, route share and mean offset, with one row per waypoint of its path.

    A waypoint is the mean position in one of `waypoints` equal route segments, with flights weighted equally.
    Outliers outside all corridors (``strays``) count towards the nearest one but do not affect its path. Flights with
    too little data to assign are counted in one row per route with a null corridor, so a route's shares sum to one.
    """
    routes = materialize(get_routes_with_coordinates(positions))
    points = materialize(project_points_onto_routes(positions, routes))
    assignments = assign_corridors(materialize(build_offset_profiles(points)))
    flights = materialize(
        routes.select("aircraft_id", *ROUTE).join(assignments, "aircraft_id", "left")
    )
    corridor_keys = [*ROUTE, "corridor"]
    in_corridor = F.col("widths") <= 1
    corridor_stats = flights.groupBy(corridor_keys).agg(
        F.count("*").alias("flights"),
        F.count_if(~in_corridor).alias("strays"),
        F.avg(F.when(in_corridor, F.col("offset_km"))).alias("offset_km"),
    )
    shares = corridor_stats.withColumn(
        "share", F.col("flights") / F.sum("flights").over(Window.partitionBy(*ROUTE))
    )

    waypoint = (
        (F.floor(F.col("progress") * waypoints) + 1).cast("int").alias("waypoint")
    )
    mean_position = (
        F.avg(value).alias(axis)
        for axis, value in zip("xyz", cartesian_km("lat", "lon"))
    )
    flight_waypoints = (
        points.groupBy("aircraft_id", waypoint)
        .agg(*mean_position)
        .join(flights.filter(in_corridor), "aircraft_id")
    )
    x, y, z = map(F.avg, "xyz")
    paths = flight_waypoints.groupBy(*corridor_keys, "waypoint").agg(
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("lat"),
        F.degrees(F.atan2(y, x)).alias("lon"),
    )
    return shares.join(paths, corridor_keys, "left")


def _select_seed_profiles(profiles: DataFrame) -> DataFrame:
    """For each route, select the profile with the most flights in the same or adjacent bins, summed over stations."""
    offsets = profiles.select(
        "*", F.posexplode("profile").alias("station", "offset_km")
    ).filter(all_not_null("offset_km"))
    binned = offsets.withColumn(
        "lane", F.floor(2 * F.col("offset_km") / F.col("width_km"))
    )
    bin_keys = [*ROUTE, "station", "lane"]
    expanded_bins = binned.withColumn(
        "lane", F.explode(F.sequence(F.col("lane") - 1, F.col("lane") + 1))
    )
    with_counts = binned.join(
        prepare_for_skew_join(expanded_bins.groupBy(bin_keys).count(), "lane"), bin_keys
    )
    densities = with_counts.groupBy(*ROUTE, "aircraft_id", "profile").agg(
        F.sum("count").alias("company")
    )
    return densities.groupBy(*ROUTE).agg(
        F.max(F.struct("company", "aircraft_id", "profile"))["profile"].alias("seed")
    )


def _chebyshev_distance_km(left_col: str, right_col: str) -> Column:
    """Return the maximum absolute difference between two profiles, or null if they share no station."""
    return F.array_max(
        F.zip_with(left_col, right_col, lambda left, right: F.abs(left - right))
    )


def _midpoint_offset(profile_col: str) -> Column:
    return F.col(profile_col)[len(STATION_FRACTIONS) // 2]
