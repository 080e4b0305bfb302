"""Spatial analytics: nearest airports, flight proximity, traffic density and ground site clustering."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.geo import is_valid_coordinate
from skytally.operators.flights import filter_airborne
from skytally.operators.graphs import connected_components
from skytally.operators.listings import get_airport_sites
from skytally.operators.proximity import (
    close_pairs,
    find_nearest_site,
    find_nearest_site_within,
)
from skytally.operators.tracks import located, get_track_points
from skytally.workspace import materialize

# Distance and time thresholds for a close encounter between two airborne flights. Altitude is not available.
PROXIMITY_KM = 10
PROXIMITY_WINDOW_S = 60

# The heat map's cell size in degrees at zoom 0, 1 and 2.
ZOOM_DEGREES = (4.0, 1.0, 0.25)

GROUND_CELLS_PER_DEGREE = 64
_GROUND_GRID_WIDTH = 360 * GROUND_CELLS_PER_DEGREE


def nearest_airport(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each track point with the nearest airport in the reference table and the distance to it."""
    nearest = find_nearest_site(
        get_track_points(positions),
        ["aircraft_id", "time"],
        get_airport_sites(airports),
    )
    return nearest.withColumnRenamed("site", "airport_iata")


def infer_missing_airports(
    positions: DataFrame, airports: DataFrame, max_distance_km: float = 5
) -> DataFrame:
    """Infer a flight's unreported origin or destination from its first or last position, if that is on the ground."""
    report = F.struct(
        "time",
        F.col("current_lat").alias("lat"),
        F.col("current_lon").alias("lon"),
        "on_ground",
    )

    def get_endpoint_if_unreported(role: str, endpoint: Column) -> Column:
        return F.when(F.count(f"{role}_airport_iata") == 0, endpoint).alias(role)

    by_flight = positions.filter(located()).groupBy("aircraft_id")
    endpoints = by_flight.agg(
        get_endpoint_if_unreported("origin", F.min(report)),
        get_endpoint_if_unreported("destination", F.max(report)),
        F.min("on_ground").alias("parked"),
    )
    # With `unpivot`, codegen fails for this stage and Spark falls back to interpreted execution.
    endpoint_by_role = F.create_map(
        F.lit("origin"), "origin", F.lit("destination"), "destination"
    )
    unpivoted = endpoints.filter(~F.col("parked")).select(
        "aircraft_id", F.explode(endpoint_by_role).alias("role", "end")
    )
    ground_endpoints = unpivoted.filter("end.on_ground").select(
        "aircraft_id", "role", "end.lat", "end.lon"
    )
    nearest = find_nearest_site_within(
        ground_endpoints,
        ["aircraft_id", "role"],
        get_airport_sites(airports),
        max_distance_km,
    )
    return nearest.withColumnRenamed("site", "airport_iata")


def close_encounters(
    positions: DataFrame,
    max_distance_km: float = PROXIMITY_KM,
    window_s: int = PROXIMITY_WINDOW_S,
) -> DataFrame:
    """Find all pairs of airborne flights with positions within `max_distance_km` and `window_s` of each other."""
    points = materialize(get_track_points(filter_airborne(positions)))
    left_id = F.col("a.aircraft_id")
    right_id = F.col("b.aircraft_id")
    is_unique_pair = F.when(
        F.col("a.time") == F.col("b.time"), left_id < right_id
    ).otherwise(left_id != right_id)
    pairs = close_pairs(points, points, is_unique_pair, max_distance_km, (0, window_s))
    return pairs.groupBy(
        F.least(left_id, right_id).alias("aircraft_a"),
        F.greatest(left_id, right_id).alias("aircraft_b"),
    ).agg(
        F.count("*").alias("close_pairs"),
        F.min("distance_km").alias("min_km"),
        F.min(F.least("a.time", "b.time")).alias("first_time"),
    )


def build_traffic_density_grid(positions: DataFrame) -> DataFrame:
    """Build a daily heat map of airborne traffic, counting distinct reports and flights per cell at each zoom level."""
    valid_positions = filter_airborne(positions).filter(
        all_not_null("day", "aircraft_id")
        & is_valid_coordinate("current_lat", "current_lon")
    )
    base_cell_degrees = ZOOM_DEGREES[-1]
    y, x = (
        F.floor(F.col(axis) / base_cell_degrees).cast("int")
        for axis in ("current_lat", "current_lon")
    )
    base_cells = F.collect_set(F.struct(y.alias("y"), x.alias("x"))).alias("places")
    reports = valid_positions.groupBy("day", "aircraft_id", "time").agg(base_cells)

    def scale_to_zoom(base_cell: Column, zoom: int) -> Column:
        scale = base_cell_degrees / ZOOM_DEGREES[zoom]
        scaled = (
            F.floor(base_cell[axis] * scale).cast("int").alias(f"cell_{axis}")
            for axis in "yx"
        )
        return F.struct(F.lit(zoom).alias("zoom"), *scaled)

    cells = F.transform(
        "places",
        lambda base_cell: F.array(
            *(scale_to_zoom(base_cell, zoom) for zoom in range(len(ZOOM_DEGREES)))
        ),
    )
    cell_keys = ["day", "zoom", "cell_y", "cell_x"]
    report_cells = reports.select(
        "day", "aircraft_id", F.inline(F.array_distinct(F.flatten(cells)))
    )
    report_counts = report_cells.groupBy(*cell_keys, "aircraft_id").count()
    return report_counts.groupBy(cell_keys).agg(
        F.sum("count").alias("reports"), F.count("*").alias("flights")
    )


def cluster_ground_sites(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Cluster ground positions into sites. Sites not ``listed`` are airfields missing from the reference table.

    A site is a connected component of adjacent grid cells, each with ground positions from at least two flights.
    """
    ground_positions = positions.filter(
        F.col("on_ground")
        & all_not_null("aircraft_id")
        & is_valid_coordinate("current_lat", "current_lon")
    )
    flight_cells = materialize(
        ground_positions.select(
            _ground_cell("current_lat", "current_lon"), "aircraft_id"
        ).distinct()
    )
    dense_cells = (
        flight_cells.groupBy("node").count().filter(F.col("count") >= 2).select("node")
    )

    forward_neighbours = _explode_neighbour_cells(
        F.col("node"), [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    )
    edges = dense_cells.select(
        F.col("node").alias("src"), forward_neighbours.alias("dst")
    ).join(dense_cells.toDF("dst"), "dst", "left_semi")
    sites = connected_components(materialize(edges))

    airport_cells = airports.filter(
        F.col("lat").between(-91, 91) & all_not_null("lon")
    ).select(_ground_cell("lat", "lon"))
    near_airport_cells = airport_cells.select(
        _explode_neighbour_cells(F.col("node"), product((-1, 0, 1), repeat=2)).alias(
            "node"
        )
    ).distinct()
    site_cells = materialize(
        sites.join(near_airport_cells.withColumn("listed", F.lit(True)), "node", "left")
    )
    return (
        flight_cells.join(site_cells, "node")
        .groupBy(
            F.col("component.y").alias("site_y"), F.col("component.x").alias("site_x")
        )
        .agg(
            F.count_distinct("node").alias("cells"),
            F.count_distinct("aircraft_id").alias("flights"),
            F.max(all_not_null("listed")).alias("listed"),
        )
    )


def _grid_cell(y: Column, x: Column) -> Column:
    return F.struct(
        y.cast("int").alias("y"),
        F.pmod(x, F.lit(_GROUND_GRID_WIDTH)).cast("int").alias("x"),
    )


def _ground_cell(lat: str, lon: str) -> Column:
    return _grid_cell(
        *(F.floor(F.col(name) * GROUND_CELLS_PER_DEGREE) for name in (lat, lon))
    ).alias("node")


def _explode_neighbour_cells(
    cell: Column, offsets: Iterable[tuple[int, int]]
) -> Column:
    return F.explode(
        F.array(*(_grid_cell(cell["y"] + dy, cell["x"] + dx) for dy, dx in offsets))
    )
