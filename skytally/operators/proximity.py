"""Exact spatial joins implemented as equi-joins on grid cells.

Points have ``lat`` and ``lon``; sites have ``site``, ``site_lat`` and ``site_lon``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, cartesian_km, haversine_km
from skytally.sizing import broadcast_if_small
from skytally.workspace import materialize

# Added to every bound, so that rounding never excludes a true match.
MARGIN_KM = 0.001
# Cell width in search radii. Wider cells mean less replication but more comparisons per point.
CELL_WIDTH = 6
# Cells with more than BUSY points are split into narrow cells, which cuts comparisons per point to an eighth.
BUSY, NARROW_WIDTH = 200, 2
# Narrow cells with more points than this are salted across several tasks.
DENSE_CELL_THRESHOLD = 2000
# The (rows, columns) split at each level of the nearest-site index, starting from the whole globe.
INDEX_SPLITS = ((4, 8), (4, 4), (4, 4))

Axes = Sequence[tuple[Column, float]]


def _search_axes(lat: str, lon: str, radius_km: float) -> Axes:
    """Pair each Cartesian coordinate with its search radius. A chord never exceeds its arc, so no match is missed."""
    return [
        (coordinate, radius_km + MARGIN_KM) for coordinate in cartesian_km(lat, lon)
    ]


def _cell_id(axes: Axes, width: int = CELL_WIDTH) -> Column:
    return F.xxhash64(*(F.floor(value / (radius * width)) for value, radius in axes))


def _replicate_to_nearby_cells(
    df: DataFrame, axes: Axes, width: int = CELL_WIDTH, output_col: str = "cell"
) -> DataFrame:
    """Replicate each row to every cell within its search radius along each axis.

    A row whose coordinates are all null is kept once, with the `_cell_id` of all-null coordinates.
    """
    index_cols = [f"_axis{i}" for i in range(len(axes))]
    for index_col, (value, radius) in zip(index_cols, axes):
        low, high = (
            F.floor((value + offset) / (radius * width)) for offset in (-radius, radius)
        )
        df = df.withColumn(index_col, F.explode_outer(F.sequence(low, high)))
    return df.withColumn(output_col, F.xxhash64(*index_cols)).drop(*index_cols)


def close_pairs(
    left: DataFrame,
    right: DataFrame,
    condition: Column,
    radius_km: float,
    delay_range_s: tuple[int, int],
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return pairs of a left row ``a`` and right row ``b`` within `radius_km` that meet `condition`, with ``distance_km``.

    `delay_range_s` is the minimum and maximum number of seconds by which ``b`` may follow ``a``. A self-join
    can use a minimum of 0, which halves the candidate pairs.

    To handle skew, dense cells are subdivided in space and time. If a subcell is still too dense, its right rows
    are salted into shards and its left rows are replicated to every shard, which spreads a hot key over many
    tasks without losing a pair. `right` is read up to three times.
    """
    (min_delay, max_delay), spatial_axes, position_cols = (
        delay_range_s,
        _search_axes("lat", "lon", radius_km),
        ("lat", "lon", "time"),
    )
    radius_s = max((max_delay - min_delay) / 2, 1)
    right_axes, left_axes = (
        [*spatial_axes, (F.col("time") + shift, radius_s)]
        for shift in (0, (min_delay + max_delay) / 2)
    )
    right_keyed = right.select(
        F.struct(*right.columns).alias("b"),
        *position_cols,
        _cell_id(right_axes).alias("cell"),
    )
    left_keyed = _replicate_to_nearby_cells(left, left_axes).select(
        F.struct(*left.columns).alias("a"), *position_cols, "cell"
    )
    join_keys = ["cell"]

    def find_dense_cells(threshold: int, output_col: str) -> DataFrame | None:
        split_counts = right_keyed.groupBy(join_keys).agg(
            F.ceil(F.count("*") / threshold).alias(output_col)
        )
        dense_cells = materialize(split_counts.filter(F.col(output_col) > 1))
        return None if dense_cells.isEmpty() else broadcast_if_small(dense_cells)

    def nullify_unless_busy(axes: Axes) -> Axes:
        return [(F.when(F.isnotnull("busy"), value), radius) for value, radius in axes]

    if (busy_cells := find_dense_cells(min(BUSY, dense_threshold), "busy")) is not None:
        right_keyed = right_keyed.join(busy_cells, join_keys, "left").withColumn(
            "part", _cell_id(nullify_unless_busy(right_axes), NARROW_WIDTH)
        )
        left_keyed = _replicate_to_nearby_cells(
            left_keyed.join(busy_cells, join_keys, "left"),
            nullify_unless_busy(left_axes),
            NARROW_WIDTH,
            "part",
        )
        join_keys.append("part")
        if (dense_subcells := find_dense_cells(dense_threshold, "shards")) is not None:
            num_shards = F.coalesce("shards", F.lit(1))
            all_shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1))
            right_keyed = right_keyed.join(
                dense_subcells, join_keys, "left"
            ).withColumn("shard", F.pmod(F.xxhash64("b"), num_shards))
            left_keyed = left_keyed.join(dense_subcells, join_keys, "left").withColumn(
                "shard", all_shard_ids
            )
            join_keys.append("shard")
    right_keyed, left_keyed = right_keyed.select("b", *join_keys), left_keyed.select(
        "a", *join_keys
    )

    pairs = left_keyed.join(right_keyed.hint("merge"), join_keys).filter(
        condition & (F.col("b.time") - F.col("a.time")).between(*delay_range_s)
    )
    pairs_with_distance = pairs.select(
        "a", "b", haversine_km("a.lat", "a.lon", "b.lat", "b.lon").alias("distance_km")
    )
    return pairs_with_distance.filter(F.col("distance_km") <= radius_km)


def _with_cartesian_coordinates(df: DataFrame, prefix: str = "") -> DataFrame:
    coordinates = cartesian_km(f"{prefix}lat", f"{prefix}lon")
    return df.withColumns(
        {f"{prefix}{axis}": value for axis, value in zip("xyz", coordinates)}
    )


def _chord_km(left_prefix: str, right_prefix: str) -> Column:
    """Return the Euclidean distance between two points from `_with_cartesian_coordinates`, given their column prefixes."""
    return F.sqrt(
        F.expr(
            " + ".join(
                f"pow({left_prefix}{axis} - {right_prefix}{axis}, 2)" for axis in "xyz"
            )
        )
    )


def _scaled_bisector_distance() -> Column:
    """Return the point's signed distance to the bisector plane of the site and the reference site (``favourite_*``).

    The result is positive on the site's side and is multiplied by the distance between the two sites.
    """
    return F.expr(
        " + ".join(f"{axis} * (site_{axis} - favourite_{axis})" for axis in "xyz")
    )


def _select_nearest(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the nearest site per `keys` by chord length, which needs no trigonometry.

    Chords are compared in whole micrometres, so that floating-point error does not break ties.
    """
    nearest = F.min(
        F.struct(
            F.rint(_chord_km("", "site_") * 1e9),
            "site",
            "site_lat",
            "site_lon",
            "lat",
            "lon",
        )
    )
    nearest_sites = (
        candidates.groupBy(*keys).agg(nearest.alias("best")).select(*keys, "best.*")
    )
    return nearest_sites.select(
        *keys,
        "site",
        haversine_km("lat", "lon", "site_lat", "site_lon").alias("distance_km"),
    )


def find_nearest_site_within(
    points: DataFrame, keys: Sequence[str], sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the nearest (`keys`, site, distance_km), one row per `keys`, for points with a site within `radius_km`."""
    replicated_sites = _replicate_to_nearby_cells(
        _with_cartesian_coordinates(sites, "site_"),
        _search_axes("site_lat", "site_lon", radius_km),
    )
    points_with_cell = _with_cartesian_coordinates(points).withColumn(
        "cell", _cell_id(_search_axes("lat", "lon", radius_km))
    )
    return _select_nearest(
        points_with_cell.join(broadcast_if_small(replicated_sites), "cell"), keys
    ).filter(F.col("distance_km") <= radius_km)


def find_nearest_site(
    points: DataFrame, keys: Sequence[str], sites: DataFrame
) -> DataFrame:
    """Return the nearest (`keys`, site, distance_km) for every point, one row per `keys`, with no distance limit.

    Each point is compared only with the few sites that can be nearest somewhere in its grid cell.
    Ties resolve to the smallest ``site`` value.
    """
    index = _with_cartesian_coordinates(sites, "site_").withColumns(
        {"row": F.lit(0), "column": F.lit(0)}
    )
    num_rows = 1
    num_columns = 1
    for row_splits, column_splits in INDEX_SPLITS:
        num_rows = num_rows * row_splits
        num_columns = num_columns * column_splits
        index = _prune_candidate_sites(
            _subdivide(_subdivide(index, "row", row_splits), "column", column_splits),
            num_rows,
            num_columns,
        )
    cell_cols = {
        "row": F.least(
            F.floor((F.col("lat") + 90) * num_rows / 180), F.lit(num_rows - 1)
        ).cast("int"),
        "column": F.least(
            F.floor((F.col("lon") + 180) * num_columns / 360), F.lit(num_columns - 1)
        ).cast("int"),
    }
    candidates = (
        _with_cartesian_coordinates(points)
        .withColumns(cell_cols)
        .join(broadcast_if_small(materialize(index)), list(cell_cols), "left")
    )
    return _select_nearest(
        candidates.filter(
            F.isnull("site") | (_scaled_bisector_distance() >= -MARGIN_KM)
        ),
        keys,
    )


def _subdivide(index: DataFrame, axis: str, num_splits: int) -> DataFrame:
    first_subcell = F.col(axis) * num_splits
    return index.withColumn(
        axis, F.explode(F.sequence(first_subcell, first_subcell + num_splits - 1))
    )


def _prune_candidate_sites(
    index: DataFrame, num_rows: int, num_columns: int
) -> DataFrame:
    """Keep the sites that may be at least as close as the reference site to some point in the cell.

    A cell's reference site (``favourite_*``) is the site closest to its centre.
    """
    height, width = 180 / num_rows, 360 / num_columns
    centre_cols = {
        "lat": (F.col("row") + 0.5) * height - 90,
        "lon": (F.col("column") + 0.5) * width - 180,
    }
    cell_window = Window.partitionBy("row", "column")
    closest_site = F.min(
        F.struct(_chord_km("", "site_"), "site_x", "site_y", "site_z")
    ).over(cell_window)
    candidates = _with_cartesian_coordinates(index.withColumns(centre_cols)).withColumn(
        "closest", closest_site
    )
    reference_site_cols = {
        f"favourite_{axis}": F.col(f"closest.site_{axis}") for axis in "xyz"
    }
    # Half the cell's diagonal at the equator is an upper bound on any point's distance from the cell centre.
    radius_km = math.radians(math.hypot(height, width) / 2) * EARTH_RADIUS_KM
    can_be_nearest = (
        _scaled_bisector_distance() + _chord_km("site_", "favourite_") * radius_km
        >= -MARGIN_KM
    )
    return (
        candidates.withColumns(reference_site_cols)
        .filter(can_be_nearest)
        .drop("closest", *centre_cols, *"xyz")
    )
