"""Simplify tracks with the time-aware Douglas-Peucker algorithm (Meratnia and de By, 2004).

A segment is the part of a track between two retained points. Its interior points are estimated by
linear interpolation over time; the point with the largest error is retained if it exceeds the tolerance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.geo import EARTH_RADIUS_KM, haversine_km, wrap_degrees
from skytally.sizing import broadcast_if_small
from skytally.workspace import materialize

# Maximum number of points per segment that a task may hold in memory.
MAX_SEGMENT_POINTS = 100_000

_SEGMENT_KEYS = ["aircraft_id", "stretch"]
_OUTPUT_SCHEMA = (
    "aircraft_id string, time bigint, lat double, lon double, dropped_before bigint"
)


def simplify(
    points_df: DataFrame, tolerance_km: float, stretch_points: int = MAX_SEGMENT_POINTS
) -> DataFrame:
    """Return the retained track points, with ``dropped_before`` counting points dropped since the previous one.

    Segments with more than `stretch_points` points are split using distributed aggregations. Once all
    are within the limit, they are simplified in vectorized NumPy batches.
    """
    point = F.struct(
        "time", "lat", "lon", F.lit(0).cast("long").alias("dropped_before")
    ).alias("point")
    # Segments are keyed by start time, except for a track's first segment, which uses a null start.
    pending_df = materialize(
        points_df.select(
            "aircraft_id", _segment_key(F.lit(None)).alias("stretch"), point
        )
    )
    ready_df = pending_df.limit(0)
    while True:
        stats_df = pending_df.groupBy(_SEGMENT_KEYS).agg(
            F.count("*").alias("points"),
            F.min("point").alias("first"),
            F.max("point").alias("last"),
        )
        oversized_df = materialize(
            stats_df.filter(F.col("points") > max(stretch_points, 2))
        )
        if oversized_df.isEmpty():
            break
        oversized_df = broadcast_if_small(oversized_df)
        ready_df = ready_df.unionByName(
            pending_df.join(oversized_df, _SEGMENT_KEYS, "left_anti")
        )
        pending_df = materialize(
            _split_segments(pending_df.join(oversized_df, _SEGMENT_KEYS), tolerance_km)
        )

    segments_df = (
        ready_df.unionByName(pending_df)
        .groupBy(_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list("point")).alias("points"))
    )
    flagged_df = segments_df.select(
        "aircraft_id", all_not_null("stretch.start").alias("continues"), "points"
    )
    return flagged_df.mapInArrow(
        partial(_simplify_batches, tolerance_km=tolerance_km), _OUTPUT_SCHEMA
    )


def _segment_key(start_time: Column) -> Column:
    return F.struct(start_time.cast("long").alias("start"))


def _split_segments(points_df: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each segment at its maximum-error point, or keep only its endpoints if it is within tolerance.

    The split point belongs to both resulting segments.
    """
    first = F.col("first")
    last = F.col("last")
    point = F.col("point")
    time = point["time"]
    fraction = (time - first["time"]) / (last["time"] - first["time"])
    lat = first["lat"] + fraction * (last["lat"] - first["lat"])
    lon = first["lon"] + fraction * wrap_degrees(last["lon"] - first["lon"])
    is_interior = (time > first["time"]) & (time < last["time"])

    errors_df = points_df.filter(is_interior).withColumn(
        "error", haversine_km(point["lat"], point["lon"], lat, lon)
    )
    max_error_time = F.max_by(time, F.struct("error", -time)).alias("cut")
    splits_df = (
        errors_df.filter(F.col("error") > tolerance_km)
        .groupBy(_SEGMENT_KEYS)
        .agg(max_error_time)
    )

    split_time = F.col("cut")
    current_key = F.col("stretch")
    new_keys = (
        F.when(time > split_time, F.array(_segment_key(split_time)))
        .when(time == split_time, F.array(current_key, _segment_key(split_time)))
        .otherwise(F.array(current_key))
    )
    retained_df = points_df.join(
        broadcast_if_small(materialize(splits_df)), _SEGMENT_KEYS, "left"
    ).filter(all_not_null(split_time) | ~is_interior)
    dropped_count = F.when(
        split_time.isNull() & (time == last["time"]), F.col("points") - 2
    ).otherwise(0)
    updated_point = point.withField("dropped_before", dropped_count).alias("point")
    return retained_df.select(
        "aircraft_id", F.explode(new_keys).alias("stretch"), updated_point
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["points"].value_lengths().to_numpy()
        segment_idx = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths) - 1
        starts = ends - lengths + 1
        time, lat, lon, prior_dropped_counts = (
            column.to_numpy() for column in batch["points"].flatten().flatten()
        )

        retained_idx = np.flatnonzero(
            _douglas_peucker_mask(time, lat, lon, starts, ends, tolerance_km)
        )
        dropped_counts = (
            np.diff(retained_idx, prepend=-1) - 1 + prior_dropped_counts[retained_idx]
        )
        # Deduplicate shared endpoints by emitting them only from the earlier segment.
        emit_mask = ~np.isin(
            retained_idx, starts[batch["continues"].to_numpy(zero_copy_only=False)]
        )
        retained_idx = retained_idx[emit_mask]
        dropped_counts = dropped_counts[emit_mask]
        yield pa.record_batch(
            {
                "aircraft_id": batch["aircraft_id"].take(segment_idx[retained_idx]),
                "time": time[retained_idx],
                "lat": lat[retained_idx],
                "lon": lon[retained_idx],
                "dropped_before": dropped_counts,
            }
        )


def _douglas_peucker_mask(
    time: np.ndarray,
    lat: np.ndarray,
    lon: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a mask of points to retain in concatenated segments. Each pass processes all pending segments."""
    mask = np.zeros(len(time), dtype=bool)
    while len(starts):
        mask[starts] = mask[ends] = True
        has_interior = ends - starts > 1
        starts = starts[has_interior]
        ends = ends[has_interior]
        counts = ends - starts - 1
        offsets = np.cumsum(counts) - counts
        first = np.repeat(starts, counts)
        last = np.repeat(ends, counts)
        interior_idx = first + 1 + np.arange(counts.sum()) - np.repeat(offsets, counts)

        fraction = (time[interior_idx] - time[first]) / (time[last] - time[first])
        delta_lon = (lon[last] - lon[first] + 180) % 360 - 180
        interpolated = (
            lat[first] + fraction * (lat[last] - lat[first]),
            lon[first] + fraction * delta_lon,
        )
        error = _haversine_km(lat[interior_idx], lon[interior_idx], *interpolated)

        max_error = np.maximum.reduceat(error, offsets)
        splits = np.minimum.reduceat(
            np.where(error == np.repeat(max_error, counts), interior_idx, len(time)),
            offsets,
        )
        needs_split = max_error > tolerance_km
        starts = np.append(starts[needs_split], splits[needs_split])
        ends = np.append(splits[needs_split], ends[needs_split])
    return mask


def _haversine_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        np.cos(np.radians(lat1))
        * np.cos(np.radians(lat2))
        * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    )
    return np.arcsin(np.sqrt(np.clip(lat_term + lon_term, 0, 1))) * (
        2 * EARTH_RADIUS_KM
    )
