"""Tests for spatial joins and track simplification against brute-force reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from skytally.operators import proximity
from skytally.operators.simplify import simplify
from skytally.operators.tracks import get_track_points
from skytally.plans.trajectories import simplify_tracks
from skytally.sources.datasets import read_history
from tests import brute_force
from tests.awkward import COORDINATES
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "aircraft_id string, time bigint, lat double, lon double"
SITES_SCHEMA = "site string, site_lat double, site_lon double"


def random_coordinates(rng, jitter_degrees):
    lat, lon = (
        value + rng.uniform(-jitter_degrees, jitter_degrees)
        for value in rng.choice(COORDINATES)
    )
    return min(max(lat, -90.0), 90.0), (lon + 180) % 360 - 180


@pytest.mark.parametrize("delays", [(-60, 60), (0, 60), (0, 45), (0, 0)], ids=str)
@pytest.mark.parametrize("crowd", [3, proximity.DENSE_CELL_THRESHOLD])
def test_close_pairs_returns_each_pair_exactly_once(spark, crowd, delays):
    rng = random.Random(3)
    points = [
        (str(index), rng.randrange(-400, 400), *random_coordinates(rng, 0.1))
        for index in range(500)
    ]
    pairs_in_window = [
        (a, b) for a in points for b in points if delays[0] <= b[1] - a[1] <= delays[1]
    ]
    pairs = [(a[0], b[0], brute_force.km(*a[2:], *b[2:])) for a, b in pairs_in_window]
    points_df = spark.createDataFrame(points, POINTS_SCHEMA)
    close_pairs_df = proximity.close_pairs(
        points_df, points_df, F.lit(True), 10, delays, crowd
    )
    result_df = close_pairs_df.select("a.aircraft_id", "b.aircraft_id", "distance_km")
    assert_same_rows(result_df.collect(), [pair for pair in pairs if pair[2] <= 10])


@pytest.mark.parametrize("count", [0, 2, 150])
def test_nearest_site_matches_brute_force_worldwide(spark, count):
    rng = random.Random(4)
    sites = [(f"s{index}", *random_coordinates(rng, 8)) for index in range(count)]
    sites += [("a twin", *site[1:]) for site in sites[:1]]
    locations = [
        *COORDINATES,
        *(random_coordinates(rng, rng.choice([1, 20, 180])) for _ in range(1500)),
    ]
    points = [("a", index, *location) for index, location in enumerate(locations)]
    nearest_sites = [brute_force.nearest(location, sites) for location in locations]
    result_df = proximity.find_nearest_site(
        spark.createDataFrame(points, POINTS_SCHEMA),
        ["time"],
        spark.createDataFrame(sites, SITES_SCHEMA),
    )
    assert_same_rows(
        result_df.collect(),
        [(index, site, km) for index, (km, site) in enumerate(nearest_sites)],
    )


def simplify_by_brute_force(points):
    tracks = {}
    for aircraft_id, *point in sorted(points):
        tracks.setdefault(aircraft_id, []).append(tuple(point))
    return [
        (aircraft_id, *point)
        for aircraft_id, track in tracks.items()
        for point in brute_force.simplify_track(track, 5)
    ]


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_simplified_tracks_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = get_track_points(read_history(spark, data_dir)).collect()
    assert_same_rows(
        simplify_tracks(spark, data_dir).collect(), simplify_by_brute_force(points)
    )


def test_simplify_matches_brute_force_for_tracks_split_across_tasks(spark):
    rng = random.Random(5)
    points = [
        ("zigzag", time, rng.uniform(0, 0.15), (179 + time / 100 + 180) % 360 - 180)
        for time in range(200)
    ]
    points += [("straight", time, time / 100, 0.0) for time in range(200)]
    points += [("tied", time, float(time in (50, 51, 120)), 0.0) for time in range(200)]
    points += [("single", 0, 1.0, 1.0), ("pair", 0, 1.0, 1.0), ("pair", 9, 2.0, 2.0)]
    result_df = simplify(
        spark.createDataFrame(points, POINTS_SCHEMA), 5, stretch_points=90
    )
    assert_same_rows(result_df.collect(), simplify_by_brute_force(points))
