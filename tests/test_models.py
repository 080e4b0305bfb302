"""Tests for the models on held-out flights and small synthetic datasets with known results."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.models import (
    airport_profiles,
    anomalies,
    corridors,
    destination,
    forecast,
    landing_time,
    rotations,
)
from skytally.models.services import infer_timetable
from skytally.plans import common_sql, learned
from skytally.sources.datasets import read_history
from tests.building import NOON, position, route, table
from tests.comparing import assert_same_rows, connect_duckdb

HELD_OUT_PREDICATE = """aircraft_id IN (
    SELECT aircraft_id FROM flight_history
    WHERE aircraft_id IS NOT NULL AND day = (SELECT max(day) FROM flight_history))"""

LANDING_EXAMPLES_SQL = f"""(
    SELECT DISTINCT aircraft_id, time::BIGINT AS time, (
        SELECT min(later.time) FROM flight_history later
        WHERE later.aircraft_id = now.aircraft_id AND later.on_ground AND later.time > now.time
    )::BIGINT - now.time::BIGINT AS actual_s
    FROM flight_history now
    WHERE now.time > 0 AND NOT on_ground AND destination_airport_lat + destination_airport_lon IS NOT NULL
      AND {common_sql.has_valid_coordinates("current_lat", "current_lon")})"""

WEST = {"iata": "WST", "lat": 0.0, "lon": 175.0}
EAST = {"iata": "EST", "lat": 0.0, "lon": -175.0}


def make_date_line_flight(
    aircraft_id, peak_lat, step_s=240, zigzag=0.0, steps=range(21)
):
    """Build a track from WEST to EAST across the date line, arcing to latitude `peak_lat` at its midpoint."""
    return [
        position(
            aircraft_id,
            NOON + step * step_s,
            peak_lat * math.sin(math.pi * step / 20) + zigzag * (step % 2),
            (175 + step / 2 + 180) % 360 - 180,
            aircraft_code="m1",
            **route(WEST, EAST),
        )
        for step in steps
    ]


def test_landing_examples_match_sql_on_edge_cases(spark, awkward_data):
    rows = learned.predict_time_to_landing(spark, awkward_data).collect()
    expected = (
        connect_duckdb(awkward_data)
        .sql(
            f"SELECT * FROM {LANDING_EXAMPLES_SQL} WHERE actual_s > 0 AND {HELD_OUT_PREDICATE}"
        )
        .fetchall()
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row["predicted_s"] < math.inf for row in rows)


def test_landing_time_model_beats_median_baseline(spark, large_data):
    training_median_sql = f"SELECT median(actual_s) FROM {LANDING_EXAMPLES_SQL} WHERE NOT {HELD_OUT_PREDICATE}"
    [(median,)] = connect_duckdb(large_data).sql(training_median_sql).fetchall()
    mae_exprs = (
        F.avg(F.abs(F.col("actual_s") - prediction))
        for prediction in (F.col("predicted_s"), median)
    )
    model_mae, baseline_mae = (
        learned.predict_time_to_landing(spark, large_data).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.1 * baseline_mae


def test_landing_time_error_is_bounded_when_flights_share_an_id(spark, odd_data):
    """Exclude examples whose landing has another flight's origin under the same ID, as no model can predict it."""
    conn = connect_duckdb(odd_data)
    conn.register(
        "predictions", learned.predict_time_to_landing(spark, odd_data).toArrow()
    )
    mae_sql = f"""
        SELECT avg(abs(actual_s - predicted_s)),
               avg(abs(actual_s - (SELECT median(actual_s) FROM {LANDING_EXAMPLES_SQL} WHERE NOT {HELD_OUT_PREDICATE})))
        FROM predictions p WHERE (
            SELECT count(DISTINCT origin_airport_iata) FROM flight_history h
            WHERE h.aircraft_id = p.aircraft_id AND h.time IN (p.time, p.time + actual_s)) <= 1"""
    [(model_mae, baseline_mae)] = conn.sql(mae_sql).fetchall()
    assert model_mae <= 0.3 * baseline_mae


def test_landing_time_falls_back_to_cruise_speed_without_training_data(spark):
    rows = [
        position("a", NOON, 0.0, 175.0, **route(WEST, EAST)),
        position("a", NOON + 5000, on_ground=True),
    ]
    (row,) = landing_time.backtest_landing_time(
        table(spark, "flight_history", rows)
    ).collect()
    assert (row["actual_s"], row["predicted_s"]) == (5000, pytest.approx(4808, abs=1))


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_destination_model_beats_most_frequent_per_origin_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    flights = (
        connect_duckdb(data_dir)
        .sql(f"SELECT *, {HELD_OUT_PREDICATE} FROM {common_sql.routes()}")
        .fetchall()
    )
    train_route_counts = Counter(
        (origin, dest) for _, origin, dest, held_out in flights if not held_out
    )
    rows = learned.predict_destination(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [flight[:3] for flight in flights if flight[3]]
    )
    assert {row["predicted_iata"] for row in rows} <= {
        dest for _, dest in train_route_counts
    }

    if len(rows) >= 1000:
        top_dest_by_origin = dict(
            sorted(train_route_counts, key=train_route_counts.get)
        )
        baseline_correct = sum(
            top_dest_by_origin.get(origin) == actual for _, origin, actual, _ in rows
        )
        assert (
            sum(actual == predicted for _, _, actual, predicted in rows)
            >= 1.8 * baseline_correct
        )


def test_destination_predictions_have_no_label_or_future_leakage(spark, medium_data):
    positions_df = read_history(spark, medium_data)
    expected = (
        destination.backtest_destinations(positions_df)
        .select("aircraft_id", "predicted_iata")
        .collect()
    )
    start_times_df = (
        positions_df.filter("NOT on_ground AND time > 0")
        .groupBy("aircraft_id")
        .agg(F.min("time").alias("start"))
    )
    is_held_out = F.col("aircraft_id").isin([row[0] for row in expected])
    is_after_cutoff = F.col("time") > F.col("start") + 1800
    overrides = {
        "destination_airport_iata": F.when(
            is_held_out, F.concat("destination_airport_iata", F.lit("?"))
        ),
        "destination_airport_lat": F.when(is_held_out, 1.0),
        "current_lat": F.when(is_held_out & is_after_cutoff, 1.0),
        "airline_icao": F.when(is_held_out & is_after_cutoff, "ZZZZ"),
    }
    masked_df = positions_df.join(start_times_df, "aircraft_id", "left").withColumns(
        {name: F.coalesce(override, name) for name, override in overrides.items()}
    )
    predictions_df = destination.backtest_destinations(masked_df).select(
        "aircraft_id", "predicted_iata"
    )
    assert_same_rows(predictions_df.collect(), expected)


@pytest.mark.parametrize("small_bytes", [0, 2**24])
def test_large_candidate_sets_are_spread_across_partitions(
    spark, monkeypatch, small_bytes
):
    flights_df = spark.range(400).selectExpr(
        "string(id) AS aircraft_id",
        "'HUB' AS origin_iata",
        "'AAA' AS airline",
        "id % 2 AS slot",
        "array(0d, 0d) AS origin",
        "double(id % 50 * 7) AS course",
        "concat('D', id % 50) AS destination_iata",
        "array(cos(radians(id % 50 * 7)), sin(radians(id % 50 * 7))) AS site",
    )
    model = destination.DestinationModel.fit(flights_df)
    monkeypatch.setattr(destination, "SCORES_PER_TASK", 1000)
    monkeypatch.setattr("skytally.sizing.SMALL_BYTES", small_bytes)
    partition_sizes = (
        model._candidates(flights_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 400 * 175
        and max(size for _, size in partition_sizes) <= 3000
    )
    assert_same_rows(
        model.predict(flights_df).collect(),
        [(str(n), f"D{n % 50}") for n in range(400)],
    )


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_forecast_beats_previous_day_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_counts_sql = """
        SELECT (origin_airport_iata, time::BIGINT // 3600 * 3600), count(DISTINCT aircraft_id) FROM flight_history
        WHERE aircraft_id IS NOT NULL AND origin_airport_iata IS NOT NULL AND time > 0 GROUP BY ALL"""
    flight_counts = Counter(
        dict(connect_duckdb(data_dir).sql(hourly_counts_sql).fetchall())
    )
    start = max(hour for _, hour in flight_counts) - 86400
    airports = {airport for airport, hour in flight_counts if hour < start}

    rows = learned.forecast_airport_traffic(spark, data_dir).collect()
    horizon = range(start, start + 86400, 3600)
    assert_same_rows(
        [row[:3] for row in rows],
        [(a, hour, flight_counts[a, hour]) for a in airports for hour in horizon],
    )
    assert all(0 <= row["forecast_flights"] < math.inf for row in rows)
    if data == "large_data":
        baseline_sse = sum(
            (flight_counts[airport, hour - 86400] - actual) ** 2
            for airport, hour, actual, _ in rows
        )
        assert (
            sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
            < 0.75 * baseline_sse
        )


def test_fixed_schedule_forecast_ignores_outage_and_future_data(spark):
    history = [("AAA", NOON + day * 86400, 6) for day in (-5, -4, -2, -1)] + [
        ("AAA", NOON, 500)
    ]
    hourly_df = spark.createDataFrame(
        history, "airport_iata string, hour_start bigint, flights bigint"
    )
    rows = forecast.forecast_day(hourly_df, NOON).orderBy("hour_start").collect()
    assert [row["forecast_flights"] for row in rows] == pytest.approx(
        [6] + [0] * 23, abs=1e-3
    )


@pytest.mark.parametrize("data", ["awkward_data", "large_data"])
def test_airports_are_assigned_to_nearest_centroid(spark, request, data):
    data_dir = request.getfixturevalue(data)
    departure_hours_sql = """
        SELECT origin_airport_iata, list(solar_hour) FROM (
            SELECT origin_airport_iata, floor((min(time) + 240 * max(origin_airport_lon)) / 3600)::INT AS solar_hour
            FROM flight_history WHERE aircraft_id IS NOT NULL AND origin_airport_lon IS NOT NULL AND time > 0
            GROUP BY origin_airport_iata, aircraft_id)
        WHERE origin_airport_iata IS NOT NULL GROUP BY ALL HAVING count(*) >= 3"""
    hours_by_airport = dict(
        connect_duckdb(data_dir).sql(departure_hours_sql).fetchall()
    )
    rows = learned.cluster_airport_profiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(airport, len(hours)) for airport, hours in hours_by_airport.items()],
    )

    profiles = np.array(
        [
            np.bincount(np.mod(hours_by_airport[row[0]], 24), minlength=24)
            / row["departures"]
            for row in rows
        ]
    )
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = [profiles[labels == label].mean(axis=0) for label in range(4)]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assert [row["distance"] for row in rows] == pytest.approx(distances.min(axis=0))


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        position(
            f"{code}{flight}",
            NOON + offset_s,
            **route({"iata": code, "lon": 0.0}, None),
        )
        for code, offset_s in (("AAA", 0), ("BBB", 0), ("CCC", 7200))
        for flight in range(3)
    ]
    result_df = airport_profiles.cluster_airport_profiles(
        table(spark, "flight_history", rows)
    )
    clusters = dict(result_df.select("airport_iata", "cluster").collect())
    assert clusters["AAA"] == clusters["BBB"] == 1 - clusters["CCC"]


def test_detects_two_synthetic_corridors(spark):
    rng = random.Random(8)
    rows = [
        row
        for n in range(24)
        for row in make_date_line_flight(f"north{n}", rng.gauss(1, 0.03))
    ]
    rows += [
        row
        for n in range(12)
        for row in make_date_line_flight(f"south{n}", rng.gauss(-1, 0.03))
    ]
    rows += make_date_line_flight("half", -1, steps=range(8)) + make_date_line_flight(
        "stray", 0.6
    )
    rows.append(position("north0", NOON + 2500, 40.0, 179.0, **route(WEST, EAST)))
    result = corridors.route_corridors(
        table(spark, "flight_history", rows), waypoints=5
    ).collect()

    assert {(row["corridor"], row["flights"], row["strays"]) for row in result} == {
        (1, 25, 1),
        (2, 13, 0),
    }
    north, south = sorted(
        (row for row in result if row["waypoint"] == 3), key=lambda row: row["corridor"]
    )
    assert north["share"] + south["share"] == pytest.approx(1)
    assert (north["offset_km"], south["offset_km"]) == pytest.approx((-110, 111), abs=3)
    assert (north["lat"], south["lat"]) == pytest.approx((0.97, -0.98), abs=0.03)
    assert (abs(north["lon"]), abs(south["lon"])) == pytest.approx((180, 180), abs=0.3)


def make_s_curve_flight(aircraft_id, amplitude_deg):
    """Build a track from WEST to EAST that deviates `amplitude_deg` degrees north, then equally far south."""
    indexed_positions = enumerate(make_date_line_flight(aircraft_id, 0))
    return [
        row | {"current_lat": amplitude_deg * math.sin(math.pi * step / 10)}
        for step, row in indexed_positions
    ]


def test_opposite_s_curves_form_two_corridors_and_isolated_flight_is_outlier(spark):
    rows = [
        row
        for n in range(10)
        for row in make_s_curve_flight(f"s{n}", 1) + make_s_curve_flight(f"z{n}", -1)
    ]
    result = corridors.route_corridors(
        table(spark, "flight_history", rows + make_date_line_flight("lone", 3)),
        waypoints=4,
    ).collect()
    first_waypoints = [row for row in result if row["waypoint"] == 1]
    assert sorted((row["flights"], row["strays"]) for row in first_waypoints) == [
        (10, 0),
        (11, 1),
    ]
    assert sorted(round(row["lat"]) for row in first_waypoints) == [-1, 1]


def test_corridor_and_anomaly_models_include_short_routes_and_sparse_tracks(spark):
    nearby_airport = {"iata": "NXT", "lat": 0.0, "lon": 175.2}
    rows = [
        position(
            "hop", NOON + 60 * step, 0.0, 175 + step / 25, **route(WEST, nearby_airport)
        )
        for step in range(6)
    ]
    rows += [
        position(
            "behind",
            NOON + 60 * step,
            0.0,
            174 + step / 25,
            **route(WEST, nearby_airport),
        )
        for step in range(3)
    ]
    rows += [position("parked", NOON, on_ground=True, **route(WEST, nearby_airport))]
    rows += [position("unplaced", NOON, **route("A", "B"))]
    positions_df = table(spark, "flight_history", rows)
    counts_df = (
        corridors.route_corridors(positions_df)
        .select("destination_iata", "corridor", "flights")
        .distinct()
    )
    assert_same_rows(
        counts_df.collect(), [("NXT", 1, 1), ("NXT", None, 2), ("B", None, 1)]
    )
    scores = anomalies.track_anomaly_scores(positions_df).collect()
    unscored = {
        row["aircraft_id"]: row["reason"] for row in scores if row["score"] is None
    }
    assert len(scores) == 4 and unscored == {
        "parked": anomalies.NO_TRACK_REASON,
        "unplaced": anomalies.NO_TRACK_REASON,
    }


def test_flags_only_off_corridor_and_impossibly_fast_flights(spark):
    rng = random.Random(10)
    rows = [
        row
        for n in range(40)
        for row in make_date_line_flight(
            f"usual{n}", rng.gauss(2, 0.05), rng.randint(236, 244)
        )
    ]
    rows += make_date_line_flight("mirrored", -2) + make_date_line_flight(
        "rocket", 2, step_s=120
    )
    scores = anomalies.track_anomaly_scores(
        table(spark, "flight_history", rows)
    ).collect()
    flagged = {row["aircraft_id"]: row["reason"] for row in scores if row["score"] > 5}
    assert flagged == {"mirrored": "corridor", "rocket": "speed"}


def test_infers_daily_services_and_on_time_share_across_midnight(spark):
    midnight = NOON + 43200
    departure_minutes = [600, 1440 + 605, 2880 + 640, -5, 1440 + 2, 2880 + 10, 900]
    rows = [
        position(
            f"flight{n}",
            midnight + 60 * minute + offset_s,
            airline_name="aurora",
            **route("AAA", "BBB"),
        )
        for n, minute in enumerate(departure_minutes)
        for offset_s in (0, 0, 600)
    ]
    timetable_df = infer_timetable(table(spark, "flight_history", rows))
    columns = (
        "scheduled_minute",
        "departures",
        "days",
        "recurring",
        "on_time",
        "airline_on_time_share",
    )
    expected = [
        (605, 3, 3, True, 2, 5 / 6),
        (2, 3, 3, True, 3, 5 / 6),
        (900, 1, 1, False, None, 5 / 6),
    ]
    assert_same_rows(timetable_df.select(*columns).collect(), expected)


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = random.Random(9)
    rows = [
        row
        for n in range(40)
        for row in make_date_line_flight(
            f"usual{n}", rng.gauss(0, 0.2), rng.randint(236, 244)
        )
    ]
    rows += (
        make_date_line_flight("fast", 0, step_s=170)
        + make_date_line_flight("slow", 0, step_s=600)
        + make_date_line_flight("zigzag", 0, 340, zigzag=0.5)
    )
    rows += [
        row | {"time": row["time"] + 1500 * (step > 10)}
        for step, row in enumerate(make_date_line_flight("holding", 0))
    ]
    rows.append(position("usual0", NOON + 2500, 40.0, 179.0))
    scores = anomalies.track_anomaly_scores(
        table(spark, "flight_history", rows)
    ).collect()
    assert len(scores) == 44
    flagged = {row["aircraft_id"]: row["reason"] for row in scores if row["score"] > 5}
    assert flagged == {
        "fast": "speed",
        "slow": "speed",
        "holding": "timing",
        "zigzag": "path",
    }


def test_anomaly_rate_is_low_for_normal_traffic(spark, large_data):
    anomaly_rate_df = learned.track_anomaly_scores(spark, large_data).agg(
        F.avg((F.col("score") > 5).cast("int"))
    )
    assert 0 < anomaly_rate_df.first()[0] < 0.04


def test_rotations_link_consecutive_legs(spark):
    legs = [
        ("stranded", "CCC", "BBB", -7200, -3600, "m1"),
        ("out", "AAA", "BBB", 0, 3600, "m1"),
        ("too soon", "BBB", "DDD", -3000, 9000, "m1"),
        ("other model", "BBB", "AAA", 5400, 9000, "m2"),
        ("back", "BBB", "AAA", 6000, 9600, "m1"),
        ("onward", "AAA", "CCC", 10800, 14400, "m1"),
        ("too late", "CCC", "AAA", 200_000, 203_600, "m1"),
    ]
    rows = [
        position(
            aircraft_id,
            NOON + offset_s,
            airline_icao="AUR",
            aircraft_code=model,
            **route(origin, dest),
        )
        for aircraft_id, origin, dest, departure_s, arrival_s, model in legs
        for offset_s in (departure_s, arrival_s)
    ]
    rotations_df = rotations.link_aircraft_rotations(
        table(spark, "flight_history", rows)
    )
    expected = [
        (aircraft_id, None, None, aircraft_id, 1)
        for aircraft_id in ("stranded", "out", "too soon", "other model", "too late")
    ]
    expected += [("back", "out", 2400, "out", 2), ("onward", "back", 1200, "out", 3)]
    links_df = rotations_df.select(
        "aircraft_id", "previous_id", "turnaround_s", "rotation_id", "leg_no"
    )
    assert_same_rows(links_df.collect(), expected)


def test_turnarounds_match_stack_based_reference(spark):
    rng = random.Random(10)
    flights = [
        (
            f"f{n}",
            *rng.choices("AB", k=2),
            (start := rng.randrange(600) * 600),
            start + 3000,
            "aur",
            "m1",
        )
        for n in range(300)
    ]
    events = [
        (arrival_s + 1200, False, aircraft_id, dest)
        for aircraft_id, _, dest, _, arrival_s, *_ in flights
    ]
    events += [
        (departure_s, True, aircraft_id, origin)
        for aircraft_id, origin, _, departure_s, *_ in flights
    ]
    arrival_stacks, expected = {"A": [], "B": []}, []
    for time, is_departure, aircraft_id, airport in sorted(events):
        if not is_departure:
            arrival_stacks[airport].append((aircraft_id, time - 1200))
        elif arrival_stacks[airport]:
            previous_id, arrived_at = arrival_stacks[airport].pop()
            expected += (
                [(aircraft_id, previous_id, time - arrived_at)]
                if time - arrived_at <= 86400
                else []
            )
    columns = [
        "aircraft_id",
        "origin_iata",
        "destination_iata",
        "departs",
        "arrives",
        "airline",
        "model",
    ]
    assert_same_rows(
        rotations.match_turnarounds(spark.createDataFrame(flights, columns)).collect(),
        expected,
    )
