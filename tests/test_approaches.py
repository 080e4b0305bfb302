"""Tests for go-around detection and active runway inference on synthetic tracks with known outcomes."""

import math

import pytest

from skytally.analytics.approaches import detect_go_arounds, infer_active_runways
from tests.building import KM_PER_DEGREE, NOON, table
from tests.comparing import assert_same_rows

AIRPORT_ELEVATION_FT = 5000
INBOUND = list(range(-12, 1))
OUTBOUND = [0.5 + km for km in range(1, 12)]


@pytest.fixture
def airports(spark):
    return table(
        spark,
        "airports",
        [
            {
                "seq": 1,
                "iata": "AAA",
                "lat": 0.0,
                "lon": 180.0,
                "alt": AIRPORT_ELEVATION_FT,
            }
        ],
    )


def make_approach_reports(
    flight_id,
    start_time,
    offsets_km,
    course=90,
    height=900,
    knots=140.0,
    destination="AAA",
):
    """Build position reports 15 seconds apart, located `offsets_km` past the airport along `course`."""
    lat_per_km, lon_per_km = (
        trig_func(math.radians(course)) / KM_PER_DEGREE
        for trig_func in (math.cos, math.sin)
    )
    common_fields = {
        "flight_id": flight_id,
        "destination_airport_iata": destination,
        "on_ground": False,
        "ground_speed": knots,
    }
    positions = (
        {"current_lat": km * lat_per_km, "current_lon": km * lon_per_km % 360 - 180}
        for km in offsets_km
    )
    return [
        common_fields
        | position
        | {"time": start_time + 15 * n, "altitude": AIRPORT_ELEVATION_FT + height}
        for n, position in enumerate(positions)
    ]


def test_only_low_passes_that_end_airborne_are_go_arounds(spark, airports):
    start, flyover_km = NOON - 200, INBOUND + OUTBOUND
    go_around_rows = make_approach_reports(
        1, start, flyover_km
    ) + make_approach_reports(1, start + 900, flyover_km)
    go_around_rows[12]["on_ground"] = True
    full_stop_rows = (
        make_approach_reports(2, start, INBOUND)
        + make_approach_reports(2, NOON, [0.2] * 4, knots=10.0)
        + make_approach_reports(2, NOON + 60, OUTBOUND)
    )
    outlier_rows = make_approach_reports(3, start, [*INBOUND[:-1], 40, 0, 0.5])
    other_rows = (
        make_approach_reports(4, start, flyover_km, height=9000)
        + make_approach_reports(5, start, OUTBOUND)
        + make_approach_reports(None, start, flyover_km)
    )
    other_rows += (
        make_approach_reports(6, start, flyover_km, destination="N/A")
        + make_approach_reports(7, start, INBOUND)
        + make_approach_reports(7, NOON + 7200, OUTBOUND)
    )

    result_df = detect_go_arounds(
        table(
            spark,
            "approach_tracks",
            go_around_rows * 2 + full_stop_rows + outlier_rows + other_rows,
        ),
        airports,
    )
    assert_same_rows(
        result_df.collect(),
        [
            (1, "AAA", pass_start + 150, 900, pass_start + 300)
            for pass_start in (start, start + 900)
        ],
    )


def test_active_runway_is_most_common_among_last_approaches_per_period(spark, airports):
    courses_by_period = {NOON: [88, 92, 270], NOON + 900: [359], NOON + 1800: [200, 20]}
    flights = enumerate(
        (start, course)
        for start, courses in courses_by_period.items()
        for course in courses
    )
    rows = [
        row
        for flight_id, (start, course) in flights
        for row in make_approach_reports(flight_id, start, [*INBOUND, 0, 0], course)
    ]
    rows += make_approach_reports(
        10, NOON, INBOUND + OUTBOUND, course=180
    ) + make_approach_reports(10, NOON + 900, INBOUND, course=2)
    rows += make_approach_reports(11, NOON, INBOUND[:6]) + make_approach_reports(
        12, NOON, INBOUND, height=9000
    )

    result_df = infer_active_runways(
        table(spark, "approach_tracks", rows * 2), airports
    )
    expected = [
        ("AAA", NOON, 9, 2, 3),
        ("AAA", NOON + 900, 36, 2, 2),
        ("AAA", NOON + 1800, 2, 1, 2),
    ]
    assert_same_rows(result_df.collect(), expected)
