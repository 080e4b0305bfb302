"""Tests for holding pattern detection on synthetic tracks with known loops."""

import math

from skytally.analytics.holding import holding_patterns
from tests.building import NOON, table
from tests.comparing import assert_same_rows


def make_track(flight_id, destination, points):
    common_fields = {
        "flight_id": flight_id,
        "destination_airport_iata": destination,
        "on_ground": False,
    }
    wrapped_points = ((time, lat, (lon + 180) % 360 - 180) for time, lat, lon in points)
    return [
        common_fields | {"time": time, "current_lat": lat, "current_lon": lon}
        for time, lat, lon in wrapped_points
    ]


def make_holding_pattern(start_time, laps, centre_lon=180.0, radius=0.05):
    """Build (time, lat, lon) points for four-minute circular laps, sampled every 30 seconds."""
    angles = (
        (start_time + 30 * step, step * math.pi / 4) for step in range(8 * laps + 1)
    )
    return [
        (time, radius * math.sin(angle), centre_lon + radius * math.cos(angle))
        for time, angle in angles
    ]


def test_detects_loops_across_hours_and_antimeridian_without_double_counting(spark):
    two_holds = make_holding_pattern(NOON - 300, laps=3) + make_holding_pattern(
        NOON + 2000, laps=1
    )
    rows = make_track(1, "AAA", two_holds) * 2 + make_track(
        2, "AAA", make_holding_pattern(NOON, laps=40)
    )
    rows += make_track(
        3, "AAA", [(NOON + 30 * step, 0.0, 179 + step / 30) for step in range(30)]
    )
    rows += make_track(
        4, "AAA", make_holding_pattern(NOON, laps=2, centre_lon=177.0)
    ) + make_track(5, "AAA", make_holding_pattern(NOON, 2, radius=0.0))
    rows += make_track(6, "N/A", make_holding_pattern(NOON, laps=2)) + make_track(
        None, "AAA", make_holding_pattern(NOON, laps=2)
    )
    airports = [
        {"seq": seq, "iata": code, "lat": 0.0, "lon": 180.0}
        for seq, code in enumerate(("AAA", "N/A"))
    ]

    result_df = holding_patterns(
        table(spark, "approach_tracks", rows), table(spark, "airports", airports)
    )
    expected = [
        (1, "AAA", NOON - 300, NOON + 2240, 960, 5, 10560),
        (2, "AAA", NOON, NOON + 9600, 9600, 5, 10560),
    ]
    assert_same_rows(result_df.collect(), expected)
