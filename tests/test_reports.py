"""Tests for trajectory, traffic and quality reports, using small inputs with hand-computed expected results."""

from datetime import date

import pytest

from skytally.plans.index import QUERIES
from tests.building import (
    KM_PER_DEGREE,
    NOON,
    to_utc_datetime,
    make_poll,
    position,
    route,
    write_data_folder,
)
from tests.comparing import assert_same_rows

DAY_S = 86400
THURSDAY = date(2022, 10, 27)
SATURDAY = date(2022, 10, 29)
SUNDAY = date(2022, 10, 30)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        result = QUERIES[query_name](
            spark, write_data_folder(tmp_path, **tables)
        ).toArrow()
        assert_same_rows((row.values() for row in result.to_pylist()), expected)

    return assert_query_result


def make_equator_track(flight_id, *points):
    return [position(flight_id, NOON + seconds, 0.0, lon) for seconds, lon in points]


def test_flight_summaries(check):
    rows = (
        make_equator_track(
            "a",
            (0, 0.0),
            (600, 1.0),
            (600, 2.0),
            (2400, 1.0),
            (4201, 1.0),
            (5000, 181.0),
        )
        * 2
    )
    rows += make_equator_track("b", (7, 5.0)) + make_equator_track(None, (0, 0.0))
    expected = [("a", 4, NOON, NOON + 4201, 3 * KM_PER_DEGREE, KM_PER_DEGREE, 1801, 2)]
    check(
        "flight_summaries",
        [*expected, ("b", 1, NOON + 7, NOON + 7, 0.0, 0.0, None, 1)],
        flight_history=rows,
    )


def test_position_jumps(check):
    rows = make_equator_track("glitch", (0, 0.0), (360, 10.0), (720, 1.0), (1080, 50.0))
    rows += make_equator_track("date line", (0, 179.5), (360, -179.9), (720, -179.5))
    expected = [
        ("glitch", NOON + 360, 0.0, 10.0, 100 * KM_PER_DEGREE, 90 * KM_PER_DEGREE)
    ]
    # A valid point between two outliers is also flagged as a jump; the last point of a track is never flagged.
    expected.append(
        ("glitch", NOON + 720, 0.0, 1.0, 90 * KM_PER_DEGREE, 490 * KM_PER_DEGREE)
    )
    check("position_jumps", expected, flight_history=rows)


def test_resample_tracks(check):
    rows = make_equator_track("a", (0, 179.5), (600, -178.5), (2401, 0.0))
    expected = [("a", NOON, 0.0, 179.5, False), ("a", NOON + 300, 0.0, -179.5, True)]
    check(
        "resample_tracks",
        [*expected, ("a", NOON + 600, 0.0, -178.5, False)],
        flight_history=rows,
    )


def test_destination_changes(check):
    destinations = [
        (0, "AAA"),
        (1, None),
        (2, "AAA"),
        (3, "AAA"),
        (3, "BBB"),
        (DAY_S, "AAA"),
    ]
    rows = [
        position("a", NOON + seconds, **route(None, code))
        for seconds, code in destinations
    ]
    expected = [
        ("a", 1, NOON + 2, NOON + 3, "AAA", "BBB"),
        ("a", 2, NOON + 3, NOON + DAY_S, "BBB", "AAA"),
    ]
    check("destination_changes", expected, flight_history=rows)


def test_country_flows(check):
    trips = enumerate(
        [("A", "B"), ("A", "B"), ("A", "A"), ("A", "C"), ("B", "A"), ("A", None)]
    )
    rows = [
        position(str(n), NOON, **route({"country": origin}, {"country": dest}))
        for n, (origin, dest) in trips
    ]
    flows = [
        ("A", "B", 2, 1, 0.5),
        ("A", "A", 1, 1, 0.25),
        ("A", "C", 1, 0, 0.25),
        ("B", "A", 1, 2, 1.0),
    ]
    check(
        "country_flows", [(SATURDAY, *flow) for flow in flows], flight_history=rows * 2
    )


def test_route_market_share(check):
    trips = [
        ("y", "A", "B"),
        ("y", "B", "A"),
        ("x", "A", "B"),
        ("x", "B", "A"),
        ("z", "A", "B"),
    ]
    trips += [("null", "A", "B"), ("x", "A", "A"), ("x", None, "B")]
    rows = [
        position(str(n), NOON, airline_name=airline, **route(*airports))
        for n, (airline, *airports) in enumerate(trips)
    ]
    check("route_market_share", [("A", "B", 5, 3, "x", 0.4, 0.36)], flight_history=rows)


def test_leaderboard_changes(check):
    observations = [
        ("x", "a", -2),
        ("x", "a", 0),
        ("x", None, 0),
        ("y", "b", 0),
        ("x", "a", 1),
        ("y", "b", 1),
    ]
    rows = [
        position(flight_id, NOON + days * DAY_S, airline_name=airline)
        for airline, flight_id, days in observations
    ]
    expected = [
        (THURSDAY, "x", 1, 1, 0, None, 1, 1),
        (SATURDAY, "x", 2, 1, 0, None, 2, 3),
        (SATURDAY, "y", 1, 2, 0, None, 1, 1),
        (SUNDAY, "x", 1, 1, 2, 1, -1, 3),
        (SUNDAY, "y", 1, 1, 1, 2, 0, 2),
    ]
    check("leaderboard_changes", expected, flight_history=rows)


def test_peak_concurrent_flights(check):
    intervals = {"a": (0, 10), "b": (10, 20), "c": (20, 20), "d": (21, 30)}
    rows = [
        position(flight_id, NOON + seconds)
        for flight_id, interval in intervals.items()
        for seconds in interval
    ]
    rows.append(position("parked", NOON + 10, on_ground=True))
    check("peak_concurrent_flights", [(SATURDAY, 4, 2, NOON + 10)], flight_history=rows)


def test_route_air_times(check):
    rows = [
        position(
            f"up for {air_time_s}",
            NOON + seconds,
            on_ground=on_ground,
            **route("A", "B"),
        )
        for air_time_s in (100, 200, 300, 400)
        for seconds, on_ground in (
            (0, True),
            (5, False),
            (5 + air_time_s, False),
            (5 + air_time_s, True),
        )
    ]
    rows += [
        position("no takeoff", NOON + n, on_ground=bool(n), **route("A", "B"))
        for n in (0, 9000)
    ]
    check("route_air_times", [("A", "B", 4, 200, 400)], flight_history=rows)


def test_collector_outages(check):
    polls = [
        make_poll("A", NOON),
        make_poll("b", NOON),
        make_poll(None, NOON + 900),
        make_poll("c", NOON + 1801),
        make_poll("a", NOON + 1900),
    ]
    check(
        "collector_outages",
        [(to_utc_datetime(NOON + 900), to_utc_datetime(NOON + 1801), 901, 1)],
        flight_polls=polls,
    )


def test_unmatched_codes(check):
    polls = [
        make_poll(flight_id, NOON + n, origin_airport_iata=" aaa", airline_icao="N/A")
        for n, flight_id in enumerate("Aa")
    ]
    polls.append(make_poll(None, NOON, origin_airport_iata="AAA", airline_icao="XYZ"))
    expected = [
        ("origin", " aaa", 2, 1, to_utc_datetime(NOON + 1), True),
        ("airline", "XYZ", 1, 0, to_utc_datetime(NOON), False),
    ]
    check(
        "unmatched_codes",
        expected,
        flight_polls=polls,
        airports=[{"seq": n, "iata": "AAA"} for n in range(2)],
    )
