"""Tests for the airline leaderboard produced by the last step of the pipeline."""

from datetime import date

from skytally.jobs.chain import airline_activity
from tests.building import KM_PER_DEGREE, NOON, position, route, table
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

SATURDAY = date(2022, 10, 29)


def flight(aircraft_id, destination_lon, airline="aurora", time=NOON):
    route_fields = route({"lat": 0.0, "lon": 0.0}, {"lat": 0.0, "lon": destination_lon})
    return position(aircraft_id, time, airline_name=airline, **route_fields)


def test_activity_is_shuffled_once_by_flight_and_once_by_airline(spark):
    positions_df = table(spark, "flight_history", [flight("a", 1.0), flight("b", 2.0)])
    with stages_run(spark) as stages:
        airline_activity(positions_df).collect()
    assert sum(stage.shuffleWriteRecords() > 0 for stage in stages) == 2


def test_activity_handles_duplicates_diversions_and_nulls(spark):
    rows = [
        flight("a", 1.0),
        flight("a", 1.0),
        flight("a", 3.0),
        flight("a", None),
        *[flight(None, 2.0)] * 2,
    ]
    rows += [
        flight("a", None, "borealis"),
        flight("b", 9.0, None),
        flight("c", 9.0, "null"),
    ]
    rows += [flight("untimed", 9.0, time=None)]
    expected = [
        (SATURDAY, "aurora", 6, 2, 3 * KM_PER_DEGREE),
        (SATURDAY, "borealis", 1, 1, None),
    ]
    assert_same_rows(
        airline_activity(table(spark, "flight_history", rows)).collect(), expected
    )
    assert airline_activity(table(spark, "flight_history", [])).collect() == []
