"""Test the ten daily queries against hand-computed results for a few flights, including ties and missing values."""

from datetime import date

import pytest

from skytally.plans.index import QUERIES
from tests.building import KM_PER_DEGREE, NOON, position, route, write_data_folder
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql

SATURDAY = date(2022, 10, 29)
SUNDAY = date(2022, 10, 30)
A, B, C, D = (
    {"name": name, "iata": name * 3, "lat": 0.0, "lon": lon, "country": country}
    for name, lon, country in zip(
        "ABCD", (0.0, 1.0, 3.0, None), ("Ayland", "Beland", "Ceeland", "Nowhere")
    )
)


def report(
    aircraft_id, time, airline, model, origin, destination, speed=None, **extra_fields
):
    flight_fields = {
        "airline_name": airline,
        "airline_icao": airline and airline[:3].upper(),
        "aircraft_code": model,
    }
    return position(
        aircraft_id,
        time,
        ground_speed=speed,
        **flight_fields,
        **route(origin, destination),
        **extra_fields,
    )


HISTORY = [
    report("f1", NOON, "aurora", "m2", A, C, 100.0),
    *[report("f1", NOON + 60, "aurora", "m1", A, B, 300.0)] * 2,
    report("f2", NOON, "borealis", "m2", B, A, 500.0),
    report("f2", NOON + 60, "borealis", "m2", B, A, 0.0, on_ground=True),
    report("f3", NOON, "aurora", "m3", A, C),
    report("f4", NOON, "borealis", "m4", C, A, 200.0),
    report("f5", NOON, "null", "n/a", D, C, 900.0),
    report("f6", NOON, None, None, None, None),
    report(None, NOON, "cirrus", "m1", A, B, 700.0),
    report("f1", NOON + 86400, "aurora", "m1", B, C, 250.0),
    report("untimed", None, "aurora", "m1", A, B),
]

EXPECTED_RESULTS = {
    "q2_regional_leader": [
        (SATURDAY, "North", "aurora", 1),
        (SATURDAY, "North", "borealis", 1),
    ],
    "q4_avg_distance": [
        (SATURDAY, "North", 5 * KM_PER_DEGREE / 3, 3),
        (SATURDAY, "South", 3 * KM_PER_DEGREE, 1),
        (SUNDAY, "North", 2 * KM_PER_DEGREE, 1),
    ],
    "q5_1_top_manufacturer": [
        (SATURDAY, "Wingworks", 2),
        (SATURDAY, "Jetsmith", 2),
        (SUNDAY, "Wingworks", 1),
    ],
    "q5_2_top_model": [
        *((SATURDAY, "North", model, 1) for model in ("m1", "m2", "m3")),
        (SATURDAY, "South", "m4", 1),
        (SUNDAY, "North", "m1", 1),
    ],
    "q6_top_three_models": [
        *((SATURDAY, "Ayland", f"m{n}", 1, n) for n in (1, 2, 3)),
        (SUNDAY, "Ayland", "m1", 1, 1),
    ],
    "q7_1_top_destination": [
        (SATURDAY, "North", "AAA", 2),
        (SATURDAY, "South", "CCC", 2),
        (SUNDAY, "South", "CCC", 1),
    ],
    "q7_2_airport_imbalance": [
        (SATURDAY, "CCC", 2, 1, 1),
        (SATURDAY, "DDD", 0, 1, -1),
        (SUNDAY, "BBB", 0, 1, -1),
        (SUNDAY, "CCC", 1, 0, 1),
    ],
    "q8_avg_speed": [
        (SATURDAY, "North", 400.0, 2),
        (SATURDAY, "South", 200.0, 1),
        (SUNDAY, "North", 250.0, 1),
    ],
}


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    manufacturers = [
        ("M1", "Oldworks"),
        ("M1", "Wingworks"),
        ("M2", "Jetsmith"),
        ("M3", "Jetsmith"),
        ("M4", "Wingworks"),
    ]
    continents = {
        "Ayland": "North",
        "Beland": "North",
        "Ceeland": "South",
        "Nowhere": None,
    }
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("questions"),
        flight_history=HISTORY,
        countries=[
            {"country": country, "continent": continent}
            for country, continent in continents.items()
        ],
        airlines=[
            {"seq": seq, "icao": icao, "country": "Ayland"}
            for seq, icao in enumerate(("aur", "BOR"))
        ],
        aircraft_models=[
            {"seq": seq, "aircraft_code": code, "manufacturer": manufacturer}
            for seq, (code, manufacturer) in enumerate(manufacturers)
        ],
    )
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(answer, name):
    assert_same_rows(answer(name).collect(), EXPECTED_RESULTS[name])


def test_leaderboard_is_sorted_by_day_then_count_then_name(answer):
    expected = [
        (SUNDAY, "aurora", 1),
        (SATURDAY, "aurora", 2),
        (SATURDAY, "borealis", 2),
        (SATURDAY, "cirrus", 1),
    ]
    assert [tuple(row) for row in answer("q1_busiest_airline").collect()] == expected


def test_routes_are_sorted_by_distance_desc_nulls_last(answer):
    rows = answer("q3_longest_route").collect()
    assert [
        row["distance"] and round(row["distance"] / KM_PER_DEGREE) for row in rows
    ] == [3, 3, 3, 2, 1, 1, 1, None, None]
    assert [row["aircraft_id"] for row in rows[:4] + rows[-2:]] == [
        "f1",
        "f3",
        "f4",
        "f1",
        "f5",
        "f6",
    ]


def test_keeps_latest_row_per_flight_and_day(answer):
    latest_df = (
        answer("latest_per_flight")
        .filter("aircraft_id <= 'f2'")
        .select("day", "aircraft_id", "ground_speed")
    )
    assert_same_rows(
        latest_df.collect(),
        [(SATURDAY, "f1", 300.0), (SATURDAY, "f2", 0.0), (SUNDAY, "f1", 250.0)],
    )


def test_lookup_joins_preserve_all_rows_and_return_null_when_unmatched(answer):
    continents_df = answer("join_continent")
    fleet_df = answer("join_fleet")
    assert continents_df.count() == fleet_df.count() == len(HISTORY)
    flight_filter = "aircraft_id IN ('f4', 'f5', 'f6')"
    route_continents_df = continents_df.filter(flight_filter).select(
        "origin_continent", "destination_continent", "regional"
    )
    assert_same_rows(
        route_continents_df.collect(),
        [("South", "North", False), (None, "South", None), (None, None, None)],
    )
    manufacturers_df = fleet_df.filter(flight_filter).select(
        "manufacturer", "airline_country"
    )
    assert_same_rows(
        manufacturers_df.collect(),
        [("Wingworks", "Ayland"), (None, None), (None, None)],
    )


@pytest.mark.parametrize(
    "name",
    [*EXPECTED_RESULTS, "q1_busiest_airline", "q3_longest_route", "holding_patterns"],
)
def test_query_matches_sql_with_duplicate_rows_and_keys(spark, odd_data, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_data), get_reference_sql(name), odd_data
    )
