"""Small synthetic tables that are dense in edge cases: ties, nulls, duplicates and boundary values.

Values are sampled from short lists to force collisions. The data is skewed: one flight has a third of the rows.
"""

import json
import random

from tests.building import NOON, to_utc_datetime, make_poll, position, route

IDS = [
    *(f"f{number:02}" for number in range(40)),
    "",
    "é",
    "\U0001f6eb",
    "￠",
    "null",
    None,
]
AIRLINE_NAMES = [
    "aurora",
    "Aurora",
    " aurora",
    'l\'été "air"',
    "borealis",
    "null",
    "n/a",
    "",
    None,
]
AIRLINE_CODES = [
    "AUR",
    "aur",
    "BOR",
    "CIR",
    "ZZZ",
    "A1",
    "B2",
    " AUR",
    "N/A",
    "null",
    "",
    None,
]
MODELS = ["m1", "M1", "m2", "m3", "m4", "N/A", "Null", "", None]
COUNTRIES = ["Ayland", "ayland", "Beland", "Ceeland", "Deeland", "Nowhere", "", None]
CONTINENTS = {"Ayland": "North", "Beland": "North", "Ceeland": "South", "Deeland": None}
AIRPORT_CODES = [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "aaa",
    "N/A",
    "null",
    "",
    None,
]

# The equator, both sides of the antimeridian, both poles, and a few ordinary locations.
COORDINATES = [
    (0.0, 0.0),
    (0.0, 0.02),
    (0.01, -0.01),
    (10.0, 179.99),
    (10.0, -179.99),
    (10.0, 180.0),
    (89.99, 0.0),
    (89.99, 170.0),
    (90.0, -45.0),
    (-90.0, 10.0),
    (48.0, 2.0),
    (48.02, 2.02),
    (48.5, 3.0),
    (-33.0, 151.0),
]
INVALID_COORDINATES = [(None, 2.0), (48.0, None), (91.0, 0.0), (0.0, -181.0)]

# Offsets that produce time differences at, just below and just above the thresholds in use.
TIME_OFFSETS_S = [0, 1, 60, 61, 300, 899, 900, 1800, 1801, 2700, 3599, 3600]
# Noon, just before midnight in Paris, the repeated hour when DST ends in Paris, and three days earlier.
BASE_TIMES = [
    NOON,
    NOON + 7200,
    NOON + 10800,
    NOON + 35940,
    NOON + 45000,
    NOON - 3 * 86400,
]

NUMBERS = [
    1,
    0,
    -3.75,
    "12.5",
    "-12.5",
    "1",
    "",
    "x",
    "NaN",
    "1e999",
    "1e3",
    None,
    True,
    [1],
]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "[]",
    "429",
    "null",
    "{",
    "{'aircraft_id': None}",
    "{'a': '\\xa0'}",
    "{} {}",
    "{}",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    airports = _generate_airports(rng, 24)
    return {
        "flight_history": _generate_history(rng, airports),
        "flight_polls": _generate_polls(rng),
        "snapshot_lines": _generate_lines(rng, airports),
        "topic_records": _generate_records(rng, airports),
        "airports": airports,
        "airport_fetches": [
            airport | {"fetched_at": to_utc_datetime(fetch_time)}
            for fetch_time in (
                NOON + 60,
                NOON + 900.5,
                NOON + 7200,
                NOON + 30000,
                NOON + 36000,
                NOON + 45000,
                NOON + 90000,
            )
            for airport in rng.sample(airports, 17)
        ],
        "airlines": [
            {"seq": seq}
            | _sample_fields(
                rng,
                icao=AIRLINE_CODES,
                iata=AIRLINE_CODES,
                name=AIRLINE_NAMES,
                country=COUNTRIES,
            )
            for seq in rng.sample(range(100), 14)
        ],
        "aircraft_models": [
            {"seq": seq}
            | _sample_fields(
                rng, aircraft_code=MODELS, manufacturer=["Wingworks", "Jetsmith", None]
            )
            for seq in rng.sample(range(100), 14)
        ],
        "countries": [
            {"country": country, "continent": continent}
            for country, continent in CONTINENTS.items()
        ],
        "approach_tracks": _generate_approaches(rng),
        "traced_polls": _generate_polls(rng),
        "traced_lines": _generate_lines(rng, airports),
        "traced_records": [
            row | _sample_fields(rng, topic_partition=[0, 0, 1, 4])
            for row in _generate_records(rng, airports)
        ],
        "traced_history": _generate_history(rng, airports),
    }


def _sample_fields(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_flight_id(rng: random.Random) -> str | None:
    return IDS[0] if rng.random() < 1 / 3 else rng.choice(IDS)


def _random_time(rng: random.Random, flight_id: str | None) -> int:
    base_time = (
        rng.choice(BASE_TIMES)
        if flight_id == IDS[0]
        else BASE_TIMES[IDS.index(flight_id) % len(BASE_TIMES)]
    )
    return base_time + rng.choice(TIME_OFFSETS_S)


def _maybe_replace(
    rng: random.Random, value: object, replacements: list, probability: float = 0.1
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_airports(rng: random.Random, count: int) -> list[dict]:
    names = ["Alpha Field", "O'Bravo", 'The "Charlie"', "Délta\\", None]
    return [
        {"seq": seq}
        | _sample_fields(
            rng,
            name=names,
            iata=AIRPORT_CODES,
            icao=["XAAA", None],
            country=COUNTRIES,
            alt=[-1, 300, None],
        )
        | dict(
            zip(
                ("lat", "lon"),
                _maybe_replace(rng, rng.choice(COORDINATES), INVALID_COORDINATES),
            )
        )
        for seq in rng.sample(range(1000), count)
    ]


def _generate_history(rng: random.Random, airports: list[dict]) -> list[dict]:
    default_routes = {
        flight_id: rng.choices([*airports, *[None] * 6], k=2) for flight_id in IDS
    }
    rows = []
    for _ in range(600):
        flight_id = _random_flight_id(rng)
        time = _maybe_replace(rng, _random_time(rng, flight_id), [None, 0, -5], 0.05)
        row = position(
            flight_id,
            time,
            *_maybe_replace(rng, rng.choice(COORDINATES), INVALID_COORDINATES),
        )
        row |= route(
            *(
                airport and _maybe_replace(rng, airport, [*airports, None])
                for airport in default_routes[flight_id]
            )
        )
        row |= _sample_fields(
            rng,
            aircraft_code=MODELS,
            airline_iata=["a1", None],
            airline_name=AIRLINE_NAMES,
        )
        row |= _sample_fields(
            rng, airline_icao=AIRLINE_CODES, ground_speed=[0.0, 250.0, 450.0, None]
        )
        row |= {"on_ground": rng.random() < 0.4} | _maybe_replace(
            rng, {}, [{"day": None}, {"hour": None}], 0.03
        )
        rows.append(row)
    return rows + rng.sample(rows, 80)


def _generate_approaches(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        row = _sample_fields(
            rng,
            flight_id=[1, 1, 2, None],
            destination_airport_iata=AIRPORT_CODES,
            on_ground=[False, False, True],
        )
        row |= dict(
            zip(
                ("current_lat", "current_lon"),
                _maybe_replace(rng, rng.choice(COORDINATES), INVALID_COORDINATES),
            )
        )
        rows.append(
            row
            | {
                "time": _maybe_replace(
                    rng, NOON + 60 * rng.randint(-15, 15), [None, 0], 0.05
                )
            }
        )
    return rows + rng.sample(rows, 60)


def _generate_polls(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(450):
        flight_id = _random_flight_id(rng)
        time = _random_time(rng, flight_id)
        drift = _maybe_replace(
            rng, 0, [3600, -3600, 3600.5, -3601, 1200, 0.25, 90000], 0.4
        )
        row = {"id": flight_id and _maybe_replace(rng, flight_id, [flight_id.upper()])}
        row |= {
            "time": _maybe_replace(rng, time, [None, 0], 0.05),
            "polled_at": to_utc_datetime(time + drift),
        }
        row |= dict(
            zip(
                ("latitude", "longitude"),
                _maybe_replace(rng, rng.choice(COORDINATES), INVALID_COORDINATES),
            )
        )
        row |= _sample_fields(
            rng,
            aircraft_code=MODELS,
            airline_iata=AIRLINE_CODES,
            airline_icao=AIRLINE_CODES,
        )
        row |= _sample_fields(
            rng,
            origin_airport_iata=[*AIRPORT_CODES, " bbb "],
            destination_airport_iata=[*AIRPORT_CODES, "QQQ"],
        )
        row |= _sample_fields(
            rng, on_ground=[0, 0, 1, 2, None], ground_speed=[0.0, 450.0, None]
        )
        row |= _sample_fields(
            rng, callsign=[f"CALL{IDS.index(flight_id) // 16}", "N/A", "", None]
        )
        rows.append(row)
    near_epoch_polls = [
        make_poll("f01", time, 10, on_ground=int(time == 0))
        for time in (-50, 0, 100, 2500)
    ]
    return rows + rng.sample(rows, 60) + near_epoch_polls


def _generate_line(rng: random.Random, airports: list[dict]) -> str:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_LINES)
    flight_id = _random_flight_id(rng)
    time = _random_time(rng, flight_id)
    fields = {
        "aircraft_id": flight_id and flight_id.upper(),
        "time": _maybe_replace(rng, time, [str(time), "N/A", 0]),
    }
    fields |= _sample_fields(
        rng,
        aircraft_code=MODELS,
        airline_iata=AIRLINE_CODES,
        airline_name=AIRLINE_NAMES,
    )
    fields |= _sample_fields(
        rng,
        latitude=NUMBERS,
        longitude=NUMBERS,
        on_ground=NUMBERS,
        ground_speed=NUMBERS,
    )
    fields |= _sample_fields(
        rng,
        callsign=["CALL1", None],
        airline_icao=AIRLINE_CODES,
        heading=[90, {"true": "s"}, None],
    )
    for name in ("origin_airport_iata", "destination_airport_iata"):
        airport = {
            key: value
            for key, value in rng.choice(airports).items()
            if value is not None
        }
        fields[name] = _maybe_replace(
            rng,
            airport | _sample_fields(rng, alt=NUMBERS[:9]),
            ["Null", '{"iata": "AAA"}', 7],
            0.3,
        )
    if rng.random() < 0.5:
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    return repr({name: value for name, value in fields.items() if value is not None})


def _generate_lines(rng: random.Random, airports: list[dict]) -> list[dict]:
    file_names = [
        "flight_data_2022-10-29_120000.json",
        "flight_data_2022-03-13_023000.json",
        "flight_data_2022-02-30_120000.json",
        "flight_data_2022-10-29_120500.json.tmp",
        "flight_data_2022-10-29_121000.JSON",
        "old_flight_data_2022-10-29_121500.json",
    ]
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line": _generate_line(rng, airports),
        }
        for file_name in file_names
        for line_no in range(1, 41)
    ]


def _generate_records(rng: random.Random, airports: list[dict]) -> list[dict]:
    extra_fields = [
        {},
        {"@timestamp": "noon"},
        {"@timestamp": 5, "log": None},
        {"tags": ["a"], "é": {"b": "c"}},
    ]
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"[]",
        b'{"message": "{',
        b'{"message": "\xff"}',
        b'{"message": 3, "host": {}}',
    ]
    rows = []
    for offset in rng.sample(range(10_000), 300):
        envelope = json.dumps(
            {"message": _generate_line(rng, airports)} | rng.choice(extra_fields),
            ensure_ascii=False,
        )
        arrival_time = to_utc_datetime(
            _random_time(rng, IDS[0]) + rng.choice([0, 0.999])
        )
        value = _maybe_replace(rng, envelope.encode(), malformed_payloads)
        rows.append(
            {"record_offset": offset, "value": value, "timestamp": arrival_time}
        )
    return rows
