import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from skytally.functions import clock, geo, markers, parsing


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        text: value
        for text, value in df.select("text", function(F.col("text"))).collect()
    }


@pytest.mark.parametrize(
    ("coordinates", "km", "legacy_km"),
    [
        ((49.0097, 2.5479, 40.6413, -73.7781), 5839.890, 12438.849),
        ((49.0097, 2.5479, 51.47, -0.4543), 347.346, 19596.027),
        ((0.0, 0.0, 0.0, 1.0), 111.317, 6378.0),
    ],
)
def test_haversine_matches_known_distances(spark, coordinates, km, legacy_km):
    forward_args = [F.lit(value) for value in coordinates]
    reverse_args = forward_args[2:] + forward_args[:2]
    actual = evaluate(
        spark,
        geo.haversine_km(*forward_args),
        geo.haversine_km(*reverse_args),
        geo.haversine_km(*forward_args, legacy=True),
    )
    assert actual == pytest.approx([km, km, legacy_km], abs=0.001)


def test_distance_is_null_for_missing_coordinate_and_never_nan(spark):
    lat = F.col("id") / 100
    antipodes_df = spark.range(9000).select(
        geo.haversine_km(lat, F.lit(0.0), -lat, F.lit(180.0)).alias("km")
    )
    assert list(antipodes_df.agg(F.min("km"), F.max("km")).first()) == pytest.approx(
        [math.pi * 6378] * 2
    )
    assert evaluate(
        spark, geo.haversine_km(F.lit(1.0), F.lit(None), F.lit(1.0), F.lit(1.0))
    ) == [None]


def test_bearings_and_angle_wrapping(spark):
    targets = [(1.0, 179.5), (0.0, -179.5), (-1.0, 179.5), (0.0, 178.5)]
    bearings = (
        geo.bearing_degrees(F.lit(0.0), F.lit(179.5), F.lit(lat), F.lit(lon))
        for lat, lon in targets
    )
    assert evaluate(spark, *bearings) == pytest.approx([0, 90, 180, -90])
    wrapped = (
        geo.wrap_degrees(F.lit(angle)) for angle in (180.0, -180.0, 359.0, -181.0)
    )
    assert evaluate(spark, *wrapped) == [-180, -180, -1, 179]


@pytest.mark.parametrize(
    ("time", "zone", "expected"),
    [
        (1665441000, "Europe/Paris", [date(2022, 10, 11), 0, 30, 30]),
        (1665411300, "Europe/Paris", [date(2022, 10, 10), 16, 15, 15]),
        (1665411299, "Europe/Paris", [date(2022, 10, 10), 16, 0, 14]),
        (1667089800, "Europe/Paris", [date(2022, 10, 30), 2, 30, 30]),
        (1667093400, "Europe/Paris", [date(2022, 10, 30), 2, 30, 30]),
        (1665411300, "Asia/Kathmandu", [date(2022, 10, 10), 20, 0, 0]),
        (-0.5, "UTC", [date(1969, 12, 31), 23, 45, 59]),
        (1e30, "UTC", [None] * 4),
        (None, "UTC", [None] * 4),
    ],
)
def test_extracts_date_parts_in_time_zone(spark, time, zone, expected):
    functions = (
        clock.event_day,
        clock.event_hour,
        clock.quarter_hour,
        clock.event_minute,
    )
    assert (
        evaluate(
            spark,
            *(function(F.lit(time).cast("double"), zone) for function in functions),
        )
        == expected
    )


def test_snapshot_names_use_utc_during_session_time_zone_dst_gap(spark):
    name = clock.snapshot_name(F.timestamp_seconds(F.lit(1647138600.9)))
    assert evaluate(spark, name, F.unix_seconds(clock.snapshot_time(name))) == [
        "2022-03-13_023000",
        1647138600,
    ]
    invalid_names = ["2022-02-30_120000", "2022-10-29_240000", "2022-10-29_120060"]
    assert set(apply_to_texts(spark, clock.snapshot_time, invalid_names).values()) == {
        None
    }


def test_null_markers_ignore_case_but_not_whitespace(spark):
    expected = {
        "N/A": True,
        "n/A": True,
        "NULL": True,
        "nUlL": True,
        " null": False,
        "": False,
        None: None,
    }
    assert apply_to_texts(spark, markers.is_marker, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parses_only_finite_decimal_numbers(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    invalid_cases = dict.fromkeys(
        ["", "x", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1\n", "-", None]
    )
    doubles = {"1": 1.0, "-.5": -0.5, "+2.": 2.0, "1e3": 1000.0} | invalid_cases
    longs = {
        "12.9": 12,
        "-12.9": -12,
        "1e3": 1000,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    } | invalid_cases
    ints = {"2147483647.5": 2147483647, "2147483648": None}
    assert apply_to_texts(session, parsing.number, doubles) == doubles
    assert (
        apply_to_texts(
            session, lambda text: parsing.parse_integer(text, LongType()), longs
        )
        == longs
    )
    assert (
        apply_to_texts(
            session, lambda text: parsing.parse_integer(text, IntegerType()), ints
        )
        == ints
    )


def test_is_json_object_requires_exactly_one_object(spark):
    # The malformed lines are synthetic test data.
    valid = [
        "{}",
        " {'a': 1} ",
        "{'a': \"O'Hare\"}",
        "{'a': 'O\\'Hare'}",
        '{"a": {"b": [1, null]}}',
    ]
    malformed = [
        "",
        "{",
        "[]",
        "[{}]",
        "7",
        "null",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1,}",
        "{a: 1}",
    ]
    malformed += ["{'a': None}", "{'a': NaN}", "{'a': '\\xa0'}", '{"a": "\\xa0"}', None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert apply_to_texts(spark, parsing.is_json_object, expected) == expected


def test_json_fields_preserve_value_types(spark):
    text = """{'a': 'x', 'b': '1', 'c': 'true', 'd': '{}', 'e': {'s': "s'"}, 'f': [1], 'g': null, 'h': false, 'a': 2}"""
    assert [
        tuple(field)
        for field in apply_to_texts(spark, parsing.json_fields, [text])[text]
    ] == [
        ("b", "string", "1"),
        ("c", "string", "true"),
        ("d", "string", "{}"),
        ("e", "object", """{"s":"s'"}"""),
        ("f", "array", "[1]"),
        ("g", "null", None),
        ("h", "boolean", "false"),
        ("a", "number", "2"),
    ]


def test_json_fields_round_trip(spark):
    edge_cases = {
        "": "",
        "[a]": "]",
        'q"\\': ["s", {"sé": '"s'}],
        "n": None,
        "x": -1.5e-7,
    }
    objects = [{}, edge_cases, {"long": '\\"' * 300_000}]
    texts = [json.dumps(value) for value in objects]
    serialized = apply_to_texts(
        spark,
        lambda text: parsing.serialize_json_fields(parsing.json_fields(text)),
        texts,
    )
    assert [json.loads(serialized[text]) for text in texts] == objects


def test_on_ground_flag_is_true_only_for_literal_one(spark):
    expected = {"1": True, "1.0": False, "0": False, "true": False, None: False}
    assert apply_to_texts(spark, parsing.on_ground_flag, expected) == expected


def test_is_json_object_rejects_injection_that_closes_parser_wrapper(spark):
    # Synthetic input: an object, a forged end-of-text sentinel, and trailing garbage.
    expected = {
        '{"time":1},{"_end_of_text":""}]} junk': False,
        '{"time":1}]} junk': False,
    }
    assert apply_to_texts(spark, parsing.is_json_object, expected) == expected
