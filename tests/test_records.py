"""Tests for row-level parsing and enrichment. The malformed lines and envelopes are synthetic."""

import json
import random
from datetime import date

from pyspark.sql import functions as F

from skytally.functions import parsing
from skytally.operators import enrich, envelopes, records
from skytally.schemas import FLIGHT_TABLE, SNAPSHOT_RECORD
from skytally.sources.datasets import read_table, read_tables
from tests import brute_force
from tests.building import NOON, make_poll, table
from tests.comparing import assert_same_rows


def lines(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "line string")


def non_null_fields(row):
    return {name: value for name, value in row.asDict().items() if value is not None}


def test_parses_python_dict_line_into_flight_table_row(spark):
    line = (
        "{'aircraft_id': 'AB1', 'airline_name': 'Null', 'airline_icao': 'AUR', 'latitude': '', 'longitude': '2.5', "
        "'origin_airport_iata': {'name': \"O'Hare\", 'iata': 'ORD', 'alt': '12.5'}, "
        "'destination_airport_iata': 'Null', 'on_ground': '1', 'time': 1665441000}"
    )
    positions_df = records.lines_to_positions(lines(spark, line), "line").select(
        FLIGHT_TABLE.names
    )
    assert positions_df.schema.simpleString() == FLIGHT_TABLE.simpleString()
    assert non_null_fields(positions_df.first()) == {
        "aircraft_id": "ab1",
        "airline_name": "null",
        "airline_icao": "AUR",
        "current_lon": 2.5,
        "origin_airport_name": "O'Hare",
        "origin_airport_iata": "ORD",
        "origin_airport_alt": 12,
        "on_ground": True,
        "time": 1665441000.0,
        "day": date(2022, 10, 11),
        "hour": 0,
        "quarter": 30,
        "minute": 30,
    }


def test_malformed_line_yields_row_with_no_parsed_fields(spark):
    malformed_df = lines(
        spark,
        "",
        *(
            "{'aircraft_id': 'a'" + suffix
            for suffix in (", 'time': None}", ", 'ti", "} x")
        ),
    )
    assert [
        non_null_fields(row)
        for row in records.lines_to_positions(malformed_df, "line").collect()
    ] == [{"on_ground": False}] * 4


def test_parsers_agree_on_validity_of_fuzzed_lines(spark):
    rng = random.Random(11)
    airport = {"name": "O'Hare", "lat": -1.5, "alt": "3"}
    flight = {
        "aircraft_id": "A",
        "origin_airport_iata": airport,
        "destination_airport_iata": "Null",
        "x": [1, 2.5],
    }
    fuzz_tokens = ["", "", *"{}[]:,'\"\\ 0-.e\t", "None", "null", "NaN", "\\x", "\\u"]

    def corrupt_text(text):
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(fuzz_tokens)
                + text[index + rng.choice([0, 1, 2, 6]) :]
            )
        return text

    fuzzed_lines = [
        corrupt_text(rng.choice([repr, json.dumps])(flight)) for _ in range(20_000)
    ]
    line_col = F.col("line")
    validity_df = records.extract_flight(lines(spark, *fuzzed_lines), "line").select(
        line_col,
        "readable",
        parsing.is_json_object(line_col),
        parsing.json_fields(line_col).isNotNull(),
    )
    mismatches = [
        row
        for row in validity_df.collect()
        if set(row[1:]) != {brute_force.parse_json_object(row["line"]) is not None}
    ]
    assert mismatches == []


def test_wire_format_round_trip_is_lossless(spark, awkward_data):
    enriched_df = enrich.enrich_flights(
        *read_tables(spark, awkward_data, "flight_polls", "airlines", "airports")
    )
    serialized_df = enriched_df.select(
        "polled_at", F.to_json(F.struct(*SNAPSHOT_RECORD.names)).alias("line")
    )
    messages_df = envelopes.parse_envelopes(
        envelopes.wrap_in_envelopes(serialized_df), ["message"]
    )
    parsed_df = records.parse_flight_typed(messages_df, "message")
    assert_same_rows(
        parsed_df.collect(), enriched_df.select(parsed_df.columns).collect()
    )


def test_pruning_keeps_unknown_fields_and_is_idempotent(spark):
    envelope = {
        "tags": ["a"],
        "host": {"name": "h"},
        "Host": 1,
        "message": "{'a': 1}",
        "extra": {"log": [True, "1"]},
    }
    pruned_df = envelopes.prune_envelopes(
        table(spark, "topic_records", [{"value": json.dumps(envelope).encode()}])
    )
    first_pass = pruned_df.first()
    second_pass = envelopes.prune_envelopes(pruned_df).first()
    assert json.loads(first_pass["value"]) == {
        "Host": 1,
        "message": "{'a': 1}",
        "extra": {"log": [True, "1"]},
    }
    assert (first_pass["dropped"], second_pass["dropped"], second_pass["value"]) == (
        2,
        0,
        first_pass["value"],
    )


def test_sentinels_to_null_is_idempotent(spark, awkward_data):
    cleaned_df = records.sentinels_to_null(
        read_table(spark, awkward_data, "flight_polls")
    )
    assert cleaned_df.agg(F.sum("replaced")).first()[0] > 0
    assert records.sentinels_to_null(cleaned_df).agg(F.sum("replaced")).first()[0] == 0


def test_airline_join_falls_back_to_iata_code_except_in_legacy_mode(spark):
    airlines_df = table(
        spark,
        "airlines",
        [
            {"seq": 2, "icao": "AUR", "iata": "A1", "name": "Aurora"},
            {"seq": 1, "icao": "AUR", "iata": "A1", "name": "Superseded"},
            {"seq": 3, "icao": "NON", "iata": "N/A", "name": None},
        ],
    )
    codes = {
        "listed": ("AUR", None),
        "fallback": ("ZZZ", "A1"),
        "nameless": ("NON", "A1"),
        "marker": ("N/A", "N/A"),
    }
    rows = [
        make_poll(flight_id, NOON, airline_icao=icao, airline_iata=iata)
        for flight_id, (icao, iata) in codes.items()
    ]
    polls_df = table(spark, "flight_polls", rows)

    def get_airline_names(legacy):
        return dict(
            enrich.join_airline(polls_df, airlines_df, legacy)
            .select("id", "airline_name")
            .collect()
        )

    assert get_airline_names(legacy=False) == {
        "listed": "Aurora",
        "fallback": "Aurora",
        "nameless": None,
        "marker": "Null",
    }
    assert get_airline_names(legacy=True) == {
        "listed": "Aurora",
        "fallback": "Null",
        "nameless": None,
        "marker": "Null",
    }
