"""Parse snapshot lines into flight-table rows. All transforms are row-wise and support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions import clock, parsing
from skytally.functions.clock import DEFAULT_ZONE
from skytally.functions.columns import with_optimizer_barrier, all_not_null
from skytally.functions.markers import is_marker
from skytally.operators.envelopes import parse_envelopes
from skytally.schemas import (
    AIRPORT,
    CORE_FIELDS,
    FLIGHT_TABLE,
    AIRPORT_ROLES,
    SNAPSHOT_RECORD,
    TEXT,
)

# The columns that the flight table stores in lower case.
LOWERCASE_FIELDS = ("aircraft_id", "aircraft_code", "airline_iata", "airline_name")

ALL_FIELDS = tuple(SNAPSHOT_RECORD.names)


def extract_flight(
    df: DataFrame, column: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse the JSON in `column` once and add `fields` as strings (structs of strings for airports).

    The ``readable`` flag is true if the input is a single JSON object; otherwise all fields are null.
    """
    schema = parsing.with_string_leaves(
        StructType([SNAPSHOT_RECORD[name] for name in fields])
    )
    parsed_df = df.withColumn(
        "_flight",
        with_optimizer_barrier(parsing.parse_json_object(F.col(column), schema)),
    )
    columns = {name: F.col("_flight")[name] for name in fields}
    return parsed_df.withColumns({**columns, "readable": all_not_null("_flight")}).drop(
        "_flight"
    )


def flatten_airports(df: DataFrame) -> DataFrame:
    """Flatten each airport struct into seven columns at the same position, all null for an unknown airport."""
    role_by_column = {f"{role}_airport_iata": role for role in AIRPORT_ROLES}
    columns = []
    for name in df.columns:
        if name in role_by_column:
            columns += [
                F.col(name)[field].alias(f"{role_by_column[name]}_airport_{field}")
                for field in AIRPORT.names
            ]
        else:
            columns.append(F.col(name))
    return df.select(columns)


def normalize_case(df: DataFrame) -> DataFrame:
    """Lowercase the flight ID, aircraft model and airline columns without trimming whitespace."""
    return df.withColumns(
        {name: F.lower(name) for name in LOWERCASE_FIELDS if name in df.columns}
    )


def cast_numeric(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the numeric types in `schema`. Invalid numbers become null."""
    fields_to_cast = [
        field for field in schema if field.name in df.columns and field.dataType != TEXT
    ]
    return df.withColumns(
        {
            field.name: parsing.cast_string_leaves(F.col(field.name), field.dataType)
            for field in fields_to_cast
        }
    )


def add_time_buckets(df: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add the local ``day``, ``hour``, ``quarter`` and ``minute`` derived from ``time``."""
    return df.withColumns(
        {
            "day": clock.event_day("time", zone),
            "hour": clock.event_hour("time", zone),
            "quarter": clock.quarter_hour("time", zone),
            "minute": clock.event_minute("time", zone),
        }
    )


def parse_flight_typed(df: DataFrame, column: str = "line") -> DataFrame:
    """Replace the JSON in `column` with typed fields, preserving nesting, case and callsign."""
    return cast_numeric(extract_flight(df, column, CORE_FIELDS), SNAPSHOT_RECORD).drop(
        column, "readable"
    )


def lines_to_positions(
    df: DataFrame,
    column: str,
    zone: str = DEFAULT_ZONE,
    fields: Sequence[str] = ALL_FIELDS,
) -> DataFrame:
    """Replace the JSON in `column` with flight-table columns, returning one row per input row.

    Pass a subset of `fields` to skip parsing the rest. The subset must include ``time``.
    """
    flat_df = flatten_airports(
        extract_flight(df, column, fields).drop(column, "readable", "callsign")
    )
    renamed_df = flat_df.withColumnsRenamed(
        {"latitude": "current_lat", "longitude": "current_lon"}
    )
    typed_df = cast_numeric(normalize_case(renamed_df), FLIGHT_TABLE)
    if "on_ground" in fields:
        typed_df = typed_df.withColumn(
            "on_ground", parsing.on_ground_flag(F.col("on_ground"))
        )
    return add_time_buckets(typed_df, zone)


def records_to_positions(
    df: DataFrame, zone: str = DEFAULT_ZONE, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Extract the message from each topic record and parse it with `lines_to_positions`."""
    return lines_to_positions(parse_envelopes(df, ["message"]), "message", zone, fields)


def flag_malformed(df: DataFrame, column: str = "line") -> DataFrame:
    """Add a ``status`` column: blank, malformed (not a single JSON object), incomplete (missing ID or time) or ok."""
    status = (
        F.when(F.trim(column) == "", "blank")
        .when(~F.col("readable"), "malformed")
        .when(~all_not_null("aircraft_id", parsing.number(F.col("time"))), "incomplete")
        .otherwise("ok")
    )
    return extract_flight(df, column, ["aircraft_id", "time"]).select(
        *df.columns, status.alias("status")
    )


def sentinels_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null out sentinel values in `columns` (default: all string columns) and count them per row in ``replaced``."""
    if columns is None:
        columns = [field.name for field in df.schema if field.dataType == TEXT]
    sentinel_flags = {name: is_marker(name) for name in columns}
    replaced_count = sum(
        (
            F.when(is_sentinel, 1).otherwise(0)
            for is_sentinel in sentinel_flags.values()
        ),
        F.lit(0),
    )
    cleaned_columns = {
        name: F.when(~is_sentinel, F.col(name))
        for name, is_sentinel in sentinel_flags.items()
    }
    return df.withColumns({**cleaned_columns, "replaced": replaced_count})
