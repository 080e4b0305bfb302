"""Explicit schemas for all external inputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
INSTANT = TimestampType()

AIRPORT_ROLES = ("destination", "origin")
PARTITION_COLUMNS = ("day", "hour", "quarter")


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _get_field_types(schema: StructType, prefix: str = "") -> dict[str, DataType]:
    return {prefix + field.name: field.dataType for field in schema}


AIRPORT = _build_schema(
    name=TEXT, iata=TEXT, icao=TEXT, lat=DOUBLE, lon=DOUBLE, country=TEXT, alt=LONG
)

# Reference tables include a sequence number, seq, because the last entry for a code is the current one.
AIRPORTS = _build_schema(seq=LONG, **_get_field_types(AIRPORT))
AIRPORT_FETCHES = _build_schema(fetched_at=INSTANT, **_get_field_types(AIRPORTS))
AIRLINES = _build_schema(seq=LONG, icao=TEXT, iata=TEXT, name=TEXT, country=TEXT)
AIRCRAFT_MODELS = _build_schema(seq=LONG, aircraft_code=TEXT, manufacturer=TEXT)
COUNTRIES = _build_schema(country=TEXT, continent=TEXT)

# A raw flight record from the tracking service.
POLLS = _build_schema(
    id=TEXT,
    aircraft_code=TEXT,
    airline_iata=TEXT,
    airline_icao=TEXT,
    callsign=TEXT,
    origin_airport_iata=TEXT,
    destination_airport_iata=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    on_ground=INT,
    time=LONG,
    ground_speed=DOUBLE,
    polled_at=INSTANT,
)

# One line of a snapshot file. Despite their names, the two airport fields hold full airport structs.
SNAPSHOT_RECORD = _build_schema(
    aircraft_id=TEXT,
    aircraft_code=TEXT,
    airline_iata=TEXT,
    airline_name=TEXT,
    callsign=TEXT,
    destination_airport_iata=AIRPORT,
    origin_airport_iata=AIRPORT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    on_ground=INT,
    time=LONG,
    airline_icao=TEXT,
    ground_speed=DOUBLE,
)

# Fields written by every collector version; the other two were added later.
CORE_FIELDS = tuple(
    name
    for name in SNAPSHOT_RECORD.names
    if name not in ("airline_icao", "ground_speed")
)

SNAPSHOT_LINES = _build_schema(file_name=TEXT, line_no=LONG, line=TEXT)

ENVELOPE = _build_schema(
    **{
        "@timestamp": TEXT,
        "@metadata": _build_schema(beat=TEXT, type=TEXT, version=TEXT),
    },
    message=TEXT,
    input=_build_schema(type=TEXT),
    error=_build_schema(type=TEXT, message=TEXT),
)

TOPIC_RECORDS = _build_schema(record_offset=LONG, value=BinaryType(), timestamp=INSTANT)
# In a multi-partition topic, both partition and offset are needed to identify a record.
PARTITIONED_RECORDS = _build_schema(
    **_get_field_types(TOPIC_RECORDS), topic_partition=INT
)

# The flight table: one row per flight per poll. aircraft_id identifies a flight, not an airframe.
FLIGHT_TABLE = _build_schema(
    aircraft_id=TEXT,
    aircraft_code=TEXT,
    airline_iata=TEXT,
    airline_name=TEXT,
    current_lat=DOUBLE,
    current_lon=DOUBLE,
    on_ground=BooleanType(),
    time=DOUBLE,
    **_get_field_types(AIRPORT, "destination_airport_"),
    **_get_field_types(AIRPORT, "origin_airport_"),
    day=DateType(),
    hour=LONG,
    quarter=LONG,
    minute=LONG,
    airline_icao=TEXT,
    ground_speed=DOUBLE,
)

# The stored table adds provenance columns: the source archive or topic partition and offset, and the load name.
STORED_FLIGHTS = _build_schema(
    **_get_field_types(FLIGHT_TABLE),
    source=TEXT,
    topic_partition=INT,
    record_offset=LONG,
    load=TEXT,
)

# High-resolution tracks of arriving flights during their approach.
APPROACH_TRACKS = _build_schema(
    flight_id=LONG,
    time=LONG,
    current_lat=DOUBLE,
    current_lon=DOUBLE,
    altitude=LONG,
    ground_speed=DOUBLE,
    on_ground=BooleanType(),
    destination_airport_iata=TEXT,
)

TABLES = {
    "flight_history": FLIGHT_TABLE,
    "flight_polls": POLLS,
    "snapshot_lines": SNAPSHOT_LINES,
    "topic_records": TOPIC_RECORDS,
    "airports": AIRPORTS,
    "airport_fetches": AIRPORT_FETCHES,
    "airlines": AIRLINES,
    "aircraft_models": AIRCRAFT_MODELS,
    "countries": COUNTRIES,
    "approach_tracks": APPROACH_TRACKS,
    "traced_polls": POLLS,
    "traced_lines": SNAPSHOT_LINES,
    "traced_records": PARTITIONED_RECORDS,
    "traced_history": FLIGHT_TABLE,
}
