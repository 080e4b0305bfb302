"""DuckDB SQL for the parsing and cleaning steps."""

from skytally.plans import common_sql as sql
from skytally.schemas import POLLS, TEXT

_LINES = sql.with_json_object("snapshot_lines", "line")
_POLL_STRING_COLUMNS = [field.name for field in POLLS if field.dataType == TEXT]
_LINE_STRING_FIELDS = (
    "aircraft_id",
    "aircraft_code",
    "airline_iata",
    "airline_name",
    "callsign",
)


def _string_at(name: str) -> str:
    return f"""CASE WHEN json_type(envelope, '$."{name}"') = 'VARCHAR' THEN envelope ->> '$."{name}"' END"""


def _is_sentinel(name: str) -> str:
    return f"lower({name}) IN ('n/a', 'null')"


PARSE_ENVELOPE = f"""
    SELECT record_offset, timestamp, envelope ->> '$."@timestamp"' AS shipped_at,
           envelope ->> '$."@metadata".beat' AS shipper, envelope ->> '$."@metadata".version' AS shipper_version,
           envelope ->> '$.input.type' AS input_type, envelope ->> '$.error.message' AS error,
           envelope ->> '$.message' AS message
    FROM {sql.ENVELOPES}"""

PRUNE_ENVELOPE = f"""
    SELECT record_offset, (len(names) - len(kept))::INT AS dropped,
           CASE WHEN envelope IS NOT NULL THEN coalesce(array_to_string(list_sort(kept), ','), '') END AS kept_fields,
           {_string_at("@timestamp")} AS shipped_at, {_string_at("message")} AS message
    FROM (
        SELECT *, list_filter(
            names, lambda name: name NOT IN ('@metadata', 'tags', 'input', 'host', 'agent', 'ecs', 'log')) AS kept
        FROM (SELECT *, list_distinct(json_keys(envelope)) AS names FROM {sql.ENVELOPES}))"""

PARSE_FLIGHT_TYPED = f"""
    SELECT file_name, line_no, {", ".join(f"{sql.text_at(name)} AS {name}" for name in _LINE_STRING_FIELDS)},
           coalesce(json_type(j, '$.destination_airport_iata') = 'OBJECT', false) AS has_destination,
           coalesce(json_type(j, '$.origin_airport_iata') = 'OBJECT', false) AS has_origin,
           {sql.PARSED_AIRPORTS},
           {sql.number_at("latitude")} AS latitude, {sql.number_at("longitude")} AS longitude,
           {sql.whole_at("on_ground", "INT")} AS on_ground, {sql.whole_at("time")} AS time
    FROM {_LINES}"""

FLAG_MALFORMED = f"""
    SELECT file_name, line_no,
           CASE WHEN trim(line, ' ') = '' THEN 'blank'
                WHEN j IS NULL THEN 'malformed'
                WHEN {sql.text_at("aircraft_id")} IS NULL OR {sql.number_at("time")} IS NULL THEN 'incomplete'
                ELSE 'ok' END AS status,
           strlen(line) AS line_bytes
    FROM {_LINES}"""

SENTINELS_TO_NULL = f"""
    SELECT * REPLACE ({", ".join(f"if({_is_sentinel(name)}, NULL, {name}) AS {name}" for name in _POLL_STRING_COLUMNS)}),
           {" + ".join(f"if({_is_sentinel(name)}, 1, 0)" for name in _POLL_STRING_COLUMNS)} AS replaced
    FROM flight_polls"""

TIME_BUCKETS = f"""
    SELECT id, time, clock::DATE AS day, hour(clock) AS hour, minute(clock) // 15 * 15 AS quarter,
           minute(clock) AS minute
    FROM (SELECT *, {sql.paris_time("time")} AS clock FROM flight_polls)"""
