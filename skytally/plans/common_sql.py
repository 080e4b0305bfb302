"""Shared DuckDB SQL fragments. Subqueries include their enclosing parentheses."""

from skytally.schemas import FLIGHT_TABLE, AIRPORT_ROLES


def km(lat1: str, lon1: str, lat2: str, lon2: str, angle: str = "radians") -> str:
    hav_lat, hav_lon = (
        f"pow(sin({angle}({end} - {start}) / 2), 2)"
        for start, end in ((lat1, lat2), (lon1, lon2))
    )
    haversine = f"{hav_lat} + cos({angle}({lat1})) * cos({angle}({lat2})) * {hav_lon}"
    return f"(CASE WHEN {haversine} IS NOT NULL THEN asin(sqrt(least(greatest({haversine}, 0), 1))) * 12756 END)"


def has_valid_coordinates(lat: str, lon: str) -> str:
    return f"abs({lat}) <= 90 AND abs({lon}) <= 180"


def is_valid_code(column: str) -> str:
    return f"lower({column}) NOT IN ('', 'n/a', 'null')"


def latest_entries(table: str, key_column: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE {key_column} NOT IN ('', 'N/A')
        QUALIFY row_number() OVER (PARTITION BY {key_column} ORDER BY seq DESC) = 1)"""


def latest_entries_ignore_case(table: str, key_column: str, value_expr: str) -> str:
    return f"""(
        SELECT lower({key_column}) AS code, {value_expr} FROM {table} WHERE {is_valid_code(key_column)}
        QUALIFY row_number() OVER (PARTITION BY lower({key_column}) ORDER BY seq DESC) = 1)"""


def latest_rows(
    keys: tuple[str, ...] = ("day", "aircraft_id"), where: str = "true"
) -> str:
    order_by = ", ".join(
        f'"{name}" DESC NULLS LAST' for name in ["time", *FLIGHT_TABLE.names]
    )
    return f"""(
        SELECT * FROM flight_history WHERE {where} AND {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order_by}) = 1)"""


def track(where: str = "true") -> str:
    """Build a subquery of track points with their previous (time0, lat0, lon0) and next (time2, lat2, lon2) points."""
    return f"""(
        SELECT *, lag(time) OVER w AS time0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
               lead(time) OVER w AS time2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2
        FROM (
            SELECT aircraft_id, time::BIGINT AS time, current_lat AS lat, current_lon AS lon FROM flight_history
            WHERE {where} AND aircraft_id IS NOT NULL AND time IS NOT NULL AND {has_valid_coordinates("lat", "lon")}
            QUALIFY row_number() OVER (PARTITION BY aircraft_id, time ORDER BY lat DESC, lon DESC) = 1)
        WINDOW w AS (PARTITION BY aircraft_id ORDER BY time))"""


def with_json_object(source: str, column: str) -> str:
    """Build a subquery that adds ``j`` to `source`, containing `column` normalized to strict JSON.

    Single quotes are accepted. ``j`` is null unless the input is a single JSON object.
    """
    tokens = rf"""regexp_extract_all({column}, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|["']$$)"""
    unescaped = r"""replace(replace(replace(t[2:-2], '\\', '\' || 'u005c'), '\''', ''''), '\"', '"')"""
    requoted = rf"""if(len(t) > 1 AND t[1] IN ('''', '"'), '"' || replace({unescaped}, '"', '\"') || '"', t)"""
    return f"""(
        SELECT * EXCLUDE (requoted),
               CASE WHEN json_valid(requoted) AND regexp_matches(requoted, '^\\s*[{{]') THEN requoted END AS j
        FROM (SELECT *, array_to_string(list_transform({tokens}, lambda t: {requoted}), '') AS requoted FROM {source}))"""


def text_at(path: str) -> str:
    return f"json_extract_string(j, '$.{path}')"


def number_at(path: str) -> str:
    value = f"try_cast({text_at(path)} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({text_at(path)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def whole_at(path: str, kind: str = "BIGINT") -> str:
    return f"try_cast(trunc({number_at(path)}) AS {kind})"


def paris_time(epoch_seconds: str) -> str:
    return f"timezone('Europe/Paris', to_timestamp(floor({epoch_seconds})))"


def flight_rows(source: str, *extra_columns: str) -> str:
    """Build a subquery that parses the output of `with_json_object` into flight-table rows."""
    local_time = paris_time(number_at("time"))
    lowercase_fields = ("aircraft_id", "aircraft_code", "airline_iata", "airline_name")
    return f"""(
        SELECT {", ".join([*extra_columns, *(f"lower({text_at(name)}) AS {name}" for name in lowercase_fields)])},
               {number_at("latitude")} AS current_lat, {number_at("longitude")} AS current_lon,
               coalesce({text_at("on_ground")} = '1', false) AS on_ground, {number_at("time")} AS time,
               {PARSED_AIRPORTS}, {local_time}::DATE AS day, hour({local_time}) AS hour,
               minute({local_time}) // 15 * 15 AS quarter, minute({local_time}) AS minute,
               {text_at("airline_icao")} AS airline_icao, {number_at("ground_speed")} AS ground_speed
        FROM {source})"""


_AIRPORT_READERS = {
    "name": text_at,
    "iata": text_at,
    "icao": text_at,
    "lat": number_at,
    "lon": number_at,
    "country": text_at,
    "alt": whole_at,
}

PARSED_AIRPORTS = ", ".join(
    f"{reader(f'{role}_airport_iata.{field}')} AS {role}_airport_{field}"
    for role in AIRPORT_ROLES
    for field, reader in _AIRPORT_READERS.items()
)

ROUTE_COORDINATE_COLUMNS = (
    "origin_airport_lat",
    "origin_airport_lon",
    "destination_airport_lat",
    "destination_airport_lon",
)
ROUTE_KM = km(*ROUTE_COORDINATE_COLUMNS)
LEG_KM = km("lat0", "lon0", "lat", "lon")

ENVELOPES = r"""(
    SELECT record_offset, timestamp,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS envelope
    FROM (SELECT *, try(decode(value)) AS text FROM topic_records))"""

MESSAGES = with_json_object(
    f"(SELECT *, json_extract_string(envelope, '$.message') AS message FROM {ENVELOPES})",
    "message",
)

ENRICHED_POLLS = f"""(
    SELECT p.polled_at, p.id AS aircraft_id, p.aircraft_code, p.airline_iata,
           CASE WHEN by_icao.seq IS NOT NULL THEN by_icao.name
                WHEN by_iata.seq IS NOT NULL THEN by_iata.name ELSE 'Null' END AS airline_name,
           p.callsign,
           {", ".join(f"{role}.{name} AS {role}_airport_{name}" for role in AIRPORT_ROLES for name in _AIRPORT_READERS)},
           p.latitude, p.longitude, p.on_ground, p.time, p.airline_icao, p.ground_speed
    FROM flight_polls p
    LEFT JOIN {latest_entries("airlines", "icao")} by_icao ON by_icao.icao = p.airline_icao
    LEFT JOIN {latest_entries("airlines", "iata")} by_iata ON by_iata.iata = p.airline_iata
    LEFT JOIN {latest_entries("airports", "iata")} origin ON origin.iata = p.origin_airport_iata
    LEFT JOIN {latest_entries("airports", "iata")} destination ON destination.iata = p.destination_airport_iata)"""


def routes(where: str = "true") -> str:
    return f"""(
        SELECT aircraft_id, origin_airport_iata AS origin_iata, destination_airport_iata AS destination_iata
        FROM flight_history
        WHERE {where} AND aircraft_id IS NOT NULL AND time IS NOT NULL
          AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY aircraft_id ORDER BY time DESC, origin_iata DESC, destination_iata DESC) = 1)"""


TIMETABLE = f"""(
    SELECT * FROM {routes("time > 0")}
    JOIN (SELECT aircraft_id, min(time)::BIGINT AS departs, max(time)::BIGINT AS arrives
          FROM flight_history WHERE time > 0 GROUP BY ALL) USING (aircraft_id))"""
