"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from skytally.plans import common_sql as sql
from skytally.schemas import POLLS

_REPORTS = """(
    SELECT *, lower(id) AS aircraft_id, coalesce(on_ground = 1, false) AS grounded,
           floor(time / 900)::BIGINT * 900 AS quarter_start
    FROM flight_polls WHERE id IS NOT NULL AND abs(time * 1000000 - epoch_us(polled_at)) <= 3600000000)"""

_STATES = f"""(
    SELECT *, lag(time) OVER w AS previous_time, lag(grounded) OVER w AS was_grounded, lead(time) OVER w AS next_time
    FROM (
        SELECT aircraft_id, time, bool_or(grounded) AS grounded,
               max(origin_airport_iata) AS origin, max(destination_airport_iata) AS destination
        FROM {_REPORTS} GROUP BY aircraft_id, time)
    WINDOW w AS (PARTITION BY aircraft_id ORDER BY time))"""

_AIRBORNE = f"(SELECT DISTINCT * FROM {_REPORTS} WHERE NOT grounded AND {sql.has_valid_coordinates('latitude', 'longitude')})"

STREAM_INGEST = f"SELECT * FROM {sql.flight_rows(sql.MESSAGES)}"

STREAM_ENRICH = f"SELECT polled_at, aircraft_id, time, airline_name, COLUMNS('_airport_') FROM {sql.ENRICHED_POLLS}"

STREAM_DEDUPE_POSITIONS = f"""
    SELECT aircraft_id, time::BIGINT AS time, record_offset, current_lat, current_lon, on_ground
    FROM {sql.flight_rows(sql.MESSAGES, "record_offset")} WHERE aircraft_id IS NOT NULL AND time IS NOT NULL
    QUALIFY record_offset = min(record_offset) OVER (PARTITION BY aircraft_id, time)"""

STREAM_AIRLINE_LEADERBOARD = f"""
    SELECT day, airline_name, count(DISTINCT [aircraft_id]) AS count, max(time)::BIGINT AS last_time
    FROM {sql.flight_rows(sql.MESSAGES)} WHERE day IS NOT NULL AND airline_name <> 'null' GROUP BY ALL"""

STREAM_LATEST_POSITION = f"""
    SELECT lower(id) AS aircraft_id, time, polled_at, latitude, longitude, ground_speed, on_ground,
           min(time) OVER flight AS first_time, count(*) OVER flight AS reports
    FROM flight_polls WHERE id IS NOT NULL AND time IS NOT NULL AND {sql.has_valid_coordinates("latitude", "longitude")}
    WINDOW flight AS (PARTITION BY lower(id))
    QUALIFY 1 = row_number() OVER (
        flight ORDER BY time DESC, polled_at DESC, latitude DESC, longitude DESC,
                        ground_speed DESC NULLS LAST, on_ground DESC NULLS LAST)"""

STREAM_QUARTER_HOUR_TRAFFIC = f"""
    SELECT quarter_start AS window_start, airline_icao, count(*) AS positions, count(DISTINCT aircraft_id) AS flights,
           count(DISTINCT aircraft_id) FILTER (NOT grounded) AS airborne_flights
    FROM {_REPORTS} GROUP BY ALL"""

STREAM_INBOUND_LOAD = f"""
    SELECT quarter_start - earlier AS window_start, iata AS airport_iata, count(DISTINCT aircraft_id) AS flights
    FROM {_AIRBORNE} JOIN {sql.latest_entries("airports", "iata")} ON iata = destination_airport_iata,
         range(0, 3600, 900) AS starts(earlier)
    WHERE {sql.km("latitude", "longitude", "lat", "lon")} <= 200 GROUP BY ALL"""

STREAM_FLIGHT_SESSIONS = f"""
    WITH seconds AS (
        SELECT aircraft_id, time, max(ground_speed) AS speed,
               time - lag(time) OVER (PARTITION BY aircraft_id ORDER BY time) AS gap
        FROM {_REPORTS} GROUP BY aircraft_id, time)
    SELECT aircraft_id, min(time) AS start_time, max(time) AS end_time, count(*) AS reports, max(speed) AS max_speed
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY aircraft_id ORDER BY time) AS spell FROM seconds)
    GROUP BY aircraft_id, spell"""

STREAM_TAKEOFF_LANDING = f"""
    SELECT aircraft_id, time, if(grounded, 'landing', 'takeoff') AS event, previous_time,
           if(grounded, destination, origin) AS airport_iata
    FROM {_STATES} WHERE grounded <> was_grounded"""

STREAM_LOST_CONTACT = f"""
    SELECT aircraft_id, time AS last_time, next_time AS regained_time FROM {_STATES}
    WHERE NOT grounded AND coalesce(next_time, (SELECT max(time) FROM {_REPORTS})) - time > 1800"""

STREAM_PROXIMITY_ALERTS = f"""
    WITH points AS {_AIRBORNE}
    SELECT aircraft_a, time_a, aircraft_b, time_b, min(km) AS distance_km
    FROM (
        SELECT a.aircraft_id AS aircraft_a, a.time AS time_a, b.aircraft_id AS aircraft_b, b.time AS time_b,
               {sql.km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
        FROM points a JOIN points b ON b.time BETWEEN a.time - 60 AND a.time + 60)
    WHERE km <= 10 GROUP BY ALL HAVING min(aircraft_a) < min(aircraft_b)"""

STREAM_ARRIVALS_BOARD = f"""
    WITH newest AS (
        SELECT *, floor(epoch_us(polled_at) / 900000000)::BIGINT * 900 AS board_start FROM {_REPORTS}
        QUALIFY row_number() OVER (PARTITION BY board_start, aircraft_id ORDER BY
            {", ".join(f"{name} DESC NULLS LAST" for name in ("time", "polled_at", *POLLS.names))}) = 1),
    listed AS (
        SELECT * FROM airport_fetches WHERE iata NOT IN ('', 'N/A')
        QUALIFY row_number() OVER (PARTITION BY fetched_at, iata ORDER BY seq DESC) = 1),
    due AS (
        SELECT board_start, aircraft_id, iata AS airport_iata, name AS airport_name, time,
               {sql.km("latitude", "longitude", "lat", "lon")} / (ground_speed * 1.852) * 3600 AS remaining_s
        FROM newest JOIN listed ON iata = destination_airport_iata
        WHERE fetched_at = (SELECT max(f.fetched_at) FROM airport_fetches f WHERE f.fetched_at <= polled_at)
          AND NOT grounded AND ground_speed >= 1 AND {sql.has_valid_coordinates("latitude", "longitude")})
    SELECT *, row_number() OVER w::INT AS position FROM due WHERE remaining_s IS NOT NULL
    WINDOW w AS (PARTITION BY board_start, airport_iata ORDER BY time + remaining_s, aircraft_id)"""
