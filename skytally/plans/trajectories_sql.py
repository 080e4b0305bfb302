"""DuckDB SQL implementations of the reports on individual flights."""

from skytally.plans import common_sql as sql


def _wrap_degrees(degrees: str) -> str:
    return f"((({degrees} + 180) % 360 + 360) % 360 - 180)"


FLIGHT_SUMMARIES = f"""
    SELECT aircraft_id, count(*) AS points, min(time) AS first_time, max(time) AS last_time,
           coalesce(sum({sql.LEG_KM}), 0) AS flown_km,
           {sql.km("arg_min(lat, time)", "arg_min(lon, time)", "arg_max(lat, time)", "arg_max(lon, time)")}
               AS direct_km,
           max(time - time0) AS longest_gap_s, 1 + count(*) FILTER (time - time0 > 1800) AS segments
    FROM {sql.track()} GROUP BY aircraft_id"""

ROUTE_EFFICIENCY = f"""
    SELECT origin_iata, destination_iata, count(*) AS flights, median(flown_km / direct_km) AS median_detour
    FROM ({FLIGHT_SUMMARIES}) JOIN {sql.routes()} USING (aircraft_id) WHERE direct_km >= 100 GROUP BY ALL"""

DERIVED_SPEED_BY_CONTINENT = f"""
    SELECT continent, count(*) AS flights, avg(speed) AS avg_speed_kmh
    FROM (
        SELECT aircraft_id, sum(km) / sum(hours) AS speed
        FROM (SELECT aircraft_id, {sql.LEG_KM} AS km, (time - time0) / 3600 AS hours FROM {sql.track("NOT on_ground")})
        WHERE hours <= 0.5 AND km / hours <= 1300 GROUP BY ALL)
    JOIN (SELECT aircraft_id, max(origin_airport_country) AS country FROM flight_history GROUP BY ALL)
      USING (aircraft_id)
    JOIN countries USING (country) WHERE continent IS NOT NULL GROUP BY ALL"""

POSITION_JUMPS = f"""
    SELECT aircraft_id, time, lat AS current_lat, lon AS current_lon,
           {sql.LEG_KM} / ((time - time0) / 3600) AS speed_in_kmh,
           {sql.km("lat", "lon", "lat2", "lon2")} / ((time2 - time) / 3600) AS speed_out_kmh
    FROM {sql.track()} WHERE speed_in_kmh > 1300 AND speed_out_kmh > 1300"""

RESAMPLE_TRACKS = f"""
    WITH points AS {sql.track()},
    ticks AS (
        SELECT *, unnest(range(floor(time0 / 300)::BIGINT * 300 + 300, time, 300)) AS tick
        FROM points WHERE time - time0 <= 1800)
    SELECT aircraft_id, time AS tick, lat, lon, false AS interpolated FROM points WHERE time % 300 = 0
    UNION ALL
    SELECT aircraft_id, tick, lat0 + (tick - time0) / (time - time0) * (lat - lat0),
           {_wrap_degrees(f"lon0 + (tick - time0) / (time - time0) * {_wrap_degrees('lon - lon0')}")}, true
    FROM ticks"""

DESTINATION_CHANGES = """
    SELECT aircraft_id, row_number() OVER (PARTITION BY aircraft_id ORDER BY time)::INT AS change_no,
           previous_time, time, from_iata, to_iata
    FROM (
        SELECT *, lag(time) OVER w AS previous_time, lag(to_iata) OVER w AS from_iata
        FROM (
            SELECT aircraft_id, time::BIGINT AS time, max(destination_airport_iata) AS to_iata FROM flight_history
            WHERE aircraft_id IS NOT NULL AND time IS NOT NULL AND destination_airport_iata IS NOT NULL
            GROUP BY ALL)
        WINDOW w AS (PARTITION BY aircraft_id ORDER BY time))
    WHERE from_iata <> to_iata"""

STITCH_SPLIT_FLIGHTS = f"""
    WITH RECURSIVE ids AS (
        SELECT lower(id) AS aircraft_id, min(time) AS starts, max(time) AS ends,
               max(callsign) FILTER ({sql.is_valid_code("callsign")}) AS callsign,
               max(time) FILTER (on_ground = 1) AS grounded_at
        FROM flight_polls WHERE id IS NOT NULL AND time > 0 GROUP BY lower(id)),
    links AS (
        SELECT aircraft_id, callsign, (
            SELECT other.aircraft_id FROM ids other
            WHERE other.callsign = ids.callsign AND ids.starts - other.ends BETWEEN 1 AND 7200
              AND other.grounded_at IS DISTINCT FROM other.ends
            ORDER BY other.ends DESC, other.aircraft_id LIMIT 1) AS previous_id
        FROM ids),
    journeys AS (
        SELECT *, aircraft_id AS journey_id, 0 AS depth FROM links WHERE previous_id IS NULL
        UNION ALL
        SELECT links.*, journey_id, depth + 1 FROM links JOIN journeys ON links.previous_id = journeys.aircraft_id)
    SELECT * FROM journeys"""

HOLDING_PATTERNS = f"""
    WITH points AS (
        SELECT flight_id, destination_airport_iata AS airport_iata, time, current_lat AS lat, current_lon AS lon
        FROM approach_tracks WHERE flight_id + time IS NOT NULL AND NOT on_ground AND {sql.has_valid_coordinates("lat", "lon")}
        QUALIFY row_number() OVER (PARTITION BY flight_id, airport_iata, time ORDER BY lat DESC, lon DESC) = 1),
    legs AS (
        SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM points
        WINDOW w AS (PARTITION BY flight_id, airport_iata ORDER BY time)),
    flown AS (
        SELECT *, sum(coalesce({sql.LEG_KM}, 0)) OVER (PARTITION BY flight_id, airport_iata ORDER BY time) AS km
        FROM legs),
    seconds AS (
        SELECT DISTINCT flight_id, airport_iata, unnest(range(a.time, b.time)) AS second
        FROM flown a JOIN flown b USING (flight_id, airport_iata)
        JOIN {sql.latest_entries("airports", "iata")} p ON p.iata = airport_iata
        WHERE b.time - a.time BETWEEN 120 AND 600 AND b.km - a.km >= 10
          AND {sql.km("a.lat", "a.lon", "b.lat", "b.lon")} <= 2 AND {sql.km("a.lat", "a.lon", "p.lat", "p.lon")} <= 150)
    SELECT flight_id, airport_iata, min(second) AS hold_start, max(second) + 1 AS hold_end, count(*) AS delay_s,
           (SELECT count(DISTINCT flight_id) FROM points WHERE airport_iata = s.airport_iata) AS airport_flights,
           sum(count(*)) OVER (PARTITION BY airport_iata)::BIGINT AS airport_delay_s
    FROM seconds s GROUP BY flight_id, airport_iata"""
