"""Brute-force DuckDB SQL for the geospatial reports."""

from skytally.plans import common_sql as sql

_SITES = f"(SELECT * FROM {sql.latest_entries('airports', 'iata')} WHERE {sql.has_valid_coordinates('lat', 'lon')})"


def _nearest_site_query(points: str, key: str) -> str:
    """Build a nearest-airport query, rounding distances to a micrometre and breaking ties by lowest IATA code."""
    return f"""
        SELECT aircraft_id, {key}, best.code AS airport_iata, best.km AS distance_km
        FROM (
            SELECT aircraft_id, {key},
                   min({{'km': round({sql.km("p.lat", "p.lon", "s.lat", "s.lon")}, 9), 'code': s.iata}}) AS best
            FROM {points} p LEFT JOIN {_SITES} s ON true GROUP BY ALL)"""


def _ground_cell(lat: str, lon: str) -> str:
    return f"try_cast(floor({lat} * 64) AS INT) AS y, (floor({lon} * 64) % 23040 + 23040)::INT % 23040 AS x"


NEAREST_AIRPORT = _nearest_site_query(sql.track(), "time")

INFER_MISSING_AIRPORTS = f"""
    WITH flights AS (
        SELECT aircraft_id, count(origin_airport_iata) AS origins, count(destination_airport_iata) AS destinations,
               min(report) AS opening, max(report) AS closing
        FROM (
            SELECT *, {{'time': time, 'lat': current_lat, 'lon': current_lon, 'grounded': on_ground}} AS report
            FROM flight_history
            WHERE aircraft_id IS NOT NULL AND time IS NOT NULL AND {sql.has_valid_coordinates("current_lat", "current_lon")})
        GROUP BY aircraft_id HAVING bool_or(NOT on_ground)),
    standing AS (
        SELECT aircraft_id, 'origin' AS role, opening.lat, opening.lon FROM flights
        WHERE origins = 0 AND opening.grounded
        UNION ALL
        SELECT aircraft_id, 'destination', closing.lat, closing.lon FROM flights
        WHERE destinations = 0 AND closing.grounded)
    {_nearest_site_query("standing", "role")} WHERE best.km <= 5"""

CLOSE_ENCOUNTERS = f"""
    WITH points AS {sql.track("NOT on_ground")}
    SELECT aircraft_a, aircraft_b, count(*) AS close_pairs, min(km) AS min_km, min(since) AS first_time
    FROM (
        SELECT a.aircraft_id AS aircraft_a, b.aircraft_id AS aircraft_b, least(a.time, b.time) AS since,
               {sql.km("a.lat", "a.lon", "b.lat", "b.lon")} AS km
        FROM points a JOIN points b ON b.time BETWEEN a.time - 60 AND a.time + 60)
    WHERE km <= 10 GROUP BY ALL HAVING min(aircraft_a) < min(aircraft_b)"""

TRAFFIC_DENSITY_GRID = f"""
    SELECT day, zoom, floor(current_lat / size)::INT AS cell_y, floor(current_lon / size)::INT AS cell_x,
           count(DISTINCT (aircraft_id, time)) AS reports, count(DISTINCT aircraft_id) AS flights
    FROM flight_history, (VALUES (0, 4), (1, 1), (2, 0.25)) AS zooms(zoom, size)
    WHERE NOT on_ground AND day IS NOT NULL AND aircraft_id IS NOT NULL
      AND {sql.has_valid_coordinates("current_lat", "current_lon")}
    GROUP BY ALL"""

GROUND_SITE_CLUSTERS = f"""
    WITH RECURSIVE visits AS (
        SELECT DISTINCT {_ground_cell("current_lat", "current_lon")}, aircraft_id FROM flight_history
        WHERE on_ground AND aircraft_id IS NOT NULL AND {sql.has_valid_coordinates("current_lat", "current_lon")}),
    busy AS (SELECT y, x FROM visits GROUP BY ALL HAVING count(*) >= 2),
    around AS (
        SELECT y, x, (y + down)::INT AS near_y, ((x + across + 23040) % 23040)::INT AS near_x
        FROM busy, range(-1, 2) AS a(down), range(-1, 2) AS b(across)),
    joined AS (
        SELECT y, x, [y, x] AS start FROM busy
        UNION
        SELECT near_y, near_x, start FROM joined JOIN around USING (y, x)),
    cells AS (SELECT y, x, min(start) AS site FROM joined JOIN busy USING (y, x) GROUP BY ALL),
    known AS (
        SELECT DISTINCT around.y, around.x, true AS listed FROM around
        JOIN (SELECT {_ground_cell("lat", "lon")} FROM airports) a ON a.y = near_y AND a.x = near_x)
    SELECT site[1] AS site_y, site[2] AS site_x, count(DISTINCT (y, x)) AS cells,
           count(DISTINCT aircraft_id) AS flights, count(listed) > 0 AS listed
    FROM cells JOIN visits USING (y, x) LEFT JOIN known USING (y, x) GROUP BY site"""
