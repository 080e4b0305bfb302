"""DuckDB SQL for the network reports that have a unique, exact result."""

from skytally.plans import common_sql as sql

_EDGES = """(
    SELECT DISTINCT airline_name, origin_airport_iata AS src, destination_airport_iata AS dst
    FROM flight_history WHERE aircraft_id IS NOT NULL AND src <> dst)"""

AIRLINE_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE links AS (
        SELECT airline_name, unnest([src, dst]) AS here, unnest([dst, src]) AS there
        FROM {_EDGES} WHERE airline_name <> 'null'),
    reached AS (
        SELECT DISTINCT airline_name, here AS airport_iata, here FROM links
        UNION
        SELECT airline_name, airport_iata, there FROM reached JOIN links USING (airline_name, here))
    SELECT airline_name, airport_iata, min(here) AS component, count(*) AS component_size
    FROM reached GROUP BY ALL"""

AIRPORT_REACH = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT src, dst FROM {_EDGES}),
    reached(airport_iata, here, legs) USING KEY (airport_iata, here) AS (
        SELECT DISTINCT unnest([src, dst]), unnest([src, dst]), 0 FROM links
        UNION ALL
        SELECT DISTINCT airport_iata, dst, legs + 1 FROM reached r JOIN links ON src = here
        WHERE NOT EXISTS (
            SELECT 1 FROM recurring.reached known WHERE known.airport_iata = r.airport_iata AND known.here = dst))
    SELECT airport_iata, count(*) - 1 AS reachable, count(*) FILTER (legs = 1) AS nonstop,
           count(*) FILTER (legs IN (1, 2)) AS within_two,
           max(nullif(legs, 0)) AS max_legs, avg(nullif(legs, 0)) AS mean_legs
    FROM reached GROUP BY airport_iata"""

EARLIEST_ARRIVAL = f"""
    WITH RECURSIVE flights AS {sql.TIMETABLE},
    hub AS (SELECT origin_iata AS hub_iata FROM flights GROUP BY origin_iata ORDER BY count(*) DESC, hub_iata LIMIT 1),
    reached AS (
        SELECT hub_iata, destination_iata AS airport_iata, arrives AS time
        FROM flights JOIN hub ON origin_iata = hub_iata
        UNION
        SELECT hub_iata, destination_iata, arrives
        FROM reached JOIN flights ON origin_iata = airport_iata AND departs >= time + 2700)
    SELECT hub_iata, airport_iata, min(time) AS arrival_time
    FROM reached WHERE airport_iata <> hub_iata GROUP BY ALL"""
