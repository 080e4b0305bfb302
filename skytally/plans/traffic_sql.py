"""DuckDB SQL implementations of the exact (non-approximate) traffic reports."""

from skytally.plans import common_sql as sql
from skytally.plans import questions_sql

_MOVEMENTS = """(
    SELECT aircraft_id, time::BIGINT AS time, landing, if(landing, destination, origin) AS airport_iata
    FROM (
        SELECT aircraft_id, time, bool_or(on_ground) AS landing,
               max(origin_airport_iata) AS origin, max(destination_airport_iata) AS destination
        FROM flight_history WHERE aircraft_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
    QUALIFY landing <> lag(landing) OVER (PARTITION BY aircraft_id ORDER BY time))"""

TOP_N_PER_GROUP = """
    SELECT *, rank() OVER (PARTITION BY day, airline_name ORDER BY flights DESC)::INT AS tied_rank,
           row_number() OVER (PARTITION BY day, airline_name ORDER BY flights DESC, airport_iata)::INT AS position
    FROM (
        SELECT day, airline_name, destination_airport_iata AS airport_iata, count(DISTINCT aircraft_id) AS flights
        FROM flight_history
        WHERE day IS NOT NULL AND aircraft_id IS NOT NULL AND airport_iata IS NOT NULL AND airline_name <> 'null'
        GROUP BY ALL)
    QUALIFY tied_rank <= 3"""

TRAFFIC_CUBE = """
    SELECT grouping(day, continent, airline_name)::INT AS rolled_up, day, continent, airline_name,
           count(*) AS positions, count(DISTINCT aircraft_id) AS flights
    FROM (
        SELECT day, continent, nullif(airline_name, 'null') AS airline_name, aircraft_id
        FROM flight_history LEFT JOIN countries ON country = origin_airport_country)
    GROUP BY CUBE (day, continent, airline_name) HAVING count(*) > 0"""

COUNTRY_FLOWS = f"""
    WITH flows AS (
        SELECT day, origin_airport_country AS origin_country, destination_airport_country AS destination_country,
               count(*) AS flights
        FROM {sql.latest_rows()} WHERE origin_country IS NOT NULL AND destination_country IS NOT NULL GROUP BY ALL)
    SELECT f.*, coalesce(r.flights, 0) AS reverse_flights,
           f.flights / sum(f.flights) OVER (PARTITION BY f.day, f.origin_country) AS share
    FROM flows f LEFT JOIN flows r
      ON r.day = f.day AND r.origin_country = f.destination_country AND r.destination_country = f.origin_country"""

ROUTE_MARKET_SHARE = f"""
    WITH counts AS (
        SELECT least(origin_airport_iata, destination_airport_iata) AS airport_a,
               greatest(origin_airport_iata, destination_airport_iata) AS airport_b, airline_name, count(*) AS n
        FROM {sql.latest_rows(keys=("aircraft_id",))}
        WHERE origin_airport_iata <> destination_airport_iata AND airline_name <> 'null' GROUP BY ALL)
    SELECT airport_a, airport_b, sum(n)::BIGINT AS flights, count(*) AS airlines,
           first(airline_name ORDER BY n DESC, airline_name) AS leader, max(part) AS leader_share,
           sum(part * part) AS concentration
    FROM (SELECT *, n / sum(n) OVER (PARTITION BY airport_a, airport_b) AS part FROM counts) GROUP BY ALL"""

LEADERBOARD_CHANGES = f"""
    WITH board AS (
        SELECT day, airline_name, count AS flights, rank() OVER (PARTITION BY day ORDER BY count DESC)::INT AS day_rank
        FROM ({questions_sql.Q1_BUSIEST_AIRLINE}))
    SELECT today.*, coalesce(one.flights, 0) AS previous_flights, one.day_rank AS previous_rank,
           today.flights - previous_flights AS flights_change,
           today.flights + previous_flights + coalesce(two.flights, 0) AS flights_3d
    FROM board today
    LEFT JOIN board one ON one.airline_name = today.airline_name AND one.day = today.day - 1
    LEFT JOIN board two ON two.airline_name = today.airline_name AND two.day = today.day - 2"""

PEAK_CONCURRENT_FLIGHTS = """
    WITH spans AS (
        SELECT day, aircraft_id, min(time)::BIGINT AS since, max(time)::BIGINT AS until FROM flight_history
        WHERE NOT on_ground AND day IS NOT NULL AND aircraft_id IS NOT NULL AND time IS NOT NULL GROUP BY ALL)
    SELECT day, count(*) AS flights, max(in_air) AS peak, first(since ORDER BY in_air DESC, since) AS peak_time
    FROM (
        SELECT a.day, a.aircraft_id, a.since, count(*) AS in_air
        FROM spans a JOIN spans b ON a.day = b.day AND a.since BETWEEN b.since AND b.until GROUP BY ALL)
    GROUP BY day"""

AIRPORT_PEAK_HOUR = f"""
    WITH moves AS {_MOVEMENTS}
    SELECT airport_iata, count(*) FILTER (NOT landing) AS takeoffs, count(*) FILTER (landing) AS landings,
           max(in_hour) AS peak_movements, first(time ORDER BY in_hour DESC, time) AS peak_start
    FROM (
        SELECT a.airport_iata, a.aircraft_id, a.time, a.landing, count(*) AS in_hour
        FROM moves a JOIN moves b ON a.airport_iata = b.airport_iata AND b.time BETWEEN a.time AND a.time + 3599
        GROUP BY ALL)
    GROUP BY airport_iata"""

ROUTE_AIR_TIMES = f"""
    SELECT origin_iata, destination_iata, count(*) AS flights,
           quantile_disc(air_s, 0.5) AS median_s, quantile_disc(air_s, 0.9) AS p90_s
    FROM (
        SELECT aircraft_id, arg_min(air_s, time) AS air_s
        FROM (SELECT *, lead(time) OVER (PARTITION BY aircraft_id ORDER BY time) - time AS air_s FROM {_MOVEMENTS})
        WHERE NOT landing AND air_s IS NOT NULL GROUP BY aircraft_id)
    JOIN {sql.routes()} USING (aircraft_id) GROUP BY ALL"""

CONNECTION_OPTIONS = f"""
    WITH flights AS {sql.TIMETABLE}
    SELECT a.aircraft_id, a.destination_iata AS airport_iata, a.arrives AS arrival_time,
           count(b.aircraft_id) AS connections, count(DISTINCT b.destination_iata) AS onward_airports
    FROM flights a LEFT JOIN flights b
      ON b.origin_iata = a.destination_iata AND b.destination_iata <> a.origin_iata
     AND b.departs BETWEEN a.arrives + 2700 AND a.arrives + 10800
    GROUP BY ALL"""
