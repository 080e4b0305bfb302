"""DuckDB SQL for the daily business questions."""

from skytally.plans import common_sql as sql

_LATEST_FLIGHTS = sql.latest_rows()
_ORIGIN_CONTINENT_JOIN = (
    "JOIN countries ON country = origin_airport_country AND continent IS NOT NULL"
)
_KNOWN_MODEL = "lower(aircraft_code) NOT IN ('n/a', 'null')"


def _filter_max_per_group(count_query: str, keys: str = "day, continent") -> str:
    return f"SELECT * FROM ({count_query} GROUP BY ALL) QUALIFY flights = max(flights) OVER (PARTITION BY {keys})"


LATEST_PER_FLIGHT = f"SELECT * FROM {_LATEST_FLIGHTS}"

DISTINCT_FLIGHTS = """
    SELECT DISTINCT day, airline_name, aircraft_id FROM flight_history
    WHERE day IS NOT NULL AND airline_name <> 'null'"""

Q1_BUSIEST_AIRLINE = f"""
    SELECT day, airline_name, count(*) AS count FROM ({DISTINCT_FLIGHTS})
    GROUP BY ALL ORDER BY day DESC, count DESC, airline_name"""

Q2_REGIONAL_LEADER = _filter_max_per_group(f"""
    SELECT day, o.continent, airline_name, count(*) AS flights FROM {_LATEST_FLIGHTS}
    JOIN countries o ON o.country = origin_airport_country
    JOIN countries d ON d.country = destination_airport_country
    WHERE o.continent = d.continent AND airline_name <> 'null'""")

Q3_LONGEST_ROUTE = f"""
    SELECT day, aircraft_id, origin_airport_name, destination_airport_name, max({sql.ROUTE_KM}) AS distance
    FROM flight_history WHERE day IS NOT NULL GROUP BY ALL ORDER BY distance DESC NULLS LAST"""

Q4_AVG_DISTANCE = f"""
    SELECT day, continent, avg({sql.ROUTE_KM}) AS avg_distance_km, count(*) AS flights
    FROM {_LATEST_FLIGHTS} {_ORIGIN_CONTINENT_JOIN} WHERE {sql.ROUTE_KM} IS NOT NULL GROUP BY ALL"""

Q5_1_TOP_MANUFACTURER = _filter_max_per_group(
    f"""
    SELECT day, manufacturer, count(*) AS flights FROM {_LATEST_FLIGHTS}
    JOIN {sql.latest_entries_ignore_case("aircraft_models", "aircraft_code", "manufacturer")}
      ON code = lower(aircraft_code)
    WHERE manufacturer IS NOT NULL""",
    keys="day",
)

Q5_2_TOP_MODEL = _filter_max_per_group(f"""
    SELECT day, continent, aircraft_code, count(*) AS flights
    FROM {_LATEST_FLIGHTS} {_ORIGIN_CONTINENT_JOIN} WHERE {_KNOWN_MODEL}""")

Q6_TOP_THREE_MODELS = f"""
    SELECT *, row_number() OVER w::INT AS position
    FROM (
        SELECT day, country AS airline_country, aircraft_code, count(*) AS flights FROM {_LATEST_FLIGHTS}
        JOIN {sql.latest_entries_ignore_case("airlines", "icao", "country")} ON code = lower(airline_icao)
        WHERE country IS NOT NULL AND {_KNOWN_MODEL} GROUP BY ALL)
    WINDOW w AS (PARTITION BY day, airline_country ORDER BY flights DESC, aircraft_code)
    QUALIFY position <= 3"""

Q7_1_TOP_DESTINATION = _filter_max_per_group(f"""
    SELECT day, continent, destination_airport_iata AS airport_iata, count(*) AS flights
    FROM {_LATEST_FLIGHTS} JOIN countries ON country = destination_airport_country
    WHERE continent IS NOT NULL AND airport_iata IS NOT NULL""")

Q7_2_AIRPORT_IMBALANCE = f"""
    WITH ends AS (
        SELECT day, destination_airport_iata AS airport_iata, true AS arrives FROM {_LATEST_FLIGHTS}
        UNION ALL SELECT day, origin_airport_iata, false FROM {_LATEST_FLIGHTS})
    SELECT *, inbound - outbound AS difference
    FROM (
        SELECT day, airport_iata, count(*) FILTER (arrives) AS inbound, count(*) FILTER (NOT arrives) AS outbound
        FROM ends WHERE airport_iata IS NOT NULL GROUP BY ALL)
    QUALIFY abs(difference) = max(abs(difference)) OVER (PARTITION BY day)"""

Q8_AVG_SPEED = f"""
    SELECT day, continent, avg(ground_speed) AS avg_speed, count(*) AS flights
    FROM {sql.latest_rows(where="NOT on_ground")} {_ORIGIN_CONTINENT_JOIN}
    WHERE ground_speed IS NOT NULL GROUP BY ALL"""
