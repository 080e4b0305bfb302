"""DuckDB SQL for the dimension tables and flight enrichment joins."""

from skytally.plans import common_sql as sql

_DEDUPLICATED_FETCHES = """(
    SELECT * FROM airport_fetches WHERE iata NOT IN ('', 'N/A')
    QUALIFY row_number() OVER (PARTITION BY fetched_at, iata ORDER BY seq DESC) = 1)"""

DIM_AIRPORTS = f"SELECT * EXCLUDE (seq) FROM {sql.latest_entries('airports', 'iata')}"

DIM_AIRLINES = f"SELECT * EXCLUDE (seq) FROM {sql.latest_entries('airlines', 'icao')}"

JOIN_AIRLINE = f"SELECT polled_at, aircraft_id, airline_icao, airline_iata, airline_name FROM {sql.ENRICHED_POLLS}"

ENRICH_FLIGHTS = f"SELECT * FROM {sql.ENRICHED_POLLS}"

JOIN_CONTINENT = """
    SELECT aircraft_id, time, origin_airport_country, destination_airport_country,
           o.continent AS origin_continent, d.continent AS destination_continent,
           o.continent = d.continent AS regional
    FROM flight_history
    LEFT JOIN countries o ON o.country = origin_airport_country
    LEFT JOIN countries d ON d.country = destination_airport_country"""

JOIN_FLEET = f"""
    SELECT aircraft_id, time, aircraft_code, airline_icao, manufacturer, country AS airline_country
    FROM flight_history
    LEFT JOIN {sql.latest_entries_ignore_case("aircraft_models", "aircraft_code", "manufacturer")} m
      ON m.code = lower(aircraft_code)
    LEFT JOIN {sql.latest_entries_ignore_case("airlines", "icao", "country")} a ON a.code = lower(airline_icao)"""

AIRPORT_LISTING_HISTORY = f"""
    WITH listings AS (
        SELECT fetched_at, row_number() OVER w AS number, lead(fetched_at) OVER w AS replaced_at
        FROM (SELECT DISTINCT fetched_at FROM airport_fetches) WINDOW w AS (ORDER BY fetched_at)),
    entries AS (
        SELECT *, number - row_number() OVER (
            PARTITION BY iata, name, icao, lat, lon, country, alt ORDER BY number) AS run
        FROM {_DEDUPLICATED_FETCHES} JOIN listings USING (fetched_at)),
    runs AS (
        SELECT iata, run, name, icao, lat, lon, country, alt,
               min(fetched_at) AS valid_from, arg_max_null(replaced_at, number) AS valid_to
        FROM entries GROUP BY ALL)
    SELECT iata, row_number() OVER (PARTITION BY iata ORDER BY valid_from)::INT AS version, * EXCLUDE (iata, run)
    FROM runs"""

ENRICH_AS_OF_POLL = f"""
    SELECT id AS aircraft_id, polled_at, origin_airport_iata, destination_airport_iata, listing_at,
           o.name AS origin_name, o.alt AS origin_alt, d.name AS destination_name, d.alt AS destination_alt
    FROM (
        SELECT *, (SELECT max(fetched_at) FROM airport_fetches WHERE fetched_at <= polled_at) AS listing_at
        FROM flight_polls)
    LEFT JOIN {_DEDUPLICATED_FETCHES} o ON o.fetched_at = listing_at AND o.iata = origin_airport_iata
    LEFT JOIN {_DEDUPLICATED_FETCHES} d ON d.fetched_at = listing_at AND d.iata = destination_airport_iata"""
