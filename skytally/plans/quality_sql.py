"""DuckDB SQL for the data-quality reports."""

from skytally.plans import common_sql as sql
from skytally.schemas import CORE_FIELDS, FLIGHT_TABLE


def _profile_column(name: str) -> str:
    out_of_range = {"_lat": f"abs({name}) > 90", "_lon": f"abs({name}) > 180"}.get(
        name[-4:], "false"
    )
    return f"""
        SELECT day, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(*) FILTER (lower({name}::VARCHAR) IN ('n/a', 'null')) AS marker_count,
               count(*) FILTER ({out_of_range}) AS out_of_range_count, count(DISTINCT {name}) AS distinct_count
        FROM flight_history GROUP BY day"""


AIRLINE_LOOKUP_AUDIT = f"""
    SELECT airline_icao, airline_iata, positions,
           CASE WHEN a.seq IS NOT NULL THEN 'icao' WHEN b.seq IS NOT NULL THEN 'iata' ELSE 'none' END AS matched_by,
           CASE matched_by WHEN 'icao' THEN a.name WHEN 'iata' THEN b.name ELSE 'Null' END AS airline_name,
           CASE WHEN airline_icao = 'N/A' THEN 'Null' WHEN a.seq IS NOT NULL THEN a.name
                WHEN c.seq IS NOT NULL THEN c.name ELSE 'Null' END AS legacy_name
    FROM (SELECT airline_icao, airline_iata, count(*) AS positions FROM flight_polls GROUP BY ALL)
    LEFT JOIN {sql.latest_entries("airlines", "icao")} a ON a.icao = airline_icao
    LEFT JOIN {sql.latest_entries("airlines", "iata")} b ON b.iata = airline_iata
    LEFT JOIN {sql.latest_entries("airlines", "icao")} c ON c.icao = airline_iata"""

ROUTE_DISTANCE_AUDIT = f"""
    SELECT *, rank() OVER (ORDER BY round(distance_km, 3) DESC) AS true_rank,
           rank() OVER (ORDER BY round(legacy_km, 3) DESC) AS legacy_rank
    FROM (
        SELECT origin_airport_iata AS origin_iata, destination_airport_iata AS destination_iata,
               max({sql.ROUTE_KM}) AS distance_km, max({sql.km(*sql.ROUTE_COORDINATE_COLUMNS, angle="")}) AS legacy_km
        FROM flight_history WHERE origin_iata IS NOT NULL AND destination_iata IS NOT NULL
        GROUP BY ALL HAVING distance_km IS NOT NULL)"""

UNMATCHED_CODES = " UNION ALL ".join(
    f"""
    SELECT '{kind}' AS kind, {code} AS code, count(*) AS positions, count(DISTINCT lower(id)) AS flights,
           max(polled_at) AS last_polled_at,
           EXISTS (SELECT 1 FROM {table} WHERE lower(trim({key}, ' ')) = lower(trim({code}, ' '))) AS fixable
    FROM flight_polls
    WHERE {sql.is_valid_code(code)} AND NOT EXISTS (SELECT 1 FROM {table} WHERE {key} = {code}) GROUP BY {code}"""
    for kind, code, table, key in (
        ("airline", "airline_icao", "airlines", "icao"),
        ("origin", "origin_airport_iata", "airports", "iata"),
        ("destination", "destination_airport_iata", "airports", "iata"),
    )
)

COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    _profile_column(name) for name in FLIGHT_TABLE.names if name != "day"
)

PAYLOAD_SCHEMA_DRIFT = f"""
    SELECT field_name,
           CASE coalesce(json_type(j, '$."' || field_name || '"'), 'ABSENT')
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'ABSENT' THEN 'absent'
                ELSE 'number' END AS kind,
           field_name IN {CORE_FIELDS} AS declared,
           count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM (
        SELECT j, timestamp, unnest(list_distinct(json_keys(j) || {list(CORE_FIELDS)})) AS field_name
        FROM {sql.MESSAGES} WHERE j IS NOT NULL)
    GROUP BY ALL"""

INGEST_LAG = f"""
    SELECT arrival // 3600 * 3600 AS hour_start, count(*) AS records,
           quantile_disc(arrival - time, 0.5) AS median_lag_s, quantile_disc(arrival - time, 0.95) AS p95_lag_s,
           max(arrival - time) AS max_lag_s, count(*) FILTER (time < arrival // 900 * 900) AS late_records
    FROM (SELECT floor(epoch(timestamp))::BIGINT AS arrival, {sql.whole_at("time")} AS time FROM {sql.MESSAGES})
    WHERE time IS NOT NULL GROUP BY ALL"""

COLLECTOR_OUTAGES = """
    WITH spans AS (
        SELECT min(polled_at) AS since, max(polled_at) AS until FROM flight_polls
        WHERE id IS NOT NULL GROUP BY lower(id)),
    gaps AS (
        SELECT lag(polled_at) OVER (ORDER BY polled_at) AS stopped_at, polled_at AS resumed_at
        FROM (SELECT DISTINCT polled_at FROM flight_polls))
    SELECT *, (epoch_us(resumed_at) - epoch_us(stopped_at)) // 1000000 AS gap_s,
           (SELECT count(*) FROM spans WHERE since <= stopped_at AND until >= resumed_at) AS flights_spanning
    FROM gaps WHERE epoch_us(resumed_at) - epoch_us(stopped_at) > 900000000"""
