"""DuckDB reference queries for the batch jobs."""

from skytally.plans import common_sql as sql
from skytally.plans import questions_sql as answers

_MEASURES = {
    "q1_busiest_airline": (answers.Q1_BUSIEST_AIRLINE, "count"),
    "q2_regional_leader": (answers.Q2_REGIONAL_LEADER, "flights"),
    "q3_longest_route": (answers.Q3_LONGEST_ROUTE, "distance"),
    "q4_avg_distance": (answers.Q4_AVG_DISTANCE, "avg_distance_km"),
    "q5_1_top_manufacturer": (answers.Q5_1_TOP_MANUFACTURER, "flights"),
    "q5_2_top_model": (answers.Q5_2_TOP_MODEL, "flights"),
    "q6_top_three_models": (answers.Q6_TOP_THREE_MODELS, "flights"),
    "q7_1_top_destination": (answers.Q7_1_TOP_DESTINATION, "flights"),
    "q7_2_airport_imbalance": (answers.Q7_2_AIRPORT_IMBALANCE, "abs(difference)"),
    "q8_avg_speed": (answers.Q8_AVG_SPEED, "avg_speed"),
}

DAILY_REPORT = f"""
    SELECT 'q1' AS question, row_number() OVER (ORDER BY count DESC, airline_name)::INT AS position, *
    FROM ({answers.Q1_BUSIEST_AIRLINE}) WHERE day = (SELECT max(day) FROM flight_history) QUALIFY position <= 20
    UNION ALL BY NAME
    SELECT 'q3' AS question, row_number() OVER (
        ORDER BY round(distance, 3) DESC, aircraft_id, origin_airport_name, destination_airport_name
    )::INT AS position, *
    FROM ({answers.Q3_LONGEST_ROUTE}) WHERE day = (SELECT max(day) FROM flight_history) QUALIFY position <= 20"""

PUBLISH_DAILY_ANSWERS = " UNION ALL ".join(
    f"""SELECT '{name}' AS question, day, count(*) AS answer_rows, sum({measure})::DOUBLE AS total
        FROM ({query}) GROUP BY day"""
    for name, (query, measure) in _MEASURES.items()
)

REFRESH_CHANGED_DAYS = f"""
    WITH arrived AS (SELECT day, airline_name, aircraft_id FROM {sql.flight_rows(sql.MESSAGES)} WHERE day IS NOT NULL)
    SELECT day, airline_name, count(*) AS count, day IN (SELECT day FROM arrived) AS refreshed
    FROM ({answers.DISTINCT_FLIGHTS} UNION SELECT * FROM arrived WHERE airline_name <> 'null')
    GROUP BY day, airline_name"""

CATALOG_SQL = """
    SELECT day, hour, count(*) AS positions, count(DISTINCT aircraft_id) AS flights,
           count(DISTINCT aircraft_id) FILTER (NOT on_ground) AS airborne_flights,
           count(DISTINCT airline_name) FILTER (airline_name <> 'null') AS airlines
    FROM flight_history GROUP BY ALL"""

_TRACED_LINES = sql.with_json_object(
    "(SELECT * FROM traced_lines WHERE ends_with(file_name, '.json'))", "line"
)

RECONCILE_STAGES = f"""
    WITH sightings AS (
        SELECT lower(id) AS aircraft_id, time::DOUBLE AS time, polled_at, 1 AS stage FROM traced_polls
        UNION ALL SELECT aircraft_id, time, NULL, 2 FROM {sql.flight_rows(_TRACED_LINES)}
        UNION ALL SELECT aircraft_id, time, NULL, 3
        FROM {sql.flight_rows(sql.MESSAGES.replace("topic_records", "traced_records"))}
        UNION ALL SELECT lower(aircraft_id), time, NULL, 4 FROM traced_history),
    reports AS (
        SELECT min(polled_at) FILTER (aircraft_id || time IS NOT NULL) AS polled_at, count(*) FILTER (stage = 1) AS a,
               count(*) FILTER (stage = 2) AS b, count(*) FILTER (stage = 3) AS c, count(*) FILTER (stage = 4) AS d
        FROM sightings GROUP BY time || ' ' || aircraft_id)
    SELECT polled_at, sum(a)::BIGINT AS dump_rows, sum(b)::BIGINT AS snapshot_rows, sum(c)::BIGINT AS topic_rows,
           sum(d)::BIGINT AS table_rows,
           sum(greatest(a - b, 0))::BIGINT AS snapshot_lost, sum(greatest(b - a, 0))::BIGINT AS snapshot_extra,
           sum(greatest(b - c, 0))::BIGINT AS topic_lost, sum(greatest(c - b, 0))::BIGINT AS topic_extra,
           sum(greatest(c - d, 0))::BIGINT AS table_lost, sum(greatest(d - c, 0))::BIGINT AS table_extra
    FROM reports GROUP BY polled_at"""

EXPIRE_OLD_DAYS = """
    SELECT day, count(*) FILTER (NOT expired) AS live_rows,
           count(DISTINCT [aircraft_id, aircraft_code, airline_name, origin_airport_iata, destination_airport_iata])
               FILTER (expired) AS archive_rows,
           count(*) AS positions, count(DISTINCT aircraft_id) AS flights,
           min(time)::BIGINT AS first_time, max(time)::BIGINT AS last_time
    FROM (SELECT *, coalesce(max(day) OVER () - day > 2, false) AS expired FROM flight_history) GROUP BY day"""
