"""Dashboard SQL queries, and small pre-aggregated tables that let dashboards avoid scanning positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import estimates, traffic
from skytally.sizing import cluster_for_write
from skytally.sources import folders

TRAFFIC_CUBE_SCHEMA = "rolled_up int, day date, continent string, airline_name string, positions bigint, flights bigint"

# Both queries take the table names returned by `daily.register_tables` as named parameters.
CONTINENT_DASHBOARD_SQL = """
    WITH facts (day, continent, leader, avg_distance_km, top_model, top_destination, avg_speed) AS (
        SELECT day, continent, airline_name, NULL, NULL, NULL, NULL FROM IDENTIFIER(:q2_regional_leader)
        UNION ALL SELECT day, continent, NULL, avg_distance_km, NULL, NULL, NULL FROM IDENTIFIER(:q4_avg_distance)
        UNION ALL SELECT day, continent, NULL, NULL, aircraft_code, NULL, NULL FROM IDENTIFIER(:q5_2_top_model)
        UNION ALL SELECT day, continent, NULL, NULL, NULL, airport_iata, NULL FROM IDENTIFIER(:q7_1_top_destination)
        UNION ALL SELECT day, continent, NULL, NULL, NULL, NULL, avg_speed FROM IDENTIFIER(:q8_avg_speed)
    ),
    traffic AS (SELECT day, count(*) AS positions FROM IDENTIFIER(:flights) GROUP BY day)
    SELECT day, continent, min(leader) AS leader, min(avg_distance_km) AS avg_distance_km, min(top_model) AS top_model,
           min(top_destination) AS top_destination, min(avg_speed) AS avg_speed,
           coalesce(min(positions), 0) AS day_positions
    FROM facts LEFT JOIN traffic USING (day)
    GROUP BY day, continent
"""

AIRLINE_POSITIONS_SQL = """
    SELECT day, airline_name, positions, board.count AS flights
    FROM (SELECT day, airline_name, count(*) AS positions FROM IDENTIFIER(:flights) GROUP BY day, airline_name)
    LEFT JOIN IDENTIFIER(:q1_busiest_airline) AS board USING (day, airline_name)
"""


def _overwrite_partitions(
    df: DataFrame, folder: str, partition_columns: Sequence[str]
) -> None:
    folders.create_partition_overwrite_writer(
        cluster_for_write(df, partition_columns), partition_columns
    ).parquet(folder)


def store_traffic_cube(positions: DataFrame, countries: DataFrame, folder: str) -> None:
    """Write or overwrite the traffic cube, partitioned by aggregation level."""
    _overwrite_partitions(
        traffic.build_traffic_cube(positions, countries), folder, ["rolled_up"]
    )


def read_traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    return folders.read_folder(spark, folder, TRAFFIC_CUBE_SCHEMA)


def store_quarter_hour_summaries(positions: DataFrame, folder: str) -> None:
    """Write a sketch of each quarter-hour's flights, overwriting the day partitions present in `positions`."""
    _overwrite_partitions(estimates.summarize_quarter_hours(positions), folder, ["day"])


def read_quarter_hour_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return folders.read_folder(spark, folder, estimates.QUARTER_HOUR_SUMMARY_SCHEMA)
