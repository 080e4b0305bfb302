"""End-to-end pipeline: polled flights, snapshots, topic, flight table and the daily leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import DEFAULT_ZONE
from skytally.functions.columns import all_not_null
from skytally.functions.geo import route_km
from skytally.jobs.collect import collect_snapshots
from skytally.jobs.daily import refresh_result
from skytally.operators.flights import filter_known_airline
from skytally.sources.results import read_result
from skytally.sources.topic import FolderTopic
from skytally.streaming.ingest import ingest_topic
from skytally.streaming.runs import Run, await_queries
from skytally.streaming.ship import ship_snapshots

_RESULT_NAME = "airline_activity"
_RESULT_SCHEMA = (
    "day date, airline_name string, positions bigint, count bigint, longest_km double"
)


def airline_activity(positions: DataFrame) -> DataFrame:
    """Build the daily leaderboard with each airline's flight count, position count and longest route distance."""
    valid_positions = filter_known_airline(positions).filter(all_not_null("day"))
    return (
        valid_positions.groupBy("day", "airline_name", "aircraft_id")
        .agg(F.count("*").alias("positions"), F.max(route_km()).alias("km"))
        .groupBy("day", "airline_name")
        .agg(
            F.sum("positions").alias("positions"),
            F.count("*").alias("count"),
            F.max("km").alias("longest_km"),
        )
    )


def run_leaderboard_pipeline(
    spark: SparkSession, dumps: str, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Run every stage on the polls in `dumps`, writing under `folder`, and return the stored leaderboard.

    Each stage reads the previous stage's output and tracks its progress, so a rerun reads only new polls and
    recomputes only the affected days. The topic is file-backed, so it has no message size limit.
    """
    snapshots_path, table_path, results_path = (
        f"{folder}/{name}" for name in ("snapshots", "flights", "results")
    )
    topic = FolderTopic(f"{folder}/topic")
    run_config = Run(f"{folder}/progress")

    collect_snapshots(spark, dumps, snapshots_path)
    await_queries(
        ship_snapshots(spark, snapshots_path, topic, oversized=None, run=run_config)
    )
    await_queries(ingest_topic(topic.subscribe(spark), table_path, run_config, zone))
    refresh_result(spark, table_path, results_path, _RESULT_NAME, airline_activity)
    return read_result(spark, results_path, _RESULT_NAME, _RESULT_SCHEMA)
