"""Queries that run streaming jobs over recorded tables until all input is processed and return the output."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.sources.datasets import read_table, stream_table
from skytally.sources.flight_table import read_flight_table
from skytally.sources.folders import read_folder
from skytally.streaming import (
    arrivals,
    boards,
    contact,
    ingest,
    movements,
    proximity,
    windows,
)
from skytally.streaming.feed import ListingReader
from skytally.streaming.replay import split_by_range, replay, replay_polls
from skytally.streaming.runs import Run, await_queries
from skytally.workspace import create_scratch_folder

StreamingJob = Callable[[DataFrame, str, Run], Sequence[StreamingQuery]]


def _create_run(spark: SparkSession) -> tuple[str, str, Run]:
    run_dir = create_scratch_folder(spark, "stream")
    return f"{run_dir}/feed", f"{run_dir}/output", Run(f"{run_dir}/progress")


def _make_listing_reader(data_dir: str) -> ListingReader:
    return lambda spark, name: read_table(spark, data_dir, name)


def _replay_unordered(
    spark: SparkSession, data_dir: str, table: str, job: StreamingJob
) -> str:
    _, output_dir, run_config = _create_run(spark)
    await_queries(job(stream_table(spark, data_dir, table), output_dir, run_config))
    return output_dir


def _replay_in_poll_order(spark: SparkSession, data_dir: str, job: StreamingJob) -> str:
    feed_dir, output_dir, run_config = _create_run(spark)
    replay_polls(
        read_table(spark, data_dir, "flight_polls"),
        feed_dir,
        lambda df: job(df, output_dir, run_config),
    )
    return output_dir


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic records into the flight table and return its contents."""
    return read_flight_table(
        spark, _replay_unordered(spark, data_dir, "topic_records", ingest.ingest_topic)
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich polled flights with the listings current at processing time."""
    job = partial(ingest.enrich_polls, read_listing=_make_listing_reader(data_dir))
    return ingest.enriched_polls_table(
        _replay_unordered(spark, data_dir, "flight_polls", job)
    ).read(spark)


def stream_dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's position reports, keeping the first occurrence of each."""
    feed_dir, output_dir, run_config = _create_run(spark)
    batches = split_by_range(
        read_table(spark, data_dir, "topic_records"), F.col("record_offset")
    )
    replay(
        batches,
        feed_dir,
        lambda df: ingest.dedupe_positions(df, output_dir, run_config),
    )
    return ingest.first_reports_table(output_dir).read(spark).drop("hour_start")


def stream_airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily airline leaderboard, updated incrementally from the topic."""
    output_dir = _replay_unordered(
        spark, data_dir, "topic_records", boards.track_leaderboard
    )
    return boards.live_leaderboard_table(output_dir).read(spark)


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's latest position for the live map."""
    output_dir = _replay_unordered(
        spark, data_dir, "flight_polls", boards.track_latest_positions
    )
    return boards.latest_positions_table(output_dir).read(spark)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes (heavy hitters) in the live feed using bounded memory."""
    return boards.get_heavy_hitter_routes(
        spark,
        _replay_unordered(spark, data_dir, "flight_polls", boards.track_heavy_routes),
    )


def stream_quarter_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airline in 15-minute event-time windows."""
    job = partial(
        windows.count_airline_traffic, ignored=create_scratch_folder(spark, "ignored")
    )
    return read_folder(
        spark,
        _replay_in_poll_order(spark, data_dir, job),
        windows.AIRLINE_TRAFFIC_SCHEMA,
    )


def stream_inbound_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights approaching each airport over a one-hour sliding window."""
    job = partial(
        windows.count_inbound_load, read_listing=_make_listing_reader(data_dir)
    )
    return read_folder(
        spark, _replay_in_poll_order(spark, data_dir, job), windows.INBOUND_LOAD_SCHEMA
    )


def stream_flight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each flight's reports into periods of continuous coverage."""
    return read_folder(
        spark,
        _replay_in_poll_order(spark, data_dir, windows.cut_sessions),
        windows.SESSIONS_SCHEMA,
    )


def stream_takeoff_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for every takeoff and landing."""
    return movements.movement_events_table(
        _replay_in_poll_order(spark, data_dir, movements.detect_movements)
    ).read(spark)


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for airborne flights with no reports for 30 minutes."""
    return contact.lost_contacts(
        spark, _replay_in_poll_order(spark, data_dir, contact.watch_lost_contact)
    )


def stream_proximity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for airborne flights that came close to each other."""
    return proximity.proximity_alerts(
        _replay_in_poll_order(spark, data_dir, proximity.watch_proximity)
    ).read(spark)


def stream_arrivals_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's arrivals board per 15-minute window, using the airport listing current at that time."""
    job = partial(
        arrivals.publish_arrivals, read_listing=_make_listing_reader(data_dir)
    )
    return arrivals.arrivals_board_table(
        _replay_in_poll_order(spark, data_dir, job)
    ).read(spark)
