"""Reports on individual flights."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import approaches, holding, trajectories
from skytally.sources.datasets import read_history, read_table, read_tables


def flight_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flight with its observed time range, distance flown and coverage gaps."""
    return trajectories.flight_summaries(read_history(spark, data_dir))


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median ratio of flown distance to direct distance for each route."""
    return trajectories.compute_route_efficiency(read_history(spark, data_dir))


def derived_speed_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed per origin continent, derived from positions only."""
    return trajectories.derive_speed_by_continent(
        *read_tables(spark, data_dir, "flight_history", "countries")
    )


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect position outliers whose implied inbound and outbound speeds are both implausibly high."""
    return trajectories.position_jumps(read_history(spark, data_dir))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all flight tracks to a common five-minute grid."""
    return trajectories.resample_tracks(read_history(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to stay within 5 km of the original."""
    return trajectories.simplify_tracks(read_history(spark, data_dir))


def destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each change in a flight's reported destination."""
    return trajectories.destination_changes(read_history(spark, data_dir))


def stitch_split_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link flights that reappear under a new ID after a coverage gap into journeys."""
    return trajectories.stitch_split_flights(
        read_table(spark, data_dir, "flight_polls")
    )


def holding_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect holding patterns before landing and compute the resulting delay per airport."""
    return holding.holding_patterns(
        *read_tables(spark, data_dir, "approach_tracks", "airports")
    )


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect go-arounds (landings aborted over the runway)."""
    return approaches.detect_go_arounds(
        *read_tables(spark, data_dir, "approach_tracks", "airports")
    )


def runway_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each airport's landing direction per quarter-hour."""
    return approaches.infer_active_runways(
        *read_tables(spark, data_dir, "approach_tracks", "airports")
    )
