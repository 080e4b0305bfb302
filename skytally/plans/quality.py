"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics import quality
from skytally.sources.datasets import read_history, read_table, read_tables


def airline_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the airline name resolved for each ICAO/IATA pair with the legacy collectors' result."""
    return quality.audit_airline_lookups(
        *read_tables(spark, data_dir, "flight_polls", "airlines")
    )


def route_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's distance and rank with legacy reports, which treated degrees as radians."""
    return quality.audit_route_distances(read_history(spark, data_dir))


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline and airport codes missing from the lookup tables, with affected traffic counts."""
    return quality.unmatched_codes(
        *read_tables(spark, data_dir, "flight_polls", "airlines", "airports")
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, sentinels, out-of-range coordinates and distinct values per column and day."""
    return quality.profile_column_quality(read_history(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new fields, missing fields and type changes in the topic's messages."""
    return quality.detect_payload_schema_drift(
        read_table(spark, data_dir, "topic_records")
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between position event time and topic ingestion time, by hour."""
    return quality.ingest_lag(read_table(spark, data_dir, "topic_records"))


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling outages and count the flights that span each one."""
    return quality.collector_outages(read_table(spark, data_dir, "flight_polls"))
