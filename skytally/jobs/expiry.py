"""Flight table retention: archive old days as one record per flight and logically delete their positions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sizing import cluster_for_write
from skytally.sources import folders, ledger
from skytally.sources.flight_table import (
    list_live_folders_by_day,
    fingerprint_folders,
    read_flight_table,
    read_with_provenance,
    rewrite_flights,
)

_FLIGHT_KEYS = (
    "aircraft_id",
    "aircraft_code",
    "airline_name",
    "origin_airport_iata",
    "destination_airport_iata",
)
_ARCHIVE_SCHEMA = f"day date, {' string, '.join(_FLIGHT_KEYS)} string, positions bigint, first_time bigint, last_time bigint"


def expire_old_days(
    spark: SparkSession, table: str, archive: str, run_day: date, keep_days: int
) -> list[date]:
    """Archive and logically delete the days at least `keep_days` before `run_day`, and return those days.

    Rows with a null day never expire. A day's archived records become visible only once the table's ledger commits
    the delete under the same load name, so an interrupted run neither loses nor duplicates data. Late rows for an
    expired day are archived alongside the earlier ones. The expired files remain in storage until the folders
    returned by `list_unused_folders` are removed.
    """
    old_days = [
        day
        for day in ledger.list_recorded_days(spark, table)
        if day and (run_day - day).days >= keep_days
    ]
    expiring = list_live_folders_by_day(spark, table, old_days)
    if expiring:
        load_name = f"expiry-{fingerprint_folders(path for paths in expiring.values() for path in paths)}"
        positions = read_with_provenance(spark, table, expiring)
        writer = (
            cluster_for_write(_aggregate_flight_records(positions), ["day"])
            .write.format("parquet")
            .partitionBy("day")
        )
        folders.write_once(writer, spark, f"{archive}/load={load_name}")
        rewrite_flights(positions.limit(0), table, expiring, load_name)
    return sorted(expiring)


def read_archive(spark: SparkSession, table: str, archive: str) -> DataFrame:
    """Read the archived flight records for the days that have expired from `table`."""
    loads = folders.list_partition_values(spark, archive, "load")
    written = (
        (load, day)
        for load in loads
        for day in ledger.list_day_partitions(spark, f"{archive}/load={load}")
    )
    committed = (
        ledger.day_folder(load, day)
        for load, day in written
        if ledger.has_rewrite(spark, table, day, load)
    )
    return folders.read_existing_partitions(spark, archive, _ARCHIVE_SCHEMA, committed)


def build_daily_inventory(spark: SparkSession, table: str, archive: str) -> DataFrame:
    """Return daily row counts for the table and the archive, with control totals that expiry does not change."""
    live = _aggregate_flight_records(read_flight_table(spark, table)).withColumn(
        "live_rows", F.col("positions")
    )
    combined = live.unionByName(
        read_archive(spark, table, archive), allowMissingColumns=True
    )
    return combined.groupBy("day").agg(
        F.coalesce(F.sum("live_rows"), F.lit(0)).alias("live_rows"),
        F.count_if(F.isnull("live_rows")).alias("archive_rows"),
        F.sum("positions").alias("positions"),
        F.count_distinct("aircraft_id").alias("flights"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _aggregate_flight_records(positions: DataFrame) -> DataFrame:
    event_time = F.col("time").try_cast("long")
    return positions.groupBy("day", *_FLIGHT_KEYS).agg(
        F.count("*").alias("positions"),
        F.min(event_time).alias("first_time"),
        F.max(event_time).alias("last_time"),
    )
