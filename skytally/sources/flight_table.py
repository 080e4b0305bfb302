"""Read and write the flight table: Parquet, partitioned by local day, hour and quarter-hour.

Streaming and batch jobs write to the same table, committing each write as one load in the `ledger`. Appends are safe
at any time, even during a rewrite, but rewrites of the same day must not run concurrently. Plain Parquet folders
can also be read.
"""

import hashlib
import uuid
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.flights import filter_days
from skytally.schemas import FLIGHT_TABLE, PARTITION_COLUMNS, STORED_FLIGHTS
from skytally.sizing import cluster_for_write
from skytally.sources import catalog, folders, ledger
from skytally.sources.ledger import Day

FoldersByDay = Mapping[Day, Collection[str]]


def read_flight_table(
    spark: SparkSession, table: str, days: Collection[Day] | None = None
) -> DataFrame:
    """Read the table with its declared schema. If `days` is given, other day partitions are not listed or opened."""
    if not folders.exists(spark, table):
        raise FileNotFoundError(f"There is no flight table at {table}.")
    if ledger.has_ledger(spark, table):
        return read_with_provenance(
            spark, table, list_live_folders_by_day(spark, table, days)
        ).select(FLIGHT_TABLE.names)
    if days is not None and folders.list_partition_values(spark, table, "day"):
        return folders.read_partitions(
            spark, table, FLIGHT_TABLE, (f"day={day}" for day in days)
        )
    df = spark.read.schema(FLIGHT_TABLE).parquet(table).select(FLIGHT_TABLE.names)
    return df if days is None else filter_days(df, days)


def list_live_folders_by_day(
    spark: SparkSession, table: str, days: Collection[Day] | None = None
) -> FoldersByDay:
    """Map each of `days` (all by default) to its live folders, omitting days with no rows."""
    selected_days = ledger.list_recorded_days(spark, table) if days is None else days
    return {
        day: live_folders
        for day in selected_days
        if (live_folders := ledger.list_live_folders(spark, table, day))
    }


def read_with_provenance(
    spark: SparkSession, table: str, folders_by_day: FoldersByDay
) -> DataFrame:
    """Read the given folders, including the provenance columns."""
    return folders.read_existing_partitions(
        spark,
        table,
        STORED_FLIGHTS,
        (path for paths in folders_by_day.values() for path in paths),
    )


def get_source_folders(stored_df: DataFrame) -> FoldersByDay:
    """Return the quarter-hour folders, by day, that contain the given rows from `read_with_provenance`."""
    folders_by_day: dict[Day, list[str]] = {}
    for load, day, *time_parts in (
        stored_df.select("load", *PARTITION_COLUMNS).distinct().collect()
    ):
        hour, quarter = (
            ledger.NULL_PARTITION if value is None else value for value in time_parts
        )
        folders_by_day.setdefault(day, []).append(
            f"{ledger.day_folder(load, day)}/hour={hour}/quarter={quarter}"
        )
    return folders_by_day


def in_folders(folders_by_day: FoldersByDay) -> Column:
    """Build a predicate for rows whose ``load`` and partition values match one of the given quarter-hour folders."""
    partition_values = (
        F.coalesce(F.col(name).cast("string"), F.lit(ledger.NULL_PARTITION))
        for name in PARTITION_COLUMNS
    )
    folder = F.format_string(
        "load=%s/day=%s/hour=%s/quarter=%s", "load", *partition_values
    )
    return folder.isin([path for paths in folders_by_day.values() for path in paths])


def fingerprint_folders(paths: Iterable[str]) -> str:
    """Return a short hash of a set of folder paths. Folders are immutable, so it also identifies their contents."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:24]


def select_stored_columns(positions: DataFrame) -> DataFrame:
    """Select the stored columns except ``load``, filling missing provenance columns with nulls."""
    input_columns = set(positions.columns) | set(FLIGHT_TABLE.names)
    stored_fields = (field for field in STORED_FLIGHTS if field.name != "load")
    return positions.select(
        [
            (
                f.name
                if f.name in input_columns
                else F.lit(None).cast(f.dataType).alias(f.name)
            )
            for f in stored_fields
        ]
    )


def append_flights(positions: DataFrame, table: str, load: str | None = None) -> None:
    """Append rows to the table. Idempotent per `load`: reusing a name only completes any unfinished commit."""
    rewrite_flights(positions, table, {}, load or f"append-{uuid.uuid4().hex}")


def rewrite_flights(
    positions: DataFrame, table: str, retired: FoldersByDay, load: str | None = None
) -> None:
    """Replace the `retired` folders with `positions`. Each day is committed atomically after all data is written."""
    spark, load = positions.sparkSession, load or f"rewrite-{uuid.uuid4().hex}"
    ledger.ensure_ledger(spark, table)
    output_df = cluster_for_write(select_stored_columns(positions), PARTITION_COLUMNS)
    if retired:
        # Rewritten files are long-lived, so sort by flight for better compression.
        output_df = output_df.sortWithinPartitions(
            *PARTITION_COLUMNS, "aircraft_id", "time"
        )
    folders.write_once(
        output_df.write.format("parquet").partitionBy(*PARTITION_COLUMNS),
        spark,
        f"{table}/load={load}",
    )

    written_days = ledger.list_day_partitions(spark, f"{table}/load={load}")
    for day in {*written_days, *retired}:
        # A load with no rows for this day also retires its own day folder, since that folder does not exist.
        missing_folders = [] if day in written_days else [ledger.day_folder(load, day)]
        ledger.record(
            spark, table, day, load, [*retired.get(day, ()), *missing_folders]
        )
    for name in catalog.find_tables_by_location(spark, table):
        if retired:
            _sync_catalog_partitions(spark, name, table, {*written_days, *retired})
        else:
            load_folders = {ledger.day_folder(load, day) for day in written_days}
            live_folders = (
                path
                for paths in list_live_folders_by_day(
                    spark, table, written_days
                ).values()
                for path in paths
                if path in load_folders
            )
            catalog.add_partitions(
                spark, name, _expand_to_quarter_hour_folders(spark, table, live_folders)
            )


def register_flight_table(spark: SparkSession, name: str, table: str) -> None:
    """Register the table as `name` for all sessions sharing the catalog. Later writes keep its partitions in sync."""
    ledger.ensure_ledger(spark, table)
    catalog.register(
        spark, name, table, STORED_FLIGHTS.toDDL(), ["load", *PARTITION_COLUMNS]
    )
    _sync_catalog_partitions(
        spark, name, table, ledger.list_recorded_days(spark, table)
    )


def list_unused_folders(spark: SparkSession, table: str) -> list[str]:
    """List retired folders that still exist. They are safe to delete once all earlier queries have finished."""
    retired = (
        path
        for day in ledger.list_recorded_days(spark, table)
        for path in ledger.list_retired_folders(spark, table, day)
    )
    return [
        f"{table}/{folder}"
        for folder in retired
        if folders.exists(spark, f"{table}/{folder}")
    ]


def _sync_catalog_partitions(
    spark: SparkSession, name: str, table: str, days: Iterable[Day]
) -> None:
    day_partitions = {f"day={day or ledger.NULL_PARTITION}": day for day in days}
    catalog_partitions = {
        partition
        for partition in catalog.partitions(spark, name)
        if partition.split("/")[1] in day_partitions
    }
    folders_by_day = list_live_folders_by_day(spark, table, day_partitions.values())
    live_partitions = _expand_to_quarter_hour_folders(
        spark, table, (path for paths in folders_by_day.values() for path in paths)
    )
    catalog.drop_partitions(spark, name, catalog_partitions - live_partitions)
    catalog.add_partitions(spark, name, live_partitions - catalog_partitions)


def _expand_to_quarter_hour_folders(
    spark: SparkSession, table: str, live_folders: Iterable[str]
) -> set[str]:
    return {
        quarter
        for folder in live_folders
        for quarter in ledger.list_quarter_hour_folders(spark, table, folder)
    }
