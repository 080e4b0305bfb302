"""Ingestion jobs for the flight table, enriched polls and deduplicated reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import DEFAULT_ZONE, HOUR_S, to_epoch_seconds
from skytally.functions.columns import floor_to, all_not_null
from skytally.operators.enrich import enrich_flights
from skytally.operators.records import flatten_airports, records_to_positions
from skytally.schemas import AIRPORT, AIRPORT_ROLES
from skytally.sources.flight_table import (
    append_flights,
    list_live_folders_by_day,
    read_with_provenance,
    select_stored_columns,
)
from skytally.sources.ledger import ensure_ledger
from skytally.streaming.feed import ListingReader
from skytally.streaming.runs import Run, get_batch_name
from skytally.streaming.tables import BatchTable, PeriodTable
from skytally.workspace import materialize


def ingest_topic(
    records: DataFrame, table: str, run: Run, zone: str = DEFAULT_ZONE
) -> list[StreamingQuery]:
    """Append one row per topic record to the flight table, with the record's partition and offset.

    No watermark is applied: every row is written to its event-time partition, however late it arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_flights(batch_df, table, f"stream-{get_batch_name(batch_df, batch_id)}")

    ensure_ledger(records.sparkSession, table)
    return [
        run.for_each_batch(
            "ingest",
            select_stored_columns(records_to_positions(records, zone)),
            process_batch,
        )
    ]


def get_topic_progress(spark: SparkSession, table: str) -> DataFrame:
    """Return the flight table's ingestion statistics for each topic partition."""
    topic_records = read_with_provenance(
        spark, table, list_live_folders_by_day(spark, table)
    ).filter(all_not_null("record_offset"))
    return topic_records.groupBy("topic_partition").agg(
        F.count("*").alias("records"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count_if(F.isnull("time")).alias("untimed"),
        F.count_distinct("aircraft_id").alias("flights"),
        F.max("time").try_cast("long").alias("newest_time"),
    )


def enriched_polls_table(folder: str) -> BatchTable:
    airport_columns = (
        f"{role}_airport_{field.name} {field.dataType.simpleString()}"
        for role in AIRPORT_ROLES
        for field in AIRPORT
    )
    return BatchTable(
        folder,
        f"polled_at timestamp, aircraft_id string, time bigint, airline_name string, {', '.join(airport_columns)}",
    )


def enrich_polls(
    polls: DataFrame, folder: str, run: Run, read_listing: ListingReader
) -> list[StreamingQuery]:
    """Enrich polled flights with airline and airport data and append them to `enriched_polls_table`.

    Every batch reloads "airlines" and "airports" through `read_listing`, so they can be replaced at any time.
    """
    table = enriched_polls_table(folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings = (
            read_listing(batch_df.sparkSession, name)
            for name in ("airlines", "airports")
        )
        records = enrich_flights(batch_df, *listings).select(
            "polled_at",
            "aircraft_id",
            "time",
            "airline_name",
            "destination_airport_iata",
            "origin_airport_iata",
        )
        table.write(flatten_airports(records), batch_id)

    return [run.for_each_batch("enrich", polls, process_batch)]


def first_reports_table(folder: str) -> PeriodTable:
    columns = "aircraft_id string, time bigint, record_offset bigint, current_lat double, current_lon double"
    return PeriodTable(
        folder, f"{columns}, on_ground boolean, hour_start bigint", "hour_start"
    )


def dedupe_positions(records: DataFrame, folder: str, run: Run) -> list[StreamingQuery]:
    """Deduplicate reports by flight and second, keeping the lowest offset, and append them to `first_reports_table`.

    Duplicates can arrive arbitrarily late, so a state store could never evict a key. Instead, each batch is
    anti-joined against the output table, reading only the keys for the hours present in the batch.
    """
    table = first_reports_table(folder)
    dedupe_keys = ["hour_start", "aircraft_id", "time"]
    positions = records_to_positions(
        records, fields=["aircraft_id", "latitude", "longitude", "on_ground", "time"]
    )
    positions_with_hour = positions.withColumn(
        "time", to_epoch_seconds("time")
    ).withColumn("hour_start", floor_to("time", HOUR_S))
    first_report = F.min(
        F.struct("record_offset", "current_lat", "current_lon", "on_ground")
    ).alias("first")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_reports = materialize(
            batch_df.groupBy(dedupe_keys)
            .agg(first_report)
            .select(*dedupe_keys, "first.*")
        )
        hours = table.periods_of(deduped_reports)
        stored_reports = table.read_periods(
            batch_df.sparkSession, hours, before=batch_id
        )
        table.write(
            deduped_reports.join(stored_reports, dedupe_keys, "left_anti"),
            batch_id,
            hours,
        )

    return [
        run.for_each_batch(
            "dedupe",
            positions_with_hour.filter(all_not_null("aircraft_id", "time")),
            process_batch,
        )
    ]
