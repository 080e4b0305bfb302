"""Event-time windows over the live feed. Each window is appended to its table once it is final.

All jobs use two-stage aggregation. The first stage is keyed by flight, which makes distinct counts exact and
avoids skew from a dominant airline or airport.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import HOUR_S, QUARTER_HOUR_S
from skytally.functions.columns import floor_to, all_not_null
from skytally.functions.geo import haversine_km, is_valid_coordinate
from skytally.operators.enrich import join_airport
from skytally.operators.tracks import MAX_GAP_S
from skytally.streaming.feed import (
    MAX_DRIFT_S,
    ListingReader,
    grounded,
    get_invalid_reports,
    report_time,
    watermark_by_report_time,
    is_valid_report,
)
from skytally.streaming.runs import Run
from skytally.streaming.tables import BatchTable, PeriodTable
from skytally.workspace import materialize

AIRLINE_TRAFFIC_SCHEMA = "window_start bigint, airline_icao string, positions bigint, flights bigint, airborne_flights bigint"
INBOUND_LOAD_SCHEMA = "window_start bigint, airport_iata string, flights bigint"
SESSIONS_SCHEMA = "aircraft_id string, start_time bigint, end_time bigint, reports bigint, max_speed double"
_SIGHTINGS_SCHEMA = (
    "quarter_start bigint, airport_iata string, aircraft_id string, hour_start bigint"
)


def _window_start() -> Column:
    return report_time("window.start").alias("window_start")


def count_airline_traffic(
    polls: DataFrame, folder: str, run: Run, ignored: str
) -> list[StreamingQuery]:
    """Write position and flight counts per airline and 15-minute window. Invalid reports go to `ignored`."""
    flights_df = (
        watermark_by_report_time(polls)
        .groupBy(F.window("event_time", "15 minutes"), "airline_icao", "aircraft_id")
        .agg(F.count("*").alias("positions"), F.bool_or(~grounded()).alias("airborne"))
    )
    airlines_df = flights_df.groupBy("window", "airline_icao").agg(
        F.sum("positions").alias("positions"),
        F.count("*").alias("flights"),
        F.count_if("airborne").alias("airborne_flights"),
    )
    return [
        run.append_to(
            "traffic", airlines_df.select(_window_start(), "*").drop("window"), folder
        ),
        run.append_to("ignored", get_invalid_reports(polls), ignored),
    ]


def count_inbound_load(
    polls: DataFrame,
    folder: str,
    run: Run,
    read_listing: ListingReader,
    within_km: float = 200,
) -> list[StreamingQuery]:
    """Write inbound flight counts per airport over one-hour windows that slide every 15 minutes.

    Airports are reloaded through `read_listing` in every batch, so they can be replaced at any time. A stream-static
    join cannot do that, so open windows are kept in a state table, from which a batch reads only the last few hours.
    """
    load_table = BatchTable(folder, INBOUND_LOAD_SCHEMA)
    clock_table = BatchTable(f"{folder}/_clock", "now bigint")
    sightings_table = PeriodTable(
        f"{folder}/_sightings", _SIGHTINGS_SCHEMA, "hour_start"
    )
    distance_km = haversine_km(
        "latitude", "longitude", "destination_airport.lat", "destination_airport.lon"
    )
    is_inbound = (
        is_valid_report()
        & ~grounded()
        & is_valid_coordinate("latitude", "longitude")
        & (distance_km <= within_km)
    )
    sighting = F.struct(
        floor_to("time", QUARTER_HOUR_S).alias("quarter_start"),
        F.col("destination_airport_iata").alias("airport_iata"),
        F.lower("id").alias("aircraft_id"),
        floor_to("time", HOUR_S).alias("hour_start"),
    )
    quarter_start = F.col("quarter_start")
    window_starts = F.explode(
        F.sequence(
            quarter_start + QUARTER_HOUR_S - HOUR_S,
            quarter_start,
            F.lit(QUARTER_HOUR_S),
        )
    )
    # From this poll time onward, no valid report can fall into the window.
    closes_at = F.col("window_start") + HOUR_S + MAX_DRIFT_S

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        enriched_df = join_airport(
            batch_df, read_listing(spark, "airports"), "destination"
        )
        last_poll = F.max(F.unix_seconds("polled_at")).alias("polled")
        sightings_df = materialize(
            enriched_df.groupBy(F.when(is_inbound, sighting).alias("sighting")).agg(
                last_poll
            )
        )
        times_df = sightings_df.unionByName(
            clock_table.read_newest(spark, before=batch_id), allowMissingColumns=True
        )
        previous_time, current_time = times_df.agg(
            F.max("now"), F.greatest(F.max("now"), F.max("polled"))
        ).first()
        if current_time is None:
            return
        new_df = sightings_df.filter(all_not_null("sighting")).select("sighting.*")
        pending_df = new_df
        should_emit = closes_at <= current_time
        if previous_time is not None:
            hours = range(
                (previous_time - MAX_DRIFT_S - HOUR_S) // HOUR_S * HOUR_S,
                previous_time + MAX_DRIFT_S + 2,
                HOUR_S,
            )
            pending_df = new_df.unionByName(
                sightings_table.read_periods(spark, hours, before=batch_id)
            )
            should_emit &= closes_at > previous_time
        closed_df = pending_df.withColumn("window_start", window_starts).filter(
            should_emit
        )
        flight_count = F.count_distinct("aircraft_id").alias("flights")
        load_table.write(
            closed_df.groupBy("window_start", "airport_iata").agg(flight_count),
            batch_id,
        )
        sightings_table.write(new_df, batch_id, sightings_table.periods_of(new_df))
        clock_table.write(
            spark.range(current_time, current_time + 1, numPartitions=1).toDF("now"),
            batch_id,
        )

    return [run.for_each_batch("inbound", polls, process_batch)]


def cut_sessions(polls: DataFrame, folder: str, run: Run) -> list[StreamingQuery]:
    """Sessionize each flight's reports with an inactivity gap of `MAX_GAP_S` and write the sessions."""
    per_second_df = (
        watermark_by_report_time(polls)
        .groupBy("aircraft_id", "event_time")
        .agg(F.max("ground_speed").alias("speed"))
    )
    sessions_df = per_second_df.groupBy(
        "aircraft_id", F.session_window("event_time", f"{MAX_GAP_S} seconds")
    ).agg(
        report_time(F.min("event_time")).alias("start_time"),
        report_time(F.max("event_time")).alias("end_time"),
        F.count("*").alias("reports"),
        F.max("speed").alias("max_speed"),
    )
    return [run.append_to("sessions", sessions_df.drop("session_window"), folder)]
