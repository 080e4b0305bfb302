"""Takeoff and landing events from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.tracks import (
    MAX_GAP_S,
    aggregate_ground_states,
    detect_state_changes,
)
from skytally.streaming.feed import grounded, report_time, watermark_by_report_time
from skytally.streaming.runs import Run
from skytally.streaming.tables import BatchTable, UpsertTable
from skytally.workspace import materialize

_STATES_SCHEMA = "aircraft_id string, time bigint, on_ground boolean"


def movement_events_table(folder: str) -> BatchTable:
    columns = "aircraft_id string, time bigint, event string, previous_time bigint, airport_iata string"
    return BatchTable(f"{folder}/events", columns)


def _get_latest_states(states: DataFrame) -> DataFrame:
    states_by_flight = states.groupBy("aircraft_id")
    return states_by_flight.agg(
        F.max("time").alias("time"), F.max_by("on_ground", "time").alias("on_ground")
    )


def detect_movements(polls: DataFrame, folder: str, run: Run) -> list[StreamingQuery]:
    """Append a takeoff or landing to `movement_events_table` for every change in a flight's ground state.

    The watermark delays each second's state until no earlier report can arrive, so batches are final and
    in event-time order. Each batch therefore needs only the latest previous state of the flights it contains.
    """
    events_table = movement_events_table(folder)
    states_table = UpsertTable(
        f"{folder}/last_states", _STATES_SCHEMA, _get_latest_states
    )
    reports_by_second = (
        watermark_by_report_time(polls)
        .withColumn("on_ground", grounded())
        .groupBy("aircraft_id", "event_time")
    )
    finalized_states = (
        aggregate_ground_states(reports_by_second)
        .withColumn("time", report_time("event_time"))
        .drop("event_time")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        states = materialize(batch_df)
        batch_min_time = states.agg(F.min("time")).first()[0]
        if batch_min_time is None:
            return
        # Nearly all flights have a recent state; only the rest need a lookup in the full state table.
        recent_states = states_table.recent(
            batch_df.sparkSession,
            F.col("time") >= batch_min_time - MAX_GAP_S,
            before=batch_id,
        )
        unmatched_ids = states.select("aircraft_id").join(
            recent_states, "aircraft_id", "left_anti"
        )
        previous_states = recent_states.unionByName(
            states_table.look_up(unmatched_ids, before=batch_id)
        )
        events = detect_state_changes(
            states.unionByName(previous_states, allowMissingColumns=True)
        ).select(
            "aircraft_id",
            "time",
            F.when(F.col("on_ground"), "landing").otherwise("takeoff").alias("event"),
            F.col("previous.time").alias("previous_time"),
            "airport_iata",
        )
        events_table.write(events, batch_id)
        states_table.upsert(_get_latest_states(states), batch_id)

    return [run.for_each_batch("movements", finalized_states, process_batch)]
