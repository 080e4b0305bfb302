"""Lost-contact alerts for airborne flights that have not reported for over 30 minutes.

Each flight's reports are aggregated into one contact interval per 30-minute tumbling window, with the first
report time and the last state. A gap long enough to alert on cannot fit within an interval, so all alerts
can be derived from the intervals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import floor_to, all_not_null
from skytally.operators.tracks import MAX_GAP_S
from skytally.streaming.feed import grounded, is_valid_report
from skytally.streaming.runs import Run
from skytally.streaming.tables import BatchTable, PeriodTable, UpsertTable
from skytally.workspace import materialize

_CONTACT_INTERVALS_SCHEMA = "aircraft_id string, first_time bigint, last_time bigint, on_ground boolean, hour_start bigint"
_ALERTS_SCHEMA = "aircraft_id string, last_time bigint, regained_time bigint, withdrawn boolean, revision bigint, at bigint"
_ALERT_KEY = ("aircraft_id", "last_time")


def _merge_contact_intervals(intervals: DataFrame) -> DataFrame:
    windowed_intervals = intervals.groupBy(
        "aircraft_id", floor_to("last_time", MAX_GAP_S)
    )
    last_state = F.max(F.struct("last_time", "on_ground"))
    merged_intervals = windowed_intervals.agg(
        F.min("first_time").alias("first_time"), last_state.alias("last")
    )
    return merged_intervals.select("aircraft_id", "first_time", "last.*")


def _get_latest_revisions(changes: DataFrame) -> DataFrame:
    latest_revision = F.max(
        F.struct("revision", "regained_time", "withdrawn", "at")
    ).alias("latest")
    return (
        changes.groupBy(*_ALERT_KEY)
        .agg(latest_revision)
        .select(*_ALERT_KEY, "latest.*")
    )


def _alerts_table(folder: str) -> UpsertTable:
    return UpsertTable(folder, _ALERTS_SCHEMA, _get_latest_revisions)


def _compute_alert_revisions(
    intervals: DataFrame, active_alerts: DataFrame, stream_time: int
) -> DataFrame:
    """Return the alerts to raise, update or withdraw to reconcile `active_alerts` with the recent `intervals`."""
    # Rebuild an interval from each alert, since the original may be too old to be in `intervals`.
    alert_intervals = active_alerts.select(
        *_ALERT_KEY,
        F.col("last_time").alias("first_time"),
        F.lit(False).alias("on_ground"),
    )
    regained_time = F.lead("first_time").over(
        Window.partitionBy("aircraft_id").orderBy("last_time")
    )
    with_regained_time = _merge_contact_intervals(
        intervals.unionByName(alert_intervals)
    ).withColumn("regained_time", regained_time)
    gap_s = F.coalesce("regained_time", F.lit(stream_time)) - F.col("last_time")
    expected_alerts = with_regained_time.filter(
        ~F.col("on_ground") & (gap_s > MAX_GAP_S)
    )

    existing_alerts = active_alerts.select(
        *_ALERT_KEY, F.struct("regained_time").alias("was")
    )
    joined_alerts = expected_alerts.select(
        *_ALERT_KEY, F.struct("regained_time").alias("due")
    ).join(existing_alerts, list(_ALERT_KEY), "full")
    changed_alerts = joined_alerts.filter(~F.col("due").eqNullSafe(F.col("was")))
    return changed_alerts.select(
        *_ALERT_KEY, "due.regained_time", (~all_not_null("due")).alias("withdrawn")
    )


def watch_lost_contact(polls: DataFrame, folder: str, run: Run) -> list[StreamingQuery]:
    """Raise an alert once stream time is more than 30 minutes past an airborne flight's last report.

    Stream time is the latest report time across all flights. The alert is updated when the flight
    reports again, and withdrawn if a late report fills the gap.
    """
    alerts_table = _alerts_table(folder)
    intervals_table = PeriodTable(
        f"{folder}/spells", _CONTACT_INTERVALS_SCHEMA, "hour_start"
    )
    stream_time_table = BatchTable(f"{folder}/clock", "now bigint")
    reports = polls.filter(is_valid_report()).select(
        F.lower("id").alias("aircraft_id"),
        F.col("time").alias("first_time"),
        F.col("time").alias("last_time"),
        grounded().alias("on_ground"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_intervals = materialize(_merge_contact_intervals(batch_df))
        times = new_intervals.unionByName(
            stream_time_table.read_newest(spark, before=batch_id),
            allowMissingColumns=True,
        )
        previous_stream_time, batch_min_time, batch_max_time = times.agg(
            F.max("now"), F.min("first_time"), F.max("last_time")
        ).first()
        if batch_min_time is None:
            return
        previous_stream_time = (
            batch_min_time if previous_stream_time is None else previous_stream_time
        )
        stream_time = max(previous_stream_time, batch_max_time)
        # Older intervals either have an alert already or will never trigger one.
        lookback_start = (
            (min(previous_stream_time, batch_min_time) - MAX_GAP_S) // HOUR_S * HOUR_S
        )

        stored_intervals = intervals_table.read_periods(
            spark,
            range(lookback_start, previous_stream_time + 1, HOUR_S),
            before=batch_id,
        ).drop("hour_start")
        # Only flights with no stored interval in the lookback window can have an alert last revised before it.
        recent_alerts = alerts_table.recent(
            spark, F.col("at") >= lookback_start, before=batch_id
        ).join(stored_intervals, "aircraft_id", "left_semi")
        older_alerts = alerts_table.look_up(
            new_intervals.select("aircraft_id").join(
                stored_intervals, "aircraft_id", "left_anti"
            ),
            before=batch_id,
        )
        raised_alerts = recent_alerts.unionByName(older_alerts).filter(
            ~F.col("withdrawn")
        )
        active_alerts = raised_alerts.filter(
            F.coalesce("regained_time", F.lit(stream_time)) >= lookback_start
        )
        revision_columns = {
            "revision": F.lit(batch_id).cast("long"),
            "at": F.lit(stream_time).cast("long"),
        }
        alerts_table.upsert(
            _compute_alert_revisions(
                new_intervals.unionByName(stored_intervals), active_alerts, stream_time
            ).withColumns(revision_columns),
            batch_id,
        )
        intervals_with_hour = new_intervals.withColumn(
            "hour_start", floor_to("last_time", HOUR_S)
        )
        intervals_table.write(
            intervals_with_hour,
            batch_id,
            intervals_table.periods_of(intervals_with_hour),
        )
        stream_time_table.write(
            spark.range(stream_time, stream_time + 1, numPartitions=1).toDF("now"),
            batch_id,
        )

    return [run.for_each_batch("contact", reports, process_batch)]


def lost_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts from `watch_lost_contact` that have not been withdrawn."""
    return (
        _alerts_table(folder)
        .read(spark)
        .filter(~F.col("withdrawn"))
        .select(*_ALERT_KEY, "regained_time")
    )
