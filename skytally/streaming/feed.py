"""Validation and event-time watermarks for the live feed of polled flights, which arrive in ``polled_at`` order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S
from skytally.functions.columns import ColumnOrName, all_not_null
from skytally.schemas import POLLS

# A report is invalid if its time differs from its poll time by more than this.
MAX_DRIFT_S = 3600
# One report may be MAX_DRIFT_S ahead of its poll and a later one MAX_DRIFT_S behind. This
# watermark delay ensures that no valid report is dropped as late.
SETTLE_S = 2 * MAX_DRIFT_S + 1
# Sentinel poll time (2200-01-01) of the end-of-feed marker.
END_OF_FEED_S = 7_258_118_400
# Spark's watermark starts at the Unix epoch and drops rows at or before it. Event time is shifted forward
# by a century, in whole days, so that no data is lost even if the poller's clock was never set.
_EVENT_TIME_OFFSET_S = 36_525 * DAY_S

# Reads the current "airlines" or "airports" listing, or the full "airport_fetches" history.
ListingReader = Callable[[SparkSession, str], DataFrame]


def is_valid_report() -> Column:
    """Return true for reports with an ID and a time within `MAX_DRIFT_S` of their poll; never null."""
    drift_us = F.col("time").cast("double") * 1e6 - F.unix_micros("polled_at")
    return all_not_null("id", "time", "polled_at") & (
        F.abs(drift_us) <= MAX_DRIFT_S * 1e6
    )


def grounded() -> Column:
    return F.col("on_ground").eqNullSafe(1)


def create_end_of_feed_marker(spark: SparkSession) -> DataFrame:
    """Create the sentinel poll that marks the end of the feed and makes jobs flush their pending state."""
    null_row = spark.range(1).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in POLLS)
    )
    return null_row.withColumn("polled_at", F.timestamp_seconds(F.lit(END_OF_FEED_S)))


def get_invalid_reports(polls: DataFrame) -> DataFrame:
    return polls.filter(
        ~is_valid_report() & ~F.unix_seconds("polled_at").eqNullSafe(END_OF_FEED_S)
    )


def watermark_by_report_time(polls: DataFrame) -> DataFrame:
    """Return valid reports with ``aircraft_id`` and their report time as a watermarked ``event_time``."""
    return (
        _watermark_and_filter(polls, is_valid_report(), F.col("time"), SETTLE_S)
        .withColumn("aircraft_id", F.lower("id"))
        .drop("id")
    )


def watermark_by_poll_time(polls: DataFrame) -> DataFrame:
    """Return valid reports with their poll time as a watermarked ``event_time``."""
    return _watermark_and_filter(
        polls, is_valid_report(), F.floor(F.unix_micros("polled_at") / 10**6), 1
    )


def _watermark_and_filter(
    polls: DataFrame, condition: Column, epoch_seconds: Column, delay_s: int
) -> DataFrame:
    """Apply a watermark, then filter by `condition`. Dropped rows still advance the watermark by their poll time."""
    with_report_time = polls.withColumn(
        "reported",
        F.when(condition, F.timestamp_seconds(epoch_seconds + _EVENT_TIME_OFFSET_S)),
    )
    poll_event_time = F.timestamp_seconds(
        F.unix_seconds("polled_at") + _EVENT_TIME_OFFSET_S
    )
    with_event_time = with_report_time.withColumn(
        "event_time", F.coalesce("reported", poll_event_time)
    )
    # The optimizer pushes predicates below the watermark unless they reference the watermark column.
    is_report = F.col("event_time").eqNullSafe(F.col("reported"))
    return (
        with_event_time.withWatermark("event_time", f"{delay_s} seconds")
        .filter(is_report)
        .drop("reported")
    )


def report_time(event_time: ColumnOrName) -> Column:
    """Convert a shifted ``event_time`` or window bound back to epoch seconds."""
    return F.unix_seconds(event_time) - _EVENT_TIME_OFFSET_S
