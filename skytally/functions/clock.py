"""Date and time expressions for epoch seconds, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column, floor_to

# Time zone of the flight table's day, hour and quarter-hour partitions.
DEFAULT_ZONE = "Europe/Paris"

QUARTER_HOUR_S = 900
HOUR_S = 3600
DAY_S = 86400

# 1900-01-01 to 9999-01-01. Out-of-range times become null so they cannot overflow and fail a streaming query.
CALENDAR_RANGE_S = (-2_208_988_800, 253_370_764_800)


def to_epoch_seconds(time: ColumnOrName) -> Column:
    """Floor epoch seconds to a bigint, returning null outside `CALENDAR_RANGE_S`."""
    return F.when(as_column(time).between(*CALENDAR_RANGE_S), F.floor(time))


def to_local_seconds(time: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Convert `time` to wall-clock time in `zone`, as seconds since local 1970-01-01 00:00."""
    return F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(to_epoch_seconds(time)), zone)
    )


def event_day(time: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    return F.date_from_unix_date(
        F.floor(to_local_seconds(time, zone) / DAY_S).cast("int")
    )


def event_hour(time: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    return F.floor(F.pmod(to_local_seconds(time, zone), F.lit(DAY_S)) / HOUR_S)


def event_minute(time: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    return F.floor(F.pmod(to_local_seconds(time, zone), F.lit(HOUR_S)) / 60)


def quarter_hour(time: ColumnOrName, zone: str = DEFAULT_ZONE) -> Column:
    """Return the local minute floored to 0, 15, 30 or 45."""
    return floor_to(event_minute(time, zone), 15)


def snapshot_name(polled_at: ColumnOrName) -> Column:
    """Format a poll's timestamp as yyyy-MM-dd_HHmmss in UTC."""
    utc = F.timestamp_add(
        "SECOND",
        F.unix_seconds(polled_at),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    return F.translate(utc.cast("string"), " :", "_")


def snapshot_time(name: Column) -> Column:
    """Parse a `snapshot_name` back into a timestamp, returning null for malformed names or invalid times."""
    return F.try_to_timestamp(F.concat(name, F.lit("Z")), F.lit("yyyy-MM-dd_HHmmssX"))
