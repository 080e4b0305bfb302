"""Reconstruct airlines' daily services from observed departures and measure their on-time performance.

A service is a cluster of one airline's departures on one route at a similar time of day across several days.
Departures are pre-aggregated by minute of the day, so a window partition never sorts more than 1,440 rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import to_local_seconds
from skytally.functions.columns import all_not_null
from skytally.functions.markers import is_known_airline
from skytally.operators.flights import ROUTE, filter_timed, latest_route
from skytally.sizing import prepare_for_skew_join
from skytally.workspace import materialize

DAY_MINUTES = 1440
# A larger time-of-day gap between consecutive departures starts a new service.
MAX_GAP_MINUTES = 45
# A departure at most this long after its service's median departure minute is on time.
ON_TIME_MINUTES = 15

_AIRLINE_ROUTE_KEYS = ("airline_name", *ROUTE)


def departures(positions: DataFrame, zone: str) -> DataFrame:
    """Return each flight with a known airline and route, and its first airborne time in epoch minutes in `zone`."""
    airline = F.max(F.when(is_known_airline(), F.struct("time", "airline_name")))[
        "airline_name"
    ]
    first_airborne = F.min(F.when(~F.col("on_ground"), F.col("time")))
    flights = (
        filter_timed(positions)
        .groupBy("aircraft_id")
        .agg(
            airline.alias("airline_name"),
            latest_route().alias("route"),
            F.floor(to_local_seconds(first_airborne, zone) / 60).alias("departs"),
        )
    )
    valid_flights = flights.filter(all_not_null("airline_name", "route", "departs"))
    return valid_flights.select(
        "airline_name", *(f"route.{col_name}" for col_name in ROUTE), "departs"
    )


def infer_timetable(positions: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return each service's scheduled minute in `zone` and the on-time performance of the service, airline and origin.

    ``scheduled_minute`` is the median minute of the day of the service's ``departures``, and ``days`` is the number
    of days they span. A cluster observed on a single day is not ``recurring``. It is still returned, but has no
    schedule to measure delay against, so its on-time metrics are null and excluded from the airline and airport shares.
    """
    by_minute = departures(positions, zone).groupBy(
        *_AIRLINE_ROUTE_KEYS, F.pmod("departs", F.lit(DAY_MINUTES)).alias("minute")
    )
    minute_counts = by_minute.agg(
        F.count("*").alias("count"),
        F.min("departs").alias("first"),
        F.max("departs").alias("last"),
    )

    service_window = Window.partitionBy(*_AIRLINE_ROUTE_KEYS, "service")
    reached_median = 2 * F.sum("count").over(service_window.orderBy("minute")) >= F.sum(
        "count"
    ).over(service_window)
    flagged = _assign_services(minute_counts).withColumn("past_middle", reached_median)
    with_median = flagged.withColumn(
        "usual",
        F.min(F.when(F.col("past_middle"), F.col("minute"))).over(service_window),
    )
    delay = F.greatest(F.col("minute") - F.col("usual"), F.lit(0))
    days = F.round((F.max("last") - F.min("first")) / DAY_MINUTES).cast("long") + 1
    services = materialize(
        with_median.groupBy(
            *_AIRLINE_ROUTE_KEYS,
            F.pmod("usual", F.lit(DAY_MINUTES)).alias("scheduled_minute"),
        ).agg(
            F.sum("count").alias("departures"),
            days.alias("days"),
            (days > 1).alias("recurring"),
            F.when(
                days > 1, F.sum(F.col("count") * (delay <= ON_TIME_MINUTES).cast("int"))
            ).alias("on_time"),
            F.when(days > 1, F.sum(F.col("count") * delay) / F.sum("count")).alias(
                "mean_delay_minutes"
            ),
        )
    )

    result = services
    for prefix, key in (("airline", "airline_name"), ("airport", "origin_iata")):
        on_time_share = (F.sum("on_time") / F.sum("departures")).alias(
            f"{prefix}_on_time_share"
        )
        shares = prepare_for_skew_join(
            services.filter("recurring").groupBy(key).agg(on_time_share), key
        )
        result = result.join(shares, key, "left").select(
            *result.columns, f"{prefix}_on_time_share"
        )
    return result


def _assign_services(minute_counts: DataFrame) -> DataFrame:
    """Sessionize departure minutes into numbered services for each airline and route.

    If the last service wraps around midnight into the first, it is merged into the first using negative minutes.
    """
    window = Window.partitionBy(*_AIRLINE_ROUTE_KEYS)
    minute = F.col("minute")
    flagged = minute_counts.withColumn(
        "opens", minute - F.lag(minute).over(window.orderBy("minute")) > MAX_GAP_MINUTES
    )
    with_service = flagged.withColumn(
        "service", F.count_if("opens").over(window.orderBy("minute"))
    )
    spans_midnight = (
        F.min(minute).over(window) + DAY_MINUTES - F.max(minute).over(window)
        <= MAX_GAP_MINUTES
    )
    wraps = (
        spans_midnight
        & (F.col("service") == F.max("service").over(window))
        & (F.col("service") > 0)
    )
    return with_service.withColumns(
        {
            "service": F.when(wraps, 0).otherwise(F.col("service")),
            "minute": minute - wraps.cast("int") * DAY_MINUTES,
        }
    )
