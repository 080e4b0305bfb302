"""Arrivals boards: inbound flights ranked by estimated arrival time, per airport and 15-minute poll window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.geo import KMH_PER_KNOT, haversine_km, is_valid_coordinate
from skytally.operators.ordered import with_running_aggregates
from skytally.operators.versions import join_airports_as_of
from skytally.schemas import POLLS
from skytally.streaming.feed import (
    ListingReader,
    grounded,
    watermark_by_poll_time,
    report_time,
)
from skytally.streaming.runs import Run
from skytally.streaming.tables import BatchTable
from skytally.workspace import materialize

_BOARD_KEY = ("board_start", "airport_iata")


def arrivals_board_table(folder: str) -> BatchTable:
    columns = "board_start bigint, aircraft_id string, airport_iata string, airport_name string, time bigint"
    return BatchTable(folder, f"{columns}, remaining_s double, position int")


def publish_arrivals(
    polls: DataFrame, folder: str, run: Run, read_listing: ListingReader
) -> list[StreamingQuery]:
    """Append each 15-minute window's boards to `arrivals_board_table` once a later poll closes the window.

    Flights are ranked by their latest report, joined to the destination airport as of that report's poll time.
    Every batch reloads "airport_fetches" through `read_listing`, so a new fetch takes effect without a restart.
    """
    board_table = arrivals_board_table(folder)
    tie_breakers = (name for name in POLLS.names if name not in ("time", "polled_at"))
    windowed_reports = watermark_by_poll_time(polls).groupBy(
        F.window("event_time", "15 minutes"), F.lower("id").alias("aircraft_id")
    )
    latest_reports = windowed_reports.agg(
        F.max(F.struct("time", "polled_at", *tie_breakers)).alias("report")
    )
    is_in_flight = (
        ~grounded()
        & (F.col("ground_speed") >= 1)
        & is_valid_coordinate("latitude", "longitude")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_flight_reports = materialize(batch_df.filter(is_in_flight))
        if not in_flight_reports.isEmpty():
            board_table.write(
                _rank_arrivals(
                    in_flight_reports,
                    read_listing(batch_df.sparkSession, "airport_fetches"),
                ),
                batch_id,
            )

    finalized_reports = latest_reports.select(
        report_time("window.start").alias("board_start"), "aircraft_id", "report.*"
    )
    return [run.for_each_batch("arrivals", finalized_reports, process_batch)]


def _rank_arrivals(reports: DataFrame, airport_fetches: DataFrame) -> DataFrame:
    distance_km = haversine_km(
        "latitude", "longitude", "destination_airport.lat", "destination_airport.lon"
    )
    arrivals = join_airports_as_of(reports, airport_fetches, ["destination"]).select(
        "board_start",
        "aircraft_id",
        F.col("destination_airport.iata").alias("airport_iata"),
        F.col("destination_airport.name").alias("airport_name"),
        "time",
        (distance_km / (F.col("ground_speed") * KMH_PER_KNOT) * HOUR_S).alias(
            "remaining_s"
        ),
    )
    # Rank with a running count over ETA buckets, so that no single task sorts all of a hub's flights.
    eta = F.col("time") + F.col("remaining_s")
    with_sort_key = arrivals.filter(all_not_null("remaining_s")).withColumns(
        {"turn": F.struct(eta, "aircraft_id"), "one": F.lit(1)}
    )
    ranked_arrivals = with_running_aggregates(
        with_sort_key, _BOARD_KEY, "turn", F.floor(eta / 60), {"position": "one"}
    )
    return ranked_arrivals.select(*arrivals.columns, F.col("position").cast("int"))
