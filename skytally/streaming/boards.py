"""Incrementally updated tables for live dashboards. Results include late rows and do not depend on arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import DEFAULT_ZONE, to_epoch_seconds
from skytally.functions.columns import all_not_null
from skytally.functions.geo import is_valid_coordinate
from skytally.functions.markers import is_valid_code
from skytally.operators.flights import ROUTE, filter_known_airline
from skytally.operators.records import records_to_positions
from skytally.streaming.runs import Run
from skytally.streaming.tables import BatchTable, PeriodTable, UpsertTable
from skytally.workspace import materialize

# With this many counters, a route is undercounted by at most 0.05% of all positions.
ROUTE_COUNTERS = 2000

_COUNTED_FLIGHTS_SCHEMA = (
    "day date, flight struct<airline_name string, aircraft_id string>"
)


def _merge_airline_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "airline_name").agg(
        F.sum("count").alias("count"), F.max("last_time").alias("last_time")
    )


def live_leaderboard_table(folder: str) -> UpsertTable:
    return UpsertTable(
        folder,
        "day date, airline_name string, count bigint, last_time bigint",
        _merge_airline_counts,
    )


def track_leaderboard(
    records: DataFrame, folder: str, run: Run, zone: str = DEFAULT_ZONE
) -> list[StreamingQuery]:
    """Maintain exact daily flight counts per airline in `live_leaderboard_table`, directly from topic records.

    Counted flights are stored by day, and each batch is deduplicated against them.
    """
    leaderboard_table = live_leaderboard_table(folder)
    counted_table = PeriodTable(f"{folder}/counted", _COUNTED_FLIGHTS_SCHEMA, "day")
    positions = records_to_positions(
        records, zone, ["aircraft_id", "airline_name", "time"]
    )
    # A struct join key makes the comparison null-safe for missing aircraft IDs.
    flight_key = F.struct("airline_name", "aircraft_id").alias("flight")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_flights = materialize(
            batch_df.groupBy("day", flight_key).agg(
                to_epoch_seconds(F.max("time")).alias("last_time")
            )
        )
        days = counted_table.periods_of(batch_flights)
        counted_flights = counted_table.read_periods(
            batch_df.sparkSession, days, before=batch_id
        )
        flights = batch_flights.join(
            counted_flights.withColumn("count", F.lit(0)), ["day", "flight"], "left"
        ).fillna(1, ["count"])
        counted_table.write(
            flights.filter(F.col("count") == 1).select("day", "flight"), batch_id, days
        )
        leaderboard_table.upsert(
            _merge_airline_counts(
                flights.select("day", "flight.airline_name", "count", "last_time")
            ),
            batch_id,
        )

    return [
        run.for_each_batch(
            "leaderboard",
            filter_known_airline(positions).filter(all_not_null("day")),
            process_batch,
        )
    ]


def _merge_latest_positions(rows: DataFrame) -> DataFrame:
    latest_position = F.max(
        F.struct(
            "time", "polled_at", "latitude", "longitude", "ground_speed", "on_ground"
        )
    )
    flights = rows.groupBy("aircraft_id").agg(
        latest_position.alias("newest"),
        F.min("first_time").alias("first_time"),
        F.sum("reports").alias("reports"),
    )
    return flights.select("aircraft_id", "newest.*", "first_time", "reports")


def latest_positions_table(folder: str) -> UpsertTable:
    columns = (
        "aircraft_id string, time bigint, polled_at timestamp, latitude double, longitude double, "
        "ground_speed double, on_ground int, first_time bigint, reports bigint"
    )
    return UpsertTable(folder, columns, _merge_latest_positions)


def track_latest_positions(
    polls: DataFrame, folder: str, run: Run
) -> list[StreamingQuery]:
    """Upsert each flight's latest position into `latest_positions_table`. A late row never overwrites a newer one."""
    table = latest_positions_table(folder)
    reports = polls.filter(
        all_not_null("id", "time") & is_valid_coordinate("latitude", "longitude")
    ).withColumns(
        {"aircraft_id": F.lower("id"), "first_time": F.col("time"), "reports": F.lit(1)}
    )
    return [
        run.for_each_batch(
            "latest",
            reports,
            lambda batch_df, batch_id: table.upsert(
                _merge_latest_positions(batch_df), batch_id
            ),
        )
    ]


def _route_summaries_table(folder: str) -> BatchTable:
    """Return the table of route counters as of each batch. The null-route row holds the total position count."""
    return BatchTable(
        folder, "origin_iata string, destination_iata string, positions bigint"
    )


def track_heavy_routes(
    polls: DataFrame, folder: str, run: Run, counters: int = ROUTE_COUNTERS
) -> list[StreamingQuery]:
    """Maintain a Misra-Gries summary of the feed's routes for `get_heavy_hitter_routes`.

    Each batch's counts are merged into the summary, then all counters are decremented until at most `counters`
    remain (Agarwal et al., "Mergeable Summaries", 2012).
    """
    summary_table = _route_summaries_table(folder)
    position_count = F.col("positions")
    is_route = all_not_null("origin_iata")
    routes = polls.select("origin_airport_iata", "destination_airport_iata").toDF(
        *ROUTE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = batch_df.groupingSets([ROUTE, ()], *ROUTE).agg(
            F.count("*").alias("positions")
        )
        all_counts = batch_counts.unionByName(
            summary_table.read_newest(batch_df.sparkSession, before=batch_id)
        )
        merged_counts = materialize(
            all_counts.groupBy(*ROUTE).agg(F.sum(position_count).alias("positions"))
        )
        top_evicted_route = (
            merged_counts.filter(is_route)
            .orderBy(position_count.desc())
            .offset(counters)
            .first()
        )
        decrement = F.when(
            is_route, top_evicted_route["positions"] if top_evicted_route else 0
        ).otherwise(0)
        summary_table.write(
            merged_counts.withColumn("positions", position_count - decrement).filter(
                position_count > 0
            ),
            batch_id,
        )

    return [
        run.for_each_batch(
            "routes",
            routes.filter(
                is_valid_code("origin_iata") & is_valid_code("destination_iata")
            ),
            process_batch,
        )
    ]


def get_heavy_hitter_routes(
    spark: SparkSession, folder: str, min_share: float = 0.001
) -> DataFrame:
    """Return routes whose estimated count (a lower bound) is at least `min_share` of all positions."""
    summary = _route_summaries_table(folder).read_newest(spark)
    total_positions = summary.agg(F.max("positions")).first()[0] or 0
    heavy_hitters = summary.filter(
        all_not_null("origin_iata")
        & (F.col("positions") >= min_share * total_positions)
    )
    estimates = heavy_hitters.withColumnRenamed("positions", "positions_estimate")
    return estimates.withColumn("total_positions", F.lit(total_positions).cast("long"))
