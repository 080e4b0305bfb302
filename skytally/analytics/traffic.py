"""Traffic aggregates by airline, country, route and airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.analytics.questions import count_by_airline
from skytally.functions.clock import HOUR_S
from skytally.functions.columns import all_not_null
from skytally.functions.markers import is_known_airline
from skytally.operators.enrich import join_continent
from skytally.operators.flights import (
    ROUTE,
    filter_airborne,
    filter_known_airline,
    get_flight_routes,
    latest_per_flight,
    build_timetable,
)
from skytally.operators.ordered import (
    compute_cumulative_counts,
    percentile,
    with_running_aggregates,
    time_slice,
)
from skytally.operators.ranking import top_n_per_group
from skytally.operators.tracks import movements
from skytally.workspace import materialize

# Minimum and maximum layover between connecting flights.
MIN_CONNECTION_S = 2700
MAX_CONNECTION_S = 10800

HOURLY_TRAFFIC_SQL = """
    SELECT day, hour,
           sum(positions) AS positions,
           count(DISTINCT aircraft_id) AS flights,
           count(DISTINCT aircraft_id) FILTER (WHERE airborne) AS airborne_flights,
           count(DISTINCT nullif(airline_name, 'null')) AS airlines
    FROM (
        SELECT day, hour, aircraft_id, airline_name, count(*) AS positions, bool_or(NOT on_ground) AS airborne
        FROM IDENTIFIER(:table)
        GROUP BY day, hour, aircraft_id, airline_name
    )
    GROUP BY day, hour
"""


def rank_airline_destinations(positions: DataFrame, n: int = 3) -> DataFrame:
    """Return each airline's top `n` destinations per day, ranked both with and without ties."""
    valid_positions = filter_known_airline(positions).filter(
        all_not_null("day", "aircraft_id", "destination_airport_iata")
    )
    group_keys = ["day", "airline_name"]
    by_destination = valid_positions.groupBy(
        *group_keys, F.col("destination_airport_iata").alias("airport_iata")
    )
    counts = by_destination.agg(F.count_distinct("aircraft_id").alias("flights"))
    top_destinations = top_n_per_group(
        counts, group_keys, [F.desc("flights")], n, ties=True, name="tied_rank"
    )
    tiebreak_window = Window.partitionBy(group_keys).orderBy(
        F.desc("flights"), "airport_iata"
    )
    return top_destinations.withColumn("position", F.row_number().over(tiebreak_window))


def build_traffic_cube(positions: DataFrame, countries: DataFrame) -> DataFrame:
    """Count positions and flights for every combination of day, origin continent and airline, with subtotals.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotals from null dimension values.
    """
    # The cube expands every row eightfold, so pre-aggregate positions to flights first.
    flights = positions.groupBy(
        "day", "origin_airport_country", "airline_name", "aircraft_id"
    ).count()
    normalized = flights.withColumn(
        "airline_name", F.when(is_known_airline(), F.col("airline_name"))
    )
    dimensions = ["day", "continent", "airline_name"]
    cube = (
        join_continent(normalized, countries, "origin", "continent")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("positions"),
            F.count_distinct("aircraft_id").alias("flights"),
        )
    )
    return cube.select("rolled_up", *dimensions, "positions", "flights")


def country_flows(positions: DataFrame) -> DataFrame:
    """Count daily flights between countries, with the reverse flow and the share of the origin's departures."""
    origin = "origin_country"
    destination = "destination_country"
    flights = latest_per_flight(
        positions, ["origin_airport_country", "destination_airport_country"]
    )
    valid_flights = flights.toDF("day", "aircraft_id", origin, destination).filter(
        all_not_null(origin, destination)
    )
    flows = valid_flights.groupBy("day", origin, destination).agg(
        F.count("*").alias("flights")
    )
    country_pair_window = Window.partitionBy(
        "day", F.least(origin, destination), F.greatest(origin, destination)
    )
    outbound_flights = F.when(
        F.col(origin) != F.col(destination), F.col("flights")
    ).otherwise(0)
    return flows.withColumns(
        {
            "reverse_flights": F.sum("flights").over(country_pair_window)
            - outbound_flights,
            "share": F.col("flights")
            / F.sum("flights").over(Window.partitionBy("day", origin)),
        }
    )


def route_market_share(positions: DataFrame) -> DataFrame:
    """Return each airport pair's top airline and Herfindahl-Hirschman index (sum of squared market shares)."""
    origin = "origin_airport_iata"
    destination = "destination_airport_iata"
    flights = latest_per_flight(
        positions, ["airline_name", origin, destination], keys=["aircraft_id"]
    )
    pair = F.least(origin, destination).alias("airport_a"), F.greatest(
        origin, destination
    ).alias("airport_b")
    valid_flights = filter_known_airline(flights).filter(
        F.col(origin) != F.col(destination)
    )
    count, total = F.col("count"), F.sum("count")
    return (
        valid_flights.groupBy(*pair, "airline_name")
        .count()
        .groupBy("airport_a", "airport_b")
        .agg(
            total.alias("flights"),
            F.count("*").alias("airlines"),
            F.min_by("airline_name", F.struct(-count, "airline_name")).alias("leader"),
            (F.max(count) / total).alias("leader_share"),
            (F.sum(F.pow(count, 2)) / F.pow(total, 2)).alias("concentration"),
        )
    )


def leaderboard_changes(positions: DataFrame) -> DataFrame:
    """Compare each airline's flights and rank with the previous calendar day, and add a rolling three-day total."""
    counts = count_by_airline(positions).withColumnRenamed("count", "flights")
    ranked = counts.withColumn(
        "day_rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("flights")))
    )
    airline_window = Window.partitionBy("airline_name").orderBy(F.unix_date("day"))
    previous_day_window = airline_window.rangeBetween(-1, -1)
    previous_flights = F.coalesce(F.max("flights").over(previous_day_window), F.lit(0))
    return ranked.withColumns(
        {
            "previous_flights": previous_flights,
            "previous_rank": F.max("day_rank").over(previous_day_window),
            "flights_change": F.col("flights") - previous_flights,
            "flights_3d": F.sum("flights").over(airline_window.rangeBetween(-2, 0)),
        }
    )


def peak_concurrent_flights(positions: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent airborne flights and the first second it was reached."""
    time = F.col("time").cast("long")
    by_flight = (
        filter_airborne(positions)
        .filter(all_not_null("day", "aircraft_id", "time"))
        .groupBy("day", "aircraft_id")
    )
    intervals = by_flight.agg(F.min(time).alias("first"), F.max(time).alias("last"))
    deltas = (
        intervals.selectExpr(
            "day", "stack(2, first, 1, last + 1, -1) AS (time, change)"
        )
        .groupBy("day", "time")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        ["day"],
        "time",
        time_slice(),
        {"in_air": "change"},
        {"flights": "starts"},
    )
    return running_totals.groupBy("day").agg(
        F.max("flights").alias("flights"),
        F.max("in_air").alias("peak"),
        F.max_by("time", F.struct("in_air", -time)).alias("peak_time"),
    )


def find_airport_peak_hours(positions: DataFrame) -> DataFrame:
    """Count each airport's observed takeoffs and landings, and find its busiest hour starting at a movement."""
    # A movement at time t falls in every sliding one-hour window that starts in [t - 3599, t].
    events = (
        movements(positions)
        .filter(all_not_null("airport_iata"))
        .selectExpr(
            "airport_iata",
            f"stack(3, time - {HOUR_S - 1}, 1, null, time, 0, landing, time + 1, -1, null) AS (time, change, landing)",
        )
    )
    deltas = materialize(
        events.groupBy("airport_iata", "time").agg(
            F.sum("change").alias("change"),
            F.count_if(~F.col("landing")).alias("takeoffs"),
            F.count_if("landing").alias("landings"),
        )
    )
    running_totals = with_running_aggregates(
        deltas, ["airport_iata"], "time", time_slice(), {"in_hour": "change"}
    )
    return (
        running_totals.filter(F.col("takeoffs") + F.col("landings") > 0)
        .groupBy("airport_iata")
        .agg(
            F.sum("takeoffs").alias("takeoffs"),
            F.sum("landings").alias("landings"),
            F.max("in_hour").alias("peak_movements"),
            F.max_by("time", F.struct("in_hour", -F.col("time"))).alias("peak_start"),
        )
    )


def route_air_times(positions: DataFrame) -> DataFrame:
    """Compute each route's median and 90th percentile air time, in seconds from first takeoff to next landing."""
    events = materialize(movements(positions))
    takeoffs = (
        events.filter(~F.col("landing"))
        .groupBy("aircraft_id")
        .agg(F.min("time").alias("takeoff"))
    )
    elapsed = F.col("time") - F.col("takeoff")
    landings = (
        events.filter("landing").join(takeoffs, "aircraft_id").filter(elapsed > 0)
    )
    air_times = landings.groupBy("aircraft_id").agg(F.min(elapsed).alias("air_s"))
    by_route = compute_cumulative_counts(
        air_times.join(get_flight_routes(positions), "aircraft_id"), ROUTE, "air_s"
    ).groupBy(*ROUTE)
    return by_route.agg(
        F.max("total").alias("flights"),
        percentile("air_s", 50).alias("median_s"),
        percentile("air_s", 90).alias("p90_s"),
    )


def connection_options(
    positions: DataFrame,
    min_layover_s: int = MIN_CONNECTION_S,
    max_layover_s: int = MAX_CONNECTION_S,
) -> DataFrame:
    """Count connecting flights and onward airports for each arrival, excluding flights back to its origin.

    Avoids a range join between arrivals and departures. Each departure is a valid connection for an interval
    of arrival times, so running sums give the number of available flights and routes at each arrival.
    """
    flights = materialize(build_timetable(positions))
    arrivals = flights.selectExpr(
        "aircraft_id",
        "destination_iata AS airport_iata",
        "origin_iata AS other",
        "arrives AS time",
    )
    departures = flights.selectExpr(
        "origin_iata AS airport_iata",
        "destination_iata AS other",
        f"stack(2, departs - {max_layover_s}, 1, departs - {min_layover_s} + 1, -1) AS (time, change)",
    )
    events = departures.unionByName(
        arrivals.drop("aircraft_id").withColumn("change", F.lit(0))
    )

    route_keys = ["airport_iata", "other"]
    airport_keys = ["airport_iata"]
    route_deltas = events.groupBy(*route_keys, "time").agg(
        F.sum("change").alias("change")
    )
    route_totals = materialize(
        with_running_aggregates(
            route_deltas, route_keys, "time", time_slice(), {"open": "change"}
        )
    )
    is_open = (F.col("open") > 0).cast("int")
    was_open = (F.col("open") > F.col("change")).cast("int")
    airport_deltas = route_totals.groupBy(*airport_keys, "time").agg(
        F.sum("change").alias("change"), F.sum(is_open - was_open).alias("route_change")
    )
    airport_totals = with_running_aggregates(
        airport_deltas,
        airport_keys,
        "time",
        time_slice(),
        {"flights": "change", "routes": "route_change"},
    )

    joined = arrivals.join(route_totals, [*route_keys, "time"]).join(
        airport_totals.drop("change"), [*airport_keys, "time"]
    )
    return joined.select(
        "aircraft_id",
        "airport_iata",
        F.col("time").alias("arrival_time"),
        (F.col("flights") - F.col("open")).alias("connections"),
        (F.col("routes") - is_open).alias("onward_airports"),
    )
