"""Daily jobs that report on one day, publish all answers, and refresh the days affected by late-arriving records."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.analytics import questions
from skytally.functions.clock import DEFAULT_ZONE
from skytally.functions.columns import all_not_null
from skytally.operators.flights import filter_airborne, latest_per_flight
from skytally.operators.ranking import top_n_overall
from skytally.operators.records import records_to_positions
from skytally.sources import folders
from skytally.sources.datasets import read_tables
from skytally.sources.flight_table import (
    append_flights,
    list_live_folders_by_day,
    fingerprint_folders,
    read_flight_table,
    read_with_provenance,
    register_flight_table,
    select_stored_columns,
)
from skytally.sources.results import read_result, register_result, write_result
from skytally.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class AnswerSpec:
    """The DDL schema of an answer table, excluding ``day``, and the SQL expression summed for its control total."""

    columns: str
    measure: str = "flights"


LEADERBOARD = "q1_busiest_airline"

ANSWER_SPECS = {
    LEADERBOARD: AnswerSpec("airline_name string, count bigint", "count"),
    "q2_regional_leader": AnswerSpec(
        "continent string, airline_name string, flights bigint"
    ),
    "q3_longest_route": AnswerSpec(
        "aircraft_id string, origin_airport_name string, destination_airport_name string, distance double",
        "distance",
    ),
    "q4_avg_distance": AnswerSpec(
        "continent string, avg_distance_km double, flights bigint", "avg_distance_km"
    ),
    "q5_1_top_manufacturer": AnswerSpec("manufacturer string, flights bigint"),
    "q5_2_top_model": AnswerSpec(
        "continent string, aircraft_code string, flights bigint"
    ),
    "q6_top_three_models": AnswerSpec(
        "airline_country string, aircraft_code string, flights bigint, position int"
    ),
    "q7_1_top_destination": AnswerSpec(
        "continent string, airport_iata string, flights bigint"
    ),
    "q7_2_airport_imbalance": AnswerSpec(
        "airport_iata string, inbound bigint, outbound bigint, difference bigint",
        "abs(difference)",
    ),
    "q8_avg_speed": AnswerSpec(
        "continent string, avg_speed double, flights bigint", "avg_speed"
    ),
}


def build_daily_report(
    spark: SparkSession, table: str, day: date, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` busiest airlines (question q1) and the `top_n` longest flights (q3) for one day."""
    positions = read_flight_table(spark, table, [day])
    airlines = top_n_overall(
        questions.count_by_airline(positions), questions.leaderboard_order(), top_n
    )
    route_order = questions.distance_order(F.round("distance", 3))
    routes = top_n_overall(
        questions.compute_max_route_distance(positions), route_order, top_n
    )

    def add_question_label(df: DataFrame, question: str) -> DataFrame:
        return df.select(
            F.lit(question).alias("question"), "position", *df.drop("position").columns
        )

    return add_question_label(airlines, "q1").unionByName(
        add_question_label(routes, "q3"), allowMissingColumns=True
    )


def compute_daily_answers(
    positions: DataFrame, countries: DataFrame, airlines: DataFrame, models: DataFrame
) -> dict[str, DataFrame]:
    """Return all ten answers, keyed by name. Eight of them share a single scan of the positions."""
    latest_by_state = materialize(
        latest_per_flight(positions, keys=("day", "aircraft_id", "on_ground"))
    )
    flights = materialize(latest_per_flight(latest_by_state))
    return {
        LEADERBOARD: questions.count_by_airline(positions),
        "q2_regional_leader": questions.get_top_regional_airlines(flights, countries),
        "q3_longest_route": questions.compute_max_route_distance(positions),
        "q4_avg_distance": questions.compute_average_distance(flights, countries),
        "q5_1_top_manufacturer": questions.get_top_manufacturers(flights, models),
        "q5_2_top_model": questions.get_top_models(flights, countries),
        "q6_top_three_models": questions.get_top_models_by_country(flights, airlines),
        "q7_1_top_destination": questions.get_top_destinations(flights, countries),
        "q7_2_airport_imbalance": questions.get_most_imbalanced_airports(flights),
        "q8_avg_speed": questions.compute_average_speed(
            filter_airborne(latest_by_state), countries
        ),
    }


@scratch_scope()
def publish_daily_answers(
    spark: SparkSession,
    table: str,
    listings: str,
    results: str,
    days: Collection[date] | None = None,
    airborne_only: bool = False,
) -> None:
    """Write the ten answers for `days` (default: all), overwriting exactly those days, even if a result is empty.

    `listings` is a data folder that contains the countries, airlines and aircraft_models lookup tables.
    """
    positions = read_flight_table(spark, table, days)
    days = _collect_distinct_days(positions) if days is None else days
    if airborne_only:
        positions = filter_airborne(positions)
    lookups = read_tables(spark, listings, "countries", "airlines", "aircraft_models")
    answers = compute_daily_answers(positions, *lookups)

    @inheritable_thread_target(spark)
    def write_answer(name: str) -> None:
        write_result(answers[name], results, name, days)

    # Most answers are too small to saturate a cluster, so write them concurrently.
    with ThreadPool(len(answers)) as pool:
        pool.map(write_answer, answers)


def read_answer(spark: SparkSession, results: str, name: str) -> DataFrame:
    return read_result(spark, results, name, f"day date, {ANSWER_SPECS[name].columns}")


def register_tables(
    spark: SparkSession, table: str, results: str, prefix: str = ""
) -> dict[str, str]:
    """Register the flight table as ``flights`` and each answer under its own name, all prefixed with `prefix`.

    Returns the catalog name of each table. Rows and days written later are visible without registering again.
    """
    table_names = {name: prefix + name for name in ("flights", *ANSWER_SPECS)}
    register_flight_table(spark, table_names["flights"], table)
    for name, spec in ANSWER_SPECS.items():
        register_result(
            spark, table_names[name], results, name, f"day date, {spec.columns}"
        )
    return table_names


def compute_control_totals(spark: SparkSession, results: str) -> DataFrame:
    """Return the row count and control total per answer and day, as a sanity check on published results."""
    measures = (
        read_answer(spark, results, name).select(
            F.lit(name).alias("question"),
            "day",
            F.expr(spec.measure).cast("double").alias("measure"),
        )
        for name, spec in ANSWER_SPECS.items()
    )
    grouped = reduce(DataFrame.unionByName, measures).groupBy("question", "day")
    return grouped.agg(
        F.count("*").alias("answer_rows"), F.sum("measure").alias("total")
    )


def refresh_result(
    spark: SparkSession,
    table: str,
    results: str,
    name: str,
    compute_answer: Callable[[DataFrame], DataFrame],
) -> list[date]:
    """Recompute and write a result for the days whose files changed since its last refresh, and return those days."""
    live_folders = {
        day: paths
        for day, paths in list_live_folders_by_day(spark, table).items()
        if day
    }
    marker_paths = {
        day: f"{results}/{name}/_computed_from/{day}-{fingerprint_folders(paths)}"
        for day, paths in live_folders.items()
    }
    stale = {
        day: paths
        for day, paths in live_folders.items()
        if not folders.exists(spark, marker_paths[day])
    }
    if stale:
        write_result(
            compute_answer(read_with_provenance(spark, table, stale)),
            results,
            name,
            stale,
        )
    for day in stale:
        folders.touch(spark, marker_paths[day])
    return sorted(stale)


def refresh_leaderboard(spark: SparkSession, table: str, results: str) -> list[date]:
    """Incrementally refresh the stored airline leaderboard and return the days that were recomputed."""
    return refresh_result(
        spark, table, results, LEADERBOARD, questions.count_by_airline
    )


@scratch_scope()
def refresh_changed_days(
    records: DataFrame, table: str, results: str, zone: str = DEFAULT_ZONE
) -> list[date]:
    """Append topic records that are not yet in the table, refresh the leaderboard, and return the input's days.

    Records are matched on topic partition, offset, flight and time, so reruns are idempotent.
    """
    spark = records.sparkSession
    positions = materialize(select_stored_columns(records_to_positions(records, zone)))
    days = _collect_distinct_days(positions)
    record_key = F.struct(
        "record_offset", "topic_partition", "aircraft_id", "time"
    ).alias("record")
    existing = read_with_provenance(
        spark, table, list_live_folders_by_day(spark, table, [*days, None])
    ).filter(all_not_null("record_offset"))
    append_flights(
        positions.select("*", record_key).join(
            existing.select(record_key), "record", "left_anti"
        ),
        table,
    )
    refresh_leaderboard(spark, table, results)
    return days


def _collect_distinct_days(positions: DataFrame) -> list[date]:
    return sorted(
        row["day"]
        for row in positions.select("day")
        .filter(all_not_null("day"))
        .distinct()
        .collect()
    )
