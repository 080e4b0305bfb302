"""Data quality checks on the feed and flight table: missing, malformed or late data and legacy calculation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skytally.functions.clock import HOUR_S, QUARTER_HOUR_S, to_epoch_seconds
from skytally.functions.columns import with_optimizer_barrier, floor_to, all_not_null
from skytally.functions.geo import ROUTE_COORDINATES, route_km
from skytally.functions.markers import is_valid_code, is_marker
from skytally.functions.parsing import json_fields
from skytally.operators.enrich import join_airline
from skytally.operators.envelopes import parse_envelopes
from skytally.operators.flights import ROUTE
from skytally.operators.lookup import lookup
from skytally.operators.ordered import (
    compute_cumulative_counts,
    percentile,
    with_running_aggregates,
    time_slice,
    with_neighbours,
)
from skytally.operators.records import records_to_positions
from skytally.schemas import CORE_FIELDS, DOUBLE, TEXT
from skytally.workspace import materialize


def audit_airline_lookups(polls: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compare the airline names returned by the current and legacy lookups for each ICAO/IATA code pair."""
    code_pairs = polls.groupBy("airline_icao", "airline_iata").agg(
        F.count("*").alias("positions")
    )
    with_legacy_name = join_airline(
        code_pairs, airlines, legacy=True
    ).withColumnRenamed("airline_name", "legacy_name")
    return join_airline(with_legacy_name, airlines).select(
        *code_pairs.columns, "matched_by", "airline_name", "legacy_name"
    )


def audit_route_distances(positions: DataFrame) -> DataFrame:
    """Compare each route's distance and rank with the legacy calculation, which treated degrees as radians."""
    columns = ["origin_airport_iata", "destination_airport_iata", *ROUTE_COORDINATES]
    route_variants = (
        positions.select(columns)
        .filter(all_not_null(*columns))
        .distinct()
        .toDF(*ROUTE, *ROUTE_COORDINATES)
    )
    distance_aggs = F.max(route_km()).alias("distance_km"), F.max(
        route_km(legacy=True)
    ).alias("legacy_km")
    routes = ranked = materialize(route_variants.groupBy(*ROUTE).agg(*distance_aggs))
    for distance_col, rank_col in (
        ("distance_km", "true_rank"),
        ("legacy_km", "legacy_rank"),
    ):
        cumulative_counts = compute_cumulative_counts(
            routes.select(F.round(distance_col, 3).alias("rounded")), [], "rounded"
        )
        ranks = cumulative_counts.select(
            "rounded", (F.col("total") - F.col("up_to") + 1).alias(rank_col)
        )
        ranked = (
            ranked.withColumn("rounded", F.round(distance_col, 3))
            .join(ranks, "rounded")
            .drop("rounded")
        )
    return ranked


def unmatched_codes(
    polls: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes used by flights but missing from the reference tables; ``fixable`` if only case or padding is wrong."""

    def unpivot_codes(**columns: str) -> Column:
        rows = (
            F.struct(F.lit(kind).alias("kind"), F.col(name).alias("code"))
            for kind, name in columns.items()
        )
        return F.inline(F.array(*rows))

    observed_codes = polls.select(
        unpivot_codes(
            airline="airline_icao",
            origin="origin_airport_iata",
            destination="destination_airport_iata",
        ),
        "id",
        "polled_at",
    ).filter(is_valid_code("code"))
    reference_codes = airlines.select(unpivot_codes(airline="icao")).union(
        airports.select(unpivot_codes(origin="iata", destination="iata"))
    )

    def flag_matches(df: DataFrame, code: Column, flag_col: str) -> DataFrame:
        join_key = F.struct("kind", code.alias("code"))
        entries = reference_codes.select(
            join_key.alias("code"), F.lit(True).alias("entry")
        ).distinct()
        return lookup(df, join_key, entries, flag_col).withColumn(
            flag_col, all_not_null(flag_col)
        )

    unmatched = flag_matches(observed_codes, F.col("code"), "listed").filter(
        ~F.col("listed")
    )
    unmatched_stats = unmatched.groupBy("kind", "code").agg(
        F.count("*").alias("positions"),
        F.count_distinct(F.lower("id")).alias("flights"),
        F.max("polled_at").alias("last_polled_at"),
    )
    return flag_matches(unmatched_stats, F.lower(F.trim("code")), "fixable")


def profile_column_quality(positions: DataFrame) -> DataFrame:
    """Count rows, nulls, missing-value markers, out-of-range coordinates and exact distinct values per day and column.

    The table is scanned once to compute value counts, from which all metrics are derived.
    """
    fields = [field for field in positions.schema if field.name != "day"]
    unpivoted = positions.select(
        "day", F.posexplode(F.array(*map(_to_value_struct, fields))).alias("at", "cell")
    )
    value_counts = (
        unpivoted.select("day", "at", "cell.*")
        .groupBy("day", "at", "text", "real", "whole")
        .count()
    )

    column_name = F.lit([field.name for field in fields])[F.col("at")]
    coordinate_limit = F.when(column_name.endswith("_lat"), 90).when(
        column_name.endswith("_lon"), 180
    )
    has_value = all_not_null("text") | all_not_null("real") | all_not_null("whole")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("day", column_name.alias("column_name")).agg(
        F.sum("count").alias("row_count"),
        count_rows_where(~has_value).alias("null_count"),
        count_rows_where(is_marker("text")).alias("marker_count"),
        count_rows_where(F.abs("real") > coordinate_limit).alias("out_of_range_count"),
        F.count_if(has_value).alias("distinct_count"),
    )


def _to_value_struct(field: StructField) -> Column:
    """Wrap a column of any type in a struct with a common schema, avoiding an expensive and lossy cast to string."""
    target_field = {TEXT: "text", DOUBLE: "real"}.get(field.dataType, "whole")
    field_types = {"text": "string", "real": "double", "whole": "long"}
    values = {
        name: F.col(field.name) if name == target_field else F.lit(None)
        for name in field_types
    }
    return F.struct(
        *(
            values[name].cast(data_type).alias(name)
            for name, data_type in field_types.items()
        )
    )


def detect_payload_schema_drift(records: DataFrame) -> DataFrame:
    """Report record counts and first/last seen times per message field and type, including absent declared fields."""
    messages = parse_envelopes(records, ["message"])
    parsed = messages.select(
        "timestamp",
        with_optimizer_barrier(json_fields(F.col("message"))).alias("fields"),
    )
    # Nearly all messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        parsed.filter(all_not_null("fields"))
        .groupBy(
            F.col("fields.name").alias("names"), F.col("fields.kind").alias("kinds")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    with_declared = schema_counts.withColumn(
        "names", F.array_union("names", F.lit(list(CORE_FIELDS)))
    )
    fields = with_declared.select(
        F.inline(F.arrays_zip("names", "kinds")), "records", "first", "last"
    )
    return fields.groupBy(
        F.col("names").alias("field_name"),
        F.coalesce("kinds", F.lit("absent")).alias("kind"),
        F.col("names").isin(*CORE_FIELDS).alias("declared"),
    ).agg(
        F.sum("records").alias("records"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def ingest_lag(records: DataFrame) -> DataFrame:
    """Compute lag statistics per arrival hour and count positions that reached the topic after their quarter-hour."""
    arrival_time = F.unix_seconds("timestamp")
    event_time = to_epoch_seconds("time")
    lags = records_to_positions(records, fields=["time"]).select(
        floor_to(arrival_time, HOUR_S).alias("hour_start"),
        (arrival_time - event_time).alias("lag"),
        (event_time < floor_to(arrival_time, QUARTER_HOUR_S)).alias("late"),
    )
    return (
        compute_cumulative_counts(
            lags, ["hour_start"], "lag", late_records=F.col("late")
        )
        .groupBy("hour_start")
        .agg(
            F.max("total").alias("records"),
            percentile("lag", 50).alias("median_lag_s"),
            percentile("lag", 95).alias("p95_lag_s"),
            F.max("lag").alias("max_lag_s"),
            F.max("late_records").alias("late_records"),
        )
    )


def collector_outages(polls: DataFrame, min_gap_s: int = 900) -> DataFrame:
    """Find polling gaps longer than `min_gap_s` and count the flights seen both before and after each gap."""
    time_bucket = time_slice(F.unix_seconds("at"))
    gap_us = F.unix_micros("at") - F.unix_micros("previous.at")
    poll_times = polls.select(F.col("polled_at").alias("at")).distinct()
    outage = F.struct(
        F.col("at").alias("resumed_at"), F.floor(gap_us / 1_000_000).alias("gap_s")
    )
    outages = (
        with_neighbours(poll_times, [], "at", time_bucket)
        .filter(gap_us > min_gap_s * 1_000_000)
        .select("previous.at", outage.alias("outage"), F.lit(0).alias("change"))
    )
    by_flight = polls.filter(all_not_null("id")).groupBy(F.lower("id"))
    flight_intervals = by_flight.agg(
        F.min("polled_at").alias("first"), F.max("polled_at").alias("last")
    )
    count_deltas = flight_intervals.selectExpr(
        "stack(2, first, 1, last, -1) AS (at, change)"
    )
    events = (
        outages.unionByName(count_deltas, allowMissingColumns=True)
        .groupBy("at")
        .agg(F.max("outage").alias("outage"), F.sum("change").alias("change"))
    )
    with_flight_counts = with_running_aggregates(
        events, [], "at", time_bucket, {"flights_spanning": "change"}
    ).filter(all_not_null("outage"))
    return with_flight_counts.select(
        F.col("at").alias("stopped_at"), "outage.*", "flights_spanning"
    )
