"""Approximate aggregations using bounded-size, mergeable sketches, for when exact distinct counts are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.markers import is_marker
from skytally.operators.flights import filter_airborne, filter_known_airline
from skytally.schemas import PARTITION_COLUMNS

# A theta sketch keeps the 2**13 smallest hashes, in at most 64 KB. It is exact up to that many flights,
# has a standard error of 1.1% above that, and is unaffected by duplicates or row order.
SKETCH_LG_NOM_ENTRIES = 13

QUARTER_HOUR_SUMMARY_SCHEMA = (
    "day date, hour bigint, quarter bigint, positions bigint, flights binary"
)

SPEED_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def _flight_sketch() -> Column:
    # Hash the ids first because sketches skip empty strings.
    return F.theta_sketch_agg(F.xxhash64("aircraft_id"), SKETCH_LG_NOM_ENTRIES)


def approx_airline_leaderboard(positions: DataFrame) -> DataFrame:
    """Compute exact position counts and approximate flight counts per airline and day in a single small shuffle."""
    by_airline = (
        filter_known_airline(positions)
        .filter(all_not_null("day", "aircraft_id"))
        .groupBy("day", "airline_name")
    )
    return by_airline.agg(
        F.count("*").alias("positions"),
        F.theta_sketch_estimate(_flight_sketch()).alias("flights_estimate"),
    )


def summarize_quarter_hours(positions: DataFrame) -> DataFrame:
    """Return one row per quarter-hour with its position count and a theta sketch of its flights."""
    by_quarter_hour = positions.filter(
        all_not_null(*PARTITION_COLUMNS, "aircraft_id")
    ).groupBy(*PARTITION_COLUMNS)
    return by_quarter_hour.agg(
        F.count("*").alias("positions"), _flight_sketch().alias("flights")
    )


def flights_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct flights per quarter-hour, hour, day and overall, using only `summarize_quarter_hours` output."""
    level = F.lit(["quarter", "hour", "day", "all"])[F.bit_count(F.grouping_id())]
    periods = summaries.rollup(*PARTITION_COLUMNS).agg(
        level.alias("level"),
        F.sum("positions").alias("positions"),
        F.theta_sketch_estimate(
            F.theta_union_agg("flights", SKETCH_LG_NOM_ENTRIES)
        ).alias("flights_estimate"),
    )
    return periods.select("level", *PARTITION_COLUMNS, "positions", "flights_estimate")


def approx_speed_quantiles(
    positions: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate airborne speed quantiles per aircraft model, with a relative rank error of at most `rank_error`."""
    valid_positions = filter_airborne(positions).filter(
        all_not_null("ground_speed") & ~is_marker("aircraft_code")
    )
    speeds = F.percentile_approx(
        "ground_speed", list(SPEED_QUANTILES.values()), round(1 / rank_error)
    )
    quantiles = (
        speeds[index].alias(name) for index, name in enumerate(SPEED_QUANTILES)
    )
    return valid_positions.groupBy("aircraft_code").agg(
        F.count("*").alias("positions"), *quantiles
    )
