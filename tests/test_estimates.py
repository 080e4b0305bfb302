"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from skytally.analytics import estimates
from skytally.plans import live, traffic
from tests.comparing import assert_matches_sql, connect_duckdb


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_airline_estimates_are_exact_below_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT day, airline_name, count(*) AS positions, count(DISTINCT aircraft_id) AS flights_estimate
        FROM flight_history WHERE day IS NOT NULL AND aircraft_id IS NOT NULL AND airline_name <> 'null' GROUP BY ALL"""
    assert_matches_sql(
        traffic.approx_airline_leaderboard(spark, data_dir), exact_sql, data_dir
    )


def test_period_estimates_are_exact_below_sketch_capacity(spark, data_dir):
    exact_sql = """
        SELECT ['quarter', 'hour', 'day', 'all'][1 + bit_count(grouping(day, hour, quarter))] AS level,
               day, hour, quarter, count(*) AS positions, count(DISTINCT aircraft_id) AS flights_estimate
        FROM flight_history WHERE COLUMNS('^(day|hour|quarter|aircraft_id)$') IS NOT NULL
        GROUP BY ROLLUP (day, hour, quarter)"""
    assert_matches_sql(
        traffic.approx_flights_by_period(spark, data_dir), exact_sql, data_dir
    )


def test_estimates_above_sketch_capacity_are_accurate_regardless_of_duplicates_and_partitioning(
    spark,
):
    positions_df = spark.range(300_000).selectExpr(
        "string(id div 3) AS aircraft_id",
        "'aurora' AS airline_name",
        "DATE '2022-10-29' AS day",
        "id % 24 AS hour",
        "0L AS quarter",
    )
    baseline_estimate = estimates.approx_airline_leaderboard(
        positions_df.coalesce(1)
    ).first()["flights_estimate"]
    estimate_with_duplicates = estimates.approx_airline_leaderboard(
        positions_df.union(positions_df).repartition(7)
    ).first()["flights_estimate"]
    grand_total_df = estimates.flights_by_period(
        estimates.summarize_quarter_hours(positions_df)
    ).filter(F.col("level") == "all")
    assert (
        baseline_estimate
        == estimate_with_duplicates
        == grand_total_df.first()["flights_estimate"]
        == pytest.approx(100_000, rel=0.04)
    )


def test_speed_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    speeds_sql = """
        SELECT aircraft_code, list(ground_speed ORDER BY ground_speed) FROM flight_history
        WHERE NOT on_ground AND ground_speed IS NOT NULL AND lower(aircraft_code) NOT IN ('n/a', 'null') GROUP BY ALL"""
    speeds = dict(connect_duckdb(data_dir).sql(speeds_sql).fetchall())
    rows = traffic.approx_speed_quantiles(spark, data_dir).collect()
    assert {row["aircraft_code"]: row["positions"] for row in rows} == {
        code: len(speeds[code]) for code in speeds
    }
    for row in rows:
        values = speeds[row["aircraft_code"]]
        for name, quantile in estimates.SPEED_QUANTILES.items():
            lower_rank = bisect_left(values, row[name])
            upper_rank = bisect_right(values, row[name])
            assert lower_rank < upper_rank
            assert lower_rank - 1 <= (quantile + 0.001) * len(
                values
            ) and upper_rank + 1 >= (quantile - 0.001) * len(values)


def test_heavy_hitter_routes_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT (origin_airport_iata, destination_airport_iata), count(*) FROM flight_polls
        WHERE lower(COLUMNS('airport_iata')) NOT IN ('', 'n/a', 'null') GROUP BY ALL"""
    exact_counts = dict(connect_duckdb(data_dir).sql(exact_sql).fetchall())
    total = sum(exact_counts.values())
    rows = live.approx_heavy_routes(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        route for route, count in exact_counts.items() if count >= 0.0015 * total
    }
    for origin, destination, estimate, total_positions in rows:
        assert total_positions == total
        assert (
            0.001 * total
            <= estimate
            <= exact_counts[origin, destination]
            <= estimate + 0.0005 * total
        )
