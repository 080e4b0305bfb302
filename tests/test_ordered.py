"""Test that sliced window functions match standard window functions regardless of slice width."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytally.operators import ordered
from tests.comparing import assert_same_rows

parametrize_slice_width = pytest.mark.parametrize("width", [1, 17, 10_000])


def unsliced_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (key, ts, rng.choice([None, -3, 1, 5]))
        for key, count in (("hot", 150), ("single", 1), (None, 12))
        for ts in rng.sample(range(-200, 200), count)
    ]
    return spark.createDataFrame(records, "key string, at bigint, value bigint").cache()


@parametrize_slice_width
def test_neighbours_match_lag_and_lead(rows, width):
    row_struct = F.struct("at", "value")
    expected_df = rows.select(
        "*",
        F.lag(row_struct).over(unsliced_window()),
        F.lead(row_struct).over(unsliced_window()),
    )
    result_df = ordered.with_neighbours(
        rows, ["key"], "at", F.floor(F.col("at") / width), following=True
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


@parametrize_slice_width
@pytest.mark.parametrize("combine", [F.sum, F.max])
def test_running_aggregates(rows, width, combine):
    expected_df = rows.select(
        "*",
        combine("value").over(unsliced_window()),
        combine("value").over(Window.partitionBy("key")),
    )
    result_df = ordered.with_running_aggregates(
        rows,
        ["key"],
        "at",
        F.floor(F.col("at") / width),
        {"a": "value"},
        {"b": "value"},
        combine,
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_as_of_join(spark, rows):
    left_rows = [
        (key, ts)
        for key in ("hot", "single", "unknown", None)
        for ts in range(-210, 210, 7)
    ] * 2
    right_rows = sorted(rows.collect(), key=lambda row: row["at"], reverse=True)
    expected = [
        (
            key,
            ts,
            next(
                (
                    row["value"]
                    for row in right_rows
                    if key and row["key"] == key and row["at"] <= ts
                ),
                None,
            ),
        )
        for key, ts in left_rows
    ]
    left_df = spark.createDataFrame(left_rows, "key string, at bigint")
    result_df = ordered.join_as_of(
        left_df, rows, ["key"], "at", F.floor(F.col("at") / 17), "value"
    )
    assert_same_rows(result_df.collect(), expected)


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        n: [rng.choice([0.0, 1.0, rng.uniform(-1e9, 1e9)]) for _ in range(n)]
        for n in (1, 2, 20, 101)
    }
    values_df = spark.createDataFrame(
        [(n, x) for n, xs in groups.items() for x in [*xs, None]], "size int, x double"
    )
    cumulative_counts_df = ordered.compute_cumulative_counts(values_df, ["size"], "x")
    result_df = cumulative_counts_df.groupBy("size").agg(
        ordered.median("x"), ordered.percentile("x", 95)
    )
    expected = [
        (size, statistics.median(xs), sorted(xs)[-(-size * 95 // 100) - 1])
        for size, xs in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)
