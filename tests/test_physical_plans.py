"""Tests for the physical plan properties that let queries scale to large and skewed tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from skytally.operators.records import records_to_positions
from skytally.plans.index import QUERIES
from skytally.sizing import broadcast_if_small
from skytally.sources.datasets import read_history, read_table, table_path
from skytally.sources.flight_table import append_flights
from tests.building import list_data_files


def get_final_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def cautious(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    return session


def test_leaderboard_prunes_columns_and_pushes_down_filters(cautious, small_data):
    plan = get_final_plan(QUERIES["q1_busiest_airline"](cautious, small_data))
    assert "ReadSchema: struct<aircraft_id:string,airline_name:string,day:date>" in plan
    assert re.search(r"PushedFilters: \[.*Not\(EqualTo\(airline_name,null\)\)", plan)


def test_latest_row_selection_prunes_unused_trailing_columns(cautious, small_data):
    plan = get_final_plan(QUERIES["q5_1_top_manufacturer"](cautious, small_data))
    assert (
        "ReadSchema: struct<aircraft_id:string,aircraft_code:string,time:double,day:date>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["enrich_flights", "join_continent", "join_fleet", "enrich_as_of_poll"]
)
def test_small_lookup_tables_are_broadcast_to_avoid_shuffle(cautious, small_data, name):
    assert set(
        re.findall(r"\w+Join", get_final_plan(QUERIES[name](cautious, small_data)))
    ) == {"BroadcastHashJoin"}


def test_lookup_table_over_size_limit_is_not_broadcast(cautious, small_data):
    airports_df = broadcast_if_small(
        read_table(cautious, small_data, "airports"), limit_bytes=1000
    )
    joined_df = read_history(cautious, small_data).join(
        airports_df, F.expr("origin_airport_iata = iata")
    )
    assert "Broadcast" not in get_final_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_airport",
        "infer_missing_airports",
        "close_encounters",
        "connection_options",
        "collector_outages",
    ],
)
def test_spatial_and_range_queries_avoid_nested_loop_joins_and_python_udfs(
    cautious, small_data, name
):
    assert not re.search(
        "NestedLoop|Cartesian|Python|Pandas",
        get_final_plan(QUERIES[name](cautious, small_data)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "flight_summaries",
        "position_jumps",
        "resample_tracks",
        "peak_concurrent_flights",
        "ingest_lag",
    ],
)
def test_sliced_windows_scan_source_table_once(cautious, small_data, name):
    result_df = QUERIES[name](cautious, small_data)
    result_df.collect()
    assert get_final_plan(result_df).count("FileScan") == 1


def test_json_parsing_is_not_duplicated_in_downstream_filters(spark, small_data):
    positions_df = records_to_positions(
        spark.read.parquet(table_path(small_data, "topic_records"))
    )
    plan = get_final_plan(
        positions_df.where("day IS NOT NULL AND airline_name != 'null'")
    )
    parsing_operators = [
        line.split()[1] for line in plan.splitlines() if "from_json" in line
    ]
    assert parsing_operators == ["Generate", "Generate"] and "Exchange" not in plan


def test_skewed_partition_of_large_table_is_written_by_multiple_tasks(
    cautious, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("skytally.sizing.SMALL_BYTES", 0)
    cautious.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    partition_values = {
        "day": F.lit("2022-10-29").cast("date"),
        "hour": F.lit(1),
        "quarter": F.lit(0),
    }
    repartitioned_df = (
        read_history(cautious, small_data)
        .withColumns(partition_values)
        .repartition(8)
        .checkpoint()
    )
    append_flights(repartitioned_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) > 1


def test_infer_missing_airports_runs_without_codegen_fallback(spark, medium_data):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    assert QUERIES["infer_missing_airports"](session, medium_data).collect()
