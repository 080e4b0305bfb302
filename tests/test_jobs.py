"""Tests for batch job outputs and rerun behavior."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.jobs import (
    airport_history,
    chain,
    cleaning,
    collect,
    daily,
    reconcile,
    upkeep,
)
from skytally.plans import lookups_sql
from skytally.schemas import FLIGHT_TABLE, PARTITION_COLUMNS, STORED_FLIGHTS
from skytally.sources.datasets import read_table
from skytally.sources.flight_table import (
    append_flights,
    read_flight_table,
    register_flight_table,
)
from skytally.sources.snapshots import read_snapshots
from tests.building import (
    NOON,
    make_arrow_table,
    list_data_files,
    write_dump,
    make_poll,
    position,
    record,
    table,
    write_data_folder,
)
from tests.comparing import assert_matches_sql, assert_same_rows

SATURDAY = date(2022, 10, 29)
SUNDAY = date(2022, 10, 30)
AIRPORT = {
    "name": 'O\'Hare "É"',
    "iata": "AAA",
    "icao": None,
    "lat": 0.0,
    "lon": 0.0,
    "country": "Ayland",
    "alt": 3,
}


@pytest.fixture(autouse=True)
def large_table_plans(monkeypatch):
    """Force the large-table query plans, which the named query tests do not cover."""
    monkeypatch.setattr("skytally.sizing.SMALL_BYTES", 0)


@pytest.fixture
def dumps(tmp_path):
    dumps_dir = tmp_path / "dumps"
    write_dump(dumps_dir, "airlines", [{"seq": 1, "icao": "AUR", "name": "Aurora"}])
    write_dump(
        dumps_dir,
        "airports",
        [AIRPORT | {"seq": 1}, AIRPORT | {"seq": 2, "iata": "BBB", "lon": 1.0}],
    )
    write_dump(
        dumps_dir,
        "flights",
        [make_poll("A", NOON, airline_icao="AUR", origin_airport_iata="AAA")] * 2,
    )
    return dumps_dir


@pytest.fixture
def weekend(spark, tmp_path):
    """Write a flight table with one flight on Saturday and one on Sunday, and return its path."""
    rows = [
        position("a", NOON, airline_name="aurora"),
        position("b", NOON + 86400, airline_name="aurora"),
    ]
    append_flights(table(spark, "flight_history", rows), str(tmp_path / "table"))
    return str(tmp_path / "table")


def test_collector_writes_valid_json_once_per_poll(spark, dumps, tmp_path):
    snapshots_dir = tmp_path / "snapshots"
    collect.collect_snapshots(spark, str(dumps), str(snapshots_dir))
    (file,) = list_data_files(snapshots_dir)
    first, second = map(json.loads, file.read_text(encoding="utf-8").splitlines())
    assert file.parent.name == "snapshot=2022-10-29_120000"
    assert first == second and first["airline_name"] == "Aurora"
    assert (first["origin_airport_iata"], first["destination_airport_iata"]) == (
        AIRPORT,
        None,
    )

    write_dump(dumps, "flights", [make_poll("B", NOON + 5)], "later")
    collect.collect_snapshots(spark, str(dumps), str(snapshots_dir))
    assert file.exists()
    assert [
        new_file.parent.name for new_file in list_data_files(snapshots_dir) - {file}
    ] == ["snapshot=2022-10-29_120005"]


def test_collector_merges_poll_split_across_files(spark, dumps, tmp_path):
    collect.collect_snapshots(spark, str(dumps), f"{tmp_path}/snapshots")
    write_dump(dumps, "flights", [make_poll("B", NOON)], "rest")
    collect.collect_snapshots(spark, str(dumps), f"{tmp_path}/snapshots")
    snapshots_df = read_snapshots(spark, f"{tmp_path}/snapshots").select(
        "snapshot", "aircraft_id"
    )
    assert_same_rows(
        snapshots_df.collect(),
        [("2022-10-29_120000", aircraft_id) for aircraft_id in "AAB"],
    )


def test_pipeline_rerun_ingests_only_new_polls(spark, dumps, tmp_path):
    def run_pipeline():
        return chain.run_leaderboard_pipeline(
            spark, str(dumps), str(tmp_path / "chain")
        ).collect()

    assert_same_rows(run_pipeline(), [(SATURDAY, "aurora", 2, 1, None)])
    route_fields = {"origin_airport_iata": "AAA", "destination_airport_iata": "BBB"}
    write_dump(
        dumps,
        "flights",
        [make_poll("a", NOON + 5, airline_icao="AUR", **route_fields)],
        "later",
    )
    (dumps / "flights" / "dump.json").write_text(
        "made up for the test: reading this again would fail"
    )
    assert_same_rows(run_pipeline(), [(SATURDAY, "aurora", 3, 1, 111.31709969)])


def test_pipeline_handles_one_megabyte_row(spark, dumps, tmp_path):
    write_dump(
        dumps,
        "flights",
        [make_poll("long", NOON, airline_icao="AUR", callsign="x" * 10**6)],
        "more",
    )
    leaderboard_df = chain.run_leaderboard_pipeline(
        spark, str(dumps), str(tmp_path / "chain")
    )
    assert_same_rows(leaderboard_df.collect(), [(SATURDAY, "aurora", 3, 2, None)])


def test_reconciliation_detects_offsetting_missing_and_duplicate_rows(spark, tmp_path):
    def make_json_line(aircraft_id):
        return json.dumps({"aircraft_id": aircraft_id, "time": NOON})

    polls = [
        make_poll("Lost", NOON),
        make_poll("twice", NOON),
        make_poll("stale", NOON),
        make_poll("stale", NOON, NOON + 5),
    ]
    lines = [
        {"line": text}
        for text in (*map(make_json_line, ("LOST", "twice", "stale", "stale")), "{")
    ]
    published_ids = ("twice", "twice", "stale", "stale")
    stages = {
        "flight_polls": polls,
        "snapshot_lines": lines,
        "topic_records": [
            record(offset, make_json_line(aircraft_id))
            for offset, aircraft_id in enumerate(published_ids)
        ],
        "flight_history": [
            position(aircraft_id, NOON) for aircraft_id in published_ids
        ],
    }
    report_df = reconcile.reconcile_stages(
        *(table(spark, *stage) for stage in stages.items()), f"{tmp_path}/differences"
    )
    assert report_df.filter(F.unix_seconds("polled_at") == NOON).count() == 1
    poll_counts = (4, 4, 4, 4, 0, 0, 1, 1, 0, 0)
    unmatched_counts = (0, 1, 0, 0, 0, 1, 1, 0, 0, 0)
    assert_same_rows(
        report_df.drop("polled_at").collect(), [poll_counts, unmatched_counts]
    )
    differences_df = spark.read.parquet(f"{tmp_path}/differences").drop(
        "time", "polled_at"
    )
    assert_same_rows(
        differences_df.collect(),
        [("lost", 1, 1, 0, 0), ("twice", 1, 1, 2, 2), (None, 0, 1, 0, 0)],
    )


def test_backfill_is_idempotent_and_preserves_other_partitions(
    spark, weekend, tmp_path
):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "saved.json").write_text(
        f"{{'aircraft_id': 'C', 'time': {NOON + 900}}}\n\n"
    )
    (archive_dir / "saved.json.tmp").write_text("{'aircraft_id': 'unfinished'}\n")
    for _ in range(2):
        upkeep.backfill_snapshots(spark, str(archive_dir), weekend)
    stored_df = read_flight_table(spark, weekend).select("aircraft_id", "quarter")
    assert_same_rows(stored_df.collect(), [("a", 0), ("b", 0), ("c", 15), (None, None)])


def test_compaction_drops_only_exact_duplicates_and_keeps_old_files(spark, tmp_path):
    for speed in (1.0, 1.0, None):
        rows = [position("a", NOON, ground_speed=speed), position(None, None)]
        append_flights(table(spark, "flight_history", rows), str(tmp_path))
    files_before = list_data_files(tmp_path)
    distinct_rows = read_flight_table(spark, str(tmp_path)).distinct().collect()

    report_df = upkeep.compact_table(spark, str(tmp_path), drop_duplicates=True)
    assert_same_rows(
        report_df.collect(),
        [(SATURDAY, 14, 0, 3, 2, 1, 1), (None, None, None, 3, 1, 0, 1)],
    )
    assert files_before < list_data_files(tmp_path)

    upkeep.compact_table(spark, str(tmp_path), drop_duplicates=True)
    assert_same_rows(read_flight_table(spark, str(tmp_path)).collect(), distinct_rows)


def test_daily_report_prunes_other_day_partitions(spark, weekend, tmp_path):
    (file,) = tmp_path.glob(f"table/*/day={SATURDAY}/*/*/part-*")
    file.write_text("made up for the test: not Parquet")
    report_df = daily.build_daily_report(spark, weekend, SUNDAY).select(
        "question", "position", "count", "aircraft_id"
    )
    assert_same_rows(report_df.collect(), [("q1", 1, 1, None), ("q3", 1, None, "b")])


def test_publish_overwrites_only_requested_days(spark, weekend, empty_data, tmp_path):
    results_dir = tmp_path / "results"
    daily.publish_daily_answers(spark, weekend, empty_data, str(results_dir))
    saturday_files = {
        file
        for file in list_data_files(results_dir)
        if file.parent.name == f"day={SATURDAY}"
    }

    late_rows = [
        position("c", time, airline_name="aurora") for time in (NOON, NOON + 86400)
    ]
    append_flights(table(spark, "flight_history", late_rows), weekend)
    daily.publish_daily_answers(spark, weekend, empty_data, str(results_dir), [SUNDAY])
    leaderboard_df = daily.read_answer(spark, str(results_dir), daily.LEADERBOARD)
    assert_same_rows(
        leaderboard_df.collect(), [(SATURDAY, "aurora", 1), (SUNDAY, "aurora", 2)]
    )
    assert saturday_files and saturday_files < list_data_files(results_dir)


def test_republishing_empty_result_clears_previous_result(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    results_dir = f"{tmp_path}/results"
    append_flights(
        table(spark, "flight_history", [position("a", NOON, aircraft_code="m1")]),
        table_dir,
    )
    for manufacturer, expected in (
        ("Wingworks", [(SATURDAY, "Wingworks", 1)]),
        (None, []),
    ):
        (tmp_path / str(manufacturer)).mkdir()
        models = [{"seq": 1, "aircraft_code": "M1", "manufacturer": manufacturer}]
        lookup_dir = write_data_folder(
            tmp_path / str(manufacturer), aircraft_models=models
        )
        daily.publish_daily_answers(spark, table_dir, lookup_dir, results_dir)
        assert_same_rows(
            daily.read_answer(spark, results_dir, "q5_1_top_manufacturer").collect(),
            expected,
        )


def test_refresh_updates_only_days_with_new_records(spark, weekend, tmp_path):
    results_dir = tmp_path / "results"
    daily.refresh_leaderboard(spark, weekend, str(results_dir))
    sunday_files = list_data_files(results_dir / daily.LEADERBOARD / f"day={SUNDAY}")
    late_records_df = table(
        spark,
        "topic_records",
        [record(1, {"aircraft_id": "C", "airline_name": "AURORA", "time": NOON})],
    )
    for _ in range(2):
        assert daily.refresh_changed_days(
            late_records_df, weekend, str(results_dir)
        ) == [SATURDAY]
        leaderboard_df = daily.read_answer(spark, str(results_dir), daily.LEADERBOARD)
        assert_same_rows(
            leaderboard_df.collect(), [(SATURDAY, "aurora", 2), (SUNDAY, "aurora", 1)]
        )
        assert read_flight_table(spark, weekend).count() == 3
    assert sunday_files and sunday_files < list_data_files(results_dir)


def test_registered_table_includes_new_partitions_and_resolves_columns_by_name(
    spark, weekend, tmp_path
):
    register_flight_table(spark, "weekend", weekend)
    assert dict(spark.table("weekend").dtypes) == {
        field.name: field.dataType.simpleString() for field in STORED_FLIGHTS
    }
    assert spark.table("weekend").count() == 2

    partition_dir = (
        tmp_path / "table" / "load=foreign" / "day=2022-11-01" / "hour=3" / "quarter=45"
    )
    partition_dir.mkdir(parents=True)
    reversed_columns = [
        name for name in reversed(FLIGHT_TABLE.names) if name not in PARTITION_COLUMNS
    ]
    pq.write_table(
        make_arrow_table("flight_history", [position("z", 1)]).select(reversed_columns),
        partition_dir / "foreign.parquet",
    )
    assert spark.table("weekend").count() == 2
    append_flights(table(spark, "flight_history", []), weekend, "foreign")
    assert_same_rows(
        spark.sql("SELECT aircraft_id, hour FROM weekend").collect(),
        [("a", 14), ("b", 13), ("z", 3)],
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily.build_daily_report(spark, str(tmp_path / "misspelt"), SUNDAY)


def test_every_line_is_either_clean_or_quarantined(spark, awkward_data, tmp_path):
    lines_df = read_table(spark, awkward_data, "snapshot_lines")
    cleaning.quarantine_lines(lines_df, str(tmp_path / "lines"))
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/lines/verdict={name}")
        for name in ("clean", "quarantine")
    )
    assert {row["status"] for row in clean_df.collect()} == {"ok"}
    assert {row["status"] for row in quarantined_df.collect()} == {
        "blank",
        "malformed",
        "incomplete",
    }
    assert_same_rows(
        clean_df.union(quarantined_df).drop("status").collect(), lines_df.collect()
    )


def test_airport_listing_merge_is_idempotent(spark, awkward_data, tmp_path):
    fetches_df = read_table(spark, awkward_data, "airport_fetches")
    airport_history.merge_airport_listings(
        fetches_df.filter(F.unix_seconds("fetched_at") <= NOON + 60), str(tmp_path)
    )
    airport_history.merge_airport_listings(fetches_df, str(tmp_path))
    files_before = list_data_files(tmp_path)
    airport_history.merge_airport_listings(fetches_df, str(tmp_path))
    assert list_data_files(tmp_path) == files_before
    history_df = airport_history.read_airport_history(spark, str(tmp_path))
    assert_matches_sql(history_df, lookups_sql.AIRPORT_LISTING_HISTORY, awkward_data)
