"""Tests for streaming ingestion, backfill, compaction, repair, expiry and SQL access on a shared flight table."""

import json
import shutil
from datetime import date

import pytest

from skytally.jobs import daily, expiry, upkeep
from skytally.sources import catalog, folders, ledger
from skytally.sources.flight_table import (
    append_flights,
    read_flight_table,
    register_flight_table,
    list_unused_folders,
)
from skytally.sources.topic import FolderTopic
from skytally.streaming.ingest import ingest_topic, get_topic_progress
from skytally.streaming.runs import Run, await_queries
from tests.building import NOON, list_data_files, position, record, table
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

SATURDAY = date(2022, 10, 29)
SUNDAY = date(2022, 10, 30)
DAY_S = 86400


class FlightTableHarness:
    """Test harness for a flight table and its input sources. Reports are (aircraft_id, time) pairs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.table = str(folder / "table")
        self.offset = 0

    def append(self, *reports):
        rows = [
            position(aircraft_id, time, airline_name="aurora")
            for aircraft_id, time in reports
        ]
        append_flights(table(self.spark, "flight_history", rows), self.table)

    def publish(self, *reports, partition=0):
        messages = _make_messages(reports)
        rows = [
            record(self.offset + n, message) | {"topic_partition": partition}
            for n, message in enumerate(messages)
        ]
        self.offset += len(rows)
        table(self.spark, "traced_records", rows).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.folder}/topic")

    def stream(self, **options):
        records_df = FolderTopic(f"{self.folder}/topic", **options).subscribe(
            self.spark
        )
        await_queries(
            ingest_topic(records_df, self.table, Run(f"{self.folder}/progress"))
        )

    def archive(self, name, *reports):
        (self.folder / name).mkdir(exist_ok=True)
        lines = map(json.dumps, _make_messages(reports))
        (self.folder / name / "lines.json").write_text("\n".join(lines))
        return str(self.folder / name)

    def assert_holds(self, *reports):
        stored_df = read_flight_table(self.spark, self.table).select(
            "aircraft_id", "time"
        )
        assert_same_rows(stored_df.collect(), _with_float_times(reports))


def _make_messages(reports):
    return [
        {"aircraft_id": aircraft_id, "time": time, "airline_name": "Aurora"}
        for aircraft_id, time in reports
    ]


def _with_float_times(reports):
    return [(aircraft_id, time and float(time)) for aircraft_id, time in reports]


@pytest.fixture
def site(spark, tmp_path):
    return FlightTableHarness(spark, tmp_path)


@pytest.fixture
def stop_after_one_day(monkeypatch):
    """Return a helper that interrupts the next write after it commits one day to the ledger."""

    def inject_interrupt():
        commits, original_record = [], ledger.record

        def record_once(*args):
            if commits:
                monkeypatch.undo()
                raise KeyboardInterrupt
            commits.append(original_record(*args))

        monkeypatch.setattr(ledger, "record", record_once)
        return pytest.raises(KeyboardInterrupt)

    return inject_interrupt


def test_jobs_share_table_without_data_loss_or_duplication(spark, site, tmp_path):
    results_path = f"{tmp_path}/results"
    site.append(("a", NOON), ("a", NOON), (None, None))
    table_names = daily.register_tables(spark, site.table, results_path, "shared_")
    site.publish(("b", NOON))
    site.stream()
    saturday_archive = site.archive("saturday", ("c", NOON), ("c", NOON + 1))
    upkeep.backfill_snapshots(spark, saturday_archive, site.table)
    upkeep.backfill_snapshots(
        spark, site.archive("sunday", ("d", NOON + DAY_S), ("late", NOON)), site.table
    )
    assert {
        row["files_after"] for row in upkeep.compact_table(spark, site.table).collect()
    } == {1}
    site.publish(("e", NOON + DAY_S))
    site.stream()
    upkeep.backfill_snapshots(
        spark, site.archive("saturday", ("c", NOON), ("c", NOON + 2)), site.table
    )
    daily.refresh_changed_days(
        FolderTopic(f"{tmp_path}/topic").read(spark), site.table, results_path
    )

    expected = [
        ("a", NOON),
        ("a", NOON),
        (None, None),
        ("b", NOON),
        ("c", NOON),
        ("c", NOON + 2),
        ("late", NOON),
    ]
    expected += [("d", NOON + DAY_S), ("e", NOON + DAY_S)]
    site.assert_holds(*expected)
    other_session = spark.newSession()
    assert_same_rows(
        other_session.sql("SELECT aircraft_id, time FROM shared_flights").collect(),
        _with_float_times(expected),
    )
    leaderboard_df = other_session.sql(
        "SELECT day, count FROM shared_q1_busiest_airline"
    )
    assert_same_rows(leaderboard_df.collect(), [(SATURDAY, 4), (SUNDAY, 2)])
    assert (
        daily.build_daily_report(spark, site.table, SUNDAY)
        .filter("question = 'q1'")
        .first()["count"]
        == 2
    )

    daily.register_tables(spark, site.table, results_path, "shared_")
    assert {
        row["tableName"] for row in spark.sql("SHOW TABLES LIKE 'shared_*'").collect()
    } == set(table_names.values())
    assert spark.table("shared_flights").count() == len(expected)


def test_backfill_of_unchanged_archive_scans_table_once_and_rewrites_nothing(
    spark, site
):
    other_reports = [(f"other{n}", NOON) for n in range(50)]
    archived_reports = [("a", NOON), ("a", NOON), (None, NOON + 900), ("untimed", None)]
    site.append(*other_reports)
    archive_path = site.archive("archive", *archived_reports)
    upkeep.backfill_snapshots(spark, archive_path, site.table)
    upkeep.compact_table(spark, site.table)
    files_before = list_data_files(site.folder)
    with stages_run(spark) as stages:
        upkeep.backfill_snapshots(spark, archive_path, site.table)
    assert sum(stage.inputRecords() for stage in stages) < 2 * len(other_reports)
    assert list_data_files(site.folder) == files_before
    site.assert_holds(*other_reports, *archived_reports)


def test_backfill_rewrites_only_changed_partitions(spark, site):
    other_reports = [("other", NOON), (None, None)]
    unchanged_report = ("steady", NOON + 1800)
    site.append(*other_reports)
    upkeep.backfill_snapshots(
        spark,
        site.archive("archive", unchanged_report, ("a", NOON), ("gone", NOON + 900)),
        site.table,
    )
    upkeep.compact_table(spark, site.table)
    (unchanged_file,) = (
        file
        for file in read_flight_table(spark, site.table).inputFiles()
        if "quarter=30" in file
    )
    for reports in (
        [("a", NOON), ("a", NOON), ("untimed", None), ("new", NOON + DAY_S)],
        [(None, NOON), (None, NOON), (None, None)],
        [],
    ):
        upkeep.backfill_snapshots(
            spark, site.archive("archive", unchanged_report, *reports), site.table
        )
        site.assert_holds(*other_reports, unchanged_report, *reports)
        assert unchanged_file in read_flight_table(spark, site.table).inputFiles()
    upkeep.backfill_snapshots(spark, site.archive("archive"), site.table)
    site.assert_holds(*other_reports)


def test_backfill_is_idempotent_after_removing_unused_folders(spark, site):
    site.append(("a", NOON))
    archive_path = site.archive("archive", ("b", NOON))
    upkeep.backfill_snapshots(spark, archive_path, site.table)
    upkeep.compact_table(spark, site.table)
    for folder in list_unused_folders(spark, site.table):
        shutil.rmtree(folder)
    upkeep.backfill_snapshots(spark, archive_path, site.table)
    site.assert_holds(("a", NOON), ("b", NOON))


def test_backfill_rerun_detects_value_moved_to_adjacent_column(spark, site):
    archive_path = site.archive("archive")
    for field in ("latitude", "longitude"):
        (site.folder / "archive" / "lines.json").write_text(
            json.dumps({"time": NOON, field: 5.0})
        )
        upkeep.backfill_snapshots(spark, archive_path, site.table)
    assert read_flight_table(spark, site.table).select(
        "current_lat", "current_lon"
    ).collect() == [(None, 5.0)]


def test_backfill_rerun_resumes_after_interrupt_and_restores_dropped_rows(
    spark, site, stop_after_one_day
):
    reports = [("a", NOON), ("a", NOON), ("b", NOON + DAY_S)]
    archive_path = site.archive("archive", *reports)
    register_flight_table(spark, "stopped_flights", site.table)
    with stop_after_one_day():
        upkeep.backfill_snapshots(spark, archive_path, site.table)
    upkeep.backfill_snapshots(spark, archive_path, site.table)
    assert_same_rows(
        spark.sql("SELECT aircraft_id, time FROM stopped_flights").collect(),
        _with_float_times(reports),
    )
    upkeep.compact_table(spark, site.table, drop_duplicates=True)
    upkeep.backfill_snapshots(spark, archive_path, site.table)
    site.assert_holds(*reports)


def test_reading_one_day_does_not_list_other_partitions(spark, site, monkeypatch):
    site.append(("a", NOON), ("b", NOON + DAY_S))
    listed_folders, list_names = [], folders.names
    monkeypatch.setattr(
        folders,
        "names",
        lambda session, folder: listed_folders.append(folder)
        or list_names(session, folder),
    )
    files = read_flight_table(spark, site.table, [SUNDAY]).inputFiles()
    assert files and all(f"day={SUNDAY}" in path for path in (*listed_folders, *files))


def test_ingest_reads_backlog_in_bounded_batches_and_new_partition_from_earliest_offset(
    spark, site, tmp_path
):
    site.publish(("a", NOON), ("a", None))
    site.stream()
    site.publish(("b", NOON + 5))
    site.offset = 0
    site.publish(("A", NOON), partition=3)
    site.stream(batch_bytes=1)
    assert len(list(tmp_path.glob("table/load=stream-*"))) == 3
    progress_df = get_topic_progress(spark, site.table)
    assert_same_rows(
        progress_df.collect(), [(0, 3, 0, 2, 1, 2, NOON + 5), (3, 1, 0, 0, 0, 1, NOON)]
    )


def test_interrupted_compaction_preserves_rows(spark, site, stop_after_one_day):
    reports = [("a", NOON), ("b", NOON + DAY_S)]
    site.append(*reports)
    site.append(*reports)
    with stop_after_one_day():
        upkeep.compact_table(spark, site.table)
    site.assert_holds(*reports * 2)
    upkeep.compact_table(spark, site.table)
    site.assert_holds(*reports * 2)
    live_files = read_flight_table(spark, site.table).inputFiles()
    unused_folders = list_unused_folders(spark, site.table)
    assert (
        len(live_files) == 2
        and len(unused_folders) == 4
        and not any(folder in file for folder in unused_folders for file in live_files)
    )


def test_repair_rewrites_only_inconsistent_partitions_and_resumes_after_interrupt(
    spark, site, stop_after_one_day
):
    site.append(
        ("doubled", NOON),
        ("doubled", NOON),
        ("unarchived", NOON),
        ("sound", NOON + 900),
        (None, None),
    )
    archived_reports = [
        ("doubled", NOON),
        ("sound", NOON + 900),
        ("lost", NOON + DAY_S),
        ("lost", NOON + DAY_S),
    ]
    archive_path = site.archive("archive", *archived_reports, ("untimed", None))
    intact_files = {
        file
        for file in read_flight_table(spark, site.table).inputFiles()
        if "quarter=0" not in file
    }
    with stop_after_one_day():
        upkeep.repair_table(spark, site.table, archive_path)
    upkeep.repair_table(spark, site.table, archive_path)
    site.assert_holds(*archived_reports, ("unarchived", NOON), (None, None))
    assert len(intact_files) == 2 and intact_files < set(
        read_flight_table(spark, site.table).inputFiles()
    )

    files_before = list_data_files(site.folder)
    assert (
        not upkeep.repair_table(spark, site.table, archive_path)
        .filter("rows_removed + rows_added > 0")
        .count()
    )
    assert list_data_files(site.folder) == files_before


def test_expiry_handles_interrupts_reruns_and_late_data(
    spark, site, stop_after_one_day
):
    archive_path = f"{site.folder}/expired"
    site.append(
        ("a", NOON - DAY_S),
        ("b", NOON),
        ("b", NOON + 9),
        ("c", NOON + DAY_S),
        (None, None),
    )

    def build_inventory():
        return expiry.build_daily_inventory(spark, site.table, archive_path)

    totals_before = build_inventory().drop("live_rows", "archive_rows").collect()
    with stop_after_one_day():
        expiry.expire_old_days(spark, site.table, archive_path, SUNDAY, keep_days=1)
    assert_same_rows(
        build_inventory().drop("live_rows", "archive_rows").collect(), totals_before
    )
    assert (
        len(
            expiry.expire_old_days(spark, site.table, archive_path, SUNDAY, keep_days=1)
        )
        == 1
    )
    assert (
        expiry.expire_old_days(spark, site.table, archive_path, SUNDAY, keep_days=1)
        == []
    )

    site.append(("late", NOON + 5))
    assert expiry.expire_old_days(
        spark, site.table, archive_path, SUNDAY, keep_days=1
    ) == [SATURDAY]
    site.assert_holds(("c", NOON + DAY_S), (None, None))
    assert tuple(build_inventory().filter(f"day = '{SATURDAY}'").first()) == (
        SATURDAY,
        0,
        2,
        3,
        2,
        NOON,
        NOON + 9,
    )


def test_rejects_appending_to_plain_parquet_and_replacing_managed_table(
    spark, site, tmp_path
):
    flights_df = table(spark, "flight_history", [position("a", NOON)])
    flights_df.write.parquet(f"{tmp_path}/plain")
    assert read_flight_table(spark, f"{tmp_path}/plain").count() == 1
    with pytest.raises(ValueError, match="plain files"):
        append_flights(flights_df, f"{tmp_path}/plain")

    flights_df.write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_flight_table(spark, "precious", site.table)
    assert (
        spark.table("precious").count() == 1
        and catalog.find_tables_by_location(spark, site.table) == []
    )
