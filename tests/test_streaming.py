"""Tests for streaming jobs across micro-batches, restarts and crash recovery."""

import json
import os
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skytally.jobs.collect import keep_collecting
from skytally.plans import live, live_sql
from skytally.schemas import TABLES
from skytally.sources.datasets import read_table
from skytally.sources.dumps import read_dump
from skytally.sources.flight_table import read_flight_table, register_flight_table
from skytally.sources.folders import read_folder
from skytally.sources.topic import FolderTopic, KafkaTopic, open_topic
from skytally.streaming import (
    arrivals,
    boards,
    contact,
    ingest,
    movements,
    proximity,
    ship,
    windows,
)
from skytally.streaming.feed import END_OF_FEED_S
from skytally.streaming.replay import split_by_range, replay
from skytally.streaming.runs import Run, await_queries
from skytally.streaming.tables import (
    COMPACT_EVERY,
    BatchRun,
    PeriodTable,
    UpsertTable,
    plan_compaction,
    select_live_runs,
)
from tests.building import (
    NOON,
    make_arrow_table,
    list_data_files,
    to_utc_datetime,
    write_dump,
    make_poll,
    record,
    table,
)
from tests.comparing import assert_matches_sql, assert_same_rows

END_OF_FEED_POLL = make_poll(None, None, END_OF_FEED_S)


class MicroBatchRunner:
    """Runs a streaming job one micro-batch at a time, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, folder, job, table="flight_polls"):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.table = table
        self.output = str(folder / "output")
        self.progress = folder / "progress"
        self.sent = 0
        (folder / "feed").mkdir()

    def send(self, *rows):
        self.sent += 1
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / "feed" / f"{self.sent}.parquet",
        )
        self.restart()

    def restart(self):
        stream_df = self.spark.readStream.schema(TABLES[self.table]).parquet(
            str(self.folder / "feed")
        )
        await_queries(self.job(stream_df, self.output, Run(str(self.progress))))

    def repeat_last_batch(self):
        """Restart from a copy of the checkpoint without its last commit, simulating a crash just before that commit."""
        last_batch_id = str(
            max(int(commit.name) for commit in self.progress.glob("*/commits/[0-9]*"))
        )
        self.progress = shutil.copytree(
            self.progress,
            self.folder / f"progress after {self.sent}",
            ignore=lambda folder, _: (
                [last_batch_id, f".{last_batch_id}.crc"]
                if folder.endswith("commits")
                else []
            ),
        )
        self.restart()

    def read(self, schema):
        return read_folder(self.spark, self.output, schema).collect()


def test_streaming_collector_does_not_duplicate_polls_on_retry(spark, tmp_path):
    for kind in ("airlines", "airports"):
        write_dump(tmp_path, kind, [])
    runner = MicroBatchRunner(
        spark, tmp_path, partial(keep_collecting, dumps=str(tmp_path))
    )
    runner.send(make_poll("a", NOON))
    runner.send(make_poll("a", NOON + 5))
    files = list_data_files(tmp_path / "output")
    runner.repeat_last_batch()
    assert len(files) == 2 and list_data_files(tmp_path / "output") == files


def test_shipper_publishes_each_file_once_and_quarantines_oversized_lines(
    spark, tmp_path
):
    snapshots_dir = tmp_path / "snapshots"
    topic = FolderTopic(str(tmp_path / "topic"))
    snapshots_dir.mkdir()
    run_config = Run(f"{tmp_path}/progress")
    # The malformed lines are synthetic test data.
    max_size_line = "é" * (ship.MAX_LINE_BYTES // 2)
    for name, text in (
        ("flight_data_2022-10-29_120000.json", "{'a': 1}\n"),
        ("more.json", f"{max_size_line}\n{max_size_line}!\n"),
    ):
        (snapshots_dir / name).write_text(text, encoding="utf-8")
        await_queries(
            ship.ship_snapshots(
                spark, str(snapshots_dir), topic, f"{tmp_path}/oversized", run_config
            )
        )

    first, second = (
        json.loads(row["value"])
        for row in topic.read(spark).orderBy("record_offset").collect()
    )
    assert first == {"@timestamp": "2022-10-29T12:00:00.000Z", "message": "{'a': 1}"}
    assert second["message"] == max_size_line and set(second) == {"message", "error"}
    assert [
        row["line"] for row in spark.read.parquet(f"{tmp_path}/oversized").collect()
    ] == [f"{max_size_line}!"]


def test_restored_old_file_is_shipped_once_with_unique_offsets(spark, tmp_path):
    snapshots_dir = tmp_path / "snapshots"
    topic = FolderTopic(str(tmp_path / "topic"))
    snapshots_dir.mkdir()
    for name, mtime in (
        ("new", NOON),
        ("restored", NOON - 400 * 86400),
        ("restored", NOON - 400 * 86400),
    ):
        (snapshots_dir / f"{name}.json").write_text("{}\n{}\n")
        os.utime(snapshots_dir / f"{name}.json", (mtime, mtime))
        await_queries(
            ship.ship_snapshots(
                spark, str(snapshots_dir), topic, None, Run(f"{tmp_path}/progress")
            )
        )
    offsets = [row["record_offset"] for row in topic.read(spark).collect()]
    assert len(offsets) == len(set(offsets)) == 4


def test_parses_topic_uris():
    topic = open_topic(
        "kafka://one:9092,two:9092/flights?startingOffsets=earliest&minPartitions=64"
    )
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "flights",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "50000000",
        "minPartitions": "64",
    }
    assert (
        KafkaTopic("one:9092", "flights").writer_options()["kafka.compression.type"]
        == "gzip"
    )
    assert open_topic("hdfs://cluster/topic") == FolderTopic("hdfs://cluster/topic")
    assert open_topic("topic?batchBytes=1000") == FolderTopic("topic", batch_bytes=1000)


def test_ingestion_is_exactly_once_and_partitions_late_records_by_event_time(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, ingest.ingest_topic, "topic_records")
    runner.send(record(1, {"aircraft_id": "A", "time": NOON}))
    register_flight_table(spark, "ingested", runner.output)
    runner.send(
        record(2, {"aircraft_id": "late", "time": NOON - 86400}),
        record(3, {"time": 1e300}),
        record(4, "{"),
    )
    runner.repeat_last_batch()
    runner.restart()

    committed_dir = next(tmp_path.glob("output/load=*-1"))
    shutil.copytree(
        committed_dir, committed_dir.with_name("load=of-an-unfinished-write")
    )
    expected = [
        ("a", date(2022, 10, 29)),
        ("late", date(2022, 10, 28)),
        (None, None),
        (None, None),
    ]
    assert_same_rows(
        spark.sql("SELECT aircraft_id, day FROM ingested").collect(), expected
    )
    assert read_flight_table(spark, runner.output, [date(2022, 10, 28)]).count() == 1


def test_enrichment_reloads_reference_data_without_restart(spark, tmp_path):
    dumps_dir = tmp_path / "dumps"
    output_dir = str(tmp_path / "output")
    write_dump(dumps_dir, "airports", [])
    (dumps_dir / "flights").mkdir()
    polls_df = read_dump(spark, str(dumps_dir), "flights", streaming=True)
    run_config = Run(f"{tmp_path}/progress", "0.1 seconds")
    (query,) = ingest.enrich_polls(
        polls_df,
        output_dir,
        run_config,
        lambda session, kind: read_dump(session, str(dumps_dir), kind),
    )
    try:
        for name in ("Old", "Renamed"):
            write_dump(dumps_dir, "airlines", [{"seq": 1, "icao": "AUR", "name": name}])
            write_dump(
                tmp_path, "flights", [make_poll(name, NOON, airline_icao="AUR")], name
            )
            (dumps_dir / "flights" / f"{name}.json").hardlink_to(
                tmp_path / "flights" / f"{name}.json"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = (
        ingest.enriched_polls_table(output_dir)
        .read(spark)
        .select("aircraft_id", "airline_name")
    )
    assert_same_rows(stored_df.collect(), [("Old", "Old"), ("Renamed", "Renamed")])


def test_deduplicates_positions_regardless_of_lateness(spark, tmp_path):
    def make_report(offset, event_time):
        return record(offset, {"aircraft_id": "A", "time": event_time})

    runner = MicroBatchRunner(spark, tmp_path, ingest.dedupe_positions, "topic_records")
    runner.send(
        make_report(2, NOON), make_report(1, NOON), make_report(3, NOON + 10**7)
    )
    runner.send(make_report(4, NOON), make_report(5, NOON + 1))
    runner.repeat_last_batch()
    assert sorted(
        row["record_offset"]
        for row in ingest.first_reports_table(runner.output).read(spark).collect()
    ) == [1, 3, 5]


def test_leaderboard_does_not_double_count_flights(spark, tmp_path):
    def make_report(flight_id, event_time):
        return record(
            event_time,
            {"aircraft_id": flight_id, "airline_name": "Aurora", "time": event_time},
        )

    runner = MicroBatchRunner(
        spark, tmp_path, boards.track_leaderboard, "topic_records"
    )
    runner.send(make_report("A", NOON + 9), make_report(None, NOON))
    runner.send(
        make_report("a", NOON + 1),
        make_report(None, NOON + 2),
        make_report("b", NOON + 3),
        make_report("a", NOON - 86400),
    )
    runner.repeat_last_batch()
    expected = [
        (date(2022, 10, 29), "aurora", 3, NOON + 9),
        (date(2022, 10, 28), "aurora", 1, NOON - 86400),
    ]
    assert_same_rows(
        boards.live_leaderboard_table(runner.output).read(spark).collect(), expected
    )


def test_late_position_is_counted_but_does_not_overwrite_latest(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, boards.track_latest_positions)
    runner.send(make_poll("A", NOON, latitude=1.0), make_poll("b", NOON, latitude=2.0))
    runner.send(
        make_poll("a", NOON - 50, NOON + 5, latitude=3.0),
        make_poll("b", NOON + 5, latitude=4.0),
    )
    runner.repeat_last_batch()
    stored_df = (
        boards.latest_positions_table(runner.output)
        .read(spark)
        .select("aircraft_id", "latitude", "first_time", "reports")
    )
    assert_same_rows(
        stored_df.collect(), [("a", 1.0, NOON - 50, 2), ("b", 4.0, NOON, 2)]
    )


def test_upsert_table_compaction_preserves_results_and_bounds_input_files(
    spark, tmp_path
):
    totals_table = UpsertTable(
        str(tmp_path),
        "id bigint",
        lambda df: df.agg(F.sum("id").alias("id")),
        fold_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        totals_table.upsert(
            spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1), batch_id
        )
        assert totals_table.read(spark).first()[0] == int("1" * (batch_id + 1))
    assert len(totals_table.read(spark).inputFiles()) == 2


def test_compaction_bounds_read_and_write_amplification_over_many_batches():
    runs, rewritten_batches = [], 0
    for batch_id in range(3000):
        live_runs = select_live_runs(runs, before=batch_id)
        assert (
            len(live_runs) < 4 * COMPACT_EVERY
            and sum(run.last - run.first + 1 for run in live_runs) == batch_id
        )
        runs_to_compact, compacted_run = plan_compaction(live_runs, COMPACT_EVERY)
        assert runs_to_compact == live_runs[: len(runs_to_compact)]
        rewritten_batches += sum(run.last - run.first + 1 for run in runs_to_compact)
        runs += [BatchRun(batch_id, 0, batch_id), *filter(None, [compacted_run])]
    assert rewritten_batches <= 3 * 3000


def test_periods_are_compacted_independently_from_committed_batches_only(
    spark, tmp_path
):
    hourly_table = PeriodTable(
        str(tmp_path), "id bigint, hour int", "hour", fold_every=2
    )
    for batch_id, hour in ((0, 1), (1, 2), (2, 2), (3, 2), (3, 2), (5, 2), (6, 2)):
        hourly_table.write(
            spark.range(batch_id, batch_id + 1, numPartitions=1).withColumn(
                "hour", F.lit(hour)
            ),
            batch_id,
            [hour],
        )
    assert_same_rows(
        hourly_table.read(spark).collect(),
        [(0, 1), (1, 2), (2, 2), (3, 2), (5, 2), (6, 2)],
    )
    assert_same_rows(
        hourly_table.read_periods(spark, [2], before=5).select("id").collect(),
        [(1,), (2,), (3,)],
    )
    assert (
        len(hourly_table.read_periods(spark, [2]).inputFiles()) == 2
        and len(list_data_files(tmp_path / "hour=1")) == 1
    )


@pytest.mark.parametrize("pushed_keys", [0, 10])
def test_lookup_returns_pre_batch_state_with_or_without_key_pushdown(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr("skytally.streaming.tables.PUSHED_KEYS", pushed_keys)
    sum_expr = F.sum("n").alias("n")
    counts_table = UpsertTable(
        str(tmp_path), "id bigint, n bigint", lambda df: df.groupBy("id").agg(sum_expr)
    )
    for batch_id in range(3):
        counts_table.upsert(
            spark.range(batch_id, 4).withColumn("n", F.lit(1).cast("long")), batch_id
        )
    assert_same_rows(
        counts_table.look_up(spark.range(2), before=2).collect(), [(0, 1), (1, 2)]
    )


def test_replay_scans_source_three_times_regardless_of_split_count(spark, monkeypatch):
    monkeypatch.setattr("skytally.streaming.replay.ROWS_PER_PART", 10)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    splits = split_by_range(
        spark.range(120, numPartitions=1).mapInArrow(count_rows, "id long"), F.col("id")
    )
    assert len(splits) == 12
    assert [
        row["id"] for split_df in splits for row in sorted(split_df.collect())
    ] == list(range(120))
    assert rows_scanned.value == 3 * 120


def test_inbound_load_reloads_reference_data_without_restart(spark, tmp_path):
    dumps_dir = tmp_path / "dumps"
    output_dir = str(tmp_path / "output")
    (dumps_dir / "flights").mkdir(parents=True)
    polls_df = read_dump(spark, str(dumps_dir), "flights", streaming=True)
    run_config = Run(f"{tmp_path}/progress", "0.1 seconds")
    queries = windows.count_inbound_load(
        polls_df,
        output_dir,
        run_config,
        lambda session, kind: read_dump(session, str(dumps_dir), kind),
    )
    try:
        for name, lon, extra_polls in (
            ("far", 90.0, []),
            ("near", 0.0, [END_OF_FEED_POLL]),
        ):
            write_dump(
                dumps_dir,
                "airports",
                [{"seq": 1, "iata": "AAA", "lat": 0.0, "lon": lon}],
            )
            write_dump(
                tmp_path,
                "flights",
                [make_poll(name, NOON, destination_airport_iata="AAA"), *extra_polls],
                name,
            )
            (dumps_dir / "flights" / f"{name}.json").hardlink_to(
                tmp_path / "flights" / f"{name}.json"
            )
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = [(NOON - 900 * window_offset, "AAA", 1) for window_offset in range(4)]
    assert_same_rows(
        read_folder(spark, output_dir, windows.INBOUND_LOAD_SCHEMA).collect(), expected
    )


def test_arrivals_board_is_emitted_on_window_close_with_poll_time_reference_data(
    spark, tmp_path
):
    def make_inbound_poll(flight_id, event_time, lon):
        return make_poll(
            flight_id,
            event_time,
            longitude=lon,
            ground_speed=400.0,
            destination_airport_iata="AAA",
        )

    def make_airport_row(fetched_at, name):
        return {
            "fetched_at": to_utc_datetime(fetched_at),
            "seq": 1,
            "iata": "AAA",
            "name": name,
            "lat": 0.0,
            "lon": 0.0,
        }

    airport_rows = [make_airport_row(NOON, "Old")]
    job = partial(
        arrivals.publish_arrivals,
        read_listing=lambda session, kind: table(session, kind, airport_rows),
    )
    runner = MicroBatchRunner(spark, tmp_path, job)
    board_table = arrivals.arrivals_board_table(runner.output)
    runner.send(make_inbound_poll("a", NOON, 0.5), make_inbound_poll("b", NOON, 1.0))
    assert board_table.read(spark).isEmpty()

    airport_rows.append(make_airport_row(NOON + 900, "New"))
    runner.send(
        make_inbound_poll("A", NOON + 899, 3.0),
        make_inbound_poll("b", NOON + 900, 0.1),
        END_OF_FEED_POLL,
    )
    runner.repeat_last_batch()
    rows = (
        board_table.read(spark)
        .select("board_start", "aircraft_id", "airport_name", "position")
        .collect()
    )
    assert_same_rows(
        rows,
        [(NOON, "b", "Old", 1), (NOON, "a", "Old", 2), (NOON + 900, "b", "New", 1)],
    )


def test_heavy_hitter_sketch_maintains_error_bounds_across_batches(spark, tmp_path):
    def make_route_polls(*destination_codes):
        return [
            make_poll(
                "a", NOON, origin_airport_iata="AAA", destination_airport_iata=code
            )
            for code in destination_codes
        ]

    runner = MicroBatchRunner(
        spark, tmp_path, partial(boards.track_heavy_routes, counters=3)
    )
    runner.send(*make_route_polls(*["HUB"] * 30, *"ABCDE" * 4))
    runner.send(*make_route_polls(*["NEW"] * 20, *"FGHIJ" * 6))
    runner.repeat_last_batch()
    expected_after_decrements = [
        ("AAA", "HUB", 20, 100),
        ("AAA", "NEW", 14, 100),
    ]  # Counters drop by 4, then by 6.
    assert_same_rows(
        boards.get_heavy_hitter_routes(spark, runner.output).collect(),
        expected_after_decrements,
    )


def test_window_is_emitted_after_allowed_lateness_expires(spark, tmp_path):
    runner = MicroBatchRunner(
        spark,
        tmp_path,
        partial(windows.count_airline_traffic, ignored=f"{tmp_path}/ignored"),
    )
    polled_at = NOON + 899 + 3600
    runner.send(make_poll("a", NOON), make_poll("ahead", polled_at + 3600, polled_at))
    assert runner.read(windows.AIRLINE_TRAFFIC_SCHEMA) == []

    empty_poll = make_poll(None, None, polled_at + 4000)
    runner.send(
        make_poll("behind", polled_at - 3600, polled_at, on_ground=1),
        make_poll("stale", NOON, polled_at),
        empty_poll,
    )
    assert_same_rows(
        runner.read(windows.AIRLINE_TRAFFIC_SCHEMA), [(NOON, None, 2, 2, 1)]
    )

    runner.send(END_OF_FEED_POLL)
    assert len(runner.read(windows.AIRLINE_TRAFFIC_SCHEMA)) == 2
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/ignored").select("id").collect(),
        [("stale",), (None,)],
    )


def test_late_report_merges_two_sessions(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, windows.cut_sessions)
    runner.send(make_poll("a", NOON), make_poll("a", NOON + 3600))
    runner.send(
        make_poll("a", NOON + 1800, NOON + 5400, ground_speed=7.0),
        make_poll("a", NOON + 5401),
        make_poll("b", NOON + 13000),
    )
    assert_same_rows(
        runner.read(windows.SESSIONS_SCHEMA), [("a", NOON, NOON + 3600, 3, 7.0)]
    )


def test_movement_detection_waits_for_late_reports_and_never_expires_state(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, movements.detect_movements)
    events_table = movements.movement_events_table(runner.output)
    runner.send(make_poll("a", NOON, on_ground=1), make_poll("a", NOON + 600))
    runner.send(
        make_poll("a", NOON + 300, NOON + 3900, origin_airport_iata="AAA"),
        make_poll("b", NOON + 10**6),
    )
    takeoff = ("a", NOON + 300, "takeoff", NOON, "AAA")
    assert_same_rows(events_table.read(spark).collect(), [takeoff])

    runner.send(make_poll("a", NOON + 10**6, on_ground=1), END_OF_FEED_POLL)
    runner.repeat_last_batch()
    assert_same_rows(
        events_table.read(spark).collect(),
        [takeoff, ("a", NOON + 10**6, "landing", NOON + 600, None)],
    )


def test_lost_contact_alerts_are_emitted_immediately_then_updated_or_retracted(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, contact.watch_lost_contact)
    airborne_polls = [
        make_poll("returns", NOON),
        make_poll("delayed", NOON),
        make_poll("recent", NOON + 1),
    ]
    runner.send(*airborne_polls, make_poll("parked", NOON + 1801, on_ground=1))
    read_alerts = partial(contact.lost_contacts, spark, runner.output)
    assert_same_rows(
        read_alerts().collect(), [("returns", NOON, None), ("delayed", NOON, None)]
    )

    runner.send(
        make_poll("returns", NOON + 2000), make_poll("delayed", NOON + 900, NOON + 2000)
    )
    runner.repeat_last_batch()
    assert_same_rows(
        read_alerts().collect(),
        [("returns", NOON, NOON + 2000), ("recent", NOON + 1, None)],
    )


def test_proximity_join_matches_across_batches_hours_and_antimeridian(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, proximity.watch_proximity)
    runner.send(
        make_poll("b", NOON - 30, longitude=180.0),
        make_poll("a", NOON + 30, longitude=-179.95),
    )
    runner.send(make_poll("a", NOON + 30, NOON + 3000, longitude=-180.0))
    runner.repeat_last_batch()
    alerts_df = proximity.proximity_alerts(runner.output).read(spark)
    assert_same_rows(alerts_df.collect(), [("a", NOON + 30, "b", NOON - 30, 0.0)])


def test_results_are_independent_of_batch_boundaries(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("skytally.streaming.replay.ROWS_PER_PART", 90)
    query_names = [
        "quarter_hour_traffic",
        "inbound_load",
        "flight_sessions",
        "takeoff_landing",
        "lost_contact",
    ]

    def assert_query_matches_sql(query_name):
        result_df = getattr(live, f"stream_{query_name}")(spark, awkward_data)
        assert_matches_sql(
            result_df, getattr(live_sql, f"STREAM_{query_name.upper()}"), awkward_data
        )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_query_matches_sql,
                [
                    *query_names,
                    "proximity_alerts",
                    "dedupe_positions",
                    "arrivals_board",
                ],
            )
        )


def test_small_replay_limits_state_partitions_and_preserves_session_config(
    spark, awkward_data, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    job = partial(
        windows.cut_sessions,
        folder=f"{tmp_path}/sessions",
        run=Run(f"{tmp_path}/progress"),
    )
    replay([read_table(session, awkward_data, "flight_polls")], f"{tmp_path}/feed", job)
    assert (
        len(list(tmp_path.glob("progress/sessions/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "4000"


def test_query_failure_stops_all_queries_in_job(spark, tmp_path):
    run_config = Run(str(tmp_path), "1 second")
    rate_df = spark.readStream.format("rate").load()
    healthy_query = run_config.for_each_batch(
        "healthy", rate_df, lambda df, batch_id: None
    )
    with pytest.raises(StreamingQueryException):
        await_queries(
            [
                healthy_query,
                run_config.for_each_batch(
                    "failing", rate_df, lambda df, batch_id: 1 / 0
                ),
            ]
        )
    assert not healthy_query.isActive
