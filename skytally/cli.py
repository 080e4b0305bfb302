"""The command line: ``python -m skytally <command>``, or ``skytally/__main__.py`` under spark-submit."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.functions.clock import DEFAULT_ZONE
from skytally.jobs import (
    airport_history,
    chain,
    cleaning,
    collect,
    daily,
    dashboards,
    expiry,
    reconcile,
    upkeep,
)
from skytally.plans.index import QUERIES
from skytally.session import build_session
from skytally.sources.dumps import read_dump
from skytally.sources.flight_table import read_flight_table, list_unused_folders
from skytally.sources.snapshots import read_snapshot_lines
from skytally.sources.topic import FolderTopic, open_topic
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
from skytally.streaming.feed import ListingReader
from skytally.streaming.runs import Run, await_queries

_ARGUMENTS = {
    "dumps": {
        "help": "folder with the JSON dumps in flights/, airlines/ and airports/"
    },
    "snapshots": {"help": "folder of snapshot files"},
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for a topic",
        "type": open_topic,
    },
    "records": {"help": "Parquet folder of topic records", "type": FolderTopic},
    "fetches": {"help": "Parquet folder of fetched airport listings"},
    "table": {"help": "folder of the flight table"},
    "results": {"help": "folder of the stored answers"},
    "data": {"help": "data folder with one <table>.parquet per table"},
    "output": {"help": "folder to write to"},
    "archive": {"help": "folder of the flight records of expired days"},
    "oversized": {"help": "folder for lines that are too long for the topic"},
    "statement": {"help": "SQL in which the table is called flights"},
    "--progress": {
        "help": "the job's own checkpoint folder; keep it across restarts",
        "required": True,
    },
    "--interval": {
        "help": 'keep running at this pace, such as "1 minute"; by default catch up and end'
    },
    "--zone": {
        "help": "time zone of the table's days (default: %(default)s)",
        "default": DEFAULT_ZONE,
    },
    "--day": {
        "help": "the day as YYYY-MM-DD (default: today in the zone)",
        "type": date.fromisoformat,
    },
    "--days": {
        "help": "days as YYYY-MM-DD (default: all)",
        "type": date.fromisoformat,
        "nargs": "+",
    },
    "--keep": {
        "help": "days to keep, the run day included (default: %(default)s)",
        "type": int,
        "default": 30,
    },
    "--drop-duplicates": {
        "help": "keep rows that are equal in all flight columns once",
        "action": "store_true",
    },
    "--airborne-only": {"help": "leave out rows on the ground", "action": "store_true"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of printing the top of it"
    },
    "--rows": {
        "help": "rows to print (default: %(default)s)",
        "type": int,
        "default": 40,
    },
}
_STREAMING = ("--progress", "--interval")
_SHOWING = ("--save", "--rows")

# Each live job, given the command's arguments, as a function of (stream, output, run).
_TOPIC_JOBS = {
    "dedupe": lambda args: ingest.dedupe_positions,
    "leaderboard": lambda args: partial(boards.track_leaderboard, zone=args.zone),
}
_FEED_JOBS = {
    "collect": lambda args: partial(collect.keep_collecting, dumps=args.dumps),
    "enrich": lambda args: partial(
        ingest.enrich_polls, read_listing=_make_listing_reader(args)
    ),
    "latest": lambda args: boards.track_latest_positions,
    "routes": lambda args: boards.track_heavy_routes,
    "traffic": lambda args: partial(
        windows.count_airline_traffic, ignored=f"{args.output.rstrip('/')}_ignored"
    ),
    "inbound": lambda args: partial(
        windows.count_inbound_load, read_listing=_make_listing_reader(args)
    ),
    "sessions": lambda args: windows.cut_sessions,
    "movements": lambda args: movements.detect_movements,
    "contact": lambda args: contact.watch_lost_contact,
    "proximity": lambda args: proximity.watch_proximity,
    "arrivals": lambda args: partial(
        arrivals.publish_arrivals, read_listing=_make_listing_reader(args)
    ),
}


def _make_listing_reader(args: Namespace) -> ListingReader:
    return lambda spark, kind: read_dump(spark, args.dumps, kind)


def _make_run_config(args: Namespace) -> Run:
    return Run(args.progress, args.interval)


def _resolve_run_day(args: Namespace) -> date:
    return args.day or datetime.now(ZoneInfo(args.zone)).date()


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Enrich polled flights and write one snapshot per poll."""
    collect.collect_snapshots(spark, args.dumps, args.snapshots)


def _ship(spark: SparkSession, args: Namespace) -> None:
    """Publish the lines of new snapshot files to the topic."""
    await_queries(
        ship.ship_snapshots(
            spark, args.snapshots, args.topic, args.oversized, _make_run_config(args)
        )
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the flight table."""
    await_queries(
        ingest.ingest_topic(
            args.topic.subscribe(spark), args.table, _make_run_config(args), args.zone
        )
    )


def _chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Collect, ship and ingest in one run, and store the airline leaderboard."""
    return chain.run_leaderboard_pipeline(
        spark, args.dumps, args.output, zone=args.zone
    )


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each poll's rows at every stage, and store the reports that a stage lost or doubled."""
    polls = read_dump(spark, args.dumps, "flights")
    lines = read_snapshot_lines(spark, args.snapshots)
    positions = read_flight_table(spark, args.table)
    return reconcile.reconcile_stages(
        polls, lines, args.topic.read(spark), positions, args.output
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load snapshot files straight into a flight table."""
    upkeep.backfill_snapshots(spark, args.snapshots, args.table, args.zone)


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sort snapshot lines into clean and quarantined ones, and count them by status."""
    return (
        cleaning.quarantine_lines(
            read_snapshot_lines(spark, args.snapshots), args.output
        )
        .groupBy("status")
        .count()
    )


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the flight table's small files."""
    return upkeep.compact_table(spark, args.table, args.days, args.drop_duplicates)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore lost rows and remove doubled ones, going by snapshot files."""
    return upkeep.repair_table(spark, args.table, args.snapshots, args.zone)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Archive old days as flight records and take their positions out of the flight table."""
    print(
        *expiry.expire_old_days(
            spark, args.table, args.archive, _resolve_run_day(args), args.keep
        ),
        sep="\n",
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the folders that the flight table no longer reads, which may be removed."""
    print(*list_unused_folders(spark, args.table), sep="\n")


def _progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show what the flight table holds of each partition of the topic."""
    return ingest.get_topic_progress(spark, args.table)


def _merge_airports(spark: SparkSession, args: Namespace) -> None:
    """Merge newly fetched airport listings into their stored history."""
    fetches = spark.read.schema(schemas.AIRPORT_FETCHES).parquet(args.fetches)
    airport_history.merge_airport_listings(fetches, args.output)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one day's top 20 airlines and 20 longest flights."""
    return daily.build_daily_report(spark, args.table, _resolve_run_day(args))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Store the answers to the ten daily questions, using the listings of a data folder."""
    daily.publish_daily_answers(
        spark, args.table, args.data, args.results, args.days, args.airborne_only
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Append the records that the flight table lacks and recompute the leaderboard of their days."""
    print(
        *daily.refresh_changed_days(
            args.records.read(spark), args.table, args.results, args.zone
        ),
        sep="\n",
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the flight table."""
    read_flight_table(spark, args.table).createOrReplaceTempView("flights")
    return spark.sql(args.statement)


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the flight table and the ten answers in the catalog, and show the daily continent dashboard."""
    return spark.sql(
        dashboards.CONTINENT_DASHBOARD_SQL,
        args=daily.register_tables(spark, args.table, args.results),
    )


def _follow_topic(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the topic."""
    await_queries(
        _TOPIC_JOBS[args.job](args)(
            args.topic.subscribe(spark), args.output, _make_run_config(args)
        )
    )


def _follow_polls(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on polled flights as they land."""
    polls = read_dump(spark, args.dumps, "flights", streaming=True)
    await_queries(
        _FEED_JOBS[args.job](args)(polls, args.output, _make_run_config(args))
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    return QUERIES[args.name](spark, args.data)


def _add_arguments(parser: ArgumentParser, *names: str) -> None:
    for name in names:
        parser.add_argument(name, **_ARGUMENTS[name])


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="skytally", description="Flight-position ingestion and analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *arguments: str) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        _add_arguments(added, *arguments)
        return added

    command(_collect, "dumps", "snapshots")
    command(_ship, "snapshots", "topic", "oversized", *_STREAMING)
    command(_ingest, "topic", "table", "--zone", *_STREAMING)
    command(_chain, "dumps", "output", "--zone", *_SHOWING)
    command(_reconcile, "dumps", "snapshots", "topic", "table", "output", *_SHOWING)
    command(_backfill, "snapshots", "table", "--zone")
    command(_validate, "snapshots", "output", *_SHOWING)
    command(_compact, "table", "--days", "--drop-duplicates", *_SHOWING)
    command(_repair, "table", "snapshots", "--zone", *_SHOWING)
    command(_expire, "table", "archive", "--day", "--keep", "--zone")
    command(_unused, "table")
    command(_progress, "table", *_SHOWING)
    command(_merge_airports, "fetches", "output")
    command(_report, "table", "--day", "--zone", *_SHOWING)
    command(_publish, "table", "data", "results", "--days", "--airborne-only")
    command(_refresh, "records", "table", "results", "--zone")
    command(_sql, "table", "statement", *_SHOWING)
    command(_dashboard, "table", "results", *_SHOWING)
    on_topic = command(_follow_topic, "topic", "output", "--zone", *_STREAMING)
    on_topic.add_argument("--job", choices=_TOPIC_JOBS, required=True)
    command(_follow_polls, "dumps", "output", *_STREAMING).add_argument(
        "--job", choices=_FEED_JOBS, required=True
    )

    queries = command(_query).add_subparsers(dest="name", required=True, metavar="name")
    for name, query in QUERIES.items():
        _add_arguments(
            queries.add_parser(name, help=query.__doc__, description=query.__doc__),
            "data",
            *_SHOWING,
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.action(spark or build_session(), args)
    if result is None:
        return
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)
