"""Flight table maintenance: archive backfills, small-file compaction and repair from an archive."""

from collections.abc import Collection
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import DEFAULT_ZONE
from skytally.functions.columns import all_not_null
from skytally.operators.records import lines_to_positions
from skytally.schemas import FLIGHT_TABLE, PARTITION_COLUMNS
from skytally.sources import folders, ledger
from skytally.sources.flight_table import (
    list_live_folders_by_day,
    fingerprint_folders,
    get_source_folders,
    in_folders,
    read_flight_table,
    read_with_provenance,
    rewrite_flights,
)
from skytally.sources.ledger import Day
from skytally.sources.snapshots import read_snapshot_lines
from skytally.workspace import materialize, scratch_scope

_REPORT_KEYS = ["aircraft_id", "time"]


def _read_archive_rows(
    spark: SparkSession, archive: str, zone: str
) -> tuple[str, DataFrame]:
    """Return the archive's source ID and its parsed rows, tagged with that ID in the ``source`` column."""
    source_id = (
        f"archive-{fingerprint_folders([folders.get_qualified_uri(spark, archive)])}"
    )
    positions = lines_to_positions(read_snapshot_lines(spark, archive), "line", zone)
    return source_id, positions.select(
        *FLIGHT_TABLE.names, F.lit(source_id).alias("source")
    )


@scratch_scope()
def backfill_snapshots(
    spark: SparkSession, archive: str, table: str, zone: str = DEFAULT_ZONE
) -> None:
    """Load an archive of snapshot files as the streaming job would.

    A rerun replaces only the rows loaded from this archive, even if they have since been compacted. It rewrites
    only the quarter-hour partitions in which those rows differ from the archive's current contents.
    """
    source_id, positions = _read_archive_rows(spark, archive, zone)
    candidate_loads = (f"{source_id}-{n}" for n in count())
    previous_loads = list(
        takewhile(
            lambda load: folders.exists(spark, f"{table}/load={load}"), candidate_loads
        )
    )
    load_name = f"{source_id}-{len(previous_loads)}"
    replaced_folders = {}
    if previous_loads:
        days = ledger.list_days_for_loads(spark, table, previous_loads)
        is_from_archive = F.col("source").eqNullSafe(source_id)
        existing = read_with_provenance(
            spark, table, list_live_folders_by_day(spark, table, days)
        ).filter(is_from_archive)
        archived = materialize(positions).withColumn("load", F.lit(load_name))
        changed_folders = get_source_folders(
            _find_mismatched_quarter_hours(existing, archived)
        )
        # Include unchanged days so that rows from a load interrupted before its catalog update become visible to SQL.
        replaced_folders = {
            day: [
                path
                for path in changed_folders.get(day, ())
                if not path.startswith(f"load={load_name}/")
            ]
            for day in days
        }
        other_source_rows = read_with_provenance(spark, table, replaced_folders).filter(
            ~is_from_archive
        )
        positions = other_source_rows.unionByName(
            archived.filter(in_folders(changed_folders)), allowMissingColumns=True
        )
    rewrite_flights(positions, table, replaced_folders, load_name)


def _find_mismatched_quarter_hours(
    existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the quarter-hour partitions whose flight rows differ between the inputs, once per ``load`` with rows there.

    The inputs are compared by row count and the sum of 64-bit row hashes, which avoids shuffling the rows themselves.
    """
    # Hashing the columns directly would skip nulls, and so miss a value that moved to the next column.
    row_hash = F.xxhash64(F.to_json(F.struct(*FLIGHT_TABLE.names))).cast(
        "decimal(20,0)"
    )

    def to_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "load",
            *PARTITION_COLUMNS,
            F.lit(sign).alias("rows"),
            (sign * row_hash).alias("hash"),
        )

    by_folder = (
        to_signed_checksums(existing, -1)
        .union(to_signed_checksums(incoming, 1))
        .groupBy("load", *PARTITION_COLUMNS)
    )
    totals = by_folder.agg(F.sum("rows").alias("rows"), F.sum("hash").alias("hash"))
    partition_diffs = totals.groupBy(*PARTITION_COLUMNS).agg(
        ((F.sum("rows") != 0) | (F.sum("hash") != 0)).alias("differs"),
        F.collect_list("load").alias("loads"),
    )
    return partition_diffs.filter("differs").select(
        F.explode("loads").alias("load"), *PARTITION_COLUMNS
    )


def compact_table(
    spark: SparkSession,
    table: str,
    days: Collection[Day] | None = None,
    drop_duplicates: bool = False,
) -> DataFrame:
    """Compact the small files of `days` (default: all). Safe to run while a stream is writing.

    With `drop_duplicates`, rows are deduplicated on all flight columns. Otherwise, days that are already in a single
    load are skipped. Returns, per partition, the row count before and the row, flight and file counts after.
    """
    live_folders = list_live_folders_by_day(spark, table, days)
    folders_to_compact = {
        day: paths
        for day, paths in live_folders.items()
        if drop_duplicates or len({path.split("/")[0] for path in paths}) > 1
    }
    if folders_to_compact:
        positions = read_with_provenance(spark, table, folders_to_compact)
        if drop_duplicates:
            provenance = F.max(
                F.struct("record_offset", "topic_partition", "source")
            ).alias("origin")
            positions = (
                positions.groupBy(FLIGHT_TABLE.names)
                .agg(provenance)
                .select(*FLIGHT_TABLE.names, "origin.*")
            )
        rewrite_flights(positions, table, folders_to_compact)
    return _build_partition_report(
        spark, table, days, rows_before=read_with_provenance(spark, table, live_folders)
    )


def repair_table(
    spark: SparkSession, table: str, archive: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Restore missing rows and remove duplicates, rewriting only the affected quarter-hour partitions.

    A report is keyed by flight and time. If a report is in the archive and its row count differs in the table, the
    archived rows replace the table's. Returns, per partition, the number of rows before, removed, added and after,
    and the number of flights after.
    """
    archived = materialize(
        _read_archive_rows(spark, archive, zone)[1]
        .drop("source")
        .filter(all_not_null(*_REPORT_KEYS))
    )
    existing = read_with_provenance(
        spark, table, list_live_folders_by_day(spark, table)
    )
    tagged_keys = archived.select(*_REPORT_KEYS, F.lit(True).alias("archived")).union(
        existing.select(*_REPORT_KEYS, F.lit(False))
    )
    counts = tagged_keys.groupBy(_REPORT_KEYS).agg(
        F.count_if("archived").alias("lines"), F.count("*").alias("both")
    )
    mismatched_keys = materialize(
        counts.filter(
            (F.col("lines") > 0) & (F.col("both") != 2 * F.col("lines"))
        ).select(_REPORT_KEYS)
    )

    added = archived.join(mismatched_keys, _REPORT_KEYS, "left_semi")
    folder_columns = ["load", *PARTITION_COLUMNS]
    removed = materialize(
        existing.filter(all_not_null(*_REPORT_KEYS))
        .join(mismatched_keys, _REPORT_KEYS, "left_semi")
        .select(folder_columns)
    )
    if not mismatched_keys.isEmpty():
        replaced_folders = get_source_folders(removed)
        unaffected = read_with_provenance(spark, table, replaced_folders).join(
            mismatched_keys, _REPORT_KEYS, "left_anti"
        )
        rewrite_flights(
            unaffected.unionByName(added, allowMissingColumns=True),
            table,
            replaced_folders,
        )
    dfs_to_count = {
        "rows_before": existing,
        "rows_removed": removed,
        "rows_added": added,
    }
    return _build_partition_report(spark, table, None, **dfs_to_count).drop(
        "files_after"
    )


def _build_partition_report(
    spark: SparkSession,
    table: str,
    days: Collection[Day] | None,
    **dfs_to_count: DataFrame,
) -> DataFrame:
    """Count, per partition, the rows in each of `dfs_to_count` and the table's current rows, flights and files."""
    current = read_flight_table(spark, table, days).withColumn(
        "file", F.input_file_name()
    )
    counts = current.groupBy(*PARTITION_COLUMNS, "aircraft_id", "file").agg(
        F.count("*").alias("rows_after")
    )
    for name, df in dfs_to_count.items():
        partition_counts = df.groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias(name))
        counts = counts.unionByName(partition_counts, allowMissingColumns=True)
    return counts.groupBy(*PARTITION_COLUMNS).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in (*dfs_to_count, "rows_after")
        ),
        F.count_distinct("aircraft_id").alias("flights"),
        F.count_distinct("file").alias("files_after"),
    )
