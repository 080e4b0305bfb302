"""Commit log that tracks which folders of the flight table are live.

Every write is a *load* with its own immutable folder, ``load=<name>/day=.../hour=.../quarter=...``. A load becomes
visible for a day once it has an entry in ``_ledger/day=...``, so readers never see a partial write. A rewrite's
entry also lists the folders that it retires, which replaces old rows with new ones atomically.
Nothing is deleted, and reading a day requires only that day's ledger.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession

from skytally.sources import folders

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REWRITE = ".rewrite"
_HIDDEN = ("_", ".")

# None represents the day partition for rows with a null time.
Day = date | None


def day_folder(load: str, day: Day) -> str:
    return f"load={load}/day={day or NULL_PARTITION}"


def has_ledger(spark: SparkSession, table: str) -> bool:
    return folders.exists(spark, f"{table}/_ledger")


def ensure_ledger(spark: SparkSession, table: str) -> None:
    """Create the ledger if it is missing. Raise ValueError if `table` contains data but has no ledger."""
    if has_ledger(spark, table):
        return
    if any(not name.startswith(_HIDDEN) for name in folders.names(spark, table)):
        raise ValueError(
            f"{table} holds plain files. Load them into a new flight table and write to that."
        )
    folders.mkdirs(spark, f"{table}/_ledger")


def list_day_partitions(spark: SparkSession, folder: str) -> list[Day]:
    values = folders.list_partition_values(spark, folder, "day")
    return [
        None if value == NULL_PARTITION else date.fromisoformat(value)
        for value in values
    ]


def list_recorded_days(spark: SparkSession, table: str) -> list[Day]:
    """List all days in the ledger, including those that no longer have rows."""
    return list_day_partitions(spark, f"{table}/_ledger")


def list_days_for_loads(
    spark: SparkSession, table: str, loads: Collection[str]
) -> list[Day]:
    """List the days with an entry for any of `loads`, even if its folder has since been retired and deleted."""
    entries = {load + suffix for load in loads for suffix in ("", _REWRITE)}
    return [
        day
        for day in list_recorded_days(spark, table)
        if entries & set(folders.names(spark, _ledger_path(table, day)))
    ]


def record(
    spark: SparkSession, table: str, day: Day, load: str, retired: Collection[str] = ()
) -> None:
    """Commit `load` for `day`, replacing the `retired` folders. This operation is idempotent."""
    entry_path = f"{_ledger_path(table, day)}/{load}"
    if retired:
        folders.write_text(spark, entry_path + _REWRITE, "\n".join(sorted(retired)))
    else:
        folders.touch(spark, entry_path)


def has_rewrite(spark: SparkSession, table: str, day: Day, load: str) -> bool:
    return folders.exists(spark, f"{_ledger_path(table, day)}/{load}{_REWRITE}")


def list_live_folders(spark: SparkSession, table: str, day: Day) -> list[str]:
    """List the live folders for `day`, relative to `table`: day folders, or quarter-hour folders if partly retired."""
    entries = folders.names(spark, _ledger_path(table, day))
    retired = _read_retired_folders(spark, table, day, entries)
    partly_retired = {folder.split("/hour=")[0] for folder in retired}
    loads = (
        entry.removesuffix(_REWRITE)
        for entry in entries
        if not entry.startswith(_HIDDEN)
    )
    live_folders = []
    for folder in {day_folder(load, day) for load in loads} - retired:
        live_folders += (
            set(list_quarter_hour_folders(spark, table, folder)) - retired
            if folder in partly_retired
            else [folder]
        )
    return sorted(live_folders)


def list_retired_folders(spark: SparkSession, table: str, day: Day) -> list[str]:
    return sorted(
        _read_retired_folders(
            spark, table, day, folders.names(spark, _ledger_path(table, day))
        )
    )


def list_quarter_hour_folders(
    spark: SparkSession, table: str, folder: str
) -> list[str]:
    """Expand a folder returned by `list_live_folders` into its quarter-hour folders."""
    if "/quarter=" in folder:
        return [folder]

    def list_subpartitions(parent: str, column: str) -> list[str]:
        return [
            f"{parent}/{column}={value}"
            for value in folders.list_partition_values(
                spark, f"{table}/{parent}", column
            )
        ]

    return [
        quarter
        for hour in list_subpartitions(folder, "hour")
        for quarter in list_subpartitions(hour, "quarter")
    ]


def _ledger_path(table: str, day: Day) -> str:
    return f"{table}/_ledger/day={day or NULL_PARTITION}"


def _read_retired_folders(
    spark: SparkSession, table: str, day: Day, entries: list[str]
) -> set[str]:
    rewrite_paths = (
        f"{_ledger_path(table, day)}/{entry}"
        for entry in entries
        if entry.endswith(_REWRITE)
    )
    return {
        folder
        for path in rewrite_paths
        for folder in folders.read_text(spark, path).split("\n")
    }
