"""Parquet tables that are written one micro-batch at a time.

Each batch writes its own partitions, which are committed by rename once complete. A batch that is replayed
after a failure overwrites them, so writes are idempotent.

Tables that batches read back use tiered compaction: whenever `fold_every` runs accumulate at one level, they are
compacted into one run at the next. After n batches a read opens about fold_every * log(n) runs, a row has been
rewritten log(n) times, and a compaction touches only the newest runs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sizing import cluster_for_write
from skytally.sources import folders
from skytally.workspace import materialize

# Batches are grouped into block partitions, so finding the latest never requires listing all of them.
BATCHES_PER_BLOCK = 500
COMPACT_EVERY = 8
# Maximum number of keys pushed down to the Parquet reader, which then skips pages with no matching key.
PUSHED_KEYS = 1000


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID."""

    folder: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "block": F.lit(batch_id // BATCHES_PER_BLOCK),
            "batch": F.lit(batch_id),
        }
        folders.create_partition_overwrite_writer(
            df.withColumns(partition_cols), list(partition_cols)
        ).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return folders.read_folder(spark, self.folder, self.schema)

    def batches(self, spark: SparkSession, before: float = math.inf) -> Iterator[int]:
        """Yield the IDs of non-empty batches earlier than `before`, newest first."""

        def list_partitions_desc(folder: str, column: str) -> list[int]:
            return sorted(
                map(int, folders.list_partition_values(spark, folder, column)),
                reverse=True,
            )

        for block in list_partitions_desc(self.folder, "block"):
            yield from (
                batch_id
                for batch_id in list_partitions_desc(
                    f"{self.folder}/block={block}", "batch"
                )
                if batch_id < before
            )

    def read_newest(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        """Read the latest non-empty batch earlier than `before`."""
        partitions = (
            f"block={n // BATCHES_PER_BLOCK}/batch={n}"
            for n in islice(self.batches(spark, before), 1)
        )
        return folders.read_existing_partitions(
            spark, self.folder, self.schema, partitions
        )


class BatchRun(NamedTuple):
    """A run covering batches `first` through `last` at compaction level `level`."""

    last: int
    level: int
    first: int

    @property
    def name(self) -> str:
        return f"{self.first}_{self.last}_{self.level}"

    @classmethod
    def named(cls, name: str) -> "BatchRun":
        first, last, level = map(int, name.split("_"))
        return cls(last, level, first)


def select_live_runs(runs: Iterable[BatchRun], before: float) -> list[BatchRun]:
    """Return the fewest runs that cover each batch earlier than `before` exactly once, newest first."""
    live_runs = []
    for run in sorted(runs, reverse=True):
        if run.last < before:
            live_runs.append(run)
            before = run.first
    return live_runs


def plan_compaction(
    live_runs: list[BatchRun], compact_every: int
) -> tuple[list[BatchRun], BatchRun | None]:
    """Return the newest live runs that are due for compaction and their output run, cascading across levels."""
    inputs, level = [], 0
    while (
        len(
            tier := list(
                takewhile(lambda run: run.level <= level, live_runs[len(inputs) :])
            )
        )
        + bool(inputs)
        >= compact_every
    ):
        inputs, level = inputs + tier, level + 1
    return inputs, BatchRun(inputs[0].last, level, inputs[-1].first) if inputs else None


@dataclass(frozen=True)
class _RunStore:
    """A folder of ``run=<name>`` partitions."""

    spark: SparkSession
    folder: str

    def live(self, before: float) -> list[BatchRun]:
        return select_live_runs(
            map(
                BatchRun.named,
                folders.list_partition_values(self.spark, self.folder, "run"),
            ),
            before,
        )

    def path(self, run: BatchRun) -> str:
        return f"{self.folder}/run={run.name}"

    def fold(
        self,
        before: int,
        compact_every: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact only batches `before` the current one, since they are committed and will never be replayed."""
        input_runs, output_run = plan_compaction(self.live(before), compact_every)
        if input_runs:
            compacted_df = transform(
                self.spark.read.parquet(*map(self.path, input_runs))
            )
            folders.write_once(
                compacted_df.write.format("parquet"), self.spark, self.path(output_run)
            )


@dataclass(frozen=True)
class PeriodTable:
    """An append-only table partitioned by a day or hour column, so a batch reads only the partitions it needs."""

    folder: str
    schema: str
    period: str
    fold_every: int = COMPACT_EVERY

    def write(self, df: DataFrame, batch_id: int, periods: Iterable[object]) -> None:
        """Write a batch and compact earlier batches in `periods`. All rows must fall within those periods."""
        for period in periods:
            self._runs(df.sparkSession, period).fold(
                batch_id, self.fold_every, lambda runs_df: runs_df.hint("rebalance")
            )
        run_df = cluster_for_write(df, [self.period]).withColumn(
            "run", F.lit(BatchRun(batch_id, 0, batch_id).name)
        )
        folders.create_partition_overwrite_writer(run_df, [self.period, "run"]).parquet(
            self.folder
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_periods(
            spark, folders.list_partition_values(spark, self.folder, self.period)
        )

    def periods_of(self, df: DataFrame) -> list:
        return [row[self.period] for row in df.select(self.period).distinct().collect()]

    def read_periods(
        self, spark: SparkSession, periods: Iterable[object], before: float = math.inf
    ) -> DataFrame:
        """Read the rows written to `periods` by batches earlier than `before`."""
        partitions = (
            f"{self.period}={period}/run={run.name}"
            for period in periods
            for run in self._runs(spark, period).live(before)
        )
        return folders.read_existing_partitions(
            spark, self.folder, self.schema, partitions
        )

    def _runs(self, spark: SparkSession, period: object) -> _RunStore:
        return _RunStore(spark, f"{self.folder}/{self.period}={period}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where each batch stores only its own changes.

    `merge` reduces any rows and changes to one row per key, and must give the same result when applied in stages.
    Compacted runs are sorted by their first column, so point lookups on that column read only a few pages.
    """

    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = COMPACT_EVERY

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        _RunStore(changes_df.sparkSession, self.folder).fold(
            batch_id, self.fold_every, self._sorted_merge
        )
        run_df = changes_df.withColumn(
            "run", F.lit(BatchRun(batch_id, 0, batch_id).name)
        )
        folders.create_partition_overwrite_writer(run_df, ["run"]).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.merge(self._changes(spark, math.inf))

    def recent(self, spark: SparkSession, is_recent: Column, before: int) -> DataFrame:
        """Merge the changes that match `is_recent` from batches earlier than `before`.

        The predicate should filter on a column that increases over time, so Parquet statistics can prune older runs.
        """
        return self.merge(self._changes(spark, before).filter(is_recent))

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the merged rows whose first column is in `keys_df`, from all batches earlier than `before`."""
        changes_df, keys_df = self._changes(keys_df.sparkSession, before), materialize(
            keys_df.distinct()
        )
        key_values = [row[0] for row in keys_df.take(PUSHED_KEYS + 1)]
        if len(key_values) > PUSHED_KEYS:
            return self.merge(changes_df.join(keys_df, keys_df.columns, "left_semi"))
        return self.merge(
            changes_df.filter(F.col(changes_df.columns[0]).isin(key_values))
        )

    def _changes(self, spark: SparkSession, before: float) -> DataFrame:
        partitions = (
            f"run={run.name}" for run in _RunStore(spark, self.folder).live(before)
        )
        return folders.read_existing_partitions(
            spark, self.folder, self.schema, partitions
        )

    def _sorted_merge(self, changes_df: DataFrame) -> DataFrame:
        return self.merge(changes_df).orderBy(self.schema.split()[0])
