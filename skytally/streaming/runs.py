"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skytally.sizing import SHUFFLE_PARTITIONS
from skytally.workspace import scratch_scope

_start_lock = Lock()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use `count` state store partitions for queries first started in this context. The count is then permanent.

    Spark takes it from the session's shuffle partitions, and adaptive execution never coalesces state partitions.
    """
    with _start_lock:
        previous_count = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, previous_count)


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming job.

    `progress` is the job's dedicated checkpoint folder and must stay the same across restarts. With a trigger
    `interval` such as "1 minute" the job runs until stopped; without one it processes the available data and exits.
    """

    progress: str
    interval: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.progress}/{name}")
            .trigger(**trigger)
            .start()
        )

    def append_to(self, name: str, df: DataFrame, folder: str) -> StreamingQuery:
        """Append a stream to a Parquet folder with exactly-once semantics."""
        return self.start(name, df.writeStream.format("parquet").option("path", folder))

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its ID. The last batch is retried after a failure."""
        return self.start(
            name, df.writeStream.foreachBatch(scratch_scope()(process_batch))
        )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across retries and unique across queries. Call inside `for_each_batch`."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
