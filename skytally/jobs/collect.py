"""Collector job that enriches every polled flight and writes one snapshot per poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import snapshot_name
from skytally.operators.enrich import enrich_flights
from skytally.sources.dumps import read_dump
from skytally.sources.snapshots import write_snapshots
from skytally.streaming.runs import Run, get_batch_name, await_queries


def collect_snapshots(spark: SparkSession, dumps: str, snapshots: str) -> None:
    """Write the polled flights added to `dumps` since the last run. Progress is checkpointed under `snapshots`."""
    polls = read_dump(spark, dumps, "flights", streaming=True)
    await_queries(
        keep_collecting(polls, snapshots, Run(f"{snapshots}/_progress"), dumps)
    )


def keep_collecting(
    polls: DataFrame, snapshots: str, run: Run, dumps: str
) -> list[StreamingQuery]:
    """Write each polled flight once, enriched from the current lookup tables. A poll may span several micro-batches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        lookups = (
            read_dump(batch_df.sparkSession, dumps, kind)
            for kind in ("airlines", "airports")
        )
        records = enrich_flights(batch_df, *lookups).withColumn(
            "snapshot", snapshot_name("polled_at")
        )
        write_snapshots(
            records.drop("polled_at"), snapshots, get_batch_name(batch_df, batch_id)
        )

    return [run.for_each_batch("collect", polls, write_batch)]
