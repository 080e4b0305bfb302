"""Replay a recorded table through a streaming job to run a backfill or test a change."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.sizing import choose_shuffle_partitions
from skytally.sources import folders
from skytally.streaming.feed import create_end_of_feed_marker
from skytally.streaming.runs import state_partitions, await_queries
from skytally.workspace import create_scratch_folder

ROWS_PER_PART = 200_000_000

Job = Callable[[DataFrame], Sequence[StreamingQuery]]


def split_by_range(df: DataFrame, sort_key: Column) -> list[DataFrame]:
    """Range-partition `df` on the numeric `sort_key` into two or more similarly sized parts to bound a job's state.

    All parts are written in one pass, so `df` is scanned three times regardless of the number of parts.
    """
    spark = df.sparkSession
    num_parts = max(2, math.ceil(df.count() / ROWS_PER_PART))
    quantiles = df.agg(
        F.percentile_approx(sort_key, [i / num_parts for i in range(1, num_parts)])
    ).first()[0]
    boundaries = sorted(set(quantiles or []))
    folder = create_scratch_folder(spark, "parts")
    df.withColumn("part", _range_index(sort_key, boundaries)).write.mode(
        "append"
    ).partitionBy("part").parquet(folder)
    return [
        folders.read_folder(spark, f"{folder}/part={i}", df.schema)
        for i in range(len(boundaries) + 1)
    ]


def _range_index(
    sort_key: Column, boundaries: Sequence[float], start_index: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted `boundaries` less than `sort_key`."""
    if not boundaries:
        return F.lit(start_index)
    mid = len(boundaries) // 2
    upper_half_index = _range_index(
        sort_key, boundaries[mid + 1 :], start_index + mid + 1
    )
    return F.when(sort_key > boundaries[mid], upper_half_index).otherwise(
        _range_index(sort_key, boundaries[:mid], start_index)
    )


def replay(
    parts: Sequence[DataFrame],
    feed_folder: str,
    job: Job,
    num_state_partitions: int | None = None,
) -> None:
    """Append each part to `feed_folder` in order, resuming `job` after each one until it catches up.

    The number of state partitions is fixed on a job's first run. Set `num_state_partitions` explicitly if the
    job will continue on a live feed; the default is based on the size of the parts.
    """
    for part in parts:
        spark = part.sparkSession
        part.write.mode("append").parquet(feed_folder)
        with state_partitions(
            spark, num_state_partitions or choose_shuffle_partitions(part)
        ):
            queries = job(
                folders.create_file_stream_reader(spark, batch_bytes=None)
                .schema(part.schema)
                .parquet(feed_folder)
            )
        await_queries(queries)


def replay_polls(
    polls: DataFrame,
    feed_folder: str,
    job: Job,
    num_state_partitions: int | None = None,
) -> None:
    """Replay polled flights in ``polled_at`` order, ending with the end-of-feed marker."""
    *earlier_parts, last_part = split_by_range(polls, F.unix_micros("polled_at"))
    replay(
        [
            *earlier_parts,
            last_part.unionByName(create_end_of_feed_marker(polls.sparkSession)),
        ],
        feed_folder,
        job,
        num_state_partitions,
    )
