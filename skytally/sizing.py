"""Size-based join and partitioning strategies, each with a fallback that works at any scale."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import with_optimizer_barrier

SMALL_BYTES = 16 * 2**20
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def estimate_size_bytes(df: DataFrame) -> float:
    """Return the optimizer's size estimate, based on source file sizes. It is very large if the size is unknown."""
    return (
        math.inf
        if df.isStreaming
        else df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_BYTES


def get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def choose_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions, or fewer if `df` would leave most of them nearly empty."""
    configured = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return int(
        min(
            configured,
            max(get_default_parallelism(df), estimate_size_bytes(df) / SMALL_BYTES),
        )
    )


def broadcast_if_small(df: DataFrame, limit_bytes: int = SMALL_BYTES) -> DataFrame:
    """Broadcast `df` if its size estimate is within the limit. Otherwise the join shuffles and AQE handles skew."""
    return F.broadcast(df) if estimate_size_bytes(df) <= limit_bytes else df


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by `key` to be joined back to potentially skewed data.

    AQE splits skewed partitions only if both sides of the join come directly from a shuffle. Passing the key through
    a generator hides the existing partitioning from the optimizer, forcing an extra shuffle of the small aggregate.
    """
    return aggregated_df.withColumn(key, with_optimizer_barrier(F.col(key)))


def cluster_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by `columns` to write few files per output partition, splitting skewed partitions.

    Small tables are repartitioned instead, since rebalancing would leave one task to write all files sequentially.
    """
    return (
        df.repartition(get_default_parallelism(df), *columns)
        if is_small(df)
        else df.hint("rebalance", *columns)
    )
