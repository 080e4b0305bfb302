"""Top-N ranking, per group and overall."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    ties: bool,
    name: str = "position",
) -> DataFrame:
    """Return the top `n` rows per group, with their rank in column `name`. If `ties` is set, tied rows share a rank.

    The filter is applied directly to the rank, so each task limits its rows to the top `n` before the shuffle.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn(name, rank).filter(F.col(name) <= n)


def filter_max_per_group(
    df: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Return all rows with the maximum `score` in their group."""
    return top_n_per_group(df, keys, [score.desc()], 1, ties=True, name="_place").drop(
        "_place"
    )


def top_n_overall(df: DataFrame, order_by: Sequence[Column], n: int = 20) -> DataFrame:
    """Return the top `n` rows overall with their ``position``, avoiding a full sort."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
