"""Many-to-one lookup join used by all enrichments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sizing import broadcast_if_small


def lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the ``entry`` whose ``code`` equals `join_key`, or null if there is no match.

    `lookup_df` must have one row per code, so that the join preserves the row count.
    """
    right_df = broadcast_if_small(
        lookup_df.select("code", "entry").toDF("_code", output_col)
    )
    return df.join(right_df, join_key == F.col("_code"), "left").drop("_code")
