"""Airport listing history (SCD Type 2): the attributes of each airport code and their validity periods.

Each merge writes a complete new version, named after the fetch time of its latest listing. Readers load the
latest version, so they never see a partial merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.versions import VERSION_SCHEMA, merge_listings
from skytally.sources import folders
from skytally.workspace import scratch_scope

_VERSION_PARTITION_COLUMN = "merged_through"


def _get_latest_version(spark: SparkSession, folder: str) -> int | None:
    return max(
        map(
            int, folders.list_partition_values(spark, folder, _VERSION_PARTITION_COLUMN)
        ),
        default=None,
    )


def read_airport_history(spark: SparkSession, folder: str) -> DataFrame:
    version = _get_latest_version(spark, folder)
    return folders.read_partitions(
        spark,
        folder,
        VERSION_SCHEMA,
        [] if version is None else [f"{_VERSION_PARTITION_COLUMN}={version}"],
    )


@scratch_scope()
def merge_airport_listings(fetches: DataFrame, folder: str) -> None:
    """Merge listings fetched after the latest stored version, treating the rest as already merged."""
    spark = fetches.sparkSession
    fetched_at_micros = F.unix_micros("fetched_at")
    current_version = _get_latest_version(spark, folder)
    new_fetches = (
        fetches
        if current_version is None
        else fetches.filter(fetched_at_micros > current_version)
    )
    new_version = new_fetches.agg(F.max(fetched_at_micros)).first()[0]
    if new_version is not None:
        merged = merge_listings(
            read_airport_history(spark, folder), new_fetches
        ).withColumn(_VERSION_PARTITION_COLUMN, F.lit(new_version))
        folders.create_partition_overwrite_writer(
            merged, [_VERSION_PARTITION_COLUMN]
        ).parquet(folder)
