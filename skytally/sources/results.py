"""Read and write query results: one Parquet table per result, partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.sizing import cluster_for_write
from skytally.sources import catalog, folders


def write_result(df: DataFrame, folder: str, name: str, days: Collection[date]) -> None:
    """Overwrite the partitions for `days` with `df`, clearing those with no new rows. Other days are untouched."""
    spark = df.sparkSession
    result_path = f"{folder}/{name}"
    existing_files = {
        day: folders.names(spark, f"{result_path}/day={day}") for day in days
    }
    folders.create_partition_overwrite_writer(
        cluster_for_write(df, ["day"]), ["day"]
    ).parquet(result_path)
    for day, files in existing_files.items():
        # Spark never reuses file names, so an unchanged listing means no rows were written for this day.
        if files and files == folders.names(spark, f"{result_path}/day={day}"):
            df.limit(0).drop("day").write.mode("overwrite").parquet(
                f"{result_path}/day={day}"
            )
    for table_name in catalog.find_tables_by_location(spark, result_path):
        spark.catalog.recoverPartitions(table_name)


def read_result(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return folders.read_folder(spark, f"{folder}/{name}", schema)


def register_result(
    spark: SparkSession, table_name: str, folder: str, name: str, schema: str
) -> None:
    """Register a result in the catalog as `table_name`. Later writes add their day partitions automatically."""
    catalog.register(spark, table_name, f"{folder}/{name}", schema, ["day"])
    spark.catalog.recoverPartitions(table_name)
