"""Read and write snapshot files: UTF-8 text with one flight per line and the poll time in the path.

Archives contain one ``flight_data_<time>.json`` file per poll. The collector writes ``batch=<name>/snapshot=<time>``
folders so that multiple tasks and batches can write to the same poll. Readers accept both layouts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from skytally import schemas
from skytally.functions.clock import snapshot_time
from skytally.sizing import cluster_for_write
from skytally.sources import folders

_TIMESTAMP_PATTERN = r"(\d{4}-\d{2}-\d{2}_\d{6})"
_POLL_FILE_PATTERN = rf"/flight_data_{_TIMESTAMP_PATTERN}\.json$"
_POLL_FOLDER_PATTERN = rf"/snapshot={_TIMESTAMP_PATTERN}/[^/]+$"


def read_snapshot_lines(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read every line of the ``*.json`` files under `folder` as (file_name, polled_at, line)."""
    reader = folders.create_file_stream_reader(spark) if streaming else spark.read
    lines = reader.text(folder, pathGlobFilter="*.json", recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    timestamp_str = F.coalesce(
        F.nullif(F.regexp_extract(path, _POLL_FILE_PATTERN, 1), F.lit("")),
        F.nullif(F.regexp_extract(path, _POLL_FOLDER_PATTERN, 1), F.lit("")),
    )
    return lines.select(
        F.col("_metadata.file_name").alias("file_name"),
        snapshot_time(timestamp_str).alias("polled_at"),
        F.col("value").alias("line"),
    )


def write_snapshots(records: DataFrame, folder: str, batch_name: str) -> None:
    """Write a batch of snapshot records as JSON lines, partitioned by ``snapshot``.

    An existing batch is never overwritten, because the shipper would publish the new files as duplicates.
    """
    writer = (
        cluster_for_write(records, ["snapshot"])
        .write.format("json")
        .option("ignoreNullFields", False)
    )
    folders.write_once(
        writer.partitionBy("snapshot"),
        records.sparkSession,
        f"{folder}/batch={batch_name}",
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_snapshots` as typed records."""
    schema = StructType(
        [StructField("snapshot", schemas.TEXT), *schemas.SNAPSHOT_RECORD]
    )
    return spark.read.schema(schema).json(folder).select(schema.names)
