"""File and folder utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES = 64 * 2**30


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that processes a backlog in bounded micro-batches, so a failure replays only one.

    It picks up every new file; by default Spark skips those over a week older than the newest, such as restored ones.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def get_fs_and_path(spark: SparkSession, folder: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = get_fs_and_path(spark, folder)
    return file_system.exists(path)


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of `folder`, so that equivalent paths compare equal."""
    file_system, path = get_fs_and_path(spark, folder)
    return file_system.makeQualified(path).toString()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and folder names directly under `folder`, or an empty list if it does not exist."""
    file_system, path = get_fs_and_path(spark, folder)
    if not file_system.isDirectory(path):
        return []
    # Join the paths in the JVM, since one Py4J call per name would take seconds for a large listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(
        child_path.rsplit("/", 1)[-1]
        for child_path in listing.split("\0")
        if child_path
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the ``column=value`` partition folders directly under `folder`."""
    return [
        name.removeprefix(f"{column}=")
        for name in names(spark, folder)
        if name.startswith(f"{column}=")
    ]


def mkdirs(spark: SparkSession, folder: str) -> None:
    file_system, path = get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = get_fs_and_path(spark, file)
    file_system.createNewFile(path)


def read_text(spark: SparkSession, file: str) -> str:
    file_system, path = get_fs_and_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Atomically create a small text file if it does not already exist."""

    def write(temp_path: str) -> None:
        file_system, path = get_fs_and_path(spark, temp_path)
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    _write_atomically(spark, file, write)


def write_once(writer: DataFrameWriter, spark: SparkSession, folder: str) -> None:
    """Save to `folder` atomically. Skip the write if it exists, since that means an earlier attempt succeeded."""
    _write_atomically(spark, folder, writer.save)


def _write_atomically(
    spark: SparkSession, target: str, write: Callable[[str], None]
) -> None:
    file_system, path = get_fs_and_path(spark, target)
    if file_system.exists(path):
        return
    temp_path = f"{target.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write(temp_path)
    if not file_system.rename(get_fs_and_path(spark, temp_path)[1], path):
        raise OSError(f"Could not rename {temp_path} to {target}.")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_folder(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder with columns in schema order. Return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(_column_names(schema))


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    partitions: Iterable[str],
) -> DataFrame:
    """Read partitions such as ``day=2022-10-29`` of a Parquet folder, without listing the others."""
    return read_existing_partitions(
        spark,
        folder,
        schema,
        (
            partition
            for partition in set(partitions)
            if exists(spark, f"{folder}/{partition}")
        ),
    )


def read_existing_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    partitions: Iterable[str],
) -> DataFrame:
    """Read partitions known to exist, avoiding the per-partition file system check in `read_partitions`."""
    paths = sorted({f"{folder}/{partition}" for partition in partitions})
    if not paths:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*paths)
        .select(_column_names(schema))
    )


def _column_names(schema: StructType | str) -> list[str]:
    return (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names


def create_partition_overwrite_writer(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrameWriter:
    """Create a dynamic partition overwrite writer, which replaces only the partitions in `rows` on commit."""
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )
