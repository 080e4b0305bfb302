"""Readers for the tables in `schemas.TABLES`, each a Parquet file or folder at <data_dir>/<table>.parquet."""

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.sizing import get_default_parallelism, is_small
from skytally.sources.folders import create_file_stream_reader

_RAW_TEXT_TABLES = ("snapshot_lines", "topic_records", "traced_lines", "traced_records")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def _repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition small raw text tables, which compress too well to be split but are slow to parse on one core."""
    needs_repartition = name in _RAW_TEXT_TABLES and is_small(
        _read_parquet(df.sparkSession, data_dir, name)
    )
    return df.repartition(get_default_parallelism(df)) if needs_repartition else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _repartition_for_parsing(
        _read_parquet(spark, data_dir, name), data_dir, name
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position history: one row per flight per poll."""
    return read_table(spark, data_dir, "flight_history")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table in place as a stream, in no particular order."""
    reader = create_file_stream_reader(spark).schema(schemas.TABLES[name])
    # The file stream source accepts a single file only if its path is a glob pattern.
    return _repartition_for_parsing(
        reader.parquet(f"{data_dir}/{{{name}.parquet}}"), data_dir, name
    )
