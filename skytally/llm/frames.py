"""DataFrame helpers shared by the text operators."""

import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from skytally.llm.arrays import CHUNK_BYTES, chunk_slices, iter_chunks, rebatch_by_group
from skytally.sizing import SHUFFLE_PARTITIONS
from skytally.sources import catalog
from skytally.workspace import materialize, create_scratch_folder, scratch_scope

ROW_KEY_SCHEMA = "row struct<doc_id: long, text_hash: long>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[[pa.RecordBatch], dict]


def row_key() -> Column:
    """Build the key for joining findings to documents. Unlike ``doc_id`` alone, it handles null and duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("row")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8(name: str = "text") -> Column:
    """Cast a text column to non-null UTF-8 bytes, the format that tasks expect."""
    return text_or_empty(name).cast("binary").alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct to `df` as columns, replacing any columns of the same name.

    The struct is evaluated once per row, because Spark does not copy a generator into later filters and projections.
    """
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, expanded)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_fields: Callable[[Column], Column],
    key: str | None = None,
) -> DataFrame:
    """Left-join `findings` to `docs` and add the fields of the struct `build_fields(finding)` as columns.

    `findings` must have at most one row per `row_key`. If `docs` already has a `row_key` column, pass its name
    as `key`; that column is dropped from the result.
    """
    if key is None:
        key = unique_column_name(docs, "row")
        docs = docs.withColumn(key, row_key())
    finding_col = unique_column_name(docs, "found")
    packed = findings.select(
        F.col("row").alias(key),
        F.struct(*findings.drop("row").columns).alias(finding_col),
    )
    joined = docs.join(packed, key, "left")
    return with_struct_fields(joined, build_fields(F.col(finding_col))).drop(
        key, finding_col
    )


def make_text_udf(
    kernel: Callable[..., list], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF over a `utf8` column and any extra columns. `kernel` maps each chunk to one value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[chunk_slice] for column in columns))
            for chunk_slice in chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(pa.array(result, arrow_type) for result in results),
            ]
        )

    return F.arrow_udf(apply, spark_type)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply `kernel`, which returns a dict of columns, to chunks of rows with about `chunk_bytes` of ``text``."""
    return _map_in_arrow(
        df, lambda batches: map(kernel, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Repartition `df` by its long-typed ``group`` column and apply `kernel` to batches of complete groups.

    Batching avoids a Python call for each of millions of small groups. The caller must bound the group size.
    """
    partitioned = df.repartition("group").sortWithinPartitions("group")
    return _map_in_arrow(
        partitioned,
        lambda batches: map(kernel, rebatch_by_group(batches, chunk_bytes)),
        schema,
    )


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(apply, spark_schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a `value` of bounded size together with its classes, so executors need not install this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and eagerly delete its shuffle files, which can be as large as the corpus."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` like `store`, with one bucket per shuffle partition, so joins on `key` need not shuffle it.

    Spark tracks bucketing only in its catalog, so the table is registered temporarily and dropped once opened.
    """
    spark = df.sparkSession
    table_name = f"skytally_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
    writer = (
        df.repartition(num_buckets, key)
        .write.format("parquet")
        .bucketBy(num_buckets, key)
    )
    try:
        with _enable_shuffle_cleanup(spark):
            writer.saveAsTable(table_name, path=create_scratch_folder(spark, "buckets"))
        return spark.table(table_name)
    finally:
        catalog.drop_external_table(spark, table_name)


def stored_alone(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = df.sparkSession
        output_path = create_scratch_folder(spark, "findings")
        with scratch_scope():
            result = build(df, *args, **kwargs)
            with _enable_shuffle_cleanup(spark):
                result.write.mode("append").parquet(output_path)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
