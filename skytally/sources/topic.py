"""Kafka and folder backends for the flight topic. Both return records with a partition and an offset."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.sources import folders

_KAFKA_COLUMNS = (
    "offset AS record_offset",
    "value",
    "timestamp",
    "partition AS topic_partition",
)
# Maximum number of records per micro-batch when processing a backlog.
KAFKA_BATCH_RECORDS = 50_000_000
# Size of the offset range reserved for each batch published to a folder topic.
_OFFSETS_PER_BATCH = 2**38


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options`, such as startingOffsets or maxOffsetsPerTrigger, are passed to the connector unchanged.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        max_offsets = str(KAFKA_BATCH_RECORDS)
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": max_offsets,
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def writer_options(self) -> dict[str, str]:
        # Escaping can make an envelope several times larger than the line it wraps.
        defaults = {
            "topic": self.name,
            "kafka.compression.type": "gzip",
            "kafka.max.request.size": "8000000",
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
            .selectExpr(*_KAFKA_COLUMNS)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records still retained by the broker."""
        options = self.reader_options() | {"startingOffsets": "earliest"}
        return (
            spark.read.format("kafka")
            .options(**options)
            .load()
            .selectExpr(*_KAFKA_COLUMNS)
        )

    def publish(self, messages: DataFrame, batch_id: int, batch_name: str) -> None:
        """Publish the binary ``value`` column as unkeyed messages with at-least-once delivery."""
        messages.select("value").write.format("kafka").options(
            **self.writer_options()
        ).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of compressed Parquet files. Subscribers read `batch_bytes` per micro-batch."""

    folder: str
    batch_bytes: int = folders.BATCH_BYTES

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = folders.create_file_stream_reader(spark, self.batch_bytes).schema(
            schemas.PARTITIONED_RECORDS
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return spark.read.schema(schemas.PARTITIONED_RECORDS).parquet(
            self.folder, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, batch_id: int, batch_name: str) -> None:
        """Publish the binary ``value`` column, idempotently per `batch_name`.

        Offsets are unique within a publisher and increase with `batch_id`.
        """
        partition_id = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() % 2**33
        offset = (
            batch_id * _OFFSETS_PER_BATCH
            + row_index * messages.rdd.getNumPartitions()
            + partition_id
        )
        records = messages.select(
            offset.alias("record_offset"),
            "value",
            F.current_timestamp().alias("timestamp"),
        )
        writer = (
            records.withColumn("topic_partition", F.lit(0))
            .write.format("parquet")
            .option("compression", "gzip")
        )
        folders.write_once(writer, messages.sparkSession, f"{self.folder}/{batch_name}")


Topic = KafkaTopic | FolderTopic


def open_topic(address: str) -> Topic:
    """Return the topic at ``kafka://host:port/name?option=value``, ``folder`` or ``folder?batchBytes=number``."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    folder, _, batch_bytes = address.partition("?batchBytes=")
    return FolderTopic(folder, int(batch_bytes or folders.BATCH_BYTES))
