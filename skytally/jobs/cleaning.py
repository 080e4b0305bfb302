"""Jobs that write a cleaned copy of raw lines or envelopes. Each returns the data it wrote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.envelopes import prune_envelopes
from skytally.operators.records import flag_malformed, parse_flight_typed


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Partition lines into ``verdict=clean`` and ``verdict=quarantine`` under the new `folder`, in a single write.

    Input columns, such as file name and line number, are preserved, and a ``status`` column is added.
    """
    verdict = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    classified = flag_malformed(lines).withColumn("verdict", verdict)
    classified.write.partitionBy("verdict").parquet(folder)
    return lines.sparkSession.read.schema(classified.schema).parquet(folder)


def store_typed_records(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines into nested, typed records and write them to the new `folder` as Parquet."""
    records = parse_flight_typed(lines)
    records.write.parquet(folder)
    return lines.sparkSession.read.schema(records.schema).parquet(folder)


def store_pruned_envelopes(records: DataFrame, folder: str) -> DataFrame:
    """Strip the log shipper's fields from topic records and write the records to the new `folder` as JSON lines."""
    pruned = prune_envelopes(records)
    pruned.write.json(folder)
    return records.sparkSession.read.schema(pruned.schema).json(folder)
