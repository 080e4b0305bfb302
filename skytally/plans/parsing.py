"""Parsing and cleaning steps for raw lines, envelopes and polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.functions.parsing import json_fields
from skytally.jobs import cleaning
from skytally.operators import envelopes, records
from skytally.schemas import CORE_FIELDS, AIRPORT_ROLES
from skytally.sources.datasets import read_table
from skytally.workspace import create_scratch_folder


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the declared schema fields from each topic record's envelope."""
    return envelopes.parse_envelopes(
        read_table(spark, data_dir, "topic_records")
    ).select(
        "record_offset",
        "timestamp",
        F.col("@timestamp").alias("shipped_at"),
        F.col("@metadata")["beat"].alias("shipper"),
        F.col("@metadata")["version"].alias("shipper_version"),
        F.col("input.type").alias("input_type"),
        F.col("error.message").alias("error"),
        "message",
    )


def prune_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the envelopes without log shipper metadata and summarize the remaining fields."""
    output_dir = f"{create_scratch_folder(spark, 'prune')}/envelopes"
    pruned_df = cleaning.store_pruned_envelopes(
        read_table(spark, data_dir, "topic_records").drop("timestamp"), output_dir
    )
    fields = F.col("fields")
    return pruned_df.withColumn("fields", json_fields(F.col("value"))).select(
        "record_offset",
        "dropped",
        F.array_join(F.array_sort(fields["name"]), ",").alias("kept_fields"),
        envelopes.string_field(fields, "@timestamp").alias("shipped_at"),
        envelopes.string_field(fields, "message").alias("message"),
    )


def parse_flight_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot lines as nested, typed records and return them flattened."""
    output_dir = f"{create_scratch_folder(spark, 'typed')}/records"
    typed_df = cleaning.store_typed_records(
        read_table(spark, data_dir, "snapshot_lines"), output_dir
    )
    has_airport_flags = (
        all_not_null(f"{role}_airport_iata").alias(f"has_{role}")
        for role in AIRPORT_ROLES
    )
    insert_at = CORE_FIELDS.index("destination_airport_iata")
    return records.flatten_airports(
        typed_df.select(
            "file_name",
            "line_no",
            *CORE_FIELDS[:insert_at],
            *has_airport_flags,
            *CORE_FIELDS[insert_at:],
        )
    )


def flag_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshot lines and return the validation status of every line."""
    output_dir = f"{create_scratch_folder(spark, 'quarantine')}/lines"
    lines_df = cleaning.quarantine_lines(
        read_table(spark, data_dir, "snapshot_lines"), output_dir
    )
    return lines_df.select(
        "file_name",
        "line_no",
        "status",
        F.octet_length("line").cast("long").alias("line_bytes"),
    )


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in polled flights with nulls."""
    return records.sentinels_to_null(read_table(spark, data_dir, "flight_polls"))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local day, hour, quarter-hour and minute buckets used to store each polled flight."""
    return records.add_time_buckets(
        read_table(spark, data_dir, "flight_polls").select("id", "time")
    )
