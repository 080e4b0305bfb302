"""Build and parse the JSON envelopes that wrap snapshot lines published to the topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.columns import with_optimizer_barrier
from skytally.functions.parsing import (
    is_json_object,
    json_fields,
    parse_json_object,
    serialize_json_fields,
)
from skytally.schemas import ENVELOPE

# Metadata fields that log shippers add to an envelope.
SHIPPER_FIELDS = ("@metadata", "tags", "input", "host", "agent", "ecs", "log")


def wrap_in_envelopes(lines: DataFrame) -> DataFrame:
    """Serialize (polled_at, line) into a binary ``value``. Malformed lines also get an error field."""
    error = F.struct(
        F.lit("json").alias("type"),
        F.lit("The line is not one JSON object.").alias("message"),
    )
    envelope = F.struct(
        F.col("polled_at").alias("@timestamp"),
        F.col("line").alias("message"),
        F.when(~is_json_object(F.col("line")), error).alias("error"),
    )
    envelope_json = F.to_json(envelope, {"timeZone": "UTC", "ignoreNullFields": "true"})
    return lines.select(envelope_json.cast("binary").alias("value"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode the binary ``value`` of topic records to a string, or null if it is not valid UTF-8."""
    return records.withColumn(
        "value", F.try_validate_utf8(F.col("value").cast("string"))
    )


def parse_envelopes(
    records: DataFrame, fields: Sequence[str] = tuple(ENVELOPE.names)
) -> DataFrame:
    """Replace ``value`` with one column per envelope field, all null if it is not a single JSON object."""
    schema = StructType([ENVELOPE[name] for name in fields])
    parsed = decode_records(records).withColumn(
        "_envelope", with_optimizer_barrier(parse_json_object(F.col("value"), schema))
    )
    return parsed.withColumns({name: F.col("_envelope")[name] for name in fields}).drop(
        "value", "_envelope"
    )


def prune_envelopes(
    records: DataFrame, fields_to_drop: Sequence[str] = SHIPPER_FIELDS
) -> DataFrame:
    """Drop the given top-level fields from each envelope and keep the rest, including unknown fields.

    ``value`` becomes the pruned JSON string and ``dropped`` counts the removed fields. Both are null
    if the value was not a single, strictly valid JSON object.
    """
    all_fields = with_optimizer_barrier(
        json_fields(F.col("value"), single_quotes=False)
    )
    parsed = decode_records(records).withColumn("_every", all_fields)
    retained_fields = F.filter(
        "_every", lambda field: ~field["name"].isin(*fields_to_drop)
    )
    dropped_count = F.array_size("_every") - F.array_size(retained_fields)
    return parsed.withColumns(
        {"value": serialize_json_fields(retained_fields), "dropped": dropped_count}
    ).drop("_every")


def string_field(fields: Column, name: str) -> Column:
    """Return the value of field `name` from `json_fields` output, or null if it is missing or not a string."""
    matches = F.filter(
        fields, lambda field: (field["name"] == name) & (field["kind"] == "string")
    )
    return F.get(matches, 0)["value"]
