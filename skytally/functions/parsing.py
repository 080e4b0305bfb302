"""JSON and number parsing that returns null on malformed input instead of raising, regardless of ANSI mode."""

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skytally.functions.columns import bind

_INTEGER_PATTERN = r"\A[+-]?+\d++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
# Randomized per process so that input data cannot spoof the sentinel.
_SENTINEL_FIELD = f"_end_{secrets.token_hex(8)}"

# Match the rest of a JSON string after the opening quote, including the closing quote.
_DOUBLE_QUOTED_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_SINGLE_QUOTED_TAIL_PATTERN = r"(?:[^'\\]++|\\.)*+'"


def number(text: Column, below: float = math.inf) -> Column:
    """Parse a decimal string as a double, returning null if it is malformed or its magnitude is at least `below`."""
    parsed = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return bind(parsed, lambda value: F.when(F.abs(value) < below, value))


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse a decimal string, truncating toward zero. Return null if it is malformed or overflows `data_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type)).otherwise(
        number(text, 2.0**63).try_cast(data_type)
    )


def on_ground_flag(text: Column) -> Column:
    """Return true for "1" and false for anything else, including null."""
    return text.eqNullSafe("1")


def with_string_leaves(data_type: DataType) -> DataType:
    """Return the schema with every leaf typed as a string, so one malformed value cannot affect other fields."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def cast_string_leaves(value: Column, data_type: DataType) -> Column:
    """Recursively cast a value parsed with a `with_string_leaves` schema to `data_type`."""
    if isinstance(data_type, StructType):
        fields = [
            cast_string_leaves(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, IntegralType):
        return parse_integer(value, data_type)
    return number(value) if isinstance(data_type, DoubleType) else value


def _parse_with_sentinel(
    text: Column, data_type: DataType, single_quotes: bool = True
) -> Column:
    """Parse `text` and a trailing sentinel into ``values``; ``recovered`` is set if errors were skipped.

    from_json stops after the first value and ignores trailing content. The sentinel detects this: the input
    is exactly one value if the sentinel is the next element parsed.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    schema = StructType(
        [
            StructField("values", ArrayType(data_type)),
            StructField("recovered", StringType()),
        ]
    )
    options = {
        "allowSingleQuotes": str(single_quotes),
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "recovered",
    }
    return F.from_json(wrapped_json, schema, options)


def _extract_single_value(parsed: Column) -> Column:
    values = parsed["values"]
    return F.when(
        (F.size(values) == 2) & F.isnotnull(F.get(values, 1)[_SENTINEL_FIELD]),
        F.get(values, 0),
    )


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object. Single quotes are allowed."""
    return F.isnotnull(
        bind(
            _parse_with_sentinel(text, _with_sentinel_field(StructType())),
            _extract_single_value,
        )
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the fields of `schema` into a struct, returning null unless `text` is exactly one JSON object.

    Single quotes are allowed. Spark recovers from type mismatches, as intended, but also from some malformed
    strings, so input that needed recovery is validated again without reading any fields.
    """
    return bind(
        _parse_with_sentinel(text, _with_sentinel_field(schema)),
        lambda parsed: F.when(
            F.isnull(parsed["recovered"]) | is_json_object(text),
            _extract_single_value(parsed),
        ),
    )


def json_fields(text: Column, single_quotes: bool = True) -> Column:
    """Return top-level fields as an array of (name, kind, value), or null unless `text` is exactly one object.

    String values are unquoted; other values remain JSON text. For duplicate keys, the last occurrence is kept.
    """
    # "1" and 1 are indistinguishable once parsed as strings, so prefix every JSON string with "s" first.
    string_pattern = (
        f"(\")({_DOUBLE_QUOTED_TAIL_PATTERN})|(')({_SINGLE_QUOTED_TAIL_PATTERN})"
    )
    prefixed = F.regexp_replace(text, string_pattern, "$1$3s$2$4")
    parsed = _parse_with_sentinel(
        prefixed, MapType(StringType(), StringType()), single_quotes
    )
    entries = F.map_entries(bind(parsed, _extract_single_value))
    return F.transform(bind(entries, _deduplicate_keys), _describe_field)


def _deduplicate_keys(entries: Column) -> Column:
    keys, count = entries["key"], F.size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, count), entry["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        deduplicated
    )


def _describe_field(entry: Column) -> Column:
    name, value = entry["key"], entry["value"]
    json_type = (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
    unprefixed = F.when(value.startswith("s"), F.substr(value, F.lit(2))).otherwise(
        F.regexp_replace(value, f'"s({_DOUBLE_QUOTED_TAIL_PATTERN})', '"$1')
    )
    return F.struct(
        F.substr(name, F.lit(2)).alias("name"),
        json_type.alias("kind"),
        unprefixed.alias("value"),
    )


def serialize_json_fields(fields: Column) -> Column:
    """Serialize the output of `json_fields` back into a strict JSON object."""

    def quote_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def serialize_field(field: Column) -> Column:
        value = F.when(
            field["kind"] == "string", quote_string(field["value"])
        ).otherwise(field["value"])
        return F.concat(
            quote_string(field["name"]), F.lit(":"), F.coalesce(value, F.lit("null"))
        )

    return F.concat(
        F.lit("{"), F.array_join(F.transform(fields, serialize_field), ","), F.lit("}")
    )
