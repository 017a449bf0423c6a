"""OTLP JSON parsing. Numbers may be quoted or unquoted, so every leaf field is read as a string and cast afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from spanmill.functions.attributes import nested_first_value
from spanmill.functions.series import finite_or_null
from spanmill.functions.spans import SERVICE_NAME_KEY, UNKNOWN_SERVICE

VALUE_SCHEMA = "struct<stringValue: string, intValue: string, doubleValue: string, boolValue: string>"
ACCEPTED, REJECTED = "accepted", "rejected"
BAD_JSON = "bad_json"

_SENTINEL_FIELD = "envelopeSeal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def attributes_schema(value_schema: str = VALUE_SCHEMA) -> str:
    return f"array<struct<key: string, value: {value_schema}>>"


def parse_json_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Parse ``payload`` once into ``document``, which is null unless the payload is a single object matching ``schema``.

    ``from_json`` ignores anything after the first value. To reject trailing text, the payload is parsed as an array
    element between two sentinels. The sentinels contain the payload's hash, which the payload cannot contain itself,
    so it cannot close the array early and forge them.
    """
    payload_hash = xxhash64("payload").cast("string")
    sentinel = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), payload_hash, lit('"}'))
    envelope = from_json(
        concat(
            lit('{"items":['),
            sentinel,
            lit(","),
            "payload",
            lit(","),
            sentinel,
            lit("]}"),
        ),
        f"items array<{schema.rstrip().removesuffix('>')}, {_SENTINEL_FIELD}: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    items = col("envelope.items")
    has_valid_sentinels = (
        (size(items) == 3)
        & (get(items, 0)[_SENTINEL_FIELD] == payload_hash)
        & (get(items, 2)[_SENTINEL_FIELD] == payload_hash)
    )
    return (
        messages.withColumn("envelope", envelope)
        .withColumn(
            "document",
            when(has_valid_sentinels & col("envelope.corrupt").isNull(), get(items, 1)),
        )
        .drop("envelope")
    )


def parse_json_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string as an integer, returning null if it is malformed or overflows ``data_type``."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def parse_json_finite_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is malformed or not finite."""
    is_number = text.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z")
    return when(is_number, finite_or_null(text.try_cast("double")))


def resource_service(resource: Column) -> Column:
    """Return the service name of a parsed resource, defaulting to ``UNKNOWN_SERVICE``."""
    value = nested_first_value(resource["attributes"], SERVICE_NAME_KEY)
    return coalesce(value["stringValue"], lit(UNKNOWN_SERVICE))


def typed_value(value: Column) -> Column:
    """Convert a parsed attribute value to the typed struct used in span tables."""
    return struct(
        value["stringValue"].alias("string_value"),
        parse_json_integer(value["intValue"]).alias("int_value"),
        value["doubleValue"].try_cast("double").alias("double_value"),
        when(
            value["boolValue"].isin("true", "false"), value["boolValue"] == "true"
        ).alias("bool_value"),
    )


def typed_attributes(attributes: Column) -> Column:
    """Convert parsed attributes to the span table schema, preserving order and duplicate keys."""

    def convert_entry(entry: Column) -> Column:
        value = when(entry["value"].isNotNull(), typed_value(entry["value"]))
        return struct(entry["key"].alias("key"), value.alias("value"))

    return transform(
        F.filter(attributes, lambda entry: entry["key"].isNotNull()), convert_entry
    )
