"""Find trace messages that a consumer with a strict, minimal schema would fail to process.

Such a consumer expects every array to be present, and attribute values to be strings or integers only. This
library is more permissive, but the producers of these messages must be fixed before a strict consumer can run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    flatten,
    from_json,
    isnull,
    lit,
    map_entries,
    size,
    try_element_at,
    when,
)

from spanmill.functions.attributes import non_null_elements, nested_first_value
from spanmill.functions.otlp import BAD_JSON, parse_json_integer, parse_json_payload
from spanmill.functions.spans import HTTP_STATUS_KEY, SERVER, SERVICE_NAME_KEY
from spanmill.operators.trace_decoding import BAD_KIND, BAD_TIME, build_trace_schema

# Parse objects as maps wherever unknown fields need to be detected.
_UNTYPED_OBJECT_SCHEMA = "map<string, string>"
_UNTYPED_RESOURCES_SCHEMA = (
    f"resourceSpans array<struct<resource: {_UNTYPED_OBJECT_SCHEMA}>>"
)


def find_schema_violations(messages: DataFrame) -> DataFrame:
    """Return one row per ``message_id`` and violation ``reason`` found at least once in that message."""
    document, resources, scopes, spans = (
        col(name) for name in ("document", "resources", "scopes", "spans")
    )
    untyped_resources = from_json("payload", _UNTYPED_RESOURCES_SCHEMA)[
        "resourceSpans"
    ]["resource"]
    checks = {
        "missing_list": document["resourceSpans"].isNull()
        | exists(resources["scopeSpans"], isnull)
        | exists(scopes["spans"], isnull),
        "bad_resource": exists(resources, _has_bad_resource),
        "foreign_field": exists(untyped_resources, _has_unexpected_field("attributes"))
        | _has_unsupported_value_type(resources["resource"]["attributes"])
        | _has_unsupported_value_type(spans["attributes"]),
        BAD_KIND: exists(
            spans, lambda span: parse_json_integer(span["kind"], "int").isNull()
        ),
        BAD_TIME: exists(spans, _has_bad_time),
        "bad_status": exists(spans, _has_bad_status),
    }
    reasons = array_compact(
        array(*(when(check, reason) for reason, check in checks.items()))
    )
    return (
        parse_json_payload(
            messages,
            build_trace_schema(
                ["attributes", "resource_attributes"], _UNTYPED_OBJECT_SCHEMA
            ),
        )
        .withColumn("resources", non_null_elements(document["resourceSpans"]))
        .withColumn("scopes", _flatten_arrays(resources["scopeSpans"]))
        .withColumn("spans", _flatten_arrays(scopes["spans"]))
        .select(
            "message_id",
            explode(
                when(document.isNull(), array(lit(BAD_JSON))).otherwise(reasons)
            ).alias("reason"),
        )
    )


def _flatten_arrays(arrays: Column) -> Column:
    return non_null_elements(flatten(array_compact(arrays)))


def _has_unexpected_field(*allowed_fields: str) -> Callable[[Column], Column]:
    def is_unexpected(field: Column) -> Column:
        return ~field["key"].isin(*allowed_fields) & field["value"].isNotNull()

    return lambda fields: exists(map_entries(fields), is_unexpected)


def _has_unsupported_value_type(attribute_arrays: Column) -> Column:
    return exists(
        _flatten_arrays(attribute_arrays)["value"],
        _has_unexpected_field("stringValue", "intValue"),
    )


def _is_attribute_unreadable(attributes: Column, key: str, value_field: str) -> Column:
    """Check whether ``attributes`` is null or its first entry for ``key`` lacks a value of the expected type."""
    has_wrong_type = try_element_at(
        nested_first_value(attributes, key), lit(value_field)
    ).isNull()
    return attributes.isNull() | (
        exists(attributes, lambda entry: entry["key"] == key) & has_wrong_type
    )


def _has_bad_resource(entry: Column) -> Column:
    has_scopes = size(non_null_elements(entry["scopeSpans"])) > 0
    return has_scopes & _is_attribute_unreadable(
        entry["resource"]["attributes"], SERVICE_NAME_KEY, "stringValue"
    )


def _is_request(span: Column) -> Column:
    return parse_json_integer(span["kind"], "int") == SERVER


def _has_bad_time(span: Column) -> Column:
    def is_invalid(timestamp: Column) -> Column:
        return when(timestamp.isNull(), _is_request(span)).otherwise(
            parse_json_integer(timestamp).isNull()
        )

    return is_invalid(span["startTimeUnixNano"]) | is_invalid(span["endTimeUnixNano"])


def _has_bad_status(span: Column) -> Column:
    return _is_request(span) & _is_attribute_unreadable(
        span["attributes"], HTTP_STATUS_KEY, "intValue"
    )
