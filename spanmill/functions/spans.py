"""Column expressions for typed span tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    nullif,
    regexp_like,
    try_element_at,
    try_subtract,
    when,
)

from spanmill.functions.attributes import attribute_text, first_value

# OpenTelemetry span kinds and their names.
INTERNAL = 1
SERVER = 2
CLIENT = 3
PRODUCER = 4
CONSUMER = 5
KIND_NAMES = {
    INTERNAL: "INTERNAL",
    SERVER: "SERVER",
    CLIENT: "CLIENT",
    PRODUCER: "PRODUCER",
    CONSUMER: "CONSUMER",
}
OTHER_KIND_NAME = "UNSPECIFIED"

# OpenTelemetry attribute keys, and the default service name for spans without one.
SERVICE_NAME_KEY = "service.name"
INSTANCE_KEY = "service.instance.id"
VERSION_KEY = "service.version"
HTTP_STATUS_KEY = "http.response.status_code"
UNKNOWN_SERVICE = "UNKNOWN"

STATUS_FAILED = 2


def service_name() -> Column:
    return coalesce("service_name", lit(UNKNOWN_SERVICE)).alias("service_name")


def span_kind() -> Column:
    """Map the numeric span kind to its name."""
    kind_names = create_map(
        *[lit(part) for pair in KIND_NAMES.items() for part in pair]
    )
    return coalesce(
        try_element_at(kind_names, col("kind")), lit(OTHER_KIND_NAME)
    ).alias("span_kind")


def id_or_null(identifier: Column | str) -> Column:
    """Return the trace or span ID, or null if it is empty."""
    return nullif(identifier, lit(""))


def has_timestamps() -> Column:
    return col("start_ns").isNotNull() & col("end_ns").isNotNull()


def duration_ns() -> Column:
    """Return the span duration in nanoseconds. It can be negative if the sender's clock moved backwards."""
    return (col("end_ns") - col("start_ns")).alias("duration_ns")


def clamped_duration_ns() -> Column:
    """Return the span duration, clamped between zero and the maximum 64-bit integer."""
    capped_duration = coalesce(try_subtract("end_ns", "start_ns"), lit(2**63 - 1))
    return (
        when(col("end_ns") > col("start_ns"), capped_duration)
        .otherwise(0)
        .alias("duration_ns")
    )


def decimal_sum(values: Column) -> Column:
    """Sum integers as decimals to avoid overflow."""
    return F.sum(values.cast("decimal(28,0)"))


def decimal_duration_ns() -> Column:
    """Return the duration as a decimal so it is safe to sum: just six spans that start at 0 overflow 64 bits."""
    return (col("end_ns").cast("decimal(27,0)") - col("start_ns")).alias("duration_ns")


def is_failed() -> Column:
    return col("status_code") == STATUS_FAILED


def http_status(key: str = HTTP_STATUS_KEY) -> Column:
    """Return the HTTP status as a string, whether it was sent as an integer or a string; empty if missing."""
    value = first_value(col("attributes"), key)
    return coalesce(
        value["int_value"].cast("string"), value["string_value"], lit("")
    ).alias("http_status")


def is_error_status(status: Column | str) -> Column:
    """Check whether a status is a digit string of any length with a value of at least 500."""
    return regexp_like(status, lit(r"\A0*+(?:[5-9][0-9]{2}|[0-9]{4,})\z"))


def exception_columns(event: Column) -> list[Column]:
    """Extract ``exception_type`` and ``exception_message`` from a span event, defaulting to empty strings."""
    return [
        coalesce(
            attribute_text(event["attributes"], f"exception.{field}"), lit("")
        ).alias(f"exception_{field}")
        for field in ("type", "message")
    ]
