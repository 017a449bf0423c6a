"""Time arithmetic on epoch integers, so that results do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_MILLI = 1_000_000
NANOS_PER_MICRO = 1_000
MILLIS_PER_DAY = 86_400_000


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform integer floor division. ``/`` casts to double, which loses precision on epoch nanoseconds."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def floor_to(value: Column, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def window_start(timestamp: Column | str, window_seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), window_seconds)).alias(
        "window_start"
    )


def timestamp_from_seconds(epoch_seconds: int) -> Column:
    return timestamp_seconds(lit(epoch_seconds))


def plus_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def timestamp_from_nanos(epoch_ns: Column) -> Column:
    return timestamp_micros(floor_div(epoch_ns, NANOS_PER_MICRO))


def utc_date(epoch_ms: Column) -> Column:
    return date_from_unix_date(floor_div(epoch_ms, MILLIS_PER_DAY).try_cast("int"))
