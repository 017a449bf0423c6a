"""Request rate, errors and duration (RED): partial aggregates, time-series samples and derived metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_millis,
)

from spanmill.functions.clock import (
    NANOS_PER_SECOND,
    timestamp_from_nanos,
    window_start,
)
from spanmill.functions.series import label, label_pair
from spanmill.functions.spans import is_error_status, span_kind, decimal_duration_ns

# Request series settings: metric name prefix, column-to-label mapping and window length.
METRIC_PREFIX = "http_server_requests_seconds"
SERIES_LABELS = {
    "span_kind": "spanKind",
    "service_name": "serviceName",
    "http_status": "status",
}
WINDOW_SECONDS = 15

RED_KEYS = ("service_name", "span_kind", "http_status")
PARTIAL_VALUES = ("span_count", "duration_ns")
ALL_VALUES = "*"


def event_time() -> Column:
    """Return the span's end timestamp, according to the sender's clock."""
    return timestamp_from_nanos(col("end_ns"))


def nanos_to_seconds(nanoseconds: Column) -> Column:
    return nanoseconds.cast("double") / float(NANOS_PER_SECOND)


def partial_sums() -> list[Column]:
    """Return the aggregate expressions for the ``PARTIAL_VALUES`` columns."""
    return [
        count("*").alias("span_count"),
        F.sum(decimal_duration_ns()).alias("duration_ns"),
    ]


def aggregate_red_partials(spans: DataFrame, window: Column) -> DataFrame:
    """Compute ``span_count`` and the exact ``duration_ns`` per ``window``, service, span kind and ``http_status``."""
    return spans.groupBy(window, "service_name", span_kind(), "http_status").agg(
        *partial_sums()
    )


def red_samples(
    partials: DataFrame, timestamp: Column, prefix: str = METRIC_PREFIX
) -> DataFrame:
    """Emit a ``_count`` and a ``_sum`` sample for each partial aggregate. Values are per window, not cumulative."""

    def build_sample(suffix: str, value: Column) -> Column:
        return struct(
            lit(prefix + suffix).alias("metric_name"), value.alias("sample_value")
        )

    samples = array(
        build_sample("_count", col("span_count").cast("double")),
        build_sample("_sum", nanos_to_seconds(col("duration_ns"))),
    )
    labels = array(
        *(label_pair(name, col(column)) for column, name in SERIES_LABELS.items())
    )
    return partials.select(
        labels.alias("labels"),
        unix_millis(timestamp).alias("timestamp_ms"),
        inline(samples),
    )


def red_label(column: str) -> Column:
    """Extract one of the ``RED_KEYS`` from a sample's labels."""
    return label(SERIES_LABELS[column]).alias(column)


def roll_up(
    partials: DataFrame,
    window_sizes: Sequence[int],
    key_levels: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Roll up partial aggregates to each window size and key level in one pass. Omitted keys are set to ``*``."""
    groupings = [
        struct(
            lit(seconds).alias("window_seconds"),
            lit(level).alias("key_level"),
            window_start("window_start", seconds),
            *(
                (col(key) if key in level_keys else lit(ALL_VALUES)).alias(key)
                for key in RED_KEYS
            ),
        )
        for seconds in window_sizes
        for level, level_keys in key_levels.items()
    ]
    return (
        partials.select(inline(array(*groupings)), "span_count", "duration_ns")
        .groupBy("window_seconds", "key_level", "window_start", *RED_KEYS)
        .agg(
            F.sum("span_count").alias("span_count"),
            F.sum("duration_ns").cast("decimal(38,0)").alias("duration_ns"),
        )
    )


def aggregate_red_metrics(
    requests: DataFrame, group_by: Sequence[Column | str], window_seconds: int
) -> DataFrame:
    """Compute request and error counts, request rate, error ratio, and mean and maximum latency per group."""
    request_count = count("*")
    error_count = count_if(is_error_status("http_status"))
    return requests.groupBy(*group_by).agg(
        request_count.alias("request_count"),
        error_count.alias("error_count"),
        (request_count / window_seconds).alias("request_rate"),
        (error_count / request_count).alias("error_ratio"),
        (nanos_to_seconds(F.sum(decimal_duration_ns())) / request_count).alias(
            "mean_seconds"
        ),
        nanos_to_seconds(F.max(decimal_duration_ns())).alias("max_seconds"),
    )


def compare_clocks(
    requests: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count the requests per service that fall into each window by arrival time, by event time and by both."""
    arrival_window = col("arrival_window")
    event_window = col("event_window")
    window = col("window_start")
    windows = {
        "arrival_window": window_start("arrival_ts", window_seconds),
        "event_window": window_start(event_time(), window_seconds),
    }
    return (
        requests.withColumns(windows)
        .withColumn(
            "window_start", explode(array_distinct(array(arrival_window, event_window)))
        )
        .groupBy("service_name", "window_start")
        .agg(
            count_if(window == arrival_window).alias("arrival_count"),
            count_if(window == event_window).alias("event_count"),
            count_if(arrival_window == event_window).alias("both_count"),
        )
        .withColumn("difference", col("arrival_count") - col("event_count"))
    )
