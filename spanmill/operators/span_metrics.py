"""Metrics for all span kinds by window and dimensions: calls, latency histograms, exemplars and event counts.

Each starts with an aggregation, so rows from a high-volume service are combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from spanmill.functions.buckets import (
    LatencyBuckets,
    cumulative_counts,
    histogram_quantile,
)
from spanmill.functions.clock import window_start
from spanmill.functions.dimensions import HTTP_STATUS_CODE, Dimensions
from spanmill.functions.spans import (
    clamped_duration_ns,
    decimal_sum,
    exception_columns,
    http_status,
    id_or_null,
    decimal_duration_ns,
)
from spanmill.operators.lifetimes import compute_cumulative_intervals, flushes
from spanmill.operators.spans import requests, span_events, filter_timed_spans
from spanmill.storage import materialize_with_metric

# How often span metrics are flushed, and how long a resource can be idle before its series expire.
FLUSH_SECONDS = 15
EXPIRY_SECONDS = 300

# A bucket's exemplar is the span that sorts last by these fields.
EXEMPLAR_FIELDS = ("end_ns", "trace_id", "span_id", "duration_ns")


def aggregate_call_counts(
    spans: DataFrame,
    dimensions: Dimensions = Dimensions(),
    window_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Aggregate ``calls`` and ``duration_ns`` by arrival window and dimensions. Negative durations count as 0."""
    return (
        filter_timed_spans(spans)
        .groupBy(window_start("arrival_ts", window_seconds), *dimensions.columns())
        .agg(
            count("*").alias("calls"),
            decimal_sum(clamped_duration_ns()).alias("duration_ns"),
        )
    )


def aggregate_histograms(
    spans: DataFrame,
    by: Sequence[Column | str],
    buckets: LatencyBuckets = LatencyBuckets(),
) -> DataFrame:
    """Aggregate ``calls``, ``duration_ns`` and one count column per bucket, grouped by the ``by`` columns."""
    return (
        filter_timed_spans(spans)
        .withColumn("duration_ns", clamped_duration_ns())
        .withColumn("bucket_index", buckets.index(col("duration_ns")))
        .groupBy(*by)
        .agg(
            count("*").alias("calls"),
            decimal_sum(col("duration_ns")).alias("duration_ns"),
            *buckets.counts(),
        )
    )


def downcast_duration(totals: DataFrame) -> DataFrame:
    """Cast the decimal ``duration_ns`` to bigint. On overflow it becomes null, and the row's counts are preserved."""
    return totals.withColumn("duration_ns", col("duration_ns").try_cast("bigint"))


def compute_cumulative_histograms(
    spans: DataFrame,
    dimensions: Dimensions = Dimensions(),
    buckets: LatencyBuckets = LatencyBuckets(),
    flush_seconds: int = FLUSH_SECONDS,
    expiry_seconds: int = EXPIRY_SECONDS,
) -> DataFrame:
    """Compute active series' totals at each ``flush_ts`` through the last window with spans, as in the streaming job."""
    histograms = aggregate_histograms(
        spans,
        [window_start("arrival_ts", flush_seconds), *dimensions.columns()],
        buckets,
    )
    deltas, last_window_epoch = materialize_with_metric(
        histograms, F.max(unix_seconds("window_start"))
    )
    last_window_start = timestamp_seconds(lit(last_window_epoch).cast("bigint"))
    value_columns = ["calls", "duration_ns", *buckets.columns]
    intervals = compute_cumulative_intervals(
        deltas,
        dimensions.resource_names,
        dimensions.names,
        value_columns,
        last_window_start,
        flush_seconds,
        expiry_seconds,
    )
    flush_totals = downcast_duration(flushes(intervals, flush_seconds))
    return flush_totals.select(
        *dimensions.names, "flush_ts", "life_start", *value_columns
    )


def unpivot_buckets(
    histograms: DataFrame, buckets: LatencyBuckets = LatencyBuckets()
) -> DataFrame:
    """Unpivot histograms for storage: one row per bucket with ``le``, ``bucket_count`` and ``cumulative_count``."""
    keys = histograms.drop("calls", "duration_ns", *buckets.columns).columns
    bucket_structs, running_total = [], lit(0)
    for le, column in zip(buckets.labels, buckets.columns, strict=True):
        running_total = running_total + col(column)
        bucket_structs.append(
            struct(
                lit(le).alias("le"),
                col(column).alias("bucket_count"),
                running_total.alias("cumulative_count"),
            )
        )
    return downcast_duration(histograms).select(
        *keys, inline(array(*bucket_structs)), "duration_ns"
    )


def with_quantiles(
    histograms: DataFrame,
    percentiles: Mapping[str, int],
    buckets: LatencyBuckets = LatencyBuckets(),
) -> DataFrame:
    """Add one estimated latency column, in milliseconds, for each entry in ``percentiles``."""
    bounds = lit([float(bound) for bound in buckets.bounds_ms])
    estimates = {
        name: histogram_quantile(bounds, col("totals"), percentile)
        for name, percentile in percentiles.items()
    }
    return (
        histograms.withColumn("totals", cumulative_counts(array(*buckets.columns)))
        .withColumns(estimates)
        .drop("totals")
    )


def exemplars(
    spans: DataFrame,
    dimensions: Dimensions = Dimensions(),
    buckets: LatencyBuckets = LatencyBuckets(),
    window_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Select the span with the latest end time per window, series and bucket, linking that bucket to a trace."""
    keys = ["window_start", *dimensions.names, "bucket_index"]
    key_exprs = [
        window_start("arrival_ts", window_seconds),
        *dimensions.columns(),
        buckets.index(clamped_duration_ns()),
    ]
    return (
        filter_timed_spans(spans)
        .filter(col("trace_id") != "")
        .select(
            *key_exprs,
            "end_ns",
            "trace_id",
            id_or_null("span_id").alias("span_id"),
            clamped_duration_ns(),
        )
        # max() over structs needs a sort-based aggregation. A leading hash key avoids almost all string comparisons.
        .groupBy(xxhash64(*keys), *keys)
        .agg(F.max(struct(*EXEMPLAR_FIELDS)).alias("best"))
        .select(
            *keys, "best.trace_id", "best.span_id", "best.end_ns", "best.duration_ns"
        )
    )


def aggregate_event_counts(
    spans: DataFrame,
    dimensions: Dimensions = Dimensions(),
    window_seconds: int = FLUSH_SECONDS,
) -> DataFrame:
    """Compute ``event_count`` by window, span dimensions, exception type and exception message."""
    return (
        span_events(
            filter_timed_spans(spans),
            window_start("arrival_ts", window_seconds),
            *dimensions.columns(),
        )
        .groupBy("window_start", *dimensions.names, *exception_columns(col("event")))
        .agg(count("*").alias("event_count"))
    )


def reconcile_with_red(
    spans: DataFrame, window_seconds: int = FLUSH_SECONDS
) -> DataFrame:
    """Count the same requests as the RED job does and as the span-metrics connector does, and compare.

    The two read different status attributes and treat negative durations differently. Each request is filed
    under both statuses in one aggregation, which takes the place of a full outer join.
    """

    def build_side_struct(side: str, status: Column, duration: Column) -> Column:
        return struct(lit(side).alias("side"), status.alias("status"), duration)

    def build_side_aggregates(side: str) -> list[Column]:
        matches_side = col("side") == side
        duration = decimal_sum(
            when(matches_side, col("duration_ns")).otherwise(0)
        ).try_cast("bigint")
        return [
            count_if(matches_side).alias(f"{side}_count"),
            duration.alias(f"{side}_ns"),
        ]

    sides = array(
        build_side_struct("job", http_status(), decimal_duration_ns()),
        build_side_struct(
            "connector", HTTP_STATUS_CODE.column(), clamped_duration_ns()
        ),
    )
    verdict = (
        when(col("connector_count") == 0, "job_only")
        .when(col("job_count") == 0, "connector_only")
        .when(col("job_count") != col("connector_count"), "count_differs")
        .when(col("job_ns") != col("connector_ns"), "duration_differs")
        .otherwise("equal")
    )
    return (
        requests(spans)
        .select(
            "service_name", window_start("arrival_ts", window_seconds), inline(sides)
        )
        .groupBy("service_name", "window_start", "status")
        .agg(*build_side_aggregates("job"), *build_side_aggregates("connector"))
        .withColumn("verdict", verdict)
    )
