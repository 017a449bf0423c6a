"""Deliver span latency histograms with exemplars, so that dashboards can link from a bucket to a trace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanmill.functions.buckets import LatencyBuckets
from spanmill.functions.clock import plus_seconds, window_start
from spanmill.functions.dimensions import Dimensions
from spanmill.operators.lifetimes import accumulate_deltas
from spanmill.operators.span_metrics import (
    FLUSH_SECONDS,
    exemplars,
    aggregate_histograms,
)
from spanmill.operators.span_series import build_histogram_samples
from spanmill.sinks.sample_store import SampleSink


def deliver_histograms(
    spans: DataFrame,
    sink: SampleSink,
    delivery: int,
    dimensions: Dimensions = Dimensions(),
    buckets: LatencyBuckets = LatencyBuckets(),
    window_seconds: int = FLUSH_SECONDS,
) -> None:
    """Emit each series' cumulative histogram at the end of every window in which it has spans.

    The span with the latest end time in each bucket and window is attached to that bucket's series as its exemplar.
    A ``delivery`` number that has already been committed is skipped.
    """
    window_end = plus_seconds("window_start", window_seconds)
    deltas = aggregate_histograms(
        spans,
        [window_start("arrival_ts", window_seconds), *dimensions.columns()],
        buckets,
    )
    totals = accumulate_deltas(
        deltas, dimensions.names, ["calls", "duration_ns", *buckets.columns]
    )
    bucket_exemplars = exemplars(spans, dimensions, buckets, window_seconds).withColumn(
        "flush_ts", window_end
    )
    sink.write(
        build_histogram_samples(
            totals.withColumn("flush_ts", window_end),
            dimensions.names,
            buckets,
            bucket_exemplars,
        ),
        delivery,
    )
