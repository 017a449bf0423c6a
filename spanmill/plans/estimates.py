"""Approximate queries with bounded error, computed from sketches or samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanmill.operators import sampling, sketches
from spanmill.sinks.tables import create_table
from spanmill.sources.tables import METRIC_SAMPLES, SPANS
from spanmill.storage import new_work_path


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per operation, with a rank error of at most 0.1%."""
    return sketches.approx_percentiles(
        SPANS.read(spark, data_dir), {"p50_ns": 50, "p95_ns": 95, "p99_ns": 99}
    )


def latency_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-minute latency sketches by service and estimate 10-minute and hourly percentiles to within 1%."""
    minute_sketches = sketches.build_latency_sketches(
        SPANS.read(spark, data_dir), window_seconds=60
    )
    stored_sketches = create_table(
        minute_sketches, new_work_path(spark, "latency-sketches")
    )
    return sketches.estimate_sketch_percentiles(
        stored_sketches, (600, 3_600), {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    )


def approx_distinct_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 5-minute trace sketches by service and estimate 5-minute and hourly distinct trace counts."""
    trace_sketches = sketches.build_trace_sketches(
        SPANS.read(spark, data_dir), window_seconds=300
    )
    return sketches.estimate_distinct_traces(
        create_table(trace_sketches, new_work_path(spark, "trace-sketches")),
        (300, 3_600),
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active series count per metric over a 20-minute window that slides every 5 minutes."""
    return sketches.estimate_active_series(
        METRIC_SAMPLES.read(spark, data_dir), step_seconds=300, steps_active=4
    )


def frequent_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exceptions that account for at least 2% of all exceptions across services."""
    return sketches.find_frequent_exceptions(
        SPANS.read(spark, data_dir), min_share=0.02
    )


def sampled_red_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all error traces and a 10% sample of the rest, then compare sample-based counts with exact counts."""
    spans = SPANS.read(spark, data_dir)
    sampled = create_table(
        sampling.sample_traces(spans, one_in=10), new_work_path(spark, "sampled-traces")
    )
    return sampling.compare_with_sample(spans, sampled)
